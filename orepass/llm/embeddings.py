"""Embedding near-duplicates: an exact metric range join over cells around pivots.

Vectors are scaled to length one, where a cosine of at least c means a distance
of at most r = sqrt(2 - 2c). Each vector belongs to the cell of its nearest
pivot. By the triangle inequality a partner of a vector in another cell is at
most 2r farther from its own pivot than from that cell's; between two pivots p
and q this sharpens to a gap of at most r |p - q| in the inner products. Each
vector is copied to those cells before its own that lie within that margin, so
that each cell finds its links alone and every pair is compared once. Large
cells are compared in blocks of bounded size.

The number of pivots is the one that a sample finds cheapest: the more the
vectors gather in clusters and the more there are, the more cells they get.
Vectors without clusters lie within the margin of nearly all cells, and then
nearly all pairs of a label are compared.

Defined results: vectors that are NULL, empty, zero or hold a NULL, infinite or
NaN component, and those with a NULL label, have no links and are their own
component. Only vectors of equal length are compared. Equal vectors are compared
once and weighted by their number. Repeated rows and rows that share an id count
as that many vectors. A NULL id names a component only if it has no other.
Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.llm.graph import connected_components, materialize

_SLACK = 1e-9
# Sending a vector to one more cell takes about as long as comparing it with so many others.
_COPY_COST = 500
# Vectors drawn to place the pivots and weigh their number.
_SAMPLE = 4096
_STEP = 512


def _matrix(column) -> np.ndarray:
    """Equally long float lists of an Arrow column as rows of unit length, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    m = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    m /= np.abs(m).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def _reach(x: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and whether it must be seen in each cell up to its home."""
    near = x @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * (pivots @ pivots.T)))
    gap = near[np.arange(len(x)), home][:, None] - near
    return home, (gap <= radius * apart[home] + _SLACK) & (np.arange(len(pivots)) <= home[:, None])


def choose_pivots(sample: np.ndarray, radius: float, rows: float, least: int = 8, most: int = 1024) -> tuple[np.ndarray, float]:
    """The first vectors of `sample`, as many as make the join cheapest, and the share of pairs it then compares.

    `rows` is the number of vectors that one is compared with if nothing is pruned.
    """
    found, k = [], min(least, len(sample))
    while True:
        rest = sample[k:] if len(sample) > k else sample
        home, seen = _reach(rest, sample[:k], radius)
        homes = np.bincount(home, minlength=k) / len(rest)
        visitors = seen.mean(axis=0) - homes
        share = float((homes * (homes + 2 * visitors)).sum())
        found.append((share * rows / 2 + _COPY_COST * visitors.sum(), k, share))
        k *= 2
        if k > min(most, len(sample) // 2):
            _, k, share = min(found)
            return sample[:k], share


def _cells(pivots: dict[int, np.ndarray], radius: float):
    """Each vector in its home cell and as a visitor in others: its columns, `cell` and `home`."""

    def run(batches):
        for whole in batches:
            for b in (whole.slice(i, _STEP) for i in range(0, len(whole), _STEP)):
                dims = b.column("dim").to_numpy()
                for dim in np.unique(dims):
                    part = b.filter(pa.array(dims == dim))
                    home, seen = _reach(_matrix(part.column("embedding")), pivots[int(dim)], radius)
                    row, cell = np.nonzero(seen)
                    yield part.take(pa.array(row)).append_column("cell", pa.array(cell.astype(np.int32))).append_column(
                        "home", pa.array(home[row] == cell))

    return run


def _links_of_block(cosine: float):
    """Per linked vector of two blocks: its number of links there, and one vector that stands for its group."""

    def run(table: pa.Table) -> pa.Table:
        first = table["own"].to_numpy() == table["i"].to_numpy()
        left, right = table.filter(pa.array(first)), table.filter(pa.array(~first))
        alone = table["i"][0].as_py() == table["j"][0].as_py()
        rows = left if alone else pa.concat_tables([left, right])
        start = 0 if alone else len(left)
        n, group, links = rows["n"].to_numpy().astype(np.float64), np.arange(len(rows)), np.zeros(len(rows))
        if len(left) and start < len(rows):
            x = _matrix(left["embedding"])
            y = x if alone else _matrix(right["embedding"])
            for at in range(0, len(x), _STEP):
                near = x[at:at + _STEP] @ y.T >= cosine
                if alone:
                    near &= np.arange(at, at + len(near))[:, None] < np.arange(len(y))
                links[at:at + len(near)] += near @ n[start:]
                links[start:] += n[at:at + len(near)] @ near
                for i in np.nonzero(near.any(axis=1))[0]:
                    joined = np.unique(np.append(group[start:][near[i]], group[at + i]))
                    if len(joined) > 1:
                        moved = np.zeros(len(rows), bool)
                        moved[joined] = True
                        group[moved[group]] = joined[0]
        linked = np.nonzero(links)[0]
        one, other = rows.take(pa.array(linked)), rows.take(pa.array(group[linked]))
        return pa.table({"key": one["key"], "id": one["id"], "links": np.rint(links[linked]).astype(np.int64),
                         "other_key": other["key"], "other_id": other["id"]})

    return run


def _node(id: str, key: str) -> F.Column:
    """A vector in the graph of links; the smallest of a component has its smallest known id."""
    return F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), F.col(key).alias("key"))


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, pivots: int = 8, block_rows: int = 4096) -> DataFrame:
    """`vec_id, n_links, component_id, kept` for every row of `vectors` (`vec_id, embedding, label`).

    At least `pivots` vectors (per vector length) are drawn as centres by a hash;
    any choice gives the same result. `block_rows` bounds what one task holds of a cell.
    """
    v = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
              & F.exists("embedding", lambda x: x != 0))
    # Adding 0 makes -0.0 equal to 0.0 before grouping.
    distinct = materialize(
        v.where(usable).withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0).cast("float")))
        .groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
        .withColumns({"dim": F.size("embedding"), "key": F.monotonically_increasing_id()}))
    radius = math.sqrt(2 - 2 * cosine)
    sizes = distinct.groupBy("dim", "label").count().groupBy("dim").agg(
        F.sum("count").alias("all"), (F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("rows")).collect()
    centres = {}
    for s in sizes:
        drawn = distinct.where((F.col("dim") == s["dim"]) & (F.pmod(F.xxhash64("embedding"), F.lit(s["all"])) < _SAMPLE))
        sample = drawn.orderBy(F.xxhash64("embedding", "label"), "key").limit(_SAMPLE).select("embedding").toArrow()["embedding"]
        if len(sample) == 0:  # no hash fell below the bound
            sample = distinct.where(F.col("dim") == s["dim"]).limit(1).select("embedding").toArrow()["embedding"]
        centres[s["dim"]] = choose_pivots(_matrix(sample), radius, s["rows"], pivots)[0]
    shape = distinct.select("dim", "label", "key", "id", "n", "embedding")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in shape.schema.fields)
    placed = materialize(shape.mapInArrow(_cells(centres, radius), f"{kinds}, cell int, home boolean"))
    # A cell's own vectors are cut into blocks by a hash, and so are its visitors. Each own block meets every block once.
    blocks = materialize(placed.groupBy("dim", "label", "cell").agg(
        F.ceil(F.count_if("home") / block_rows).cast("int").alias("homes"),
        F.ceil(F.count_if(~F.col("home")) / block_rows).cast("int").alias("visits")).where("homes > 0"))
    own = F.expr("int(if(home, pmod(xxhash64(key), homes), homes + pmod(xxhash64(key), visits)))")
    meets = F.expr("""if(home, transform(sequence(0, homes + visits - 1), k -> struct(least(own, k) as i, greatest(own, k) as j)),
                               transform(sequence(0, homes - 1), k -> struct(k as i, own as j)))""")
    cut = placed.join(blocks, ["dim", "label", "cell"]).withColumn("own", own).select(
        "dim", "label", "cell", "key", "id", "n", "embedding", "own", F.inline(meets))
    id_type = v.schema["vec_id"].dataType.simpleString()
    found = materialize(cut.groupBy("dim", "label", "cell", "i", "j").applyInArrow(
        _links_of_block(cosine), f"key long, id {id_type}, links long, other_key long, other_id {id_type}"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("key != other_key").select(_node("id", "key").alias("a"), _node("other_id", "other_key").alias("b")))
    groups = groups.select(F.col("node.key").alias("key"), F.col("component.id").alias("component_id"), F.lit(True).alias("grouped"))
    named = materialize(distinct.join(links, "key", "left").join(groups, "key", "left").select(
        "label", F.col("embedding").alias("_e"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
    key = F.when(usable, F.transform("embedding", lambda x: x + F.lit(0).cast("float")))
    return (v.withColumn("_e", key).select("vec_id", "label", "_e").join(named, ["label", "_e"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
