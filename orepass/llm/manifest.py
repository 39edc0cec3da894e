"""Merkle manifest of a dataset: one hash for all rows, and for each row the hashes that prove it belongs.

Rows are leaves of one tree for each group; a node is the hash of up to three consecutive
nodes below it, and the roots of the groups are the leaves of a last tree. A level of an
aligned block of 243 nodes is kept as one string, the nodes' hexadecimal digests next to each
other. Substrings of fixed width then give the runs to hash, and what stands beside a
node in its run is a step of its proof. The top nodes of all blocks are treated the same
way until one is left, so no task ever holds more than a block.

Defined results: the NULL group comes first; rows with a NULL key come first in their group;
repeated rows are leaves of their own; a tree of one leaf is that leaf; an empty table
gives an empty manifest. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orepass.llm.graph import materialize

_FANOUT, _LEVELS, _DIGITS = 3, 5, 64
_BLOCK = _FANOUT ** _LEVELS


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(*fields: Column) -> Column:
    """The hash of a row: each field as `-` if NULL, else its length in bytes, a colon and its text."""
    as_text = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in as_text]))


def fold(own: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, own, lambda h, step: digest(F.concat(step["left"], h, step["right"])))


def siblings(proof: Column) -> Column:
    """All hashes of a proof next to each other, from the leaf's to the root's."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _number(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with `pos`, their place in their `group` from 0 by `order`, and `size`, the group's number of rows.

    Rows are sorted over all tasks by group and order. Only the number of rows of each group in each task is
    gathered to find where a task's rows begin.
    """
    placed = materialize(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                         .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    counts = placed.groupBy("group", part.alias("part")).agg(F.min("at").alias("least"), F.count("*").alias("n"))
    firsts = counts.selectExpr("group", "part", "least - coalesce(sum(n) over (partition by group order by part rows between unbounded preceding "
                               "and 1 preceding), 0) as shift", "sum(n) over (partition by group) as size")
    return (placed.withColumn("part", part).join(firsts, ["group", "part"])
            .withColumn("pos", F.col("at") - F.col("shift")).drop("at", "part", "shift"))


def _above(level: Column) -> Column:
    """The level over `level`: the hashes of its runs."""
    width = _FANOUT * _DIGITS
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: digest(F.substring(level, i * width + 1, F.lit(width)))), "")


def _steps(levels: Column, i: Column) -> Column:
    """The proof of node `i` within its block: what stands left and right of it in its run, level by level."""

    def step(level: Column, d: Column) -> Column:
        at = F.floor(i / F.pow(F.lit(_FANOUT), d)).cast("int")
        own = (at % _FANOUT) * _DIGITS
        run = F.substring(level, (at - at % _FANOUT) * _DIGITS + 1, F.lit(_FANOUT * _DIGITS))
        return F.struct(F.substring(run, F.lit(1), own).alias("left"), F.substring(run, own + _DIGITS + 1, F.lit(_FANOUT * _DIGITS)).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _climb(nodes: DataFrame, finish) -> DataFrame:
    """`item, hash, proof, top, root` of `nodes` (`group, pos, size, hash, item`).

    `finish` takes the top node of every group (`group, hash`) and returns `group, proof, top, root`.
    """
    block = F.floor(F.col("pos") / _BLOCK).alias("block")
    own = nodes.groupBy("group", block).agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("pos", "hash", "item"))).alias("nodes"))
    # As many levels as the group still needs, at most those of a whole block.
    height = sum((F.col("size") > _FANOUT ** d).cast("int") for d in range(_LEVELS))
    level = F.array_join("nodes.hash", "")
    blocks = materialize(own.withColumn("levels", F.aggregate(
        F.slice(F.array(*map(F.lit, range(_LEVELS))), F.lit(1), height), F.array(level),
        lambda levels, _: F.concat(levels, F.array(_above(F.element_at(levels, -1)))))))
    tops = blocks.select("group", F.col("block").alias("pos"), F.ceil(F.col("size") / _BLOCK).alias("size"), F.element_at("levels", -1).alias("hash"))
    if (tops.agg(F.max("size")).first()[0] or 0) > 1:
        above = _climb(tops.withColumn("item", F.struct("group", F.col("pos").alias("block"))), finish).select("item.*", "proof", "top", "root")
    else:
        above = finish(tops.select("group", "hash")).withColumn("block", F.lit(0).cast("long"))
    found = blocks.join(above, ["group", "block"]).select("proof", "top", "root", "levels", F.posexplode("nodes").alias("i", "node"))
    return found.select("node.item", "node.hash", F.concat(_steps(F.col("levels"), F.col("i")), "proof").alias("proof"), "top", "root")


def prove(rows: DataFrame, group: str, key: str, leaf: Column, *carried: Column) -> DataFrame:
    """`leaf, proof, subroot, root` for each row, after the columns `carried`.

    Leaves are ordered by `key` within the rows of one `group`, and groups by name. `proof` holds the hashes
    `left` and `right` of a node on each level from the leaf to the root.
    """
    none = F.array().cast("array<struct<left:string,right:string>>")
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # so that NULL is a group, the first
    leaves = _number(rows.select(named.alias("group"), F.col(key).alias("key"), leaf.alias("hash"), F.struct(*carried).alias("item")), "key", "hash")

    def join_groups(tops: DataFrame) -> DataFrame:
        subroots = _number(tops.select(F.lit("").alias("group"), F.col("group").alias("name"), "hash", F.struct("group").alias("item")), "name")
        whole = _climb(subroots, lambda t: t.select("group", none.alias("proof"), F.lit("").alias("top"), F.col("hash").alias("root")))
        return whole.select("item.group", "proof", F.col("hash").alias("top"), "root")

    return _climb(leaves, join_groups).select("item.*", F.col("hash").alias("leaf"), "proof", F.col("top").alias("subroot"), "root")
