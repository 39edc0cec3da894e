"""SimHash near-duplicates: fingerprints of word shingles, linked by pigeonring filtering.

A fingerprint bit is set when more than half of a text's shingle hashes have it
set. Fingerprints are cut into segments that lie on a ring. If two of them
differ in at most t bits, then somewhere on the ring starts a chain of segments
whose differences, summed from its start, never exceed the chain's share of t
(pigeonring principle). The first segments of such a chain must be equal, which
gives an equi-join; the sums over the longer chains then drop most candidates
before the whole fingerprints are compared.

Defined results: a NULL text counts as empty; texts without words have
fingerprint zero and are linked like any other; repeated rows get equal results;
other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.llm.graph import connected_components, materialize
from orepass.session import new_work_dir

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8, dtype=np.int64) * 256

# Pairs are formed in buckets of up to this many fingerprints; larger ones are
# linked through shared neighbours, which takes about as many rows per
# fingerprint as this and gives the same groups.
_PAIR_BUCKET = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = max(1, min(shingle_words, len(words)))
    shingles = words if k == 1 else map(b" ".join, zip(*(words[i:] for i in range(k))))
    n = len(words) - k + 1
    h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    counts = np.bincount((h.view(np.uint8).reshape(n, 8) + _BYTE).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits((counts * 2 > n).ravel(), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`doc_id, fp` for every row of `docs`; fp holds the fingerprint as a signed long."""

    def run(batches):
        for b in batches:
            fp = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


class Ring:
    """The segments of a 64-bit fingerprint, and the budgets of chains for `distance` bits."""

    def __init__(self, distance: int):
        self.distance = distance
        # Two of every 2t + 1 neighbouring segments stay equal under t differences.
        self.segments = 2 * distance + 1
        self.equal = 2 if distance else 1
        edge = [64 * i // self.segments for i in range(self.segments + 1)]
        self.parts = [((1 << edge[i + 1]) - 1) ^ ((1 << edge[i]) - 1) for i in range(self.segments)]

    def chain(self, start: int, length: int) -> int:
        """The bits of `length` segments from `start` on."""
        return _signed(sum(self.parts[(start + k) % self.segments] for k in range(length)))

    def budget(self, length: int) -> int:
        return length * self.distance // self.segments


def near_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links `a, b` between ids whose fingerprints differ in at most `distance` bits.

    `prints` has `id, fp` with every fp once. Pairs that are linked through
    others may be missing where very many fingerprints are close to each other;
    the connected groups are exact.
    """
    ring = Ring(distance)
    starts = F.array(*[F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(F.lit(ring.chain(i, ring.equal))).alias("key"))
                       for i in range(ring.segments)])
    rows = prints.select("id", "fp", F.explode(starts).alias("s")).select("id", "fp", "s.start", "s.key")
    if distance == 2:
        crowded = materialize(rows.groupBy("start", "key").count().where(F.col("count") > _PAIR_BUCKET)
                              .select("start", "key"))
        few = rows.join(crowded, ["start", "key"], "left_anti")
    else:
        few = rows
    a = few.select("start", "key", F.col("id").alias("a"), F.col("fp").alias("fa"))
    b = few.select("start", "key", F.col("id").alias("b"), F.col("fp").alias("fb"))
    differs = F.col("fa").bitwiseXOR(F.col("fb"))
    pairs = a.join(b, ["start", "key"]).where(F.col("fa") < F.col("fb"))
    for length in range(ring.equal + 1, ring.segments + 1):
        masks = F.array(*[F.lit(ring.chain(i, length)) for i in range(ring.segments)])
        pairs = pairs.where(F.bit_count(differs.bitwiseAND(masks[F.col("start")])) <= ring.budget(length))
    links = pairs.select("a", "b")
    if distance != 2:
        return links
    # Two fingerprints differ in at most 2 bits exactly when some value differs
    # from each of them in at most 1: ids around one such value form a star.
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    around = (rows.join(crowded, ["start", "key"], "left_semi").select("id", "fp").distinct()
              .select("id", F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("fp")))).alias("near")))
    centres = materialize(around.groupBy("near").agg(F.min("id").alias("b"), F.count("id").alias("n")).where("n > 1"))
    return links.unionByName(around.join(centres, "near").where("id != b").select(F.col("id").alias("a"), "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """`doc_id, fp, component_id` per row: the smallest doc_id reachable over near fingerprints.

    Equal fingerprints are joined to one node first, so copies cost one row
    each whatever the size of their group.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    nodes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("id")).where("id is not null"))
    groups = connected_components(near_pairs(nodes, distance))
    named = materialize(nodes.join(groups, F.col("id") == F.col("node"), "left")
                        .select("fp", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fp", "left").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """`docs` with one row, the one with the smallest id, of each near-duplicate group.

    Rows are told apart by a key of their own, since ids may be NULL or repeated.
    """
    folder = new_work_dir(docs.sparkSession, "near-duplicates")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, distance)
    found = materialize(groups.select(F.col("doc_id").alias("row"), "component_id")
                        .join(rows.select("row", "doc.doc_id"), "row"))
    kept = found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    dropped = found.select("row").join(kept.select("first.row"), "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
