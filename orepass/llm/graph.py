"""Connected components of a graph held in a DataFrame, and cutting plans at shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.session import checkpoint_root

# The edges of one node are joined in this many parts, so that a node holding a
# large share of all edges is spread over tasks (adaptive execution splits further).
_SPREAD = 8


def materialize(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read from there.

    Later steps survive the loss of executors and never compute `df` again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(True)


def _with_minimum(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """Each edge (u, v) with `m`, the minimum known for u."""
    e = edges.withColumn("_part", F.pmod(F.xxhash64("v"), F.lit(_SPREAD)).cast("int"))
    m = minima.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    return e.join(m, ["u", "_part"]).drop("_part")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    minima = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return _with_minimum(both.where("v > u"), minima).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    minima = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = _with_minimum(edges, minima).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(minima.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, component` for every node of `edges`; the component is its smallest node.

    `edges` has two columns of one orderable type. Self-links, repeated edges
    and edges with a NULL end are allowed and link nothing. Alternating star
    contraction needs a number of rounds that grows with the logarithm of the
    graph's size; each round is written to the checkpoint folder.
    """
    a, b = edges.columns
    edges = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull().alias("_a"),
                     F.col(b).isNotNull().alias("_b"))
        .where("_a and _b and u != v").select("u", "v").distinct())
    seen = None
    while True:
        state = tuple(edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen or state[0] == 0:
            break
        seen = state
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
