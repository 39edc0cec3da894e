"""Staging the delivered feed: one current row per movement.

The feed delivers records more than once: exact repeats and corrected versions
with a later `loaded_at`. The current version of a movement is its delivery
with the greatest `loaded_at`; ties go to the row that sorts first by the
remaining columns in table order (NULLs first, strings in binary order), so
the choice never depends on row order or file split.

The pick is a plain grouped minimum over a struct whose first field is the
negated delivery time, which Spark pre-aggregates in every map task: a
movement delivered a huge number of times still leaves only one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.sources.schemas import HAUL_MOVEMENTS

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _rank_struct(columns: list[str]) -> F.Column:
    newest_first = F.expr(f"-timestampdiff(MICROSECOND, {_EPOCH}, loaded_at)").alias("_order")
    rest = [F.col(c) for c in columns if c not in ("movement_id", "loaded_at")]
    return F.struct(newest_first, *rest, F.col("loaded_at"))


def latest_deliveries(feed: DataFrame, carry: tuple[str, ...] = (), each: tuple[F.Column, ...] = ()) -> DataFrame:
    """One row per movement_id: its latest delivery, all 20 feed columns unchanged.

    The columns in `carry` come along with the delivery they belong to. With `each`, there is
    one row per movement_id and value of these expressions, such as the day of delivery.
    """
    cols = [f.name for f in HAUL_MOVEMENTS.fields] + list(carry)
    best = feed.groupBy("movement_id", *each).agg(F.min(_rank_struct(cols)).alias("_best"))
    return best.select(
        *[F.col("movement_id") if c == "movement_id" else F.col(f"_best.{c}").alias(c) for c in cols]
    )


def merge_latest(staged: DataFrame, incoming: DataFrame) -> DataFrame:
    """The staged table after merging a batch: per movement the newest of old and new rows.

    Merging the same batch again changes nothing, because the rule is a
    minimum over the union.
    """
    cols = [f.name for f in HAUL_MOVEMENTS.fields]
    return latest_deliveries(staged.select(*cols).unionByName(incoming.select(*cols)))


def redelivered_movements(feed: DataFrame) -> DataFrame:
    """Movements delivered more than once: deliveries, distinct versions, first/last arrival."""
    cols = [f.name for f in HAUL_MOVEMENTS.fields]
    versions = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("movement_id")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("deliveries") > 1)
        .select(
            "movement_id",
            F.col("deliveries").cast("bigint"),
            F.col("versions").cast("bigint"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )
