"""Numbering rows by their order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """`rows` with their place in `order`, from 1. Rows that are equal in it get consecutive numbers.

    The rows are sorted over all tasks; how many each task holds tells where the next begins.
    """
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per task
    starts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first")).select(
        "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(name, F.col("_at") + F.col("_shift")).drop(
        "_at", "_part", "_shift")
