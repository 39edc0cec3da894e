"""Working spells of trucks: runs of loads, each soon after the one before.

Spells are found within each day first and then joined across midnight, so that a change to one
day's loads leaves all other days as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRUCK_DAY = ["haul_equip_id", "day"]


def _joined(parts: DataFrame, by: list[str], gap_minutes: int) -> DataFrame:
    """Join the parts (started_at, ended_at, loads) of a group that lie at most `gap_minutes` apart."""
    order = Window.partitionBy(*by).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("started_at") > reached + F.expr(f"interval {gap_minutes} minutes"), F.lit(True))
    return parts.withColumn("apart", apart.cast("int")).withColumn("spell", F.sum("apart").over(order)).groupBy(*by, "spell").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("loads").alias("loads")).drop("spell")


def day_spells(loads: DataFrame, gap_minutes: int) -> DataFrame:
    """Per truck and day, an array of its spells. `loads` has haul_equip_id, day and record_ts, none of them NULL."""
    parts = loads.select(*TRUCK_DAY, F.col("record_ts").alias("started_at"), F.col("record_ts").alias("ended_at"), F.lit(1).alias("loads"))
    return _joined(parts, TRUCK_DAY, gap_minutes).groupBy(*TRUCK_DAY).agg(
        F.collect_list(F.struct("started_at", "ended_at", "loads")).alias("spells"))


def truck_spells(days: DataFrame, gap_minutes: int) -> DataFrame:
    """Each spell of each truck, from the spells of its days."""
    return _joined(days.select("haul_equip_id", F.inline("spells")), ["haul_equip_id"], gap_minutes)
