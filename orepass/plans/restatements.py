"""How the loads reported for a shift date changed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orepass.operators.classify import class_is_valid


def shift_restatements(daily: DataFrame) -> DataFrame:
    """Per shift date and day on which its report changed: loads, valid loads, and loads added and removed.

    `daily` has, for each movement and day on which it was delivered, that day's last delivery, enriched. A load
    counts if it is required, under the shift date of its last delivery so far; a NULL shift date is a group
    of its own. A load that moves to another shift date is removed from one and added to the other.
    """
    load = F.struct("shift_date", class_is_valid().cast("int").alias("valid"))
    states = daily.select("movement_id", F.to_date("loaded_at").alias("report_date"), F.when(F.col("required") == 1, load).alias("now"))
    states = states.withColumn("was", F.lag("now").over(Window.partitionBy("movement_id").orderBy("report_date")))
    stays = F.col("was").isNotNull() & F.col("now").isNotNull() & F.col("was.shift_date").eqNullSafe(F.col("now.shift_date"))
    moved, none = F.when(stays, 0).otherwise(1), F.lit(0)

    def change(side: str, added, removed, sign: int):
        return F.when(F.col(side).isNotNull(), F.struct(
            F.col(f"{side}.shift_date").alias("shift_date"), added.alias("added"), removed.alias("removed"), (sign * F.col(f"{side}.valid")).alias("valid")))

    changes = states.select("report_date", F.inline(F.array_compact(F.array(change("was", none, moved, -1), change("now", moved, none, 1)))))
    reports = changes.groupBy("shift_date", "report_date").agg(*[F.sum(c).alias(c) for c in ("added", "removed", "valid")]).where(
        "added > 0 or removed > 0 or valid != 0")
    so_far = Window.partitionBy("shift_date").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return reports.select("shift_date", "report_date", F.sum(F.col("added") - F.col("removed")).over(so_far).alias("loads"),
                          F.sum("valid").over(so_far).alias("valid_loads"), "added", "removed")
