"""Trucks whose weight readings shifted for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scale_shifts(loads: DataFrame, min_loads: int = 50, min_change: float = 0.03, certainty: float = 5.0) -> DataFrame:
    """`haul_equip_id, shifted_on, ratio`: the first day at each new level, and the mean after it over the mean before.

    `loads` has `haul_equip_id, record_ts, payload_t`. They are summed up per truck and day. A truck's days are
    then cut where the means of both sides differ most, measured in standard errors from running sums, and each
    side again until no cut stands out by `certainty` standard errors and by `min_change` of the weight.
    Levels of fewer than `min_loads` loads are not told apart from chance.
    """
    weight = F.col("payload_t").cast("double")
    days = loads.where("haul_equip_id is not null and record_ts is not null and payload_t is not null").groupBy(
        "haul_equip_id", F.to_date("record_ts").alias("day")).agg(
        F.count("*").alias("n"), F.sum(weight).alias("s"), F.sum(weight * weight).alias("q")).withColumn("since", F.lit(None).cast("date"))
    days = days.checkpoint(eager=True)
    level = ["haul_equip_id", "since"]
    while True:
        whole, before = Window.partitionBy(*level), Window.partitionBy(*level).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        sums = days.withColumns({**{f"{c}1": F.sum(c).over(before) for c in "ns"}, **{f"{c}0": F.sum(c).over(whole) for c in "nsq"}}).where(
            (F.col("n1") >= min_loads) & (F.col("n0") - F.col("n1") >= min_loads))
        n1, n2 = F.col("n1"), F.col("n0") - F.col("n1")
        m1, m2 = F.col("s1") / n1, (F.col("s0") - F.col("s1")) / n2
        spread = F.greatest((F.col("q0") - n1 * m1 * m1 - n2 * m2 * m2) / (n1 + n2 - 2), F.lit(1e-12))
        score = F.abs(m2 - m1) / F.sqrt(spread * (1 / n1 + 1 / n2))
        cuts = sums.select(*level, F.struct(score.alias("score"), "day", F.abs(m2 / m1 - 1).alias("change")).alias("cut")).groupBy(*level).agg(
            F.max("cut").alias("cut")).where((F.col("cut.score") >= certainty) & (F.col("cut.change") >= min_change))
        cuts = cuts.select("haul_equip_id", F.col("since").alias("_since"), F.col("cut.day").alias("_cut")).checkpoint(eager=True)
        if cuts.isEmpty():
            break
        same = (days["haul_equip_id"] == cuts["haul_equip_id"]) & days["since"].eqNullSafe(cuts["_since"])
        days = days.join(cuts, same, "left").select(
            days["haul_equip_id"], "day", "n", "s", "q", F.when(F.col("day") >= F.col("_cut"), F.col("_cut")).otherwise(F.col("since")).alias("since"))
        days = days.checkpoint(eager=True)
    means = days.groupBy(*level).agg((F.sum("s") / F.sum("n")).alias("mean"))
    ratio = F.col("mean") / F.lag("mean").over(Window.partitionBy("haul_equip_id").orderBy(F.asc_nulls_first("since")))
    return means.withColumn("ratio", ratio).where("since is not null").select("haul_equip_id", F.col("since").alias("shifted_on"), "ratio")
