"""Trucks under way to the crushers: how many at once, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orepass.functions.text import fold


def peak_trucks_under_way(movements: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per crusher and clock hour: the most trucks under way to it at once, since when, and the minutes of all trucks.

    `movements` has one row per movement_id, with its crusher. A load is under way from its first weighing to its
    record time; a truck with several loads under way to a crusher counts once. Every trip is cut at full hours,
    so that an hour of a crusher is worked out by itself, however many trips there are.
    """
    m = movements.where("crusher_unit_id is not null and record_ts is not null and haul_name is not null").select(
        "movement_id", "crusher_unit_id", fold("haul_name").alias("truck"), "record_ts")
    weighed = payloads.where("movement_id is not null").groupBy("movement_id").agg(F.min("weighed_at").alias("from"))
    trips = m.join(weighed, "movement_id").where(F.col("from") < F.col("record_ts"))
    full = lambda t: F.date_trunc("hour", t).cast("timestamp_ntz")
    hour = F.explode(F.sequence(full(F.col("from")), full(F.expr("record_ts - interval 1 microsecond")), F.expr("interval 1 hour")))
    cut = trips.select("crusher_unit_id", "truck", hour.alias("hour"), "from", "record_ts").withColumns({
        "a": F.greatest(F.lit(0), F.expr("timestampdiff(MICROSECOND, hour, `from`)")),
        "b": F.least(F.lit(3_600_000_000), F.expr("timestampdiff(MICROSECOND, hour, record_ts)"))})
    # Trips of one truck that overlap are one.
    own = Window.partitionBy("crusher_unit_id", "hour", "truck").orderBy("a", "b")
    ahead = F.max("b").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spells = cut.withColumn("ahead", F.coalesce(ahead, F.lit(0))).select(
        "crusher_unit_id", "hour", F.greatest("a", "ahead").alias("a"), "b").where("a < b")
    changes = spells.select("crusher_unit_id", "hour", (F.col("b") - F.col("a")).alias("us"), F.inline(F.array(
        F.struct(F.col("a").alias("at"), F.lit(1).alias("n")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("n")))))
    moments = changes.groupBy("crusher_unit_id", "hour", "at").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("n") > 0, F.col("us"))).alias("us"))
    under_way = F.sum("n").over(Window.partitionBy("crusher_unit_id", "hour").orderBy("at"))
    best = moments.withColumn("n", under_way).groupBy("crusher_unit_id", "hour").agg(
        F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("peak"), F.sum("us").alias("us"))
    return best.select("crusher_unit_id", "hour", F.col("peak.n").alias("peak_trucks"),
                       (F.col("hour") + F.make_dt_interval(secs=(-F.col("peak.before") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))).alias("peak_at"),
                       (F.col("us") / 60_000_000).alias("truck_minutes"))
