"""Stockpiles as first-in, first-out queues: which load was taken, and where it first came from.

A pile's loads are numbered as they are put there. The load that a movement takes is known from
running counts alone: if the pile is not empty, the n-th load taken from it is the n-th load put
there. So no pile has to be replayed load by load. The counts run within each hour of a pile and
are carried over from hour to hour, so a busy pile spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.operators.lookup import lookup, sized_broadcast


def _pile_events(moves: DataFrame, units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """One row per load put on a pile or taken from one, with the pile's counts within its hour."""
    piles = sized_broadcast(
        units.where(F.col("type_id").isin(list(cfg.balance_stockpile_types))).select("unit_id"), cfg.broadcast_bytes)
    m = moves.where(F.col("record_ts").isNotNull()).select("movement_id", "record_ts", "source_unit_id", "dest_unit_id")
    for side in ("source", "dest"):
        m = lookup(m, piles.select("unit_id", F.col("unit_id").alias(f"{side}_pile")),
                   {"unit_id": F.col(f"{side}_unit_id")}, None)
    events = F.array_compact(F.array(
        F.when(F.col("source_pile").isNotNull(), F.struct(F.col("source_pile").alias("pile"), F.lit(0).alias("put"))),
        F.when(F.col("dest_pile").isNotNull(), F.struct(F.col("dest_pile").alias("pile"), F.lit(1).alias("put"))),
    ))
    e = m.select("movement_id", "record_ts", F.col("source_pile").isNotNull().alias("from_pile"),
                 F.explode(events).alias("e")).select("*", "e.*").drop("e")
    e = e.withColumn("hour", F.date_trunc("hour", "record_ts"))
    hour = Window.partitionBy("pile", "hour").orderBy("record_ts", "movement_id", "put")
    so_far, before = hour.rowsBetween(Window.unboundedPreceding, 0), hour.rowsBetween(Window.unboundedPreceding, -1)
    # `level` counts loads put less loads asked for; where it falls to a new low below 0, the pile was empty.
    return e.withColumns({"puts": F.sum("put").over(so_far), "level": F.sum(2 * F.col("put") - 1).over(so_far)}) \
        .withColumn("low", F.min("level").over(before)).drop("record_ts")


def taken_loads(moves: DataFrame, units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Per movement from a stockpile, the movement that put the load there (NULL if the pile was empty).

    `moves` has one row per movement_id, with record_ts, source_unit_id and dest_unit_id; rows
    without a time are left out. Movements count in order of time, then id; one that both takes
    from a pile and adds to it takes first. The column `from_pile` tells whether the movement that
    put the load there had itself taken it from a stockpile.
    """
    events = _pile_events(moves, units, cfg).checkpoint(eager=True)
    hours = events.groupBy("pile", "hour").agg(
        F.sum("put").alias("h_puts"), F.sum(2 * F.col("put") - 1).alias("h_level"), F.min("level").alias("h_low"))
    before = Window.partitionBy("pile").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumns({f"p_{c}": F.coalesce(F.sum(f"h_{c}").over(before), F.lit(0)) for c in ("puts", "level")})
    hours = hours.withColumn("p_low", F.min(F.col("p_level") + F.col("h_low")).over(before)).select(
        "pile", "hour", "p_puts", "p_level", "p_low")
    e = events.join(hours, ["pile", "hour"])
    missed = -F.least(F.lit(0), F.col("p_low"), F.col("p_level") + F.col("low"))  # times it was empty before
    puts, level = F.col("p_puts") + F.col("puts"), F.col("p_level") + F.col("level")
    served = level + 1 + missed > 0
    e = e.select("pile", "movement_id", "from_pile", F.col("put").cast("boolean").alias("put"),
                 F.when(F.col("put") == 1, puts).when(served, puts - level - missed).alias("n"))
    put, taken = F.col("put"), ~F.col("put")
    matched = e.where(F.col("n").isNotNull()).groupBy("pile", "n").agg(
        F.max(F.when(taken, F.col("movement_id"))).alias("movement_id"),
        F.max(F.when(put, F.col("movement_id"))).alias("from_movement_id"),
        F.max(F.when(put, F.col("from_pile"))).alias("from_pile"),
    ).where(F.col("movement_id").isNotNull())
    empty = e.where(F.col("n").isNull()).select(
        "pile", "movement_id", F.lit(None).cast("bigint").alias("from_movement_id"), F.lit(False).alias("from_pile"))
    return matched.select(*empty.columns).unionByName(empty).withColumnRenamed("pile", "stockpile_id")


def trace_loads(taken: DataFrame) -> DataFrame:
    """Follow `taken_loads` from pile to pile: the movement that first loaded each load, and the links followed.

    The origin is NULL if the trail ends in an empty pile. Every round doubles the distance
    looked back, so long trails need few rounds; finished rows take no further part.
    """
    state = taken.select(
        "movement_id", "stockpile_id", "from_movement_id", F.col("from_movement_id").alias("at"),
        F.col("from_movement_id").isNotNull().cast("int").alias("hops"), F.col("from_pile").alias("open"),
    ).checkpoint(eager=True)
    while not state.where("open").isEmpty():
        ahead = state.select(F.col("movement_id").alias("at"), F.col("at").alias("_at"),
                             F.col("hops").alias("_hops"), F.col("open").alias("_open"))
        moved = state.where("open").join(ahead, "at").select(
            "movement_id", "stockpile_id", "from_movement_id", F.col("_at").alias("at"),
            (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_open").alias("open"))
        state = state.where(~F.col("open")).unionByName(moved).checkpoint(eager=True)
    return state.select("movement_id", "stockpile_id", "from_movement_id", F.col("at").alias("origin_movement_id"), "hops")
