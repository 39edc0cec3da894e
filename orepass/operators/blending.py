"""Stockpiles whose loads mix: what each pile holds at the end of every shift date.

How much a pile holds follows from running sums of the weights put there and taken. With that known, every
load is a linear step: it takes a given share of whatever a pile holds and adds it to another. The steps of a
stretch of time are joined into one, stretch by stretch in parallel, and a prefix scan then joins the
stretches, twice as many in each round. So no pile is replayed from its first load to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.operators.lookup import lookup, sized_broadcast

# Weights are counted in whole ten-thousandths of a tonne, so that a pile is known to be exactly empty.
_UNITS = 10_000
_STRETCH = pa.schema([("first_ts", pa.timestamp("us")), ("first_id", pa.int64()), ("shift_date", pa.date32()), ("pile", pa.int64()),
                      ("from_pile", pa.int64()), ("category", pa.int64()), ("amount", pa.float64())])


def _steps(loads: DataFrame, units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Each load to or from a stockpile, with what the pile it is taken from holds before (`held`)."""
    piles = sized_broadcast(units.where(F.col("type_id").isin(list(cfg.balance_stockpile_types))).select("unit_id"), cfg.broadcast_bytes)
    m = loads.where("record_ts is not null and payload_t > 0").select(
        "movement_id", "record_ts", "source_unit_id", "dest_unit_id", F.col("source_category_id").alias("category"),
        F.round(F.col("payload_t") * _UNITS).cast("bigint").alias("weight"))
    for side in ("source", "dest"):
        m = lookup(m, piles.select("unit_id", F.col("unit_id").alias(f"{side}_pile")), {"unit_id": F.col(f"{side}_unit_id")}, None)
    taken = F.struct(F.col("source_pile").alias("pile"), F.lit(0).alias("put"), (-F.col("weight")).alias("change"))
    put = F.struct(F.col("dest_pile").alias("pile"), F.lit(1).alias("put"), F.col("weight").alias("change"))
    events = F.array_compact(F.array(F.when(F.col("source_pile").isNotNull(), taken), F.when(F.col("dest_pile").isNotNull(), put)))
    e = m.select("movement_id", "record_ts", "category", "weight", "source_pile", "dest_pile", F.inline(events))
    e = e.withColumn("hour", F.date_trunc("hour", "record_ts"))
    # Running sums within each hour of a pile, carried over from hour to hour.
    hour = Window.partitionBy("pile", "hour").orderBy("record_ts", "movement_id", "put")
    e = e.withColumn("level", F.sum("change").over(hour.rowsBetween(Window.unboundedPreceding, 0)))
    e = e.withColumn("low", F.min("level").over(hour.rowsBetween(Window.unboundedPreceding, -1))).checkpoint(eager=True)
    before = Window.partitionBy("pile").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = e.groupBy("pile", "hour").agg(F.sum("change").alias("h_change"), F.min("level").alias("h_low"))
    hours = hours.withColumn("p_level", F.coalesce(F.sum("h_change").over(before), F.lit(0)))
    hours = hours.withColumn("p_low", F.min(F.col("p_level") + F.col("h_low")).over(before)).select("pile", "hour", "p_level", "p_low")
    # The running sum falls to a new low below 0 by what an empty pile lacked.
    lacked = F.least(F.lit(0), F.col("p_low"), F.col("p_level") + F.col("low"))
    return e.join(hours, ["pile", "hour"]).where("put = 0 or source_pile is null").select(
        "movement_id", "record_ts", "category", "weight", "source_pile", "dest_pile",
        F.to_date(F.col("record_ts") - F.expr(f"interval {cfg.day_start_hour} hours")).alias("shift_date"),
        (F.col("p_level") + F.col("level") - F.col("change") - lacked).alias("held"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the steps of each shift date in a sorted partition into one.

    A pile's new content is a sum of shares of what piles held before, `(from_pile, None)`, and of new
    material, `(None, category)`.
    """
    piles, first = {}, None

    def stretch() -> pa.RecordBatch:
        start = {"first_ts": first["record_ts"], "first_id": first["movement_id"], "shift_date": first["shift_date"]}
        return pa.RecordBatch.from_pylist([
            {**start, "pile": pile, "from_pile": source, "category": category, "amount": amount}
            for pile, parts in piles.items() for (source, category), amount in (parts or {(pile, None): 0.0}).items()], _STRETCH)

    for batch in batches:
        for load in batch.to_pylist():
            if first is None or load["shift_date"] != first["shift_date"]:
                if piles:
                    yield stretch()
                piles, first = {}, load
            source, dest, new, moved = load["source_pile"], load["dest_pile"], load["weight"], {}
            if source is not None:
                parts = piles.get(source, {(source, None): 1.0})
                share = min(1.0, new / load["held"]) if load["held"] else 1.0
                moved = {k: v * share for k, v in parts.items()}
                piles[source] = {k: v * (1 - share) for k, v in parts.items()} if share < 1 else {}
                new = max(0, new - load["held"])
            if dest is not None:
                parts = piles.setdefault(dest, {(dest, None): 1.0})
                for k, v in (*moved.items(), ((None, load["category"]), new)):
                    parts[k] = parts.get(k, 0.0) + v
    if piles:
        yield stretch()


def _contents(stretches: DataFrame) -> DataFrame:
    """`n, pile, category, amount` at the end of every stretch `n`, from each stretch's own step."""
    state, back = stretches, 1
    while not state.where("from_pile is not null").isEmpty():
        earlier = state.select((F.col("n") + back).alias("n"), F.col("pile").alias("from_pile"), F.col("from_pile").alias("_from"),
                               F.col("category").alias("_category"), F.col("amount").alias("_amount"))
        carried = state.where("from_pile is not null").join(earlier, ["n", "from_pile"]).select(
            "n", "pile", F.col("_from").alias("from_pile"), F.col("_category").alias("category"), (F.col("amount") * F.col("_amount")).alias("amount"))
        state = state.where("from_pile is null").unionByName(carried).groupBy("n", "pile", "from_pile", "category").agg(
            F.sum("amount").alias("amount")).where("amount > 0").checkpoint(eager=True)
        back *= 2
    return state.drop("from_pile")


def stockpile_blend(loads: DataFrame, units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Per stockpile and shift date with a load to or from it: tonnes and share of each category held at its end.

    `loads` has one row per movement_id, with record_ts, source_unit_id, dest_unit_id, source_category_id and
    payload_t; those without a time or a weight above 0 are left out. Piles start empty and are always fully mixed.
    A load takes its weight from its pile first and is then added where it goes; what a pile lacks is of the load's own
    category. Categories of less than a kilogram are left out of the result.
    """
    steps = _steps(loads, units, cfg).repartitionByRange("record_ts", "movement_id").sortWithinPartitions("record_ts", "movement_id")
    joined = steps.mapInArrow(
        _joined, "first_ts timestamp_ntz, first_id long, shift_date date, pile long, from_pile long, category long, amount double").checkpoint(eager=True)
    # One row for each stretch: as many as there are dates and partitions.
    starts = joined.select("shift_date", "first_ts", "first_id").distinct()
    starts = starts.withColumn("n", F.row_number().over(Window.orderBy("first_ts", "first_id")))
    starts = starts.withColumn("last", F.max("n").over(Window.partitionBy("shift_date")))
    joined = joined.join(starts.drop("shift_date"), ["first_ts", "first_id"]).drop("first_ts", "first_id").checkpoint(eager=True)
    # A pile keeps what it holds through the stretches that do not touch it.
    kept = joined.groupBy("pile").agg(F.explode(F.sequence(F.min("n"), F.max("last"))).alias("n")).join(joined, ["n", "pile"], "left_anti")
    kept = kept.select("n", "pile", F.col("pile").alias("from_pile"), F.lit(None).cast("bigint").alias("category"), F.lit(1.0).alias("amount"))
    held = _contents(joined.select(*kept.columns).where("amount > 0").unionByName(kept))
    dates = joined.select("pile", "shift_date", F.col("last").alias("n")).distinct()
    pile = Window.partitionBy("pile", "shift_date")
    return dates.join(held, ["n", "pile"]).select(
        F.col("pile").alias("stockpile_id"), "shift_date", F.col("category").alias("source_category_id"),
        (F.col("amount") / _UNITS).alias("tonnes"), (F.col("amount") / F.sum("amount").over(pile)).alias("share")).where("tonnes >= 0.001")
