"""Tonnes moved: weights of loads, production of dig zones and what the crushers were fed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.operators.lookup import lookup, sized_broadcast
from orepass.plans.reports import required


def load_weights(payloads: DataFrame) -> DataFrame:
    """(movement_id, payload_t): each load's last successful weighing. Weighing it again replaces its weight."""
    last = F.max_by("payload_t", F.struct("weighed_at", "weighing_id"))
    return payloads.where(F.col("movement_id").isNotNull() & F.col("payload_t").isNotNull()).groupBy("movement_id").agg(
        last.alias("payload_t"))


def _loads_and_tonnes() -> list:
    """Loads, those with a weight, and their exact tonnes (NULL if none was weighed)."""
    return [F.count(F.lit(1)).alias("loads"), F.count("payload_t").alias("weighed_loads"),
            F.sum("payload_t").cast("decimal(28,4)").alias("tonnes")]


def zone_tonnage_by_shift(movements: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per dig zone and shift date, the required loads dug there and their tonnes.

    `movements` has one row per movement_id, with its zone_id and shift_date.
    """
    dug = required(movements).where(F.col("zone_id").isNotNull()).select("movement_id", "zone_id", "shift_date")
    return dug.join(load_weights(payloads), "movement_id", "left").groupBy("zone_id", "shift_date").agg(*_loads_and_tonnes())


def crusher_feed_by_origin(movements: DataFrame, traces: DataFrame, payloads: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Per shift date and crusher, loads and tonnes by the pit and category they were mined from.

    `movements` has one row per movement_id, with its shift date, crusher, source category and the
    source unit's type and pit. A load from a stockpile counts under the movement that
    `traces` names as its origin, and under NULL if that is unknown.
    """
    m = movements.select(
        "movement_id", "shift_date", "crusher_unit_id", F.col("_src_type").isin(list(cfg.balance_stockpile_types)).alias("piled"),
        F.when(F.col("_src_type").isin(list(cfg.ore_block_types)), F.col("_src_pit")).alias("pit_id"), "source_category_id")
    origins = traces.where(F.col("origin_movement_id").isNotNull()).select("movement_id", "origin_movement_id").join(
        m.select(F.col("movement_id").alias("origin_movement_id"), F.col("pit_id").alias("o_pit"),
                 F.col("source_category_id").alias("o_category")), "origin_movement_id").drop("origin_movement_id")
    feed = m.where(F.col("crusher_unit_id").isNotNull()).join(origins, "movement_id", "left")
    piled = F.coalesce("piled", F.lit(False))
    return feed.join(load_weights(payloads), "movement_id", "left").groupBy(
        "shift_date", "crusher_unit_id", F.when(piled, F.col("o_pit")).otherwise(F.col("pit_id")).alias("pit_id"),
        F.when(piled, F.col("o_category")).otherwise(F.col("source_category_id")).alias("source_category_id"),
    ).agg(*_loads_and_tonnes())


def tonnes_by_subtree(movements: DataFrame, payloads: DataFrame, lines: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Per unit, shift date and direction: the loads that left the unit with all below it, came in, or moved within.

    `movements` has one row per movement_id with its units and shift date; `lines` gives each unit with all units
    above it. Loads are summed up by source and destination first, and only these sums are passed up the tree.
    """
    loads = movements.select("movement_id", "source_unit_id", "dest_unit_id", "shift_date").where(
        "source_unit_id is not null or dest_unit_id is not null").join(load_weights(payloads), "movement_id", "left")
    flows = loads.groupBy("source_unit_id", "dest_unit_id", "shift_date").agg(*_loads_and_tonnes())
    lines = sized_broadcast(lines, cfg.broadcast_bytes)
    none = F.array().cast("array<bigint>")
    for side in ("source", "dest"):
        flows = lookup(flows, lines.select("unit_id", F.col("line").alias(f"_{side}")), {"unit_id": F.col(f"{side}_unit_id")}, None)
        flows = flows.withColumn(f"_{side}", F.coalesce(f"_{side}", none))
    part = lambda name, ids: F.transform(ids, lambda i: F.struct(i.alias("unit_id"), F.lit(name).alias("direction")))
    areas = F.concat(part("out", F.array_except("_source", "_dest")), part("in", F.array_except("_dest", "_source")),
                     part("within", F.array_intersect("_source", "_dest")))
    return flows.select("shift_date", "loads", "weighed_loads", "tonnes", F.inline(areas)).groupBy("unit_id", "shift_date", "direction").agg(
        F.sum("loads").alias("loads"), F.sum("weighed_loads").alias("weighed_loads"), F.sum("tonnes").cast("decimal(28,4)").alias("tonnes"))
