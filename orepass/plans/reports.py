"""Reports over the enriched movements table.

Each report is a grouped aggregate (pre-aggregated in every map task before
its shuffle) over the stored enriched columns, joined only to small prepared
master data. Windows are applied to aggregated rows, never to raw movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.shifts import shift_date
from orepass.functions.text import fold, is_integer_text, is_numeric_text
from orepass.operators.classify import CLASS_NAMES, class_is_valid, hold_reason, movement_class
from orepass.operators.lookup import sized_broadcast
from orepass.operators.zones import shot_lookup_value

DERIVED_AUDIT_COLUMNS = [
    "source_unit_id", "dest_unit_id", "load_equip_id", "load_attr_id", "haul_equip_id",
    "class_attr_id", "shift_id", "crusher_unit_id", "source_category_id", "dest_category_id",
    "shift_date", "shift_name", "zone_id", "zone_attr_id", "ore_waste_attr_id", "spotted_location",
    *[f"is_{c}" for c in CLASS_NAMES], *[f"is_valid_{c}" for c in CLASS_NAMES],
]


def required(df: DataFrame) -> DataFrame:
    return df.where(F.col("required") == 1)


def step_audit(enriched: DataFrame) -> DataFrame:
    """Per derived column: required rows, rows with a value and rows without (one pass)."""
    req = required(enriched)
    aggs = [F.count(F.lit(1)).alias("in_scope")] + [
        F.count(F.col(c)).alias(c) for c in DERIVED_AUDIT_COLUMNS
    ]
    wide = req.agg(*aggs)
    long = wide.unpivot("in_scope", DERIVED_AUDIT_COLUMNS, "step", "resolved")
    return long.select(
        "step",
        F.col("in_scope").cast("bigint"),
        F.col("resolved").cast("bigint"),
        (F.col("in_scope") - F.col("resolved")).cast("bigint").alias("unresolved"),
    )


def class_counts_by_shift(enriched: DataFrame) -> DataFrame:
    """Required movements per shift date and movement class."""
    return (
        required(enriched)
        .select("shift_date", movement_class().alias("movement_class"))
        .where(F.col("movement_class").isNotNull())
        .groupBy("shift_date", "movement_class")
        .agg(F.count(F.lit(1)).cast("bigint").alias("movements"))
    )


def validity_summary(enriched: DataFrame) -> DataFrame:
    """Per shift and class: classified, valid and invalid required movements."""
    return (
        required(enriched)
        .select("shift_date", "shift_name", movement_class().alias("movement_class"),
                class_is_valid().alias("ok"))
        .where(F.col("movement_class").isNotNull())
        .groupBy("shift_date", "shift_name", "movement_class")
        .agg(F.count(F.lit(1)).alias("classified"), F.count(F.when(F.col("ok"), 1)).alias("valid"))
        .select("shift_date", "shift_name", "movement_class",
                F.col("classified").cast("bigint"), F.col("valid").cast("bigint"),
                (F.col("classified") - F.col("valid")).cast("bigint").alias("invalid"))
    )


def ore_waste_by_shift(enriched: DataFrame) -> DataFrame:
    return (
        required(enriched)
        .groupBy("shift_date", "ore_waste_attr_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("movements"))
    )


def quarantine_status(enriched: DataFrame) -> DataFrame:
    """Required movements with their class, release status and first hold reason."""
    return required(enriched).select(
        "movement_id",
        "loaded_at",
        movement_class().alias("movement_class"),
        F.when(class_is_valid(), F.lit("valid")).otherwise(F.lit("held")).alias("status"),
        hold_reason().alias("reason"),
    )


def _with_source_pit(enriched: DataFrame, ancestors: DataFrame, cfg: EnrichConfig) -> DataFrame:
    pits = ancestors.select(F.col("unit_id").alias("source_unit_id"), "pit_id")
    return enriched.join(sized_broadcast(pits, cfg.broadcast_bytes), "source_unit_id", "left")


def dig_zone_coverage(enriched: DataFrame, ancestors: DataFrame, cfg: EnrichConfig) -> DataFrame:
    rows = _with_source_pit(required(enriched), ancestors, cfg).where(F.col("pit_id").isNotNull())
    return rows.groupBy("pit_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("movements"),
        F.count("shot").cast("bigint").alias("with_shot"),
        F.count("zone_id").cast("bigint").alias("with_zone"),
        F.count("zone_attr_id").cast("bigint").alias("with_zone_attr"),
    )


def approx_shot_quantiles(enriched: DataFrame, ancestors: DataFrame, cfg: EnrichConfig,
                          accuracy: int = 10000) -> DataFrame:
    """Per pit: exact row count and approximate median and 90th percentile of shot numbers."""
    rows = _with_source_pit(required(enriched), ancestors, cfg).select(
        "pit_id", shot_lookup_value(F.col("shot"), cfg).alias("v")
    ).where(F.col("pit_id").isNotNull() & F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return rows.groupBy("pit_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "pit_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def resolution_rate_by_site(enriched: DataFrame) -> DataFrame:
    src = F.col("source_unit_id").isNotNull()
    dst = F.col("dest_unit_id").isNotNull()
    return (
        required(enriched)
        .groupBy("source_site")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.count(F.when(src, 1)).alias("source_resolved"),
            F.count(F.when(dst, 1)).alias("dest_resolved"),
            F.count(F.when(src & dst, 1)).alias("both_resolved"),
        )
        .select(
            "source_site",
            *[F.col(c).cast("bigint") for c in ("movements", "source_resolved", "dest_resolved", "both_resolved")],
            (F.col("both_resolved") / F.col("movements")).cast("double").alias("both_share"),
        )
    )


def unresolved_locations(enriched: DataFrame) -> DataFrame:
    """Every location name of required movements that resolved to no unit."""
    roles = F.array(
        F.when(F.col("source_unit_id").isNull(),
               F.struct(F.lit("source").alias("role"), fold("source_location").alias("location"))),
        F.when(F.col("dest_unit_id").isNull(),
               F.struct(F.lit("destination").alias("role"), fold("dest_location").alias("location"))),
    )
    rows = required(enriched).select(F.explode(roles).alias("u"), "record_ts").where(F.col("u").isNotNull())
    return rows.groupBy(F.col("u.role").alias("role"), F.col("u.location").alias("location")).agg(
        F.count(F.lit(1)).cast("bigint").alias("movements"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
    )


def unresolved_equipment(enriched: DataFrame) -> DataFrame:
    roles = F.array(
        F.when(F.col("haul_equip_id").isNull(),
               F.struct(F.lit("haul").alias("role"), fold("haul_name").alias("equip_name"),
                        F.col("haul_feed_id").alias("feed_id"))),
        F.when(F.col("load_name").isNotNull() & F.col("load_equip_id").isNull(),
               F.struct(F.lit("load").alias("role"), fold("load_name").alias("equip_name"),
                        F.col("load_feed_id").alias("feed_id"))),
    )
    rows = required(enriched).select(F.explode(roles).alias("u")).where(F.col("u").isNotNull())
    return rows.groupBy(
        F.col("u.role").alias("role"), F.col("u.equip_name").alias("equip_name"), F.col("u.feed_id").alias("feed_id")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("movements"))


def _unit_types(units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    return sized_broadcast(units.select("unit_id", "type_id"), cfg.broadcast_bytes)


def daily_flow_matrix(enriched: DataFrame, units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    t = _unit_types(units, cfg)
    rows = (
        required(enriched)
        .join(t.select(F.col("unit_id").alias("source_unit_id"), F.col("type_id").alias("source_type")),
              "source_unit_id", "left")
        .join(t.select(F.col("unit_id").alias("dest_unit_id"), F.col("type_id").alias("dest_type")),
              "dest_unit_id", "left")
    )
    return rows.groupBy("shift_date", "source_type", "dest_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("movements")
    )


def truck_loads_per_shift(enriched: DataFrame) -> DataFrame:
    return (
        required(enriched)
        .where(F.col("haul_equip_id").isNotNull())
        .groupBy("shift_date", "shift_id", "haul_equip_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loads"),
            F.countDistinct("dest_unit_id").cast("bigint").alias("destinations"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
    )


def truck_idle_gaps(movements: DataFrame, cfg: EnrichConfig, min_minutes: float = 60) -> DataFrame:
    """Per truck and shift date, the gaps of more than `min_minutes` between a load and the truck's next.

    A gap belongs to the shift date of the load before it. Gaps within a day are found among that
    day's loads; the gap that leads on to a later day, from each day's first and last load. So no
    task needs a truck's whole history.
    """
    loads = movements.where(F.col("haul_equip_id").isNotNull() & F.col("record_ts").isNotNull()).select(
        "haul_equip_id", shift_date(F.col("record_ts"), cfg.day_start_hour).alias("shift_date"), "record_ts").distinct()
    in_day = Window.partitionBy("haul_equip_id", "shift_date").orderBy("record_ts")
    days = loads.groupBy("haul_equip_id", "shift_date").agg(F.min("record_ts").alias("first"), F.max("record_ts").alias("last"))
    by_day = Window.partitionBy("haul_equip_id").orderBy("shift_date")
    pairs = loads.withColumn("next", F.lead("record_ts").over(in_day)).unionByName(
        days.select("haul_equip_id", "shift_date", F.col("last").alias("record_ts"), F.lead("first").over(by_day).alias("next")))
    idle = pairs.withColumn("us", F.expr("timestampdiff(MICROSECOND, record_ts, next)")).where(
        F.col("us") > min_minutes * 60_000_000)
    return idle.groupBy("haul_equip_id", "shift_date").agg(
        F.count(F.lit(1)).alias("gaps"), (F.sum("us") / 60_000_000).alias("idle_minutes"),
        (F.max("us") / 60_000_000).alias("longest_minutes"),
        F.min(F.struct(-F.col("us"), "record_ts")).getField("record_ts").alias("longest_from"))


def loader_loads_per_shift(enriched: DataFrame) -> DataFrame:
    return (
        required(enriched)
        .where(F.col("load_equip_id").isNotNull())
        .groupBy("shift_date", "shift_id", "load_equip_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loads"),
            F.countDistinct("haul_equip_id").cast("bigint").alias("trucks"),
        )
    )


def stockpile_balance(enriched: DataFrame, units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Loads into and out of each stockpile per shift date, with a running net balance."""
    piles = sized_broadcast(
        units.where(F.col("type_id").isin(list(cfg.balance_stockpile_types))).select("unit_id"),
        cfg.broadcast_bytes,
    )
    moves = required(enriched).where(F.col("shift_date").isNotNull()).select(
        F.explode(F.array(
            F.struct(F.col("dest_unit_id").alias("unit_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            F.struct(F.col("source_unit_id").alias("unit_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        )).alias("e"),
        "shift_date",
    ).select(F.col("e.unit_id").alias("unit_id"), "shift_date", F.col("e.i").alias("i"), F.col("e.o").alias("o"))
    daily = (
        moves.join(piles, "unit_id", "left_semi")
        .groupBy("unit_id", "shift_date")
        .agg(F.sum("i").cast("bigint").alias("loads_in"), F.sum("o").cast("bigint").alias("loads_out"))
        .withColumn("net", F.col("loads_in") - F.col("loads_out"))
    )
    w = Window.partitionBy("unit_id").orderBy("shift_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_net", F.sum("net").over(w).cast("bigint"))


def rolling_class_counts(class_counts: DataFrame) -> DataFrame:
    """Daily class counts with the trailing seven-day total (missing days add 0)."""
    daily = class_counts.where(F.col("shift_date").isNotNull()).withColumn("_day", F.unix_date("shift_date"))
    w = Window.partitionBy("movement_class").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "shift_date", "movement_class", "movements", F.sum("movements").over(w).cast("bigint").alias("rolling_7d")
    )


def dump_conflicts(frame: DataFrame) -> DataFrame:
    """Dumps whose required movements carry both an Ore and a Waste label."""
    rows = required(frame).where(F.col("dump_id").isNotNull())
    agg = rows.groupBy("dump_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ore_waste") == "Ore", 1)).alias("ore_rows"),
        F.count(F.when(F.col("ore_waste") == "Waste", 1)).alias("waste_rows"),
        F.count(F.when(F.col("ore_waste").isNull(), 1)).alias("null_rows"),
        F.min("ore_waste_attr_id").alias("written_attr_id"),
    )
    return agg.where((F.col("ore_rows") > 0) & (F.col("waste_rows") > 0)).select(
        "dump_id", *[F.col(c).cast("bigint") for c in ("rows", "ore_rows", "waste_rows", "null_rows")],
        "written_attr_id",
    )


def destination_hourly_load(enriched: DataFrame) -> DataFrame:
    rows = required(enriched).where(F.col("dest_unit_id").isNotNull() & F.col("record_ts").isNotNull())
    hourly = rows.groupBy("dest_unit_id", F.hour("record_ts").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("movements")
    )
    total = F.sum("movements").over(Window.partitionBy("dest_unit_id"))
    return hourly.select("dest_unit_id", F.col("hour").cast("int"), "movements",
                         (F.col("movements") / total).cast("double").alias("share"))


def production_by_pit(enriched: DataFrame, ancestors: DataFrame, target_labels: DataFrame,
                      cfg: EnrichConfig) -> DataFrame:
    """Mined loads per shift date, pit and source category: loads, valid loads, waste loads."""
    waste_ids = sized_broadcast(
        target_labels.where((F.col("attr_id") == cfg.target_ore_waste_attr) & (F.col("label") == "Waste"))
        .select(F.col("label_id").alias("ore_waste_attr_id"), F.lit(1).alias("_waste"))
        .distinct(),
        cfg.broadcast_bytes,
    )
    mined = required(enriched).where((F.col("is_mining") == 1) | (F.col("is_direct_feed") == 1))
    rows = _with_source_pit(mined, ancestors, cfg).join(waste_ids, "ore_waste_attr_id", "left")
    valid = ((F.col("is_mining") == 1) & (F.col("is_valid_mining") == 1)) | (
        (F.col("is_direct_feed") == 1) & (F.col("is_valid_direct_feed") == 1)
    )
    return rows.groupBy("shift_date", "pit_id", "source_category_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("loads"),
        F.count(F.when(valid, 1)).cast("bigint").alias("valid_loads"),
        F.count(F.when(F.col("_waste") == 1, 1)).cast("bigint").alias("waste_loads"),
    )


# ---------------------------------------------------------------------------
# Reports on the raw feed.
# ---------------------------------------------------------------------------

def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per record date: movements stored more than a day after they happened."""
    delay_us = F.expr("timestampdiff(MICROSECOND, record_ts, loaded_at)")
    rows = feed.where(F.col("record_ts").isNotNull()).select(
        F.to_date("record_ts").alias("record_date"), delay_us.alias("d")
    ).where(F.col("d") > 24 * 3600 * 1_000_000)
    return rows.groupBy("record_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        (F.max("d") / F.lit(3_600_000_000.0)).cast("double").alias("max_delay_hours"),
    )


def shot_quality_report(feed: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """How the dig-zone lookup will treat each typed shot, counted over all rows."""
    s = F.col("shot")
    cls = (
        F.when(s.isNull(), "null")
        .when(is_integer_text(s) & (F.length(s) <= cfg.shot_lookup_chars), "integer")
        .when(is_integer_text(s), "long_integer")
        .when(is_numeric_text(s), "numeric_other")
        .otherwise("not_numeric")
    )
    return feed.groupBy(cls.alias("shot_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("movements"),
        F.count(F.when(F.col("required") == 1, 1)).cast("bigint").alias("required_movements"),
    )


def approx_distinct_trucks_per_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per record date, an estimate (HyperLogLog++) of distinct folded truck names."""
    rows = feed.where(F.col("record_ts").isNotNull() & F.col("haul_name").isNotNull())
    return rows.groupBy(F.to_date("record_ts").alias("record_date")).agg(
        F.approx_count_distinct(fold("haul_name"), rsd).cast("bigint").alias("trucks")
    )


def shift_kpis(enriched: DataFrame, target_labels: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Per shift (date and name): required movements, valid and held ones, ore and waste loads, trucks.

    The shift supervisor's one-line view of a shift. Ore and waste loads are
    movements whose written ore/waste label id is the output vocabulary's
    'Ore' or 'Waste' label (folded text).
    """
    labels = sized_broadcast(
        target_labels.where(F.col("attr_id") == cfg.target_ore_waste_attr)
        .select(F.col("label_id").alias("ore_waste_attr_id"), fold("label").alias("_ow")),
        cfg.broadcast_bytes,
    )
    rows = required(enriched).join(labels, "ore_waste_attr_id", "left").select(
        "shift_date", "shift_name", "haul_equip_id", "_ow", class_is_valid().alias("_ok")
    )
    return rows.groupBy("shift_date", "shift_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("movements"),
        F.count(F.when(F.col("_ok"), 1)).cast("bigint").alias("valid"),
        F.count(F.when(~F.col("_ok"), 1)).cast("bigint").alias("held"),
        F.count(F.when(F.col("_ow") == "ore", 1)).cast("bigint").alias("ore_loads"),
        F.count(F.when(F.col("_ow") == "waste", 1)).cast("bigint").alias("waste_loads"),
        F.countDistinct("haul_equip_id").cast("bigint").alias("trucks"),
    )
