"""Dig zones: shot ranges per operation and pit, and the keyed range lookup.

A range item of an operation has start-shot rows (each on a pit, optionally
carrying a zone) and end-shot rows. Every start is paired with every end of
the same item. A movement's zone is the smallest zone among the ranges of its
source block's operation and pit that contain its shot number, ends included.

The shot value a movement is looked up with is an integer read from at most
`shot_lookup_chars` characters, so it lies in a small closed domain, and
lo <= v <= hi holds exactly when ceil(lo) <= v <= floor(hi). Each range is
therefore expanded over the integers of that domain it covers, and the
smallest zone is kept per (operation, pit, shot value): the movement-side
lookup becomes a one-row-per-key equi-join, so no fact row is ever multiplied,
re-aggregated or tested against a list of ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.text import fold, integer_text_value


def zone_ranges(range_items: DataFrame, shot_measures: DataFrame, measure_zones: DataFrame,
                cfg: EnrichConfig) -> DataFrame:
    """One row per (item, start row, end row) of enabled dig-zone range items."""
    items = range_items.where(
        (F.col("type_id") == cfg.range_item_type)
        & F.col("enabled").isNotNull()
        & (F.col("enabled") != 0)
    ).select("item_id", F.col("unit_id").alias("operation_id"))
    starts = shot_measures.where(F.col("kind_id") == cfg.start_shot_kind).select(
        "item_id",
        F.col("measure_id").alias("start_measure_id"),
        F.col("unit_id").alias("pit_id"),
        F.col("quantity").alias("lo"),
    )
    ends = shot_measures.where(F.col("kind_id") == cfg.end_shot_kind).select(
        "item_id", F.col("measure_id").alias("end_measure_id"), F.col("quantity").alias("hi")
    )
    zones = (
        measure_zones.where(F.col("attr_id") == cfg.zone_measure_attr)
        .groupBy(F.col("measure_id").alias("start_measure_id"))
        .agg(F.min("label_id").alias("zone_id"))
    )
    return (
        starts.join(items, "item_id")
        .join(ends, "item_id")
        .join(zones, "start_measure_id", "left")
        .select("item_id", "start_measure_id", "end_measure_id", "operation_id", "pit_id",
                "lo", "hi", "zone_id")
    )


def zone_label_ids(measure_zones: DataFrame, target_labels: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """(zone_id, zone_attr_id): the zone's texts matched to target labels of the zone attribute."""
    texts = measure_zones.where(F.col("attr_id") == cfg.zone_measure_attr).select(
        F.col("label_id").alias("zone_id"), fold("label").alias("k")
    )
    targets = target_labels.where(F.col("attr_id") == cfg.target_zone_attr).select(
        fold("label").alias("k"), "label_id"
    )
    return (
        texts.join(targets, "k")
        .groupBy("zone_id")
        .agg(F.min("label_id").alias("zone_attr_id"))
    )


def shot_value_domain(cfg: EnrichConfig) -> tuple[int, int]:
    """Smallest and largest integer a shot can be read as (sign and digits in the leading characters)."""
    n = cfg.shot_lookup_chars
    return -(10 ** (n - 1) - 1), 10 ** n - 1


def zone_id_points(ranges: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """(operation_id, pit_id, v, zone_id): the smallest zone covering each shot value.

    Only ranges with a zone and both keys can answer a lookup; each is expanded
    over the integers of the shot domain it covers.
    """
    lowest, highest = shot_value_domain(cfg)
    first = F.greatest(F.ceil("lo").cast("bigint"), F.lit(lowest).cast("bigint"))
    last = F.least(F.floor("hi").cast("bigint"), F.lit(highest).cast("bigint"))
    zoned = (
        ranges.where(F.col("zone_id").isNotNull() & F.col("operation_id").isNotNull() & F.col("pit_id").isNotNull())
        .select("operation_id", "pit_id", "zone_id", first.alias("first"), last.alias("last"))
        .where(F.col("first") <= F.col("last"))
    )
    points = zoned.select("operation_id", "pit_id", "zone_id", F.explode(F.sequence("first", "last")).alias("v"))
    return points.groupBy("operation_id", "pit_id", "v").agg(F.min("zone_id").alias("zone_id"))


def zone_points(ranges: DataFrame, zone_labels: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """`zone_id_points` with each zone's output label (zone_attr_id)."""
    return zone_id_points(ranges, cfg).join(zone_labels, "zone_id", "left").select(
        "operation_id", "pit_id", "v", "zone_id", "zone_attr_id")


def shot_lookup_value(shot: Column, cfg: EnrichConfig) -> Column:
    """The integer the zone lookup reads: the first characters of the shot, if they spell one."""
    return integer_text_value(F.substring(shot, 1, cfg.shot_lookup_chars))


# Shot buckets of level n are this wide, times 16 to the power n; the last level holds any decimal(18, 4).
BUCKET_WIDTH = 64
LAST_LEVEL = 11


def overlapping_dig_ranges(ranges: DataFrame) -> DataFrame:
    """Pairs a < b of ranges on the same operation and pit whose closed intervals overlap.

    Ranges are paired within shot buckets, whose width depends on their level. A range's own
    level is the first with buckets at least as wide as the range, so it touches two at
    most. It waits there, and looks for partners in its buckets of this and every higher
    level; of two overlapping ranges the longer is thus met by the shorter, however wide it
    is. A pair is kept only in the bucket where its overlap starts, so it is found once.
    """
    key = ("item_id", "start_measure_id", "end_measure_id")
    length = (F.col("hi") - F.col("lo") + 1).cast("double")
    own = F.greatest(F.lit(0), F.ceil(F.log(16.0, length / BUCKET_WIDTH))).cast("int")
    r = ranges.where(
        F.col("operation_id").isNotNull() & F.col("pit_id").isNotNull() & (F.col("lo") <= F.col("hi"))
    ).withColumn("own", F.least(own, F.lit(LAST_LEVEL)))

    def bucket(x: Column, level: Column) -> Column:
        return F.floor(x.cast("double") / (BUCKET_WIDTH * F.pow(F.lit(16.0), level))).cast("bigint")

    def in_buckets(df: DataFrame, suffix: str) -> DataFrame:
        touched = F.sequence(bucket(F.col("lo"), F.col("level")), bucket(F.col("hi"), F.col("level")))
        df = df.withColumn("bucket", F.explode(touched))
        return df.select("level", "bucket", *[F.col(c).alias(f"{c}{suffix}") for c in (*ranges.columns, "own")])

    waiting = in_buckets(r.withColumn("level", F.col("own")), "_x")
    looking = in_buckets(r.withColumn("level", F.explode(F.sequence("own", F.lit(LAST_LEVEL)))), "_y")
    overlap_lo, overlap_hi = F.greatest("lo_x", "lo_y"), F.least("hi_x", "hi_y")
    x, y = (F.struct(*[F.col(f"{c}{s}").alias(c) for c in (*key, "zone_id")]) for s in ("_x", "_y"))
    same_place = (F.col("operation_id_x") == F.col("operation_id_y")) & (F.col("pit_id_x") == F.col("pit_id_y"))
    pairs = waiting.join(looking, ["level", "bucket"]).where(
        same_place
        # Two ranges of one level find each other twice.
        & F.when(F.col("own_x") == F.col("own_y"), x < y).otherwise(F.lit(True))
        & (overlap_lo <= overlap_hi)
        & (bucket(overlap_lo, F.col("level")) == F.col("bucket"))
    )
    return pairs.select(
        F.col("operation_id_x").alias("operation_id"), F.col("pit_id_x").alias("pit_id"),
        F.least(x, y).alias("a"), F.greatest(x, y).alias("b"),
        overlap_lo.alias("overlap_lo"), overlap_hi.alias("overlap_hi"),
    ).select(
        "operation_id", "pit_id",
        F.col("a.item_id").alias("item_a"), F.col("a.start_measure_id").alias("start_a"),
        F.col("a.end_measure_id").alias("end_a"), F.col("b.item_id").alias("item_b"),
        F.col("b.start_measure_id").alias("start_b"), F.col("b.end_measure_id").alias("end_b"),
        "overlap_lo", "overlap_hi",
        F.coalesce(F.col("a.zone_id") == F.col("b.zone_id"), F.lit(False)).alias("same_zone"),
    )
