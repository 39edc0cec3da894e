"""The enrichment job: one pass over the movements with prepared master data.

Plan shape
----------
1. Aliases are discovered from the feed's location names and appended to the
   alias table *before* resolution (the caller stores them, which also cuts
   the lineage between discovery and use).
2. Master data is reduced to a few prepared dimensions, one row per key
   (`Prepared`). Each is broadcast only after a check of its size.
3. The one cross-row rule (ore/waste is shared by all movements of a dump) is
   reduced to a per-dump aggregate over a narrow projection, with partial
   aggregation. Most movements would get the same label if they were alone in their
   dump; only the dumps with others are looked up, after a check of their size. If
   they are too many, they are joined to the raw feed by dump id, which is the only
   shuffle of the movements table. Movements without a dump are then spread by their own id.
4. Every other column is a row-local expression or a one-row-per-key lookup,
   so the rest of the plan is a single map-side stage. It is generated as several
   methods that the JVM compiles (`end_method`).

Rows not flagged as required keep their stored values (only the shift date and
name are filled when missing); the derived columns of required rows are always
recomputed from current master data, so a rerun on the output changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.shifts import shift_date, shift_number
from orepass.functions.text import fold, is_numeric_text
from orepass.operators import classify, equipment, locations, spotting, units, zones
from orepass.operators.lookup import lookup, row_bytes, scoped_update, sized_broadcasts
from orepass.sources.schemas import DERIVED_COLUMNS, ENRICHED_MOVEMENTS, HAUL_MOVEMENTS
from orepass.sources.tables import Tables

REQ = "_req"


@dataclass(frozen=True)
class Prepared:
    """Master data reduced to one row per lookup key, each size-checked for broadcast; None if not asked for."""

    locations: DataFrame  # key -> alias_any, alias_dest, name_any, name_dest
    spot_originals: DataFrame  # code_key -> original
    spot_verdicts: DataFrame  # code_key -> spot_ore, spot_any
    equipment: DataFrame  # name_key, feed_number -> equip_id, load_attr_id, class_attr_id
    units: DataFrame  # unit_id -> type, ancestors, categories, crusher, source description
    zones: DataFrame  # operation_id, pit_id, shot value -> zone_id, zone_attr_id
    shifts: DataFrame  # shift_id -> name
    trucks: DataFrame  # name_key, feed_number -> equip_id
    pits: DataFrame  # unit_id -> type, pit, operation
    crushers: DataFrame  # unit_id of a hopper -> crusher_unit_id
    zone_ids: DataFrame  # operation_id, pit_id, shot value -> zone_id
    ore_attr: Column  # target label id of 'Ore' (scalar subquery)
    waste_attr: Column  # target label id of 'Waste' (scalar subquery)


# The master tables that each prepared dimension is made of.
DIMENSION_TABLES = {
    "locations": ("location_aliases", "site_units"),
    "spot_originals": ("spotting_matrix",),
    "spot_verdicts": ("spotting_matrix", "target_labels"),
    "equipment": ("equipment", "equipment_type_attrs", "target_labels"),
    "units": ("site_units", "unit_attributes", "target_labels"),
    "zones": ("range_items", "shot_measures", "measure_zones", "target_labels"),
    "shifts": ("shift_types",),
    # Narrower forms of the above, for single steps that need no labels.
    "trucks": ("equipment",),
    "pits": ("site_units",),
    "crushers": ("site_units",),
    "zone_ids": ("range_items", "shot_measures", "measure_zones"),
}
JOB_DIMENSIONS = ("locations", "spot_originals", "spot_verdicts", "equipment", "units", "zones", "shifts")


def prepare(tables: Tables, aliases: DataFrame | None, cfg: EnrichConfig,
            only: Iterable[str] = JOB_DIMENSIONS) -> Prepared:
    """Build the prepared dimensions named in `only` from master data and the full alias table."""
    tl = tables.target_labels

    def unit_rows() -> DataFrame:
        profile = units.unit_profile(tables.site_units, tables.unit_attributes, tl, cfg)
        src_desc = (
            tl.where(F.col("attr_id") == cfg.target_source_category_attr)
            .select(F.col("label_id").alias("source_category_id"), F.col("description").alias("src_desc"))
        )
        return profile.join(src_desc, "source_category_id", "left").select(
            "unit_id", "type_id", "pit_id", "operation_id", "source_category_id", "dest_category_id",
            "crusher_unit_id", "src_desc",
        )

    def zone_ranges() -> DataFrame:
        return zones.zone_ranges(tables.range_items, tables.shot_measures, tables.measure_zones, cfg)

    def ore_waste_label_id(text: str) -> Column:
        return (
            tl.where((F.col("attr_id") == cfg.target_ore_waste_attr) & (fold("label") == text))
            .agg(F.min("label_id"))
            .scalar()
        )

    # Each prepared dimension is written once to the checkpoint folder, which
    # cuts its master-data lineage; one job then checks all their row counts.
    build = {
        "locations": lambda: locations.location_keys(aliases, tables.site_units, cfg),
        "spot_originals": lambda: locations.spot_originals(tables.spotting_matrix, cfg),
        "spot_verdicts": lambda: spotting.spotted_verdicts(spotting.spotted_descriptions(tables.spotting_matrix, tl, cfg)),
        "equipment": lambda: equipment.equipment_keys(tables.equipment, tables.equipment_type_attrs, tl, cfg),
        "units": unit_rows,
        "zones": lambda: zones.zone_points(
            zone_ranges(), zones.zone_label_ids(tables.measure_zones, tl, cfg), cfg),
        "shifts": lambda: tables.shift_types.groupBy("shift_id").agg(F.min("name").alias("shift_type_name")),
        "trucks": lambda: equipment.named_equipment(tables.equipment, cfg),
        "pits": lambda: tables.site_units.select("unit_id", "type_id").join(
            units.unit_ancestors(tables.site_units, cfg), "unit_id"),
        "crushers": lambda: units.hopper_crushers(tables.site_units, cfg).select("unit_id", "crusher_unit_id"),
        "zone_ids": lambda: zones.zone_id_points(zone_ranges(), cfg),
    }
    dims = sized_broadcasts({n: build[n]() for n in only}, cfg.broadcast_bytes, materialize=True)
    return Prepared(
        **{n: dims.get(n) for n in build},
        ore_attr=ore_waste_label_id("ore") if tl is not None else None,
        waste_attr=ore_waste_label_id("waste") if tl is not None else None,
    )


# ---------------------------------------------------------------------------
# Row-local steps. Each takes and returns the movements frame.
# ---------------------------------------------------------------------------

def with_scope(m: DataFrame) -> DataFrame:
    """Mark required rows and clear the stored values they must recompute."""
    req = F.coalesce(F.col("required") == 1, F.lit(False))
    cleared = {c: F.when(~F.col(REQ), F.col(c)) for c in
               ("shift_date", "shift_name", "source_unit_id", "spotted_location") if c in m.columns}
    return m.withColumn(REQ, req).withColumns(cleared)


def with_shift_times(m: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Fill the missing shift date (all rows); set the shift id (required rows)."""
    ts = F.col("record_ts")
    return m.withColumns({
        "shift_date": F.coalesce(F.col("shift_date"), shift_date(ts, cfg.day_start_hour)),
        "shift_id": F.when(F.col(REQ), shift_number(ts, cfg.day_start_hour, cfg.night_start_hour)).cast("int"),
    })


def with_shift(m: DataFrame, prep: Prepared, cfg: EnrichConfig) -> DataFrame:
    """Fill missing shift date and name (all rows); set shift id (required rows)."""
    number = shift_number(F.col("record_ts"), cfg.day_start_hour, cfg.night_start_hour)
    m = with_shift_times(m, cfg).withColumnRenamed("shift_id", "_shift_id")
    m = lookup(m, prep.shifts, {"shift_id": F.when(F.col("shift_name").isNull(), number)}, None)
    return m.withColumn("shift_name", F.coalesce(F.col("shift_name"), F.col("shift_type_name"))).drop(
        "shift_type_name").withColumnRenamed("_shift_id", "shift_id")


def _location_lookup(m: DataFrame, prep: Prepared, key: Column, take: dict[str, str]) -> DataFrame:
    dim = prep.locations.select("key", *[F.col(src).alias(dst) for src, dst in take.items()])
    return lookup(m, dim, {"key": key}, None)


def with_spotted_name(m: DataFrame, prep: Prepared, cfg: EnrichConfig) -> DataFrame:
    """At the spotting site, turn the converted code in a required row's source name back."""
    site_key = F.when(F.col(REQ) & locations.at_spot_site(F.col("source_site"), cfg),
                      locations.spot_code_key(F.col("source_location"), cfg))
    m = lookup(m, prep.spot_originals, {"code_key": site_key}, None)
    rewritten = locations.spot_rewrite_expr(F.col("source_location"), F.col("original"), cfg)
    return scoped_update(m, F.col(REQ), {"spotted_location": rewritten}).drop("original")


def with_source(m: DataFrame, prep: Prepared, cfg: EnrichConfig) -> DataFrame:
    """Resolve the source unit: alias, then name, then the spotted (rewritten) name."""
    req = F.col(REQ)
    m = _location_lookup(m, prep, F.when(req, fold("source_location")),
                         {"alias_any": "_src_alias", "name_any": "_src_name"})
    m = with_spotted_name(m, prep, cfg)
    m = _location_lookup(m, prep, F.when(req, fold("spotted_location")), {"name_any": "_src_spot"})
    resolved = F.coalesce("_src_alias", "_src_name", "_src_spot")
    return scoped_update(m, req, {"source_unit_id": resolved})


def with_destination(m: DataFrame, prep: Prepared) -> DataFrame:
    """Resolve the destination unit among allowed types: alias, then name."""
    m = _location_lookup(m, prep, F.when(F.col(REQ), fold("dest_location")),
                         {"alias_dest": "_dst_alias", "name_dest": "_dst_name"})
    return m.withColumn("dest_unit_id", F.coalesce("_dst_alias", "_dst_name"))


def with_truck(m: DataFrame, keys: DataFrame) -> DataFrame:
    """Find the truck by folded name and feed number."""
    haul = keys.select("name_key", "feed_number", F.col("equip_id").alias("haul_equip_id"))
    return lookup(m, haul, {"name_key": F.when(F.col(REQ), fold("haul_name")),
                            "feed_number": F.col("haul_feed_id").cast("bigint")}, None)


def with_equipment(m: DataFrame, prep: Prepared) -> DataFrame:
    """Find truck and loader by folded name and feed number; carry the loader's labels."""
    req = F.col(REQ)
    m = with_truck(m, prep.equipment)
    load = prep.equipment.select(
        "name_key", "feed_number", F.col("equip_id").alias("load_equip_id"), "load_attr_id", "class_attr_id"
    )
    return lookup(m, load, {"name_key": F.when(req, fold("load_name")),
                            "feed_number": F.col("load_feed_id").cast("bigint")}, None)


def with_units(m: DataFrame, prep: Prepared, source_only: bool = False) -> DataFrame:
    """Attach the prepared unit rows of the resolved source (and destination)."""
    src = prep.units.select(
        "unit_id", F.col("type_id").alias("_src_type"), F.col("pit_id").alias("_src_pit"),
        F.col("operation_id").alias("_src_op"), "source_category_id", F.col("src_desc").alias("_src_desc"),
    )
    m = lookup(m, src, {"unit_id": F.when(F.col(REQ), F.col("source_unit_id"))}, None)
    if source_only:
        return m
    dst = prep.units.select(
        "unit_id", F.col("type_id").alias("_dst_type"), "dest_category_id",
        F.col("crusher_unit_id").alias("_dst_crusher"),
    )
    return lookup(m, dst, {"unit_id": F.col("dest_unit_id")}, None)


def with_classes(m: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Movement class flags, validity flags and the hopper's crusher."""
    m = m.withColumns(classify.class_flags(REQ, "_src_type", "_dst_type", cfg))
    m = m.withColumns(classify.validity_flags(cfg))
    return m.withColumn("crusher_unit_id", F.col("_dst_crusher"))


def with_scenario_key_shot(m: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Scenario from the active flag, lineage key, and non-numeric shots cleared."""
    req = F.col(REQ)
    active = F.col("is_active")
    scenario = (
        F.when(req & (active == 0), F.lit(cfg.inactive_scenario))
        .when(req & (active == 1), F.lit(cfg.active_scenario))
        .otherwise(F.col("scenario_id"))
    )
    key = F.when(req & F.col("source_key").isNull(),
                 F.concat(F.lit(cfg.source_key_prefix), F.col("movement_id").cast("string")))
    shot = F.when(req & F.col("shot").isNotNull() & ~is_numeric_text(F.col("shot")), F.lit(None)).otherwise(
        F.col("shot")
    )
    return m.withColumns({
        "scenario_id": scenario.cast("int"),
        "source_key": F.coalesce(key, F.col("source_key")),
        "shot": shot.cast("string"),
    })


def with_source_pit(m: DataFrame, prep: Prepared) -> DataFrame:
    """Attach type, pit and operation of the resolved source unit."""
    src = prep.pits.select("unit_id", F.col("type_id").alias("_src_type"), F.col("pit_id").alias("_src_pit"),
                           F.col("operation_id").alias("_src_op"))
    return lookup(m, src, {"unit_id": F.when(F.col(REQ), F.col("source_unit_id"))}, None)


def with_crusher(m: DataFrame, prep: Prepared) -> DataFrame:
    """Attach the crusher of a hopper destination."""
    return lookup(m, prep.crushers, {"unit_id": F.col("dest_unit_id")}, None)


def with_zone(m: DataFrame, points: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Dig zone (and its output label, if `points` has it) from the source's operation and pit and the shot."""
    v = zones.shot_lookup_value(F.col("shot"), cfg)
    on = {
        "operation_id": F.when(F.col(REQ), F.col("_src_op")),
        "pit_id": F.col("_src_pit"),
        "v": v,
    }
    return lookup(m, points, on, None)


def with_spot_verdict(m: DataFrame, prep: Prepared, cfg: EnrichConfig) -> DataFrame:
    """Per row, whether its spotted name reads as ore (spot_ore) or at all (spot_any)."""
    key = spotting.spotted_code_key(F.col("spotted_location"), F.col("source_site"), cfg)
    return lookup(m, prep.spot_verdicts, {"code_key": key}, None)


def _source_label(prep: Prepared) -> tuple[Column, Column]:
    """(label, label id) that the source category alone gives: Waste/Ore, or NULL."""
    desc = F.col("_src_desc")
    label = F.when(desc.isNotNull(),
                   F.when(F.lower(desc).contains("waste"), F.lit("Waste")).otherwise(F.lit("Ore")))
    label_id = F.when(label == "Waste", prep.waste_attr).when(label == "Ore", prep.ore_attr)
    return label, label_id


def dump_summary(m: DataFrame, prep: Prepared, cfg: EnrichConfig) -> DataFrame:
    """Per dump id: its spotted verdict and what its required rows' source categories give.

    `_mixed` marks dumps in which some required movement gets another label than it would alone.

    Computed from a narrow projection of the feed (source resolution and
    spotting only), with partial aggregation, so a dump holding a large share
    of all movements is pre-reduced in every map task.
    """
    narrow = m.where(F.col("dump_id").isNotNull()).select(
        "dump_id", "required", "source_site", "source_location", "source_unit_id", "spotted_location",
    )
    narrow = with_source(with_scope(narrow), prep, cfg)
    narrow = with_units(narrow, prep, source_only=True)
    narrow = with_spot_verdict(narrow, prep, cfg)
    narrow = with_own_verdict(narrow.withColumn("_src_attr", _source_label(prep)[1]))
    # What each movement alone would give, in numbers without NULL.
    label = lambda p: F.coalesce(dump_label_id(prep.ore_attr, prep.waste_attr, p), F.lit(-1))
    spot = lambda p: F.when(F.col(f"{p}ore") == 1, 1).when(F.col(f"{p}any") == 1, 2).otherwise(0)
    own, spotted = F.when(F.col(REQ), label("_own_")), F.when(F.col("_own_req_src") == 1, spot("_own_"))
    per_dump = narrow.groupBy("dump_id").agg(
        *[c.alias(n) for n, c in dump_verdict().items()], F.min(own).alias("_l0"), F.max(own).alias("_l1"),
        F.min(spotted).alias("_s0"), F.max(spotted).alias("_s1"))
    differs = (F.col("_l0") != label("_d_")) | (F.col("_l1") != label("_d_"))
    overruled = (spot("_d_") != 0) & ((F.col("_s0") != spot("_d_")) | (F.col("_s1") != spot("_d_")))
    return per_dump.withColumn("_mixed", F.coalesce(differs, F.lit(False)) | F.coalesce(overruled, F.lit(False))).drop("_l0", "_l1", "_s0", "_s1")


def with_own_verdict(m: DataFrame) -> DataFrame:
    """What `dump_verdict` would say of each movement if it were alone in its dump."""
    counted = F.col(REQ) & F.col("_src_desc").isNotNull()
    return m.withColumns({"_own_ore": F.col("spot_ore"), "_own_any": F.col("spot_any"), "_own_req_src": counted.cast("int"),
                          "_own_src_attr": F.when(counted, F.col("_src_attr"))})


def labelled_alone(m: DataFrame, prep: Prepared, cfg: EnrichConfig) -> DataFrame:
    """Movements after the row-local steps, with what would be said of each if it were alone in its dump.

    `ore_waste_attr_id` is the label id that follows from that.
    """
    m = with_own_verdict(with_spot_verdict(m, prep, cfg).withColumn("_src_attr", _source_label(prep)[1]))
    label = dump_label_id(prep.ore_attr, prep.waste_attr, "_own_")
    return m.withColumn("ore_waste_attr_id", F.when(F.col(REQ) & F.col("dump_id").isNotNull(), label))


def dump_verdict() -> dict[str, Column]:
    """Aggregates of a dump's movements, or of groups of them, that decide its ore/waste label."""
    counted = F.col(REQ) & F.col("_src_desc").isNotNull()
    return {
        "_d_ore": F.max("spot_ore"),
        "_d_any": F.max("spot_any"),
        "_d_req_src": F.max(counted.cast("int")),
        "_d_src_attr": F.min(F.when(counted, F.col("_src_attr"))),
    }


def dump_composition(movements: DataFrame, prep: Prepared, cfg: EnrichConfig) -> DataFrame:
    """Per dump, source unit and source category: its loads, their share and both ore/waste labels.

    Only required movements count as loads. The movements are counted per group before
    anything looks at whole dumps, so a dump of any size leaves one row per source.
    """
    m = with_scope(feed_columns(movements).where(F.col("dump_id").isNotNull()))
    m = with_spot_verdict(with_units(with_source(m, prep, cfg), prep, source_only=True), prep, cfg)
    groups = m.groupBy("dump_id", REQ, "source_unit_id", "source_category_id").agg(
        F.count(F.lit(1)).alias("loads"), *[F.max(c).alias(c) for c in ("_src_desc", "spot_ore", "spot_any")])
    groups = groups.withColumn("_src_attr", _source_label(prep)[1])
    dump = Window.partitionBy("dump_id")
    labelled = with_ore_waste(groups.withColumns(
        {"_all": F.sum(F.when(F.col(REQ), F.col("loads"))).over(dump),
         **{n: c.over(dump) for n, c in dump_verdict().items()}}), prep)
    return labelled.where(REQ).select(
        "dump_id", "source_unit_id", "source_category_id", "loads",
        (F.col("loads") / F.col("_all")).alias("load_share"), "ore_waste", "ore_waste_attr_id")


# The movements of one dump are joined in this many parts.
DUMP_PARTS = 8


def attach_dump_summary(m: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join the per-dump summary (one row per dump) to every movement by dump id.

    A dump's movements are spread over `DUMP_PARTS` parts, to each of which its summary
    row is copied, and adaptive execution can split parts that are still large.
    Movements without a dump carry a key that spreads them by their own id and
    matches nothing.
    """
    side = summary.select(
        F.col("dump_id").alias("_dk"), F.explode(F.sequence(F.lit(0), F.lit(DUMP_PARTS - 1))).alias("_part"),
        F.lit(False).alias("_dnull"), *[c for c in summary.columns if c != "dump_id"])
    keyed = m.withColumns({
        "_dk": F.coalesce("dump_id", "movement_id"),
        "_part": F.pmod(F.xxhash64("movement_id"), F.lit(DUMP_PARTS)).cast("int"),
        "_dnull": F.col("dump_id").isNull(),
    })
    return keyed.join(side, ["_dk", "_part", "_dnull"], "left").drop("_dk", "_part", "_dnull")


def with_dumps(m: DataFrame, dumps: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Left-join stored rows of some dumps, one a dump, to the movements: broadcast if they are few."""
    if dumps.count() * row_bytes(dumps) <= cfg.broadcast_bytes:
        return lookup(m, F.broadcast(dumps), {"dump_id": F.col("dump_id")}, None)
    return attach_dump_summary(m, dumps)


def dump_label_id(ore_attr: Column, waste_attr: Column, prefix: str = "_d_") -> Column:
    """The label id that a dump's summary gives all its required movements."""
    ore, any_, req_src, src_attr = (F.col(prefix + c) for c in ("ore", "any", "req_src", "src_attr"))
    by_spot = F.coalesce((ore == 1) | (any_ == 1), F.lit(False))
    return F.when(by_spot, F.when(req_src == 1, F.when(ore == 1, ore_attr).otherwise(waste_attr))).otherwise(src_attr)


def with_ore_waste(m: DataFrame, prep: Prepared) -> DataFrame:
    """Ore/waste label per row and the label id shared across the row's dump."""
    spot_label = F.when(F.col("_d_ore") == 1, F.lit("Ore")).when(F.col("_d_any") == 1, F.lit("Waste"))
    src_label, _ = _source_label(prep)
    label = F.when(F.col("_src_desc").isNotNull(), F.coalesce(spot_label, src_label))
    attr = F.when(F.col(REQ) & F.col("dump_id").isNotNull(), dump_label_id(prep.ore_attr, prep.waste_attr))
    return m.withColumns({"ore_waste": F.when(F.col(REQ), label), "ore_waste_attr_id": attr})


def _typed(fields) -> list[str]:
    """SQL projections casting each column to its declared type."""
    return [f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields]


def feed_columns(movements: DataFrame) -> DataFrame:
    """The feed's columns with their declared types."""
    return movements.selectExpr(*_typed(HAUL_MOVEMENTS.fields))


def end_method(m: DataFrame) -> DataFrame:
    """The same rows; steps that follow are not generated into one Java method with those before.

    The JVM interprets methods of more than 8,000 bytes, which takes several times as long. Coalescing to
    more partitions than there are moves no row.
    """
    return m.coalesce(1_000_000)


def row_frame(m: DataFrame, prep: Prepared, cfg: EnrichConfig) -> DataFrame:
    """Every row-local enrichment step (all but the dump-wide ore/waste label)."""
    m = with_scope(m)
    m = with_shift(m, prep, cfg)
    m = with_source(m, prep, cfg)
    m = end_method(with_destination(m, prep))
    m = with_equipment(m, prep)
    m = end_method(with_units(m, prep))
    m = with_classes(m, cfg)
    m = with_scenario_key_shot(m, cfg)
    return end_method(with_zone(m, prep.zones, cfg))


def enrich_frame(movements: DataFrame, tables: Tables, aliases: DataFrame,
                 cfg: EnrichConfig, prep: Prepared | None = None) -> DataFrame:
    """All enrichment columns plus working columns (prefixed `_`, and `ore_waste`).

    `aliases` must already include the pairs discovered from `movements`.
    """
    prep = prep if prep is not None else prepare(tables, aliases, cfg)
    # What an earlier run stored in the derived columns; rows that are not required keep it.
    stored = [n for n, _ in DERIVED_COLUMNS if n in movements.columns]
    m = movements.selectExpr(*_typed(HAUL_MOVEMENTS.fields), *[f"`{n}` AS `_stored_{n}`" for n in stored])
    mixed = dump_summary(m, prep, cfg).where("_mixed").checkpoint(eager=True)
    # All other movements have their dump's label from their own source.
    m = labelled_alone(row_frame(with_dumps(m, mixed, cfg), prep, cfg), prep, cfg).withColumns({
        f"_d_{c}": F.when(F.col("_mixed"), F.col(f"_d_{c}")).when(F.col("dump_id").isNotNull(), F.col(f"_own_{c}"))
        for c in ("ore", "any", "req_src", "src_attr")})
    m = with_ore_waste(m, prep)
    kept = {n: F.when(F.col(REQ), F.col(n)).otherwise(F.col(f"_stored_{n}")) for n in stored}
    return m.withColumns(kept) if kept else m


def enriched_columns(frame: DataFrame) -> DataFrame:
    """Project an enrichment frame to the stored movements schema.

    A frame of the row-local steps alone lacks the dump-wide ore/waste label, and so does the result.
    """
    return frame.selectExpr(*_typed([f for f in ENRICHED_MOVEMENTS.fields if f.name in frame.columns]))


def enrich_movements(movements: DataFrame, tables: Tables, aliases: DataFrame,
                     cfg: EnrichConfig) -> DataFrame:
    """The enriched movements table: feed columns followed by the derived columns."""
    return enriched_columns(enrich_frame(movements, tables, aliases, cfg))

