"""Named queries: each takes (spark, root) — a folder of the input tables — and returns a DataFrame.

They are thin entry points over the library: read the declared-schema inputs,
run the operators, project the documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG as CFG
from orepass.operators import blending, equipment, locations, spotting, staging, stockpiles, units, zones
from orepass.operators.classify import CLASS_NAMES
from orepass.operators.lookup import sized_broadcast
from orepass.plans import checks, enrich, fixes, job, linkage, material, redeliveries, reports, restatements, routes, traffic
from orepass.session import checkpoint_root, new_work_dir
from orepass.sources import tables as src
from orepass.sources.schemas import HAUL_MOVEMENTS, HAUL_PAYLOADS
from orepass.sources.snapshots import AppendTable, SnapshotTable
from orepass.sources.tables import Tables

KEYS = ["movement_id", "loaded_at"]


def _per_row(frame: DataFrame, **cols) -> DataFrame:
    return frame.select(*KEYS, *[c.alias(n) for n, c in cols.items()])


# --- sources, schema and staging -------------------------------------------

def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per input table: name, row count, column count; fails on a schema mismatch."""
    return src.scan_tables(spark, root)


def stage_movements(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery per movement, written as a new snapshot and read back."""
    feed = src.read_table(spark, root, "haul_movements")
    table = SnapshotTable(spark, new_work_dir(spark, "staged"))
    path = table.write(staging.latest_deliveries(feed))
    return spark.read.schema(HAUL_MOVEMENTS).parquet(path)


def evolve_movement_schema(spark: SparkSession, root: str) -> DataFrame:
    """The movements table, of any schema age, with the shot and dig-zone columns added where missing."""
    return src.read_stored_movements(spark, f"{root.rstrip('/')}/haul_movements.parquet")


def redelivered_movements(spark: SparkSession, root: str) -> DataFrame:
    """Movements delivered more than once: deliveries, distinct versions, first and last arrival."""
    return staging.redelivered_movements(src.read_table(spark, root, "haul_movements"))


def reset_derived(spark: SparkSession, root: str) -> DataFrame:
    """Derived values of each movement after clearing those of rows flagged for recomputation."""
    m = enrich.with_scope(enrich.feed_columns(src.read_table(spark, root, "haul_movements")))
    return m.select(*KEYS, "required", "shift_date", "shift_name", "source_unit_id", "spotted_location",
                    "scenario_id", "source_key")


# --- row-level enrichment steps ---------------------------------------------

def shift_date(spark, root):
    """Shift date per movement: stored value, else the date of record time minus the day-start hour."""
    return _per_row(job.step_frame(spark, root, "times"), shift_date=F.col("shift_date"))


def shift_name(spark, root):
    """Shift name per movement: stored value, else the shift table's name for the record time's shift."""
    return _per_row(job.step_frame(spark, root, "shift"), shift_name=F.col("shift_name"))


def shift_id(spark, root):
    """Shift number (1 day, 2 night) of each required movement from its record time."""
    return _per_row(job.step_frame(spark, root, "times"), shift_id=F.col("shift_id"))


def discover_aliases(spark, root):
    """New stockpile aliases (name~suffix whose name is a known unit) found in the feed."""
    t = Tables.load(spark, root)
    return locations.discover_aliases(t.haul_movements, t.location_aliases, t.site_units, CFG)


def append_aliases(spark, root):
    """The stored alias table after appending the discovered aliases once."""
    t = Tables.load(spark, root, ("haul_movements", "location_aliases", "site_units"))
    store = AppendTable(spark, new_work_dir(spark, "aliases"))
    store.seed(t.location_aliases)
    return job.appended_aliases(spark, t, store, CFG)


def source_by_alias(spark, root):
    """Source unit of each required movement reached through the alias table (any type)."""
    return _per_row(job.step_frame(spark, root, "source", learn_aliases=True), source_alias_unit_id=F.col("_src_alias"))


def source_by_name(spark, root):
    """Source unit of each required movement whose name equals the location (any type)."""
    return _per_row(job.step_frame(spark, root, "source"), source_name_unit_id=F.col("_src_name"))


def spot_rewrite(spark, root):
    """Spotted name of each required movement at the spotting site: converted codes turned back."""
    return _per_row(job.step_frame(spark, root, "spotted"), spotted_location=F.col("spotted_location"))


def source_by_spotted(spark, root):
    """Source unit of each required movement whose name equals the spotted name."""
    return _per_row(job.step_frame(spark, root, "source"), source_spotted_unit_id=F.col("_src_spot"))


def resolve_source(spark, root):
    """Source unit of each movement: alias, then name, then spotted name (others keep theirs)."""
    return _per_row(job.step_frame(spark, root, "source", learn_aliases=True), source_unit_id=F.col("source_unit_id"))


def dest_by_alias(spark, root):
    """Destination unit of each required movement through the alias table, allowed types only."""
    return _per_row(job.step_frame(spark, root, "destination", learn_aliases=True), dest_alias_unit_id=F.col("_dst_alias"))


def dest_by_name(spark, root):
    """Destination unit of each required movement by name, allowed types only."""
    return _per_row(job.step_frame(spark, root, "destination"), dest_name_unit_id=F.col("_dst_name"))


def resolve_destination(spark, root):
    """Destination unit of each required movement: alias first, then name."""
    return _per_row(job.step_frame(spark, root, "destination", learn_aliases=True), dest_unit_id=F.col("dest_unit_id"))


def haul_equipment(spark, root):
    """Truck of each required movement, matched by folded name and feed number together."""
    return _per_row(job.step_frame(spark, root, "truck"), haul_equip_id=F.col("haul_equip_id"))


def load_equipment(spark, root):
    """Loader of each required movement, matched by folded name and feed number together."""
    return _per_row(job.step_frame(spark, root, "equipment"), load_equip_id=F.col("load_equip_id"))


def load_equipment_attr(spark, root):
    """Output label carrying the loader's name, for each required movement."""
    return _per_row(job.step_frame(spark, root, "equipment"), load_attr_id=F.col("load_attr_id"))


def equipment_class_attr(spark, root):
    """Equipment class output label of each required movement's loader."""
    return _per_row(job.step_frame(spark, root, "equipment"), class_attr_id=F.col("class_attr_id"))


def classify_movement(spark, root):
    """The six movement-class flags of each movement (1 or NULL)."""
    f = job.row_frame(spark, root)
    return f.select(*KEYS, *[f"is_{c}" for c in CLASS_NAMES])


def validate_movement(spark, root):
    """The six validity flags of each movement (1 or NULL)."""
    f = job.row_frame(spark, root)
    return f.select(*KEYS, *[f"is_valid_{c}" for c in CLASS_NAMES])


def crusher_for_hopper(spark, root):
    """Crusher sharing the parent of each required movement's hopper destination."""
    return _per_row(job.step_frame(spark, root, "source", "destination", "units", learn_aliases=True), crusher_unit_id=F.col("_dst_crusher"))


def source_category(spark, root):
    """Source Category label of each required movement's source unit."""
    return _per_row(job.step_frame(spark, root, "source", "source_unit", learn_aliases=True), source_category_id=F.col("source_category_id"))


def dest_category(spark, root):
    """Destination Category label of each required movement's destination unit."""
    return _per_row(job.step_frame(spark, root, "source", "destination", "units", learn_aliases=True), dest_category_id=F.col("dest_category_id"))


def assign_scenario(spark, root):
    """Reporting scenario of each movement from its active flag."""
    return _per_row(job.step_frame(spark, root, "key"), scenario_id=F.col("scenario_id"))


def source_key(spark, root):
    """Lineage key of each movement, built from the feed id when missing."""
    return _per_row(job.step_frame(spark, root, "key"), source_key=F.col("source_key"))


def clean_shot(spark, root):
    """Shot of each movement, with non-numeric shots of required movements cleared."""
    return _per_row(job.step_frame(spark, root, "key"), shot=F.col("shot"))


def dig_zone(spark, root):
    """Dig zone of each required movement from its source pit and shot number."""
    return _per_row(job.step_frame(spark, root, "source", "source_pit", "key", "zone_id", learn_aliases=True), zone_id=F.col("zone_id"))


def dig_zone_attr(spark, root):
    """Zone output label of each required movement's dig zone."""
    return _per_row(job.step_frame(spark, root, "source", "source_unit", "key", "zone", learn_aliases=True), zone_attr_id=F.col("zone_attr_id"))


def ore_waste(spark, root):
    """Ore or Waste label of each required movement (dump spotting overrides the source)."""
    return _per_row(job.enriched_frame(spark, root), ore_waste=F.col("ore_waste"))


def ore_waste_attr(spark, root):
    """Ore/Waste output label id of each required movement, shared across its dump."""
    return _per_row(job.enriched_frame(spark, root), ore_waste_attr_id=F.col("ore_waste_attr_id"))


def spotted_category(spark, root):
    """Distinct (dump, spotted code, description) read from spotted block names."""
    i = job.load_inputs(spark, root)
    m = enrich.with_source(enrich.with_scope(enrich.feed_columns(i.tables.haul_movements)), i.prep, CFG)
    keys = m.select(
        "dump_id",
        spotting.spotted_code_key(F.col("spotted_location"), F.col("source_site"), CFG).alias("code_key"),
    ).where(F.col("code_key").isNotNull()).distinct()
    desc = spotting.spotted_descriptions(i.tables.spotting_matrix, i.tables.target_labels, CFG)
    return keys.join(sized_broadcast(desc, CFG.broadcast_bytes), "code_key").select(
        "dump_id", "spotted", "description"
    ).distinct()


# --- master data ------------------------------------------------------------

def unit_ancestors(spark, root):
    """Pit (grandparent) and operation of every unit."""
    return units.unit_ancestors(src.read_table(spark, root, "site_units"), CFG)


def zone_ranges(spark, root):
    """Dig-zone shot ranges: each enabled item's start rows paired with its end rows."""
    t = Tables.load(spark, root)
    return zones.zone_ranges(t.range_items, t.shot_measures, t.measure_zones, CFG)


def unit_profile(spark, root):
    """One prepared row per unit: tree position, category and category ids, crusher."""
    t = Tables.load(spark, root)
    return units.unit_profile(t.site_units, t.unit_attributes, t.target_labels, CFG)


def equipment_profile(spark, root):
    """One prepared row per equipment item: feed number, loader and class labels."""
    t = Tables.load(spark, root)
    return equipment.equipment_profile(t.equipment, t.equipment_type_attrs, t.target_labels, CFG)


def duplicate_unit_names(spark, root):
    """Folded unit names held by several units, with the unit a lookup picks."""
    return units.duplicate_unit_names(src.read_table(spark, root, "site_units"))


def orphan_units(spark, root):
    """Units whose parent id refers to no unit."""
    return units.orphan_units(src.read_table(spark, root, "site_units"), CFG)


def unit_tree_paths(spark, root):
    """Every unit's walk to its root: depth, root, path, or a cycle flag."""
    checkpoint_root(spark)
    return units.unit_tree_paths(src.read_table(spark, root, "site_units"))


def overlapping_dig_ranges(spark, root):
    """Pairs of dig ranges of one operation and pit whose shot intervals overlap."""
    return zones.overlapping_dig_ranges(zone_ranges(spark, root))


def hopper_crusher_coverage(spark, root):
    """Every hopper with the crushers sharing its parent and the one picked."""
    return units.hopper_crusher_coverage(src.read_table(spark, root, "site_units"), CFG)


def equipment_feed_id_check(spark, root):
    """Per equipment item: feed-number comments, usable numbers, name sharers, status."""
    return equipment.equipment_feed_id_check(src.read_table(spark, root, "equipment"), CFG)


def spotting_matrix_check(spark, root):
    """Per folded site and converted code: originals, the chosen one, and NULL spotted codes."""
    return checks.spotting_matrix_check(src.read_table(spark, root, "spotting_matrix"), CFG)


def alias_conflicts(spark, root):
    """Aliases pointing to several unit names, with the unit the enrichment picks."""
    t = Tables.load(spark, root)
    return checks.alias_conflicts(t.location_aliases, t.site_units, CFG)


def alias_usage(spark, root):
    """Each stored alias: copies, required source and destination matches, unit exists."""
    t = Tables.load(spark, root)
    return checks.alias_usage(t.location_aliases, t.haul_movements, t.site_units, CFG)


# --- the whole job and reports over its output ---------------------------------

def enrich_movements(spark, root):
    """The whole enrichment job, written as a snapshot; returns the snapshot."""
    return job.enrich_to_snapshot(spark, root)


def step_audit(spark, root):
    """Per derived column, required rows resolved and unresolved (written beside the snapshot)."""
    return job.written_audit(spark, root)


def _enriched(spark, root):
    return enrich.enriched_columns(job.enriched_frame(spark, root))


def _resolved(spark, root):
    """The enriched movements without the dump-wide ore/waste label, which takes no shuffle."""
    return enrich.enriched_columns(job.row_frame(spark, root))


def quarantine_status(spark, root):
    """Required movements split into valid and held; both outputs are written, then read back."""
    status = reports.quarantine_status(_resolved(spark, root))
    columns, folder = status.columns, new_work_dir(spark, "quarantine")
    status.withColumn("output", F.col("status")).write.partitionBy("output").parquet(folder)
    return spark.read.schema(status.schema).parquet(folder).select(*columns)


def class_counts_by_shift(spark, root):
    """Required movements per shift date and movement class."""
    return reports.class_counts_by_shift(_resolved(spark, root))


def validity_summary(spark, root):
    """Per shift and class: classified, valid and invalid required movements."""
    return reports.validity_summary(_resolved(spark, root))


def ore_waste_by_shift(spark, root):
    """Required movements per shift date and Ore/Waste label id."""
    return reports.ore_waste_by_shift(_enriched(spark, root))


def dig_zone_coverage(spark, root):
    """Per pit: required movements, those with a usable shot, a zone and a zone label."""
    return reports.dig_zone_coverage(_resolved(spark, root), unit_ancestors(spark, root), CFG)


def resolution_rate_by_site(spark, root):
    """Per source site: required movements with resolved source, destination, both."""
    return reports.resolution_rate_by_site(_resolved(spark, root))


def unresolved_locations(spark, root):
    """Every folded location name of required movements that resolved to no unit."""
    return reports.unresolved_locations(_resolved(spark, root))


def unresolved_equipment(spark, root):
    """Truck and loader name/feed-number pairs of required movements that matched nothing."""
    return reports.unresolved_equipment(_resolved(spark, root))


def alias_suggestions(spark, root):
    """Unit names within edit distance 2 of unresolved location names."""
    return checks.alias_suggestions(unresolved_locations(spark, root),
                                    src.read_table(spark, root, "site_units"), CFG)


def daily_flow_matrix(spark, root):
    """Required movements per shift date between source and destination unit types."""
    return reports.daily_flow_matrix(_resolved(spark, root), src.read_table(spark, root, "site_units"), CFG)


def truck_loads_per_shift(spark, root):
    """Per truck and shift: loads, distinct destinations, first and last load time."""
    return reports.truck_loads_per_shift(_resolved(spark, root))


def loader_loads_per_shift(spark, root):
    """Per loader and shift: loads and distinct trucks served."""
    return reports.loader_loads_per_shift(_resolved(spark, root))


def stockpile_balance(spark, root):
    """Per stockpile and shift date: loads in and out and the running net balance."""
    return reports.stockpile_balance(_resolved(spark, root), src.read_table(spark, root, "site_units"), CFG)


def rolling_class_counts(spark, root):
    """Daily class counts with their trailing seven-day totals."""
    return reports.rolling_class_counts(class_counts_by_shift(spark, root))


def dump_conflicts(spark, root):
    """Dumps whose required movements disagree on Ore versus Waste."""
    return reports.dump_conflicts(job.enriched_frame(spark, root))


def destination_hourly_load(spark, root):
    """Arrivals per destination and hour of day, with each hour's share."""
    return reports.destination_hourly_load(_resolved(spark, root))


def production_by_pit(spark, root):
    """Mined loads per shift date, pit and source category: loads, valid, waste."""
    return reports.production_by_pit(_enriched(spark, root), unit_ancestors(spark, root),
                                      src.read_table(spark, root, "target_labels"), CFG)


def approx_shot_quantiles(spark, root):
    """Per pit: exact count and approximate median and 90th percentile shot."""
    return reports.approx_shot_quantiles(_resolved(spark, root), unit_ancestors(spark, root), CFG)


def shift_kpis(spark, root):
    """Per shift: required movements, valid and held, ore and waste loads, trucks."""
    return reports.shift_kpis(_enriched(spark, root), src.read_table(spark, root, "target_labels"), CFG)


def truck_idle_gaps(spark, root):
    """Per truck and shift date, the gaps of over an hour between its loads: count, length, longest."""
    return reports.truck_idle_gaps(job.step_frame(spark, root, "truck", feed=_all_staged(spark, root)), CFG)


def dump_composition(spark, root):
    """Per dump, the source units and categories of its loads, beside the label written to the dump."""
    feed, prep = job.load_for(spark, root, ("locations", "spot_originals", "spot_verdicts", "units"), True, CFG,
                              feed=stage_movements(spark, root))
    return enrich.dump_composition(feed, prep, CFG)


def zone_tonnage_by_shift(spark, root):
    """Per dig zone and shift date: loads, weighed loads and tonnes."""
    moves = job.step_frame(spark, root, "times", "source", "source_pit", "key", "zone_id", learn_aliases=True,
                           feed=stage_movements(spark, root))
    return material.zone_tonnage_by_shift(moves, _payloads(spark, root))


def trace_stockpile_loads(spark, root):
    """Each load taken from a stockpile: the movement that put it there and the one that first loaded it."""
    moves = job.step_frame(spark, root, "source", "destination", learn_aliases=True, feed=_all_staged(spark, root))
    return _traced(moves, spark, root)


def crusher_feed_by_origin(spark, root):
    """Per shift date and crusher: loads and tonnes by the pit and category they were mined from."""
    moves = job.step_frame(spark, root, "times", "source", "destination", "units", learn_aliases=True,
                           feed=_all_staged(spark, root))
    # Used for the trace, for the crushers' loads and for their origins.
    moves = moves.select("movement_id", "record_ts", "shift_date", "source_unit_id", "dest_unit_id", "source_category_id",
                         "_src_type", "_src_pit", F.col("_dst_crusher").alias("crusher_unit_id")).checkpoint(eager=True)
    return material.crusher_feed_by_origin(moves, _traced(moves, spark, root), _payloads(spark, root), CFG)


def fixes_by_release(spark, root):
    """Every master-data fix, ranked by how many held movements it releases after those before it."""
    feed, prep = job.load_for(spark, root, enrich.JOB_DIMENSIONS, True, CFG, feed=stage_movements(spark, root))
    enriched = enrich.enriched_columns(enrich.row_frame(enrich.feed_columns(feed), prep, CFG))
    return fixes.rank_fixes(fixes.missing_fixes(enriched, src.read_table(spark, root, "equipment")))


def peak_trucks_under_way(spark, root):
    """Per crusher and hour: the most trucks on their way to it at once, and their minutes under way."""
    moves = job.step_frame(spark, root, "destination", "destination_unit", learn_aliases=True, feed=_all_staged(spark, root))
    return traffic.peak_trucks_under_way(moves, _payloads(spark, root))


def tonnes_by_subtree(spark, root):
    """Per unit with all below it, shift date and direction: loads and tonnes that left, came in or moved within."""
    moves = job.step_frame(spark, root, "times", "source", "destination", learn_aliases=True, feed=_all_staged(spark, root))
    return material.tonnes_by_subtree(moves, _payloads(spark, root), units.unit_lines(src.read_table(spark, root, "site_units")), CFG)


def stockpile_blend(spark, root):
    """Per stockpile and shift date: tonnes and share of each source category it holds at the end, if its loads mix."""
    moves = job.step_frame(spark, root, "source", "destination", "units", learn_aliases=True, feed=_all_staged(spark, root))
    loads = moves.select("movement_id", "record_ts", "source_unit_id", "dest_unit_id", "source_category_id").join(
        material.load_weights(_payloads(spark, root)), "movement_id")
    return blending.stockpile_blend(loads, src.read_table(spark, root, "site_units"), CFG)


def equipment_matches(spark, root):
    """Per truck or loader name and number that matched nothing: the item most probably meant, and how sure that is."""
    return linkage.equipment_matches(unresolved_equipment(spark, root), src.read_table(spark, root, "equipment"), CFG)


def shift_restatements(spark, root):
    """Per shift date and day on which its report changed: loads, valid loads, and loads added and removed."""
    inputs = job.load_inputs(spark, root, CFG)
    daily = staging.latest_deliveries(inputs.tables.haul_movements, each=(F.to_date("loaded_at"),))
    return restatements.shift_restatements(enrich.row_frame(enrich.feed_columns(daily), inputs.prep, CFG))


def corrections_together(spark, root):
    """Sets of columns that redeliveries correct together, with how often and how much more than by chance."""
    return redeliveries.corrections_together(src.read_table(spark, root, "haul_movements"))


def unusual_routes(spark, root):
    """Per truck and shift date: how likely its drives are by those of all others, and the least likely one."""
    moves = job.step_frame(spark, root, "times", "source", "destination", "truck", learn_aliases=True, feed=_all_staged(spark, root))
    return routes.unusual_routes(moves, CFG)


def weighed_truck_loads(spark, root):
    """Each load of a known truck with its last weight."""
    moves = job.step_frame(spark, root, "truck", feed=_all_staged(spark, root))
    return moves.where("haul_equip_id is not null and record_ts is not null").select("movement_id", "haul_equip_id", "record_ts").join(
        material.load_weights(_payloads(spark, root)), "movement_id")


def _all_staged(spark, root):
    """The staged movements, all of them to be resolved anew."""
    return stage_movements(spark, root).withColumn("required", F.lit(1))


def _payloads(spark, root):
    return src.read_table(spark, root, "haul_payloads", HAUL_PAYLOADS)


def _traced(moves, spark, root):
    return stockpiles.trace_loads(stockpiles.taken_loads(moves, src.read_table(spark, root, "site_units"), CFG))


def late_arrivals(spark, root):
    """Per record date: movements stored more than a day late and the longest delay."""
    return reports.late_arrivals(src.read_table(spark, root, "haul_movements"))


def shot_quality_report(spark, root):
    """Shot values by how the dig-zone lookup treats them, over all and required rows."""
    return reports.shot_quality_report(src.read_table(spark, root, "haul_movements"), CFG)


def approx_distinct_trucks_per_day(spark, root):
    """Per record date, an estimate of distinct truck names."""
    return reports.approx_distinct_trucks_per_day(src.read_table(spark, root, "haul_movements"))


def source_resolution_paths(spark, root):
    """Per source site, which fallback resolved required movements' sources."""
    f = job.row_frame(spark, root).where(F.col("required") == 1)
    path = (
        F.when(F.col("_src_alias").isNotNull(), "alias")
        .when(F.col("_src_name").isNotNull(), "name")
        .when(F.col("_src_spot").isNotNull(), "spotted")
        .otherwise("none")
    )
    return f.groupBy("source_site", path.alias("path")).agg(F.count(F.lit(1)).cast("bigint").alias("movements"))


def stale_prior_values(spark, root):
    """Stored derived values of rows not flagged for recomputation that current master data contradicts."""
    i = job.load_inputs(spark, root)
    feed = enrich.feed_columns(i.tables.haul_movements)
    stored = ["shift_date", "shift_name", "source_unit_id", "spotted_location"]
    rows = feed.where(F.coalesce(F.col("required") == 1, F.lit(False)) == F.lit(False))
    rows = rows.withColumns({f"_stored_{c}": F.col(c) for c in stored}).withColumn("required", F.lit(1))
    fresh = enrich.with_source(enrich.with_shift(enrich.with_scope(rows), i.prep, CFG), i.prep, CFG)
    aggs = []
    for c in stored:
        s, n = F.col(f"_stored_{c}"), F.col(c)
        aggs += [F.count(s).alias(f"{c}__stored"),
                 F.count(F.when(s.isNotNull() & (n.isNull() | (n != s)), 1)).alias(f"{c}__stale")]
    wide = fresh.agg(*aggs)
    # One aggregate, turned into one row per column.
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__stored").cast("bigint").alias("stored"),
                              F.col(f"{c}__stale").cast("bigint").alias("stale")) for c in stored])
    return wide.select(F.explode(each).alias("x")).select("x.*")
