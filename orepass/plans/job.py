"""Running the enrichment as a job: inputs, alias append, snapshot and audit writes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG, EnrichConfig
from orepass.operators import locations
from orepass.plans import enrich, reports
from orepass.session import checkpoint_root, new_work_dir
from orepass.sources.schemas import ENRICHED_MOVEMENTS, LOCATION_ALIASES
from orepass.sources.snapshots import AppendTable, SnapshotTable
from orepass.sources.tables import Tables


@dataclass(frozen=True)
class Inputs:
    """Declared-schema inputs plus the full alias table (stored + discovered)."""

    tables: Tables
    aliases: DataFrame
    prep: enrich.Prepared


def appended_aliases(spark: SparkSession, tables: Tables, store: AppendTable, cfg: EnrichConfig) -> DataFrame:
    """Append the pairs discovered in the feed to the stored alias table, and read it back.

    The pairs are computed completely before the append, since the table they are
    checked against is the one appended to. Known pairs are not appended again.
    """
    checkpoint_root(spark)
    found = locations.discover_aliases(tables.haul_movements, store.read(LOCATION_ALIASES), tables.site_units, cfg)
    store.append(found.checkpoint(eager=True))
    return store.read(LOCATION_ALIASES)


def resolved_aliases(tables: Tables, cfg: EnrichConfig) -> DataFrame:
    """The alias table after one append of the pairs discovered in the feed.

    The result is checkpointed to the shared checkpoint folder, so the feed
    scan that discovers aliases runs once, not again in every plan that uses
    the aliases.
    """
    checkpoint_root(tables.haul_movements.sparkSession)
    found = locations.discover_aliases(tables.haul_movements, tables.location_aliases, tables.site_units, cfg)
    return locations.append_aliases(tables.location_aliases, found).checkpoint(eager=True)


def load_inputs(spark: SparkSession, root: str, cfg: EnrichConfig = DEFAULT_CONFIG) -> Inputs:
    """Inputs with prepared dimensions.

    The alias table stays lazy here: the discovery scan runs inside the job that
    materialises the location key table, concurrently with the other dimensions.
    """
    tables = Tables.load(spark, root)
    checkpoint_root(spark)
    found = locations.discover_aliases(tables.haul_movements, tables.location_aliases, tables.site_units, cfg)
    aliases = locations.append_aliases(tables.location_aliases, found)
    return Inputs(tables, aliases, enrich.prepare(tables, aliases, cfg))


def enriched_frame(spark: SparkSession, root: str, cfg: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """The enrichment of `root`'s feed with all working columns (not stored)."""
    i = load_inputs(spark, root, cfg)
    return enrich.enrich_frame(i.tables.haul_movements, i.tables, i.aliases, cfg, prep=i.prep)


# What a single step needs besides the feed: the prepared dimensions it looks up.
STEPS = {
    "times": (lambda m, p, c: enrich.with_shift_times(m, c), ()),
    "shift": (enrich.with_shift, ("shifts",)),
    "spotted": (enrich.with_spotted_name, ("spot_originals",)),
    "source": (enrich.with_source, ("locations", "spot_originals")),
    "destination": (lambda m, p, c: enrich.with_destination(m, p), ("locations",)),
    "equipment": (lambda m, p, c: enrich.with_equipment(m, p), ("equipment",)),
    "source_unit": (lambda m, p, c: enrich.with_units(m, p, source_only=True), ("units",)),
    "units": (lambda m, p, c: enrich.with_units(m, p), ("units",)),
    "key": (lambda m, p, c: enrich.with_scenario_key_shot(m, c), ()),
    "zone": (lambda m, p, c: enrich.with_zone(m, p.zones, c), ("zones",)),
    "truck": (lambda m, p, c: enrich.with_truck(m, p.trucks), ("trucks",)),
    "destination_unit": (lambda m, p, c: enrich.with_crusher(m, p), ("crushers",)),
    "source_pit": (lambda m, p, c: enrich.with_source_pit(m, p), ("pits",)),
    "zone_id": (lambda m, p, c: enrich.with_zone(m, p.zone_ids, c), ("zone_ids",)),
}


def load_for(spark: SparkSession, root: str, dims: Iterable[str], learn_aliases: bool, cfg: EnrichConfig,
             feed: DataFrame | None = None) -> tuple[DataFrame, enrich.Prepared]:
    """The feed (`feed`, or the stored one) and the prepared dimensions, reading only the tables they need.

    With `learn_aliases`, aliases found in the feed count besides the stored ones.
    """
    dims = list(dict.fromkeys(dims))
    names = {t for d in dims for t in enrich.DIMENSION_TABLES[d]}
    if feed is None:
        tables = Tables.load(spark, root, {"haul_movements", *names})
    else:
        tables = Tables.load(spark, root, names).replace(haul_movements=feed)
    aliases = tables.location_aliases
    if dims:
        checkpoint_root(spark)
    if learn_aliases:
        found = locations.discover_aliases(tables.haul_movements, aliases, tables.site_units, cfg)
        aliases = locations.append_aliases(aliases, found)
    return tables.haul_movements, enrich.prepare(tables, aliases, cfg, dims)


def step_frame(spark: SparkSession, root: str, *steps: str, learn_aliases: bool = False,
               feed: DataFrame | None = None, cfg: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feed after the named row-local steps (see `load_for`)."""
    feed, prep = load_for(spark, root, (d for s in steps for d in STEPS[s][1]), learn_aliases, cfg, feed)
    m = enrich.with_scope(enrich.feed_columns(feed))
    for s in steps:
        m = STEPS[s][0](m, prep, cfg)
    return m


def row_frame(spark: SparkSession, root: str, cfg: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Row-local enrichment steps only (no dump-wide ore/waste, so no shuffle)."""
    i = load_inputs(spark, root, cfg)
    return enrich.row_frame(enrich.feed_columns(i.tables.haul_movements), i.prep, cfg)


@dataclass(frozen=True)
class RunResult:
    movements_path: str
    audit_path: str
    aliases_path: str


def run_enrichment(spark: SparkSession, tables: Tables, alias_store: AppendTable,
                   output: SnapshotTable, audit: SnapshotTable,
                   cfg: EnrichConfig = DEFAULT_CONFIG) -> RunResult:
    """The whole job over stored tables.

    1. Discover aliases in the feed and append them to the alias store
       (computed completely before the append, since they are read from it).
    2. Read the alias store back and enrich the feed in one plan.
    3. Write the enriched movements as a new snapshot, then the step audit of
       that snapshot beside it.
    """
    aliases = appended_aliases(spark, tables, alias_store, cfg)
    out = enrich.enrich_movements(tables.haul_movements, tables, aliases, cfg)
    path = output.write(out)
    stored = spark.read.schema(ENRICHED_MOVEMENTS).parquet(path)
    audit_path = audit.write(reports.step_audit(stored).coalesce(1))
    return RunResult(path, audit_path, alias_store.root)


def enrich_to_snapshot(spark: SparkSession, root: str, cfg: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the job on `root`'s tables in a fresh work folder and return the written snapshot."""
    tables = Tables.load(spark, root)
    work = new_work_dir(spark, "enrich")
    store = AppendTable(spark, f"{work}/aliases")
    store.append(tables.location_aliases)
    res = run_enrichment(spark, tables, store, SnapshotTable(spark, f"{work}/movements"),
                         SnapshotTable(spark, f"{work}/audit"), cfg)
    return spark.read.schema(ENRICHED_MOVEMENTS).parquet(res.movements_path)


def written_audit(spark: SparkSession, root: str, cfg: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the job and return the step audit stored beside its snapshot."""
    tables = Tables.load(spark, root)
    work = new_work_dir(spark, "enrich")
    store = AppendTable(spark, f"{work}/aliases")
    store.append(tables.location_aliases)
    res = run_enrichment(spark, tables, store, SnapshotTable(spark, f"{work}/movements"),
                         SnapshotTable(spark, f"{work}/audit"), cfg)
    return spark.read.parquet(res.audit_path).select(
        "step", F.col("in_scope"), F.col("resolved"), F.col("unresolved")
    )
