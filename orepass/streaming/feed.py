"""Streaming jobs over the delivered feed.

The feed arrives as Parquet files in a landing folder. Each job reads it with
Structured Streaming (`readStream`, declared schema) and handles every
micro-batch with `foreachBatch`, writing stored tables under a work folder.
Progress is checkpointed, so a stopped job restarts without losing or
repeating deliveries; every batch handler is idempotent, so a batch replayed
after a failure between its write and its commit changes nothing.

State lives in the stored tables themselves rather than in streaming state:
the staged table is appended batch by batch and read with the same
latest-delivery rule as the batch job, so the result does not depend on batch
sizes, stops or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG, EnrichConfig
from orepass.functions.text import fold
from orepass.operators import locations, spells, staging
from orepass.operators.classify import movement_class
from orepass.operators.equipment import named_equipment
from orepass.operators.lookup import lookup
from orepass.plans import enrich
from orepass.session import checkpoint_root
from orepass.sources.schemas import ENRICHED_MOVEMENTS, HAUL_MOVEMENTS, LOCATION_ALIASES
from orepass.sources.snapshots import AppendTable
from orepass.sources.tables import Tables


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(HAUL_MOVEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def run_latest_movements(spark: SparkSession, landing: str, work: str,
                         max_files_per_trigger: int | None = None) -> AppendTable:
    """Append the newest delivery of each movement in a batch to `work/staged`.

    `read_latest_movements` picks the latest of all batches, so a replayed batch changes nothing.
    """
    staged = AppendTable(spark, f"{work}/staged")

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged.append(staging.latest_deliveries(batch))

    _run(feed_stream(spark, landing, max_files_per_trigger), handle, f"{work}/_checkpoint_latest")
    return staged


def read_latest_movements(staged: AppendTable) -> DataFrame:
    """The latest delivery of every movement so far, ties as in staging."""
    return staging.latest_deliveries(staged.read(HAUL_MOVEMENTS))


def run_alias_discovery(spark: SparkSession, landing: str, aliases: DataFrame, units: DataFrame,
                        work: str, cfg: EnrichConfig = DEFAULT_CONFIG,
                        max_files_per_trigger: int | None = None) -> AppendTable:
    """Append newly discovered aliases of each batch to `work/aliases`.

    The store starts as a copy of `aliases` (kept as it is on a restart). A batch's pairs are checked
    against the store as it stands (including earlier batches' appends), so a
    pair is appended once, in the batch where it first appears; a replayed
    batch finds its pairs already stored and appends nothing.
    """
    store = AppendTable(spark, f"{work}/aliases")
    store.seed(aliases.select("alias", "unit_name"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = store.read(LOCATION_ALIASES)
        found = locations.discover_aliases(batch, current, units, cfg).checkpoint(eager=True)
        store.append(found)

    _run(feed_stream(spark, landing, max_files_per_trigger), handle, f"{work}/_checkpoint_aliases")
    return store


def run_class_counts(spark: SparkSession, landing: str, tables: Tables, work: str,
                     cfg: EnrichConfig = DEFAULT_CONFIG,
                     max_files_per_trigger: int | None = None) -> AppendTable:
    """Keep a log of deliveries with their movement class, from which `read_class_counts` counts.

    A movement's class depends only on its own row and on the aliases, and an alias that a
    row needs is found in that row's own batch at the latest. So each batch is classified
    once, as it arrives, and appended; nothing stored earlier is read again. Which delivery
    of a movement counts is decided on reading, so a replayed batch changes nothing.
    """
    store = AppendTable(spark, f"{work}/aliases")
    store.seed(tables.location_aliases.select("alias", "unit_name"))
    classes = AppendTable(spark, f"{work}/classes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = locations.discover_aliases(batch, store.read(LOCATION_ALIASES), tables.site_units, cfg)
        store.append(found.checkpoint(eager=True))
        prep = enrich.prepare(tables, store.read(LOCATION_ALIASES), cfg)
        # The values as delivered decide between deliveries; the steps overwrite some of them.
        rows = staging.latest_deliveries(batch).withColumn("_delivery", F.struct(*HAUL_MOVEMENTS.fieldNames()))
        classes.append(enrich.row_frame(rows, prep, cfg).select(
            "_delivery.*", F.col("shift_date").alias("class_date"), movement_class().alias("movement_class")))

    _run(feed_stream(spark, landing, max_files_per_trigger), handle, f"{work}/_checkpoint_counts")
    return classes


def read_class_counts(classes: AppendTable) -> DataFrame:
    """Required movements per shift date and class, by the latest delivery of each movement so far."""
    current = staging.latest_deliveries(classes.read(), carry=("class_date", "movement_class"))
    return current.where((F.col("required") == 1) & F.col("movement_class").isNotNull()).groupBy(
        F.col("class_date").alias("shift_date"), "movement_class").agg(F.count(F.lit(1)).alias("movements"))


def run_enrichment_stream(spark: SparkSession, landing: str, tables: Tables, work: str,
                          cfg: EnrichConfig = DEFAULT_CONFIG,
                          max_files_per_trigger: int | None = None) -> str:
    """Enrich each newly arrived batch of deliveries with current master data.

    Per batch, the aliases found in the batch are appended to the alias store
    first; the batch is then enriched against the whole store and written to
    `<work>/enriched/batch_id=<id>`, replacing that folder if the batch is
    replayed. Aliases carry over to later batches through the store. The
    dump-wide ore/waste label depends on all movements of a dump, which may arrive in
    different batches: each batch stores its rows with the label that each would get alone, and beside them
    the summary of its dumps, from which `read_enriched_batches` tells the dumps that
    need another label. Returns the output folder.
    """
    store = AppendTable(spark, f"{work}/aliases")
    store.seed(tables.location_aliases.select("alias", "unit_name"))
    out_root = f"{work}/enriched"

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = locations.discover_aliases(batch, store.read(LOCATION_ALIASES), tables.site_units, cfg)
        store.append(found.checkpoint(eager=True))
        prep = enrich.prepare(tables.replace(haul_movements=batch), store.read(LOCATION_ALIASES), cfg)
        m = enrich.feed_columns(batch)
        labels = {"ore_attr": prep.ore_attr, "waste_attr": prep.waste_attr}
        enrich.dump_summary(m, prep, cfg).withColumns(labels).write.mode("overwrite").parquet(
            f"{out_root}/dumps/batch_id={batch_id}")
        enrich.enriched_columns(enrich.labelled_alone(enrich.row_frame(m, prep, cfg), prep, cfg)).write.mode("overwrite").parquet(
            f"{out_root}/rows/batch_id={batch_id}")

    _run(feed_stream(spark, landing, max_files_per_trigger), handle, f"{work}/_checkpoint_enrich")
    return out_root


def read_enriched_batches(spark: SparkSession, out_root: str, cfg: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """All batches written by `run_enrichment_stream`, with the enriched movements' columns.

    Only dumps whose movements would get different labels alone, or in their own batches, are looked up.
    """
    checkpoint_root(spark)
    label = F.coalesce(enrich.dump_label_id(F.col("ore_attr"), F.col("waste_attr")), F.lit(-1))
    dumps = spark.read.parquet(f"{out_root}/dumps").withColumn("in_batch", label).groupBy("dump_id").agg(
        *[F.max(c).alias(c) for c in ("_d_ore", "_d_any", "_d_req_src", "ore_attr", "waste_attr", "_mixed")],
        F.min("_d_src_attr").alias("_d_src_attr"), F.min("in_batch").alias("low"), F.max("in_batch").alias("high"))
    mixed = dumps.withColumn("_label", label).where("_mixed or low != _label or high != _label").select("dump_id", "_label")
    rows = enrich.with_dumps(spark.read.parquet(f"{out_root}/rows"), mixed.checkpoint(eager=True), cfg)
    shared = F.when(F.col("_label").isNull() | F.coalesce(F.col("required") != 1, F.lit(True)), F.col("ore_waste_attr_id")).when(
        F.col("_label") != -1, F.col("_label"))
    return rows.withColumn("ore_waste_attr_id", shared).select(*ENRICHED_MOVEMENTS.fieldNames())


def run_truck_spells(spark: SparkSession, landing: str, equipment: DataFrame, work: str, cfg: EnrichConfig = DEFAULT_CONFIG,
                     max_files_per_trigger: int | None = None, gap_minutes: int = 60) -> str:
    """Keep the working spells of every truck and day current, whatever arrives late or corrected.

    A batch's deliveries are stored with their truck. The days of a truck that they touch, or touched before they
    were corrected, are then worked out anew; no other day is. A batch that is replayed replaces
    its own folders. Returns the folder that `read_truck_spells` reads.
    """
    trucks = named_equipment(equipment, cfg).withColumnRenamed("equip_id", "haul_equip_id").checkpoint(eager=True)
    day = F.to_date("record_ts").alias("day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = lookup(staging.latest_deliveries(batch), trucks, {
            "name_key": fold("haul_name"), "feed_number": F.col("haul_feed_id").cast("bigint")}, cfg.broadcast_bytes)
        arrived.write.mode("overwrite").parquet(f"{work}/loads/batch_id={batch_id}")
        stored = spark.read.parquet(f"{work}/loads")
        changed = spark.read.parquet(f"{work}/loads/batch_id={batch_id}").select("movement_id")
        placed = stored.where("haul_equip_id is not null and record_ts is not null").select("movement_id", "haul_equip_id", day)
        touched = placed.join(changed, "movement_id", "left_semi").select(*spells.TRUCK_DAY).distinct().checkpoint(eager=True)
        there = placed.join(touched, spells.TRUCK_DAY, "left_semi").select("movement_id")
        latest = staging.latest_deliveries(stored.join(there, "movement_id", "left_semi"), carry=("haul_equip_id",))
        found = spells.day_spells(latest.where("haul_equip_id is not null and record_ts is not null").withColumn("day", day), gap_minutes)
        touched.join(found, spells.TRUCK_DAY, "left").write.mode("overwrite").parquet(f"{work}/days/batch_id={batch_id}")

    _run(feed_stream(spark, landing, max_files_per_trigger), handle, f"{work}/_checkpoint_spells")
    return f"{work}/days"


def read_truck_spells(spark: SparkSession, days: str, gap_minutes: int = 60) -> DataFrame:
    """Every spell so far: truck, first and last load, and loads. The gap must be the one they were stored with."""
    newest = F.max_by(F.struct("spells"), "batch_id")["spells"].alias("spells")
    return spells.truck_spells(spark.read.parquet(days).groupBy(*spells.TRUCK_DAY).agg(newest), gap_minutes)


def folded_alias_pairs(store: AppendTable, initial: DataFrame) -> DataFrame:
    """The folded (alias, unit name) pairs appended to a store beyond its initial rows."""

    def keyed(df: DataFrame) -> DataFrame:
        return df.select(fold("alias").alias("alias_key"), fold("unit_name").alias("unit_key"))

    return keyed(store.read(LOCATION_ALIASES)).exceptAll(keyed(initial)).distinct()

