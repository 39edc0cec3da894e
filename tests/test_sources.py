"""Declared-schema reads, schema evolution and snapshot tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG
from orepass.operators.schema import add_missing_columns
from orepass.plans import job, queries
from orepass.sources.schemas import HAUL_MOVEMENTS, SCHEMA_CHANGE_COLUMNS, SITE_UNITS
from orepass.sources.snapshots import AppendTable, SnapshotTable
from orepass.sources.tables import SchemaMismatch, Tables, read_table
from tests.conftest import data_root


def test_read_fails_on_a_mistyped_or_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="orepass-test-")
    # Made-up unit rows whose type column is text instead of int.
    spark.createDataFrame([(1, "A", "4", None)], "unit_id bigint, name string, type_id string, parent_id bigint") \
        .write.parquet(f"{folder}/site_units.parquet")
    with pytest.raises(SchemaMismatch, match="type_id"):
        read_table(spark, folder, "site_units")
    spark.createDataFrame([(1, "A")], "unit_id bigint, name string").write.parquet(f"{folder}/other.parquet")
    with pytest.raises(SchemaMismatch, match="missing"):
        read_table(spark, folder, "other", SITE_UNITS)


def test_schema_evolution_adds_only_missing_columns(spark):
    root = f"{data_root()}/sf0.001"
    out = queries.evolve_movement_schema(spark, root)
    feed = read_table(spark, root, "haul_movements")
    assert out.columns == [f.name for f in HAUL_MOVEMENTS.fields] + ["zone_id", "zone_attr_id", "ore_waste_attr_id"]
    assert out.count() == feed.count()
    assert out.where(F.col("zone_id").isNotNull() | F.col("ore_waste_attr_id").isNotNull()).count() == 0
    assert out.select("shot").exceptAll(feed.select("shot")).count() == 0
    once = add_missing_columns(feed, SCHEMA_CHANGE_COLUMNS)
    assert add_missing_columns(once, SCHEMA_CHANGE_COLUMNS).schema == once.schema


def test_snapshot_versions_are_read_whole(spark):
    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="orepass-test-") + "/t")
    assert table.versions() == []
    table.write(spark.range(3))
    table.write(spark.range(5))
    assert table.versions() == [0, 1]
    assert table.read().count() == 5


def test_a_failed_write_is_neither_seen_nor_in_the_way(spark):
    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="orepass-test-") + "/t")
    table.write(spark.range(3))
    # Made to fail in one of several tasks.
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 90, F.raise_error(F.lit("stop"))).otherwise(F.col("id").cast("string")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        table.write(broken)
    spark.range(9).write.parquet(f"{table.root}/v=1-lost")  # data of a process that died before its commit
    assert table.versions() == [0] and table.read().count() == 3
    table.write(spark.range(5))
    assert table.versions() == [0, 1] and table.read().count() == 5


def test_movement_tables_of_any_age_are_brought_up_to_date(spark):
    feed = read_table(spark, f"{data_root()}/sf0.001", "haul_movements")
    folder = tempfile.mkdtemp(prefix="orepass-test-")
    new = {"shot", "zone_id", "zone_attr_id", "ore_waste_attr_id"}

    def evolved(name, df):
        df.write.parquet(f"{folder}/{name}/haul_movements.parquet")
        return queries.evolve_movement_schema(spark, f"{folder}/{name}")

    old = evolved("old", feed.drop("shot"))
    assert new <= set(old.columns) and old.where("shot is not null").count() == 0 and old.count() == feed.count()
    part = evolved("part", feed.withColumn("zone_id", F.lit(7).cast("bigint")))
    assert new <= set(part.columns) and part.where("zone_id = 7").count() == feed.count()
    again = evolved("again", part)
    assert again.columns == part.columns and again.exceptAll(part).count() == 0
    enriched = queries.enrich_movements(spark, f"{data_root()}/sf0.001")
    assert evolved("enriched", enriched).exceptAll(enriched).count() == 0
    with pytest.raises(SchemaMismatch, match="zone_id"):
        evolved("mistyped", feed.withColumn("zone_id", F.lit("7")))
    with pytest.raises(SchemaMismatch, match="dump_id"):
        evolved("short", feed.drop("dump_id"))


def test_aliases_are_appended_to_the_stored_table_once(spark):
    tables = Tables.load(spark, f"{data_root()}/sf0.01")
    store = AppendTable(spark, tempfile.mkdtemp(prefix="orepass-test-") + "/aliases")
    store.seed(tables.location_aliases)
    first = job.appended_aliases(spark, tables, store, DEFAULT_CONFIG).checkpoint()
    assert first.count() > tables.location_aliases.count()
    assert tables.location_aliases.exceptAll(first).count() == 0
    second = job.appended_aliases(spark, tables, store, DEFAULT_CONFIG)
    assert second.count() == first.count() and second.exceptAll(first).count() == 0
