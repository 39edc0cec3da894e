"""Every named query equals its DuckDB reference SQL on the shipped tables."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG
from orepass.plans import enrich, job, queries, reference_sql
from orepass.session import new_work_dir
from orepass.sources.tables import Tables
from tests.conftest import data_root, diff, duck_catalog, rows_of_duck, rows_of_spark

SQL = reference_sql.all_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name):
    root = f"{data_root()}/sf0.001"
    got = rows_of_spark(getattr(queries, name)(spark, root))
    want = rows_of_duck(duck_catalog(root), SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", [
    "dump_composition", "dump_conflicts", "equipment_feed_id_check", "overlapping_dig_ranges", "stale_prior_values",
    "peak_trucks_under_way", "stockpile_balance", "tonnes_by_subtree", "truck_idle_gaps", "zone_tonnage_by_shift"])
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    root = f"{data_root()}/odd"
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    got = rows_of_spark(getattr(queries, name)(spark, root))
    want = rows_of_duck(duck_catalog(root), SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_enrichment_matches_reference_sql(spark, folder):
    root = f"{data_root()}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    got = rows_of_spark(queries.enrich_movements(spark, root))
    want = rows_of_duck(duck_catalog(root), SQL["enrich_movements"])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_dump_with_a_third_of_all_movements_is_labelled_right(spark, folder):
    root = f"{data_root()}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    tables = Tables.load(spark, root)
    feed = tables.haul_movements.withColumn("dump_id", F.when(F.col("movement_id") % 3 == 0, 1).otherwise(F.col("dump_id")))
    path = new_work_dir(spark, "hot-dump")
    feed.write.parquet(path)
    feed = spark.read.parquet(path)
    tables = tables.replace(haul_movements=feed)
    got = rows_of_spark(enrich.enrich_movements(feed, tables, job.resolved_aliases(tables, DEFAULT_CONFIG), DEFAULT_CONFIG))
    con = duck_catalog(root)
    con.execute(f"CREATE OR REPLACE VIEW haul_movements AS SELECT * FROM read_parquet('{path.removeprefix('file:')}/*.parquet')")
    want = rows_of_duck(con, SQL["enrich_movements"])
    assert got == want, diff(got, want)
