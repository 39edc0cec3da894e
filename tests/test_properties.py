"""Laws of the enrichment on the shipped tables."""

from __future__ import annotations

import contextlib
import dataclasses
import io
import re

import pytest
from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG as CFG
from orepass.operators.classify import CLASS_NAMES, class_is_valid
from orepass.plans import enrich, job, queries, releases
from orepass.session import new_work_dir
from orepass.sources.snapshots import SnapshotTable
from orepass.sources.tables import Tables
from tests.conftest import data_root


def test_rerun_on_own_output_changes_nothing(spark):
    root = f"{data_root()}/sf0.001"
    tables = Tables.load(spark, root)
    aliases = job.resolved_aliases(tables, CFG)
    once = enrich.enrich_movements(tables.haul_movements, tables, aliases, CFG).checkpoint(eager=True)
    twice = enrich.enrich_movements(once, tables.replace(haul_movements=once), aliases, CFG)
    assert once.count() == tables.haul_movements.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_rerun_keeps_released_rows_and_recomputes_the_others(spark):
    tables = Tables.load(spark, f"{data_root()}/sf0.001")
    aliases = job.resolved_aliases(tables, CFG)
    faulty = tables.replace(target_labels=tables.target_labels.where("attr_id <> 14"))
    once = enrich.enrich_movements(tables.haul_movements, faulty, aliases, CFG)
    stored = once.withColumn("required", F.when(class_is_valid(), 0).otherwise(F.col("required"))).checkpoint()
    again = enrich.enrich_movements(stored, tables, aliases, CFG).checkpoint()
    fresh = enrich.enrich_movements(stored.select(*tables.haul_movements.columns), tables, aliases, CFG)
    kept, redone = "NOT required <=> 1", "required = 1"
    assert not stored.where("required = 0 AND is_valid_mining = 1").isEmpty()
    for got, want in ((again.where(kept), stored.where(kept)), (again.where(redone), fresh.where(redone)),
                      (enrich.enrich_movements(again, tables, aliases, CFG), again)):
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_last_release_with_its_changes_is_the_current_one(spark):
    enriched = queries.enrich_movements(spark, f"{data_root()}/sf0.001").dropDuplicates(["movement_id"]).checkpoint()
    store = SnapshotTable(spark, new_work_dir(spark, "releases"))
    first = releases.publish(enriched.where("movement_id % 5 <> 0"), store)
    assert {r["action"] for r in first.select("action").distinct().collect()} == {"new"}
    last = store.read()
    later = enriched.where("movement_id % 5 <> 1").withColumn(
        "zone_attr_id", F.when(F.col("movement_id") % 5 != 2, F.col("zone_attr_id")))
    diff = releases.publish(later, store).checkpoint()
    assert {r["action"] for r in diff.select("action").distinct().collect()} == {"new", "changed", "withdrawn"}
    applied = last.join(diff, "movement_id", "left_anti").unionByName(diff.where("action <> 'withdrawn'").drop("action"))
    assert applied.exceptAll(store.read()).isEmpty() and store.read().exceptAll(applied).isEmpty()
    assert releases.publish(later, store).isEmpty()


def test_at_most_one_class_and_valid_implies_classified(spark):
    out = job.enriched_frame(spark, f"{data_root()}/sf0.001")
    n_flags = sum(F.coalesce(F.col(f"is_{c}"), F.lit(0)) for c in CLASS_NAMES)
    assert out.where(n_flags > 1).count() == 0
    for c in CLASS_NAMES:
        assert out.where((F.col(f"is_valid_{c}") == 1) & F.col(f"is_{c}").isNull()).count() == 0


def test_dump_rows_share_their_ore_waste_label(spark):
    out = job.enriched_frame(spark, f"{data_root()}/sf0.001").where(
        (F.col("required") == 1) & F.col("dump_id").isNotNull())
    spread = out.groupBy("dump_id").agg(F.countDistinct("ore_waste_attr_id").alias("n"),
                                        F.count("ore_waste_attr_id").alias("k"), F.count(F.lit(1)).alias("all"))
    assert spread.where((F.col("n") > 1) | ((F.col("k") > 0) & (F.col("k") < F.col("all")))).count() == 0


def test_plan_has_no_python_udf_nested_loop_or_cartesian_join(spark):
    out = enrich.enriched_columns(job.enriched_frame(spark, f"{data_root()}/sf0.001"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    plan = buf.getvalue()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan, banned
    assert plan.count("ShuffledHashJoin") + plan.count("SortMergeJoin") <= 1


@pytest.mark.parametrize("again", [False, True])
def test_generated_methods_are_small_enough_for_the_jvm_to_compile(spark, tmp_path, again):
    tables = Tables.load(spark, f"{data_root()}/sf0.001")
    feed = tables.haul_movements
    if again:  # on its own stored table, with new deliveries
        enrich.enrich_movements(feed, tables, tables.location_aliases, CFG).write.parquet(str(tmp_path / "stored"))
        stored = spark.read.parquet(str(tmp_path / "stored"))
        released = stored.withColumn("required", F.when(class_is_valid(), 0).otherwise(F.col("required")))
        feed = released.unionByName(feed, allowMissingColumns=True)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows no code before it runs
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            enrich.enrich_movements(feed, tables, tables.location_aliases, CFG).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", buf.getvalue())]
    assert len(sizes) > 10 and max(sizes) <= 8000, sizes


def test_partitioning_and_row_order_do_not_matter(spark):
    root = f"{data_root()}/sf0.001"
    tables = Tables.load(spark, root)
    aliases = job.resolved_aliases(tables, CFG)
    base = enrich.enrich_movements(tables.haul_movements, tables, aliases, CFG)
    shuffled = tables.haul_movements.repartition(5, "source_location").orderBy(F.desc("movement_id"))
    other = enrich.enrich_movements(shuffled, tables.replace(haul_movements=shuffled), aliases, CFG)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_rows_not_flagged_change_only_in_missing_shift_fields(spark):
    root = f"{data_root()}/sf0.001"
    feed = Tables.load(spark, root).haul_movements
    out = job.enriched_frame(spark, root)
    out = enrich.enriched_columns(out).where(F.coalesce(F.col("required") == 1, F.lit(False)) == F.lit(False))
    kept = [c for c in feed.columns if c not in ("shift_date", "shift_name")]
    before = feed.where(F.coalesce(F.col("required") == 1, F.lit(False)) == F.lit(False))
    assert out.select(*kept).exceptAll(before.select(*kept)).count() == 0
    assert before.count() == out.count()
    for c in ("shift_date", "shift_name"):
        changed = out.select("movement_id", "loaded_at", F.col(c).alias("new")).join(
            before.select("movement_id", "loaded_at", F.col(c).alias("old")), ["movement_id", "loaded_at"])
        assert changed.where(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).count() == 0
    derived = ["dest_unit_id", "haul_equip_id", "shift_id", "zone_id", "ore_waste_attr_id", "is_mining"]
    assert out.where(F.coalesce(*[F.col(c) for c in derived]).isNotNull()).count() == 0


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", ["shift_date", "shift_id", "assign_scenario", "source_key", "clean_shot"])
def test_steps_of_the_feed_alone_read_only_the_feed(spark, name, tmp_path):
    (tmp_path / "haul_movements.parquet").symlink_to(f"{data_root()}/sf0.001/haul_movements.parquet")
    plan = _plan(getattr(queries, name)(spark, str(tmp_path)))
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("name", ["class_counts_by_shift", "unresolved_locations", "truck_loads_per_shift", "stockpile_balance"])
def test_reports_without_ore_and_waste_do_not_join_dumps(spark, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_root()}/sf0.001"))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_stale_values_take_one_scan(spark):
    assert _plan(queries.stale_prior_values(spark, f"{data_root()}/sf0.001")).count("haul_movements.parquet") == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dump_labels_take_no_shuffle_while_mixed_dumps_are_few(spark, folder):
    root = f"{data_root()}/{folder}"
    looked_up = queries.ore_waste_attr(spark, root)
    plan = _plan(looked_up)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and "hashpartitioning" not in plan
    # Without room for a single dump all movements are joined to theirs, with the same result.
    i = job.load_inputs(spark, root)
    joined = enrich.enrich_frame(i.tables.haul_movements, i.tables, i.aliases, dataclasses.replace(CFG, broadcast_bytes=-1), prep=i.prep)
    assert "ShuffledHashJoin" in _plan(joined) or "SortMergeJoin" in _plan(joined) or "hashpartitioning" in _plan(joined)
    joined = joined.select(*looked_up.columns)
    assert looked_up.exceptAll(joined).isEmpty() and joined.exceptAll(looked_up).isEmpty()
