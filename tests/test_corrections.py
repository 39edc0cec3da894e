"""Recomputing only what a correction of master data touches gives the table of a full rerun."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG as CFG
from orepass.operators import locations, staging
from orepass.plans import corrections, enrich
from orepass.session import new_work_dir
from orepass.sources.snapshots import SnapshotTable
from orepass.sources.tables import Tables
from tests.conftest import data_root


def _names(t: Tables) -> Tables:
    return t.replace(
        site_units=t.site_units.withColumn("name", F.when(F.col("unit_id") % 40 == 3, F.concat("name", F.lit("x"))).otherwise(F.col("name"))),
        equipment=t.equipment.where(F.col("equip_id") % 9 != 0))


def _zones_and_spotting(t: Tables) -> Tables:
    return t.replace(
        shot_measures=t.shot_measures.withColumn("quantity", F.when(F.col("measure_id") % 5 == 0, F.col("quantity") + 3).otherwise(F.col("quantity")).cast("decimal(18,4)")),
        spotting_matrix=t.spotting_matrix.where(F.col("original") != "HG"),
        unit_attributes=t.unit_attributes.where(F.col("unit_id") % 11 != 0))


def _labels(t: Tables) -> Tables:
    other = F.when(F.col("attr_id") == CFG.target_ore_waste_attr, F.col("label_id") + 100_000).otherwise(F.col("label_id"))
    return t.replace(target_labels=t.target_labels.withColumn("label_id", other))


def _shifts(t: Tables) -> Tables:
    return t.replace(shift_types=t.shift_types.withColumn("name", F.concat(F.lit("Old "), "name")))


def _aliases(t: Tables):
    found = locations.discover_aliases(t.haul_movements, t.location_aliases, t.site_units, CFG)
    return locations.append_aliases(t.location_aliases, found)


@pytest.mark.parametrize("folder, spoil", [("sf0.001", _names), ("odd", _zones_and_spotting), ("odd", _labels), ("odd", _shifts), ("odd", lambda t: t)])
def test_equals_a_full_rerun(spark, folder, spoil):
    t = Tables.load(spark, f"{data_root()}/{folder}")
    staged = staging.latest_deliveries(t.haul_movements).checkpoint()
    after = t.replace(haul_movements=staged)
    before = spoil(after)
    run = lambda x: enrich.enrich_movements(staged, x, _aliases(x), CFG)
    stored = SnapshotTable(spark, new_work_dir(spark, "corrections-test"))
    first = spark.read.parquet(stored.write(run(before)))
    changes = corrections.rerun_affected(staged, stored, before, _aliases(before), after, CFG).checkpoint()
    whole = run(after).checkpoint()
    updated = stored.read()
    assert updated.count() == whole.count() and updated.exceptAll(whole).isEmpty()
    want = corrections.value_changes(first, whole)
    assert changes.exceptAll(want).isEmpty() and want.exceptAll(changes).isEmpty()
    assert len(stored.versions()) == 2
    assert changes.isEmpty() == (before is after)


def test_untouched_movements_are_left_out(spark):
    t = Tables.load(spark, f"{data_root()}/sf0.001")
    staged = staging.latest_deliveries(t.haul_movements).checkpoint()
    after = t.replace(haul_movements=staged)
    prep = enrich.prepare(after, _aliases(after), CFG)
    stored = enrich.enriched_columns(enrich.enrich_frame(staged, after, after.location_aliases, CFG, prep=prep)).checkpoint()
    truck = stored.where("haul_equip_id is not null and required = 1").groupBy("haul_equip_id").count().orderBy("count").first()["haul_equip_id"]
    gone = after.replace(equipment=after.equipment.where(F.col("equip_id") != truck))
    found = corrections.affected_movements(stored, enrich.prepare(gone, _aliases(gone), CFG), prep, CFG)
    own = stored.where(F.col("haul_equip_id") == truck)
    dumps = stored.join(own.select("dump_id").distinct(), "dump_id", "left_semi")
    want = {r[0] for r in own.select("movement_id").union(dumps.select("movement_id")).collect()}
    got = [r[0] for r in found.collect()]
    assert set(got) == want and len(got) == len(want) < stored.count() / 2
