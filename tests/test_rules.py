"""Hand-built cases for the enrichment rules, including odd rows.

All names, ids and codes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG as CFG
from orepass.operators import locations, staging
from orepass.plans import enrich
from tests.helpers import make_tables, movement

UNITS = [
    (1, "OP-A", 1, None), (10, "PIT-1", 2, 1), (20, "BN-1", 3, 10),
    (100, "GC_P01_B01_HG00001", 4, 20), (101, "GC_P01_B01_LG00002", 4, 20),
    (200, "SP-ROM-014", 6, None), (201, "sp-rom-014 ", 7, None),
    (50, "PLANT", 9, None), (300, "HOP-1", 20, 50), (301, "CR-2", 8, 50), (302, "CR-1", 8, 50),
    (400, "HOP-ORPHAN", 20, None), (600, "AC-1", 33, None), (601, "OPF-1", 12, None),
]
ALIASES = [("OLD-ROM", "SP-ROM-014"), ("old-rom ", "CR-1"), ("OLD-ROM", "SP-ROM-014")]
MATRIX = [("GC", "XH", "HG", "HG"), ("gc", "XH", "ZZ$1", None), ("GC", "HG", "HG", "SU"),
          ("GC", "XL", "LG", "LG"), ("SB", "XH", "MG", "MG")]
LABELS = [
    (11, 1, "Source Category", "HG", "High grade"), (12, 1, "Source Category", "LG", "Low grade"),
    (21, 2, "Destination Category", "hg ", None), (71, 7, "Class", "SM", None),
    (141, 14, "Zone", "zone a", None), (151, 15, "OreWaste", "Ore", None),
    (152, 15, "OreWaste", "Waste ", None), (300, 3, "Loader", "ex0041", None),
]
UNIT_ATTRS = [(100, 1, "Designated Category", 1, "HG"), (101, 1, "Designated Category", 2, "LG"),
              (200, 1, "designated category ", 1, "hg")]
EQUIPMENT = [
    (7000, "DT01", 1, [(1, " +0040001 "), (2, "n/a")]),
    (7001, "dt01", 1, [(1, "40001")]),
    (7002, "EX0041", 2, [(1, "n/a"), (1, "40100")]),
    (7003, "DT02", 1, None),
]
TYPE_ATTRS = [(2, 1, 1, "sm"), (2, 2, 9, "Heavy")]
RANGE_ITEMS = [(1, 1, 19, 1), (2, 1, 19, 1), (3, 1, 19, 0), (4, 1, 18, 1)]
MEASURES = [
    (10, 1, 10, 35, Decimal("0")), (11, 1, 10, 36, Decimal("100")),
    (20, 2, 10, 35, Decimal("50.5")), (21, 2, 10, 36, Decimal("200")),
    (30, 3, 10, 35, Decimal("0")), (31, 3, 10, 36, Decimal("1000")),
    (40, 4, 10, 35, Decimal("0")), (41, 4, 10, 36, Decimal("1000")),
]
ZONES = [(10, 7, 5, "Zone A"), (20, 7, 3, "Zone C"), (30, 7, 1, "Zone X"), (40, 7, 1, "Zone X")]
SHIFTS = [(1, "Day"), (2, "Night"), (2, "Late")]
T0 = dt.datetime(2024, 1, 2, 8, 0)


def run(spark, rows):
    t = make_tables(
        spark, haul_movements=rows, site_units=UNITS, location_aliases=ALIASES, spotting_matrix=MATRIX,
        target_labels=LABELS, unit_attributes=UNIT_ATTRS, equipment=EQUIPMENT,
        equipment_type_attrs=TYPE_ATTRS, range_items=RANGE_ITEMS, shot_measures=MEASURES,
        measure_zones=ZONES, shift_types=SHIFTS,
    )
    found = locations.discover_aliases(t.haul_movements, t.location_aliases, t.site_units, CFG)
    aliases = locations.append_aliases(t.location_aliases, found)
    frame = enrich.enrich_frame(t.haul_movements, t, aliases, CFG)
    return {r["movement_id"]: r for r in frame.collect()}


def test_location_names_aliases_and_spotting(spark):
    rows = [
        movement(1, source_location="sp-rom-014 ", dest_location="OLD-ROM", record_ts=T0),
        movement(2, source_location=" SP-ROM-014", dest_location="CR-1"),
        movement(3, source_site="Granite Creek", source_location="GC_P01_B01_XH00001"),
        movement(4, source_site="Granite Creek 2", source_location="GC_P01_B01_XH00001"),
        movement(5, source_site="granite creek ", source_location="XH_a_b_xh1"),
        movement(6, source_site="Granite Creek", source_location="a_b_XH"),
        movement(7, required=0, source_unit_id=-1, spotted_location="kept", source_location="SP-ROM-014"),
        movement(8, required=None, source_unit_id=-2, source_location="SP-ROM-014"),
        movement(9, source_location="OLD-ROM", dest_location="HOP-1"),
        movement(10, source_location="SP-ROM-014~7", dest_location="hop-orphan"),
        movement(11, source_location=None, dest_location=None),
    ]
    r = run(spark, rows)
    assert r[1]["source_unit_id"] == 200 and r[1]["dest_unit_id"] == 200
    assert r[2]["source_unit_id"] is None and r[2]["dest_unit_id"] is None
    assert r[3]["spotted_location"] == "GC_P01_B01_HG00001" and r[3]["source_unit_id"] == 100
    assert r[4]["spotted_location"] is None and r[4]["source_unit_id"] is None
    assert r[5]["spotted_location"] == "HG_a_b_HG1"
    assert r[6]["spotted_location"] is None
    assert (r[7]["source_unit_id"], r[7]["spotted_location"]) == (-1, "kept")
    assert r[8]["source_unit_id"] == -2 and r[8]["dest_unit_id"] is None
    assert r[9]["source_unit_id"] == 200 and r[9]["dest_unit_id"] == 300 and r[9]["crusher_unit_id"] == 301
    assert r[10]["source_unit_id"] == 200 and r[10]["dest_unit_id"] == 400 and r[10]["crusher_unit_id"] is None
    assert r[11]["source_unit_id"] is None and r[11]["spotted_location"] is None


def test_discovered_aliases_need_a_known_unit(spark):
    t = make_tables(spark, site_units=UNITS + [(999, "", 6, None)], location_aliases=ALIASES, haul_movements=[
        movement(1, source_location="SP-ROM-014~2", dest_location="sp-rom-014~2 "),
        movement(2, required=0, source_location="NOWHERE~1", dest_location="~NORTH"),
        movement(3, source_location="OLD-ROM~x"),
    ])
    got = locations.discover_aliases(t.haul_movements, t.location_aliases, t.site_units, CFG).collect()
    assert sorted((r["alias"], r["unit_name"]) for r in got) == [("SP-ROM-014~2", "SP-ROM-014"), ("~NORTH", "")]


def test_equipment_needs_name_and_feed_number(spark):
    rows = [
        movement(1, haul_name="DT01", haul_feed_id=40001, load_name="ex0041 ", load_feed_id=40100, record_ts=T0),
        movement(2, haul_name="DT01", haul_feed_id=40002, load_name="EX0041", load_feed_id=None),
        movement(3, haul_name="DT02", haul_feed_id=40001),
        movement(4, required=0, haul_name="DT01", haul_feed_id=40001),
    ]
    r = run(spark, rows)
    assert r[1]["haul_equip_id"] == 7000
    assert (r[1]["load_equip_id"], r[1]["load_attr_id"], r[1]["class_attr_id"]) == (7002, 300, 71)
    assert r[2]["haul_equip_id"] is None and r[2]["load_equip_id"] is None and r[2]["load_attr_id"] is None
    assert r[3]["haul_equip_id"] is None and r[4]["haul_equip_id"] is None


@pytest.mark.parametrize("shot,clean,zone", [
    ("100", "100", 3), ("0", "0", 5), ("201", "201", None), ("123456", "123456", None),
    ("000300", "000300", 5), ("1.5", "1.5", None), ("abc", None, None), (" 45", " 45", 5),
    ("$5", None, None), ("", None, None), ("-", None, None), ("1e2", "1e2", None), (None, None, None),
])
def test_shot_cleaning_and_dig_zone(spark, shot, clean, zone):
    r = run(spark, [movement(1, source_location="GC_P01_B01_HG00001", shot=shot)])[1]
    assert r["source_unit_id"] == 100
    assert r["shot"] == clean
    assert r["zone_id"] == zone
    assert r["zone_attr_id"] == (141 if zone == 5 else None)


def test_ore_waste_is_shared_by_the_dump(spark):
    rows = [
        movement(1, dump_id=1, source_site="Granite Creek", source_location="GC_P01_B01_XH00001"),
        movement(2, dump_id=1, source_location="GC_P01_B01_LG00002"),
        movement(3, dump_id=None, source_location="GC_P01_B01_HG00001"),
        movement(4, dump_id=2, source_location="GC_P01_B01_LG00002"),
        movement(5, dump_id=2, required=0, source_location="GC_P01_B01_HG00001"),
        movement(6, dump_id=3, source_location="HOP-1"),
    ]
    r = run(spark, rows)
    assert (r[1]["ore_waste"], r[2]["ore_waste"]) == ("Waste", "Waste")
    assert r[1]["ore_waste_attr_id"] == r[2]["ore_waste_attr_id"] == 152
    assert r[3]["ore_waste"] == "Ore" and r[3]["ore_waste_attr_id"] is None
    assert r[4]["ore_waste_attr_id"] == 151 and r[5]["ore_waste_attr_id"] is None
    assert r[6]["ore_waste"] is None and r[6]["ore_waste_attr_id"] is None


def test_shift_boundaries_and_names(spark):
    rows = [
        movement(1, record_ts=dt.datetime(2024, 1, 2, 5, 59, 59)),
        movement(2, record_ts=dt.datetime(2024, 1, 2, 6, 0, 0)),
        movement(3, record_ts=dt.datetime(2024, 1, 2, 18, 0, 0)),
        movement(4, record_ts=None),
        movement(5, required=0, record_ts=T0, shift_name="OLD", shift_date=dt.date(2020, 1, 1)),
    ]
    r = run(spark, rows)
    assert (r[1]["shift_date"], r[1]["shift_id"], r[1]["shift_name"]) == (dt.date(2024, 1, 1), 2, "Late")
    assert (r[2]["shift_date"], r[2]["shift_id"], r[2]["shift_name"]) == (dt.date(2024, 1, 2), 1, "Day")
    assert r[3]["shift_id"] == 2
    assert (r[4]["shift_date"], r[4]["shift_id"], r[4]["shift_name"]) == (None, None, None)
    assert (r[5]["shift_date"], r[5]["shift_name"], r[5]["shift_id"]) == (dt.date(2020, 1, 1), "OLD", None)


def test_classes_validity_and_scenario(spark):
    full = dict(haul_name="DT01", haul_feed_id=40001, load_name="EX0041", load_feed_id=40100, record_ts=T0)
    rows = [
        movement(1, source_location="GC_P01_B01_HG00001", dest_location="SP-ROM-014", is_active=0, **full),
        movement(2, source_location="GC_P01_B01_HG00001", dest_location="HOP-1", is_active=7, scenario_id=9),
        movement(3, source_location="SP-ROM-014", dest_location="SP-ROM-014", is_active=1, **full),
        movement(4, source_location="AC-1", dest_location="OPF-1", haul_name="DT01", haul_feed_id=40001,
                 record_ts=T0, source_key="K4"),
    ]
    r = run(spark, rows)
    assert (r[1]["is_mining"], r[1]["is_valid_mining"], r[1]["scenario_id"]) == (1, 1, 6)
    assert (r[2]["is_direct_feed"], r[2]["is_valid_direct_feed"], r[2]["scenario_id"]) == (1, None, 9)
    assert (r[3]["is_rehandle"], r[3]["is_valid_rehandle"], r[3]["scenario_id"]) == (1, 1, 1)
    assert (r[4]["is_ac_to_opf"], r[4]["is_valid_ac_to_opf"], r[4]["source_key"]) == (1, 1, "K4")
    assert r[1]["source_key"] == "ODS Trucking 1"
    assert r[1]["source_category_id"] == 11 and r[1]["dest_category_id"] == 21
    for row in r.values():
        flags = [row[f"is_{c}"] for c in ("mining", "direct_feed", "rehandle", "reclaim", "ac_rehandle", "ac_to_opf")]
        assert sum(1 for f in flags if f == 1) <= 1


def test_staging_keeps_latest_delivery_with_stable_ties(spark):
    early, late = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 11)
    rows = [
        movement(1, loaded_at=early, dump_id=5), movement(1, loaded_at=late, dump_id=7),
        movement(1, loaded_at=late, dump_id=None), movement(1, loaded_at=late, dump_id=None),
        movement(2, loaded_at=early, shot="b"), movement(2, loaded_at=early, shot="a"),
    ]
    t = make_tables(spark, haul_movements=rows)
    once = staging.latest_deliveries(t.haul_movements)
    got = {r["movement_id"]: r for r in once.collect()}
    assert len(got) == 2 and once.count() == 2
    assert got[1]["loaded_at"] == late and got[1]["dump_id"] is None
    assert got[2]["shot"] == "a"
    assert sorted(map(tuple, staging.latest_deliveries(once).collect())) == sorted(map(tuple, once.collect()))
    newer = t.haul_movements.where(F.col("loaded_at") == late)
    merged = staging.merge_latest(staging.latest_deliveries(newer), t.haul_movements)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, once.collect()))


def test_empty_feed_gives_empty_result_with_all_columns(spark):
    t = make_tables(spark, site_units=UNITS)
    out = enrich.enrich_movements(t.haul_movements, t, t.location_aliases, CFG)
    assert out.count() == 0 and len(out.columns) == 44
