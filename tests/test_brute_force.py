"""Queries without reference SQL, checked against brute-force versions in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG as CFG
from orepass.functions.text import fold
from orepass.plans import checks, queries
from orepass.operators import units
from tests.conftest import data_root
from tests.helpers import make_tables


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_unit_tree_paths_against_a_walk(spark):
    # Made-up tree with an orphan parent link, a two-unit cycle and a self loop.
    rows = [(1, "a", 1, None), (2, "b", 2, 1), (3, "c", 3, 2), (4, "d", 4, 3), (5, "e", 4, 99),
            (6, "f", 1, 7), (7, "g", 1, 6), (8, "h", 1, 8), (9, "i", 1, 6)]
    t = make_tables(spark, site_units=rows)
    got = {r["unit_id"]: (r["depth"], r["root_id"], r["path"], r["in_cycle"])
           for r in units.unit_tree_paths(t.site_units).collect()}
    parent = {u: p for u, _, _, p in rows}
    for u in parent:
        path, node = [u], u
        while True:
            p = parent[node]
            if p is None or p not in parent:
                want = (len(path) - 1, node, path, False)
                break
            if p in path:
                want = (None, None, None, True)
                break
            path.append(p)
            node = p
        assert got[u] == want, u


def test_alias_suggestions_against_all_pairs(spark):
    # Made-up unit and location names, including long, empty and non-ASCII ones.
    names = ["SP-ROM-014", "sp-rom-015", "HOP-1", "CR", "ÉTANG-1", "x" * 40, ""]
    t = make_tables(spark, site_units=[(i, n, 6, None) for i, n in enumerate(names)])
    locs = ["sp-rom-14", "hop-12", "cr", "c", "etang-1", "étang-1", "zzzzzz", "x" * 39, "ab", None]
    unresolved = spark.createDataFrame([(v,) for v in locs], "location string")
    got = {(r["location"], r["candidate"]): r["distance"]
           for r in checks.alias_suggestions(unresolved, t.site_units, CFG).collect()}
    folded = {n.lower().rstrip(" ") for n in names}
    want = {}
    for loc in {v for v in locs if v is not None}:
        for c in folded:
            d = levenshtein(loc, c)
            if d <= 2:
                want[(loc, c)] = d
    assert got == want


def test_approximate_distinct_trucks_within_tolerance(spark):
    root = f"{data_root()}/sf0.01"
    got = {r["record_date"]: r["trucks"] for r in queries.approx_distinct_trucks_per_day(spark, root).collect()}
    feed = spark.read.parquet(f"{root}/haul_movements.parquet").where(
        F.col("record_ts").isNotNull() & F.col("haul_name").isNotNull())
    exact = {r["d"]: r["n"] for r in feed.groupBy(F.to_date("record_ts").alias("d"))
             .agg(F.countDistinct(fold("haul_name")).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approximate_shot_quantiles_within_rank_tolerance(spark):
    root = f"{data_root()}/sf0.01"
    got = {r["pit_id"]: r for r in queries.approx_shot_quantiles(spark, root).collect()}
    enriched = queries._enriched(spark, root).where(F.col("required") == 1)
    anc = queries.unit_ancestors(spark, root).withColumnRenamed("unit_id", "source_unit_id")
    first5 = F.substring("shot", 1, 5)
    v = F.when(first5.rlike(r"^ *[+-]?[0-9]+ *\z"), F.trim(first5).try_cast("bigint"))
    rows = enriched.join(anc, "source_unit_id").where(F.col("pit_id").isNotNull()).select("pit_id", v.alias("v"))
    values = defaultdict(list)
    for r in rows.where(F.col("v").isNotNull()).collect():
        values[r["pit_id"]].append(r["v"])
    assert got.keys() == values.keys()
    for pit, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[pit]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == got[pit][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_overlapping_ranges_against_all_pairs(spark):
    # Made-up ranges: nested, touching at an end, far apart, reversed, on another pit, and very wide.
    from decimal import Decimal as D

    from orepass.operators import zones

    rows = [(1, 10, 11, 1, 5, D("0"), D("63.5"), 1), (2, 20, 21, 1, 5, D("63.5"), D("64"), 1),
            (3, 30, 31, 1, 5, D("10"), D("500"), 2), (4, 40, 41, 1, 5, D("900"), D("901"), None),
            (5, 50, 51, 1, 5, D("70"), D("60"), 1), (6, 60, 61, 1, 6, D("0"), D("1000"), 1),
            (7, 70, 71, 1, 5, D("-130"), D("-1"), None), (8, 80, 81, 1, 5, D("-1"), D("0"), None),
            (9, 90, 91, 1, 5, D("100"), D("999999999999"), 1), (9, 90, 92, 1, 5, D("62.5"), D("5000000"), 1),
            (10, 94, 95, 1, 5, D("-99999999999999"), D("99999999999999.9999"), 3),
            (11, 96, 97, 1, 5, D("4999999.5"), D("70000000"), 3)]
    cols = "item_id bigint, start_measure_id bigint, end_measure_id bigint, operation_id bigint, " \
           "pit_id bigint, lo decimal(18,4), hi decimal(18,4), zone_id bigint"
    ranges = spark.createDataFrame(rows, cols)
    got = sorted((r["item_a"], r["item_b"], float(r["overlap_lo"]), float(r["overlap_hi"]), r["same_zone"])
                 for r in zones.overlapping_dig_ranges(ranges).collect())
    want = []
    for a in rows:
        for b in rows:
            if a[:3] < b[:3] and a[3:5] == b[3:5] and max(a[5], b[5]) <= min(a[6], b[6]):
                want.append((a[0], b[0], float(max(a[5], b[5])), float(min(a[6], b[6])),
                             a[7] is not None and a[7] == b[7]))
    assert got == sorted(want)


def test_unit_tree_paths_on_a_deep_chain(spark):
    # A made-up chain 300 links deep with a branch and a long cycle hanging off it.
    rows = [(0, "n0", 1, None)] + [(i, f"n{i}", 1, i - 1) for i in range(1, 301)]
    rows += [(1000 + i, f"c{i}", 1, 1000 + (i + 1) % 50) for i in range(50)] + [(2000, "t", 1, 1000)]
    t = make_tables(spark, site_units=rows)
    got = {r["unit_id"]: r for r in units.unit_tree_paths(t.site_units).collect()}
    assert got[300]["depth"] == 300 and got[300]["root_id"] == 0
    assert got[300]["path"] == list(range(300, -1, -1))
    assert got[0]["depth"] == 0 and got[0]["path"] == [0]
    assert all(got[1000 + i]["in_cycle"] and got[1000 + i]["path"] is None for i in range(50))
    assert got[2000]["in_cycle"]


def test_unit_tree_paths_on_shipped_units_against_a_walk(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root()}/sf0.01/site_units.parquet")
            .select("unit_id", "parent_id").collect()]
    parent = dict(rows)
    got = {r["unit_id"]: (r["depth"], r["root_id"], r["path"], r["in_cycle"])
           for r in queries.unit_tree_paths(spark, f"{data_root()}/sf0.01").collect()}
    assert len(got) == len(rows)
    for u in parent:
        path, node, want = [u], u, None
        while want is None:
            p = parent[node]
            if p is None or p not in parent:
                want = (len(path) - 1, node, path, False)
            elif p in path:
                want = (None, None, None, True)
            else:
                path.append(p)
                node = p
        assert got[u] == want, u
