"""What stockpiles hold if their loads mix, against a plain replay of every load."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from orepass.config import DEFAULT_CONFIG as CFG
from orepass.operators.blending import stockpile_blend
from orepass.sources.schemas import SITE_UNITS

# Units 1 to 3 are stockpiles, 4 is an ore block and 5 a hopper.
UNITS = [(1, "A", 6, None), (2, "B", 33, None), (3, "C", 41, None), (4, "ORE", 4, None), (5, "HOP", 20, None)]
LOADS = "movement_id long, record_ts timestamp_ntz, source_unit_id long, dest_unit_id long, source_category_id long, payload_t decimal(18,4)"


def replay(loads):
    piles, held, out = defaultdict(lambda: defaultdict(float)), defaultdict(Decimal), {}
    for _, ts, source, dest, category, weight in sorted((m for m in loads if m[1] and m[5] and m[5] > 0), key=lambda m: (m[1], m[0])):
        day, moved, lacked = (ts - dt.timedelta(hours=6)).date(), {}, weight
        if source in (1, 2, 3):
            taken = min(weight, held[source])
            share = float(taken / held[source]) if held[source] else 0.0
            moved = {c: t * share for c, t in piles[source].items()}
            for c, t in moved.items():
                piles[source][c] -= t
            held[source] -= taken
            lacked -= taken
        if dest in (1, 2, 3):
            for c, t in (*moved.items(), (category, float(lacked))):
                piles[dest][c] += t
            held[dest] += weight
        for pile in {source, dest} & {1, 2, 3}:
            out[pile, day] = None
        for pile, d in out:
            if d == day:
                out[pile, d] = {c: t for c, t in piles[pile].items() if t >= 0.001}
    return {(pile, day, c): t for (pile, day), parts in out.items() for c, t in parts.items()}


def blend(spark, loads):
    got = stockpile_blend(spark.createDataFrame(loads, LOADS), spark.createDataFrame(UNITS, SITE_UNITS), CFG).collect()
    shares = defaultdict(float)
    for r in got:
        shares[r["stockpile_id"], r["shift_date"]] += r["share"]
    assert all(abs(s - 1) < 1e-3 for s in shares.values())
    found = {tuple(r)[:3]: r["tonnes"] for r in got}
    assert len(found) == len(got)
    return found


def same(got, want):
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_blend_equals_a_replay_of_every_load(spark):
    rng, start = random.Random(3), dt.datetime(2024, 3, 1)
    # Left apart, the small partitions cut the dates into several stretches each.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for mostly_from in (1, 4):  # piles that run empty, and piles that grow
            loads = []
            for i in range(1200):
                ts = None if rng.random() < 0.02 else start + dt.timedelta(minutes=rng.randrange(7000))
                weight = rng.choice([None, Decimal(0), Decimal(-3)]) if rng.random() < 0.05 else Decimal(rng.randrange(1, 3_000_000)) / 10_000
                loads.append((i, ts, rng.choice([1, 2, 3, 4, None, mostly_from]), rng.choice([1, 2, 3, 5, None]), rng.choice([11, 12, None]), weight))
            want = replay(loads)
            assert len(want) > 20
            same(blend(spark, loads), want)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_blend_of_odd_loads(spark):
    t, day = dt.datetime(2024, 3, 1, 7), dt.date(2024, 3, 1)
    # An empty pile asked for a load, a load moved within one pile, and one pile emptied on a later date.
    loads = [(1, t, 1, 2, 11, Decimal(10)), (2, t, 4, 1, 12, Decimal(30)), (3, t, 1, 1, 11, Decimal(40)),
             (4, t + dt.timedelta(days=2), 2, 5, 11, Decimal(10))]
    same(blend(spark, loads), {(2, day, 11): 10.0, (1, day, 12): 30.0, (1, day, 11): 10.0})
    assert blend(spark, []) == {}
