"""Stockpile tracing and tonnes, against a plain replay of every pile and hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG as CFG
from orepass.operators import stockpiles
from orepass.plans import material
from orepass.sources.schemas import HAUL_PAYLOADS, SITE_UNITS

# Units 1 to 3 are stockpiles, 4 is an ore block and 5 a hopper.
UNITS = [(1, "A", 6, None), (2, "B", 33, None), (3, "C", 41, None), (4, "ORE", 4, None), (5, "HOP", 20, None)]
MOVES = "movement_id long, record_ts timestamp_ntz, source_unit_id long, dest_unit_id long"


def replay(moves):
    """Every pile as a queue, load by load."""
    piles, came_from, out = defaultdict(deque), {}, {}
    for m, _, source, dest in sorted((m for m in moves if m[1]), key=lambda m: (m[1], m[0])):
        if source in (1, 2, 3):
            came_from[m] = piles[source].popleft() if piles[source] else None
            at, hops = came_from[m], int(came_from[m] is not None)
            while at in came_from:
                at, hops = came_from[at], hops + int(came_from[at] is not None)
            out[m] = (source, came_from[m], at, hops)
        if dest in (1, 2, 3):
            piles[dest].append(m)
    return out


def trace(spark, moves):
    taken = stockpiles.taken_loads(spark.createDataFrame(moves, MOVES), spark.createDataFrame(UNITS, SITE_UNITS), CFG)
    rows = stockpiles.trace_loads(taken).collect()
    assert len(rows) == len({r["movement_id"] for r in rows})
    return {r["movement_id"]: tuple(r)[1:] for r in rows}


def test_traces_equal_a_replay_of_every_pile(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 3, 1)
    for mostly_from in (1, 4):  # piles that run empty, and piles that grow
        moves = []
        for i in range(1500):
            ts = None if rng.random() < 0.02 else start + dt.timedelta(minutes=rng.randrange(6000))
            source = rng.choice([1, 2, 3, 4, None, mostly_from])
            moves.append((i, ts, source, rng.choice([1, 2, 3, 5, None])))
        want = replay(moves)
        assert max(w[3] for w in want.values()) > 3
        assert trace(spark, moves) == want


def test_traces_of_odd_moves(spark):
    t = dt.datetime(2024, 3, 1, 7)
    # A load moved within one pile, ties in time, and a pile asked for loads while empty.
    moves = [(1, t, 1, 5), (2, t, 4, 1), (3, t, 1, 1), (4, t, 1, 2), (5, t, 2, 5), (6, t, 2, 5), (7, None, 4, 2)]
    assert trace(spark, moves) == {
        1: (1, None, None, 0), 3: (1, 2, 2, 1), 4: (1, 3, 2, 2), 5: (2, 4, 2, 3), 6: (2, None, None, 0)}
    assert trace(spark, []) == {}


def test_crusher_feed_counts_under_where_it_was_mined(spark):
    day = dt.date(2024, 3, 1)
    moves = spark.createDataFrame([
        (1, day, None, 4, 70, 11), (2, day, 9, 6, None, 99), (3, day, 9, 4, 70, 11), (4, day, 9, 6, None, 99),
        (5, day, 9, None, None, None), (6, None, 9, 5, 71, 12)],
        "movement_id long, shift_date date, crusher_unit_id long, _src_type int, _src_pit long, source_category_id long")
    traces = spark.createDataFrame([(2, 1), (4, None)], "movement_id long, origin_movement_id long")
    t = dt.datetime(2024, 3, 1, 7)
    weights = [(1, 2, t, Decimal(100)), (2, 2, t, Decimal("90.5")), (3, 2, t + dt.timedelta(hours=1), None),
               (4, 3, t, Decimal(10)), (5, None, t, Decimal(7)), (6, 77, t, Decimal(7))]
    got = material.crusher_feed_by_origin(moves, traces, spark.createDataFrame(weights, HAUL_PAYLOADS), CFG).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (day, 9, 70, 11, 2, 2, Decimal("100.5000")), (day, 9, None, None, 2, 0, None), (None, 9, None, 12, 1, 0, None)], key=str)


def test_weighing_again_replaces_the_weight(spark):
    t = dt.datetime(2024, 3, 1, 7)
    rows = spark.createDataFrame([(1, 5, t, Decimal(10)), (2, 5, t, Decimal(11)), (3, 5, t, None)], HAUL_PAYLOADS)
    assert [tuple(r) for r in material.load_weights(rows.union(rows)).collect()] == [(5, Decimal("11.0000"))]
    assert material.load_weights(rows.where(F.col("weighing_id") == 3)).isEmpty()
