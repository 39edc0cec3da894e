"""Columns corrected together, against a count over all sets of columns."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

from orepass.plans import queries
from orepass.plans.redeliveries import _delivered_again, corrections_together
from orepass.sources.schemas import HAUL_MOVEMENTS
from tests.conftest import data_root
from tests.helpers import movement


def test_sets_equal_a_count_over_all_sets_of_columns(spark):
    rng, start = random.Random(4), dt.datetime(2024, 3, 1)
    fields = ["dump_id", "shot", "is_active", "source_site", "spotted_location"]  # first, middle and last columns of the table
    rows, changes = [], []
    for m in range(80):
        at, state = start, dict.fromkeys(fields)
        for i in range(rng.randrange(1, 7)):
            new = dict(state)
            for group in rng.sample([["dump_id", "shot"], ["is_active"], ["source_site"], ["spotted_location", "shot"]], rng.randrange(3)):
                for c in group:
                    new[c] = rng.choice([None, 1, 2]) if c in ("dump_id", "is_active") else rng.choice([None, "", "x"])
            changed = {c for c in fields if new[c] != state[c]}
            if i and changed:
                changes.append(changed)
            at, state = at + dt.timedelta(hours=rng.choice([1, 9, 40])), new
            rows += [movement(m, loaded_at=at, **new)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    count = {s: sum(set(s) <= c for c in changes) for k in range(1, 6) for s in combinations(fields, k)}
    want = {}
    for s, n in count.items():
        if len(s) > 1 and n and not any(set(s) < set(t) and m == n for t, m in count.items()):
            want[frozenset(s)] = (n, n / (len(changes) * math.prod(count[c,] / len(changes) for c in s)))
    got = {frozenset(r["columns"]): r for r in corrections_together(spark.createDataFrame(rows, HAUL_MOVEMENTS)).collect()}
    assert got.keys() == want.keys() and len(want) > 3
    for s, (n, lift) in want.items():
        assert got[s]["corrections"] == n and math.isclose(got[s]["lift"], lift)


def test_only_deliveries_of_movements_that_came_again_are_compared(spark):
    later = dt.datetime(2024, 3, 9)
    rows = [movement(1), movement(1), movement(2), movement(2, loaded_at=later, shot="7", is_active=1), movement(3)]
    feed = spark.createDataFrame(rows, HAUL_MOVEMENTS)
    for limit in (1 << 20, 0):  # the ids broadcast, and joined with a shuffle
        assert [r["movement_id"] for r in _delivered_again(feed, limit).collect()] == [2, 2]
        assert [(set(r["columns"]), r["corrections"]) for r in corrections_together(feed, limit).collect()] == [({"shot", "is_active"}, 1)]


def test_feeds_without_corrections_have_no_sets(spark):
    once = [movement(1), movement(1), movement(1, loaded_at=dt.datetime(2024, 3, 9)), movement(2, shot="7")]
    assert corrections_together(spark.createDataFrame(once, HAUL_MOVEMENTS)).isEmpty()
    assert corrections_together(spark.createDataFrame([], HAUL_MOVEMENTS)).isEmpty()


def test_sets_of_odd_tables(spark):
    assert queries.corrections_together(spark, f"{data_root()}/odd").where("corrections < 1 or lift <= 0 or size(columns) < 2").isEmpty()
