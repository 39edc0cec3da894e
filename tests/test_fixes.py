"""The ranking of fixes against a plain greedy loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orepass.plans import fixes, job, queries
from tests.conftest import data_root


def plain_ranking(sets: list[tuple[frozenset, int]]) -> list[tuple]:
    left, out = list(sets), []
    todo = {f for s, _ in sets for f in s}
    while todo:
        def worth(f):
            return (-sum(n for s, n in left if s == {f}), -sum(n for s, n in left if f in s), f[0], f[1] or "", f[2] or 0)

        best = min(todo, key=worth)
        out.append((len(out) + 1, *best, -worth(best)[0]))
        todo.remove(best)
        left = [(s - {best}, n) for s, n in left if s != {best}]
    return out


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select("rank", "kind", "name", "number", "released").collect())


@pytest.mark.parametrize("seed", range(3))
def test_random_sets(spark, seed):
    rng = random.Random(seed)
    names = [("location", f"n{i}", None) for i in range(14)] + [("equipment", "t", i) for i in range(5)] + [("class_label", None, 3)]
    sets = {}
    for _ in range(40):
        sets[frozenset(rng.sample(names, rng.choice([1, 1, 2, 3])))] = rng.randrange(1, 9)
    rows = [(sorted(s, key=str), n) for s, n in sets.items()]
    df = spark.createDataFrame(rows, f"fixes array<{fixes._FIX}>, movements bigint").select(F.array_sort("fixes").alias("fixes"), "movements")
    assert _rows(fixes.rank_fixes(df)) == plain_ranking(list(sets.items()))


def test_held_movements_of_the_feed(spark):
    root = f"{data_root()}/sf0.001"
    enriched = job.row_frame(spark, root)
    sets = fixes.missing_fixes(enriched, queries.src.read_table(spark, root, "equipment")).checkpoint()
    plain = [(frozenset(tuple(f) for f in r["fixes"]), r["movements"]) for r in sets.collect()]
    assert {len(s) for s, _ in plain} >= {1, 2}
    assert _rows(fixes.rank_fixes(sets)) == plain_ranking(plain)
