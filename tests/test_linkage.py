"""Equipment meant by names and numbers that match none, against brute force and spoiled pairs."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG as CFG
from orepass.functions.text import fold
from orepass.operators.equipment import feed_values
from orepass.plans import linkage
from orepass.sources.schemas import TABLE_SCHEMAS
from orepass.sources.tables import read_table
from tests.conftest import data_root

ROWS = "role string, equip_name string, feed_id int, movements long"


def one_apart(a, b):
    if a is None or b is None or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def level(a, b):
    return 0 if a is not None and a == b else 1 if one_apart(a, b) else 2


def test_agreements_equal_all_pairs(spark):
    rng = random.Random(5)
    names = ["", "a", "ab", "ba", "aab", "abb", "abab", "baba", "a much longer name"]
    items = [(i, rng.choice(names).upper() + " " * (i % 2), 1,
              None if i % 7 == 0 else [(1, str(rng.randrange(8, 30))), (1, "n/a"), (2, "5")]) for i in range(40)]
    rows = list({(rng.choice(["haul", "load"]), rng.choice([*names, None]), rng.choice([None, *range(8, 30)])): 2 for _ in range(60)})
    rows = [(*r, 2) for r in rows]
    equipment = spark.createDataFrame(items, TABLE_SCHEMAS["equipment"])
    got = linkage.agreements(spark.createDataFrame(rows, ROWS), equipment, CFG).collect()
    assert len(got) == len(rows)
    for r in got:
        want, first = Counter(), {}
        for i, name, _, comments in items:
            numbers = [v for c, v in comments or [] if c == 1 and v != "n/a"]
            number = None if r["feed_id"] is None else str(r["feed_id"])
            way = level(r["equip_name"], name.rstrip().lower()), min([level(number, v) for v in numbers], default=2)
            want[way] += 1
            first[way] = min(i, first.get(way, i))
        for i, way in enumerate(linkage.WAYS):
            assert (r[f"n{i}"], r[f"first{i}"]) == (want[way], first.get(way)), (r, way)


def test_spoiled_names_and_numbers_find_their_item(spark):
    """The spoiled names and numbers are made up from the stored ones."""
    rng = random.Random(9)
    equipment = read_table(spark, f"{data_root()}/sf0.1", "equipment")
    pairs = feed_values(equipment, CFG).where("feed_number is not null").join(
        equipment.select("equip_id", fold("name").alias("name")), "equip_id").select("equip_id", "name", F.col("feed_number")).collect()
    by_name, by_number = Counter(p[1] for p in pairs), Counter(p[2] for p in pairs)
    alone = [p for p in pairs if by_name[p[1]] == 1 and by_number[p[2]] == 1]
    assert len(alone) > 20
    names, numbers, meant = {r["n"] for r in equipment.select(fold("name").alias("n")).collect()}, set(by_number), {}
    for item, name, number in alone:
        at = rng.randrange(len(name))
        other = next(n for c in rng.sample("0123456789xyz", 13) if (n := name[:at] + c + name[at + 1:]) not in names)
        meant["haul", other, number] = ("name", item)
        meant["haul", name, next(n for n in iter(lambda: rng.randrange(99_999), None) if n not in numbers)] = ("number", item)
    unknown = [("load", f"hired {i}", 500_000 + i, 1) for i in range(40)]
    rows = spark.createDataFrame([(*k, 3) for k in meant] + unknown, ROWS)
    right, seen = Counter(), Counter(how for how, _ in meant.values())
    for r in linkage.equipment_matches(rows, equipment, CFG).collect():
        key = r["role"], r["equip_name"], r["feed_id"]
        assert 0 <= r["probability"] <= 1
        if key in meant:
            right[meant[key][0]] += r["equip_id"] == meant[key][1]
        else:
            assert r["equip_id"] is None
    assert all(right[how] >= 0.9 * seen[how] for how in ("name", "number")), (right, seen)


def test_matches_without_rows_or_equipment(spark):
    none, no_items = spark.createDataFrame([], ROWS), spark.createDataFrame([], TABLE_SCHEMAS["equipment"])
    assert linkage.equipment_matches(none, no_items, CFG).isEmpty()
    row = spark.createDataFrame([("haul", "dt1", None, 4), ("haul", None, None, 9)], ROWS)
    assert [tuple(r) for r in linkage.equipment_matches(row, no_items, CFG).collect()] == [("haul", "dt1", None, 4, None, 0.0)]
