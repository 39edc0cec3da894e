"""Scores of truck routes, against a plain model and with odd routes among regular ones."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from orepass.config import DEFAULT_CONFIG as CFG
from orepass.plans import queries
from orepass.plans.routes import unusual_routes
from tests.conftest import data_root

SCHEMA = "movement_id long, haul_equip_id long, shift_date date, record_ts timestamp_ntz, source_unit_id long, dest_unit_id long"


def plain_scores(loads) -> dict:
    routes = defaultdict(list)
    for m, truck, day, at, source, dest in loads:
        if None not in (truck, day, at, source, dest):
            routes[truck, day].append((at, m, source, dest))
    drives = {}
    for r, stops in routes.items():
        stops.sort()
        drives[r] = Counter((True, s, d) for _, _, s, d in stops) + Counter((False, a[3], b[2]) for a, b in zip(stops, stops[1:]))
    out = {}
    for r, own in drives.items():
        rest = sum((c for other, c in drives.items() if other != r), Counter())
        scores = {}
        for kind, a, b in own:
            count = lambda fits: sum(n for d, n in rest.items() if d[0] == kind and fits(d))
            anywhere = max(count(lambda d: d[2] == b), 0.5) / max(count(lambda d: True), 1)
            scores[kind, a, b] = math.log10((rest[kind, a, b] + anywhere) / (count(lambda d: d[1] == a) + 1))
        out[r] = (own.total(), sum(n * scores[d] for d, n in own.items()) / own.total(), min(scores.values()), scores)
    return out


def test_scores_equal_a_plain_model_and_odd_routes_come_first(spark):
    rng, start, loads = random.Random(6), dt.datetime(2024, 3, 1), []
    for truck in range(8):
        for day in range(4):
            for i in range(rng.randrange(1, 12)):
                at = start + dt.timedelta(days=day, minutes=20 * rng.randrange(i + 1))
                source = 10 + truck % 2
                loads.append((len(loads), truck, at.date(), at, source, rng.choice([20, 20, 21]) + 10 * (truck % 2)))
    for i in range(6):  # one truck goes back and forth between places of both halves, and to one of its own
        at = start + dt.timedelta(days=9, hours=i)
        loads.append((1000 + i, 3, at.date(), at, 10, 99 if i == 5 else 31))
    odd = [(2000 + i, *(None if j == i else v for j, v in enumerate(loads[0][1:]))) for i in range(5)]
    got = unusual_routes(spark.createDataFrame(loads + odd, SCHEMA), CFG).collect()
    want = plain_scores(loads + odd)
    assert len(got) == len(want)
    for r in got:
        drives, score, least, scores = want[r["haul_equip_id"], r["shift_date"]]
        assert r["drives"] == drives and math.isclose(r["score"], score, abs_tol=1e-12)
        assert math.isclose(scores[r["loaded"], r["from_unit_id"], r["to_unit_id"]], least, abs_tol=1e-12)
    assert min(got, key=lambda r: r["score"])["shift_date"] == dt.date(2024, 3, 10)
    assert unusual_routes(spark.createDataFrame([], SCHEMA), CFG).isEmpty()


def test_routes_of_odd_tables(spark):
    got = queries.unusual_routes(spark, f"{data_root()}/odd").checkpoint()
    assert not got.isEmpty() and got.where("score is null or score > 0 or drives < 1").isEmpty()
    assert got.count() == got.select("haul_equip_id", "shift_date").distinct().count()
