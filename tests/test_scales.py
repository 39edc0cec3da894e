"""Lasting shifts of weight readings are found, and none in steady ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from orepass.plans.scales import scale_shifts


def test_planted_shifts(spark):
    rng = random.Random(1)
    start = dt.datetime(2024, 3, 1)
    levels = {truck: [(0, 100.0)] for truck in range(40)}  # steady
    levels |= {100 + i: [(0, 100.0), (20 + i, 90.0 if i % 2 else 110.0)] for i in range(20)}
    levels[200] = [(0, 100.0), (30, 112.0), (60, 100.0)]
    rows = []
    for truck, steps in levels.items():
        for day in range(90):
            level = [w for since, w in steps if day >= since][-1]
            rows += [(truck, start + dt.timedelta(days=day, hours=rng.randrange(24)), rng.gauss(level, 7)) for _ in range(10)]
    rows += [(None, start, 1.0), (1, None, 1e9), (2, start, None)]  # odd rows count for nothing
    df = spark.createDataFrame(rows, "haul_equip_id bigint, record_ts timestamp_ntz, payload_t double")
    found = {}
    for r in scale_shifts(df).orderBy("shifted_on").collect():
        found.setdefault(r["haul_equip_id"], []).append(((r["shifted_on"] - start.date()).days, r["ratio"]))
    assert not [t for t in range(40) if t in found]
    for truck, steps in levels.items():
        if len(steps) > 1:
            got = found[truck]
            assert len(got) == len(steps) - 1
            for (day, ratio), (_, w0), (since, w1) in zip(got, steps, steps[1:]):
                assert abs(day - since) <= 3 and ratio == pytest.approx(w1 / w0, abs=0.03)
    assert scale_shifts(df.limit(0)).isEmpty()
