"""Truck spells kept over a stream with late and corrected deliveries, against a plain run over the latest ones."""

from __future__ import annotations

import datetime as dt
import random

from orepass.session import new_work_dir
from orepass.sources.schemas import TABLE_SCHEMAS
from orepass.streaming import feed as streams
from tests.helpers import movement

EQUIPMENT = [(71, "T1", 1, [(1, "1")]), (72, "T2", 1, [(1, "2")])]


def plain_spells(deliveries):
    latest = {}
    for d in sorted(deliveries, key=lambda d: d["loaded_at"]):
        latest[d["movement_id"]] = d
    out = []
    for number, truck in ((1, 71), (2, 72)):
        times = sorted(d["record_ts"] for d in latest.values() if d["haul_feed_id"] == number and d["record_ts"])
        spell = []
        for t in times:
            if spell and t - spell[-1] > dt.timedelta(minutes=60):
                out.append((truck, spell[0], spell[-1], len(spell)))
                spell = []
            spell.append(t)
        if spell:
            out.append((truck, spell[0], spell[-1], len(spell)))
    return sorted(out)


def test_spells_equal_a_plain_run_after_every_stop(spark):
    rng, start = random.Random(4), dt.datetime(2024, 3, 1, 12)
    deliveries = []
    for i in range(400):  # corrected deliveries move loads to other times and trucks
        truck = rng.choice([1, 1, 2, 3])
        deliveries.append(dict(movement_id=rng.randrange(250), loaded_at=start + dt.timedelta(days=9, seconds=i), haul_name=f"t{truck}", haul_feed_id=truck,
                               record_ts=None if rng.random() < 0.03 else start + dt.timedelta(minutes=rng.randrange(1600))))
    rng.shuffle(deliveries)
    landing, work = new_work_dir(spark, "spells-landing"), new_work_dir(spark, "spells")
    equipment = spark.createDataFrame(EQUIPMENT, TABLE_SCHEMAS["equipment"])
    for part, upto in enumerate((200, 390, 400)):
        seen = deliveries[:upto]
        rows = [movement(d["movement_id"], **{k: v for k, v in d.items() if k != "movement_id"}) for d in seen[(0, 200, 390)[part]:]]
        repeated = rows + rows[:5]
        spark.createDataFrame(repeated, TABLE_SCHEMAS["haul_movements"]).repartition(2).write.parquet(f"{landing}/part={part}")
        days = streams.run_truck_spells(spark, landing, equipment, work, max_files_per_trigger=1)
        got = sorted(map(tuple, streams.read_truck_spells(spark, days).collect()))
        assert got == plain_spells(seen)
    assert any(a.date() != b.date() for _, a, b, _ in got)
