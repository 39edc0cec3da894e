"""Changes to reported shift dates, against a plain report of every day."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from orepass.operators.classify import CLASS_NAMES
from orepass.operators.staging import latest_deliveries
from orepass.plans import queries
from orepass.plans.restatements import shift_restatements
from orepass.sources.schemas import HAUL_MOVEMENTS
from tests.conftest import data_root
from tests.helpers import movement


def test_restatements_equal_plain_daily_reports(spark):
    rng, start = random.Random(8), dt.datetime(2024, 3, 1)
    deliveries = [dict(movement_id=rng.randrange(60), loaded_at=start + dt.timedelta(hours=i), required=rng.choice([1, 1, 1, 0, None]),
                       shift_date=rng.choice([None, dt.date(2024, 3, 1), dt.date(2024, 3, 2)]), is_active=rng.choice([0, 1])) for i in range(300)]
    want, loads, valid, latest = [], Counter(), Counter(), {}
    for day in sorted({d["loaded_at"].date() for d in deliveries}):
        before = dict(latest)
        latest.update({d["movement_id"]: d for d in deliveries if d["loaded_at"].date() == day})
        was, now = ({(m, d["shift_date"]) for m, d in state.items() if d["required"] == 1} for state in (before, latest))
        for shift in (None, dt.date(2024, 3, 1), dt.date(2024, 3, 2)):
            added, removed = sum(s == shift for _, s in now - was), sum(s == shift for _, s in was - now)
            good = sum(d["required"] == 1 and d["shift_date"] == shift and d["is_active"] for d in latest.values())
            loads[shift] += added - removed
            if added or removed or good != valid[shift]:
                want.append((shift, day, loads[shift], good, added, removed))
            valid[shift] = good
    feed = spark.createDataFrame([movement(d["movement_id"], **{k: v for k, v in d.items() if k != "movement_id"}) for d in deliveries], HAUL_MOVEMENTS)
    daily = latest_deliveries(feed.union(feed), each=(F.to_date("loaded_at"),))
    # The active flag stands for a valid load here.
    flags = {f"is_valid_{name}": F.col("is_active") if i == 0 else F.lit(None).cast("int") for i, name in enumerate(CLASS_NAMES)}
    got = shift_restatements(daily.withColumns(flags)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_last_reports_agree_with_the_staged_table(spark):
    root = f"{data_root()}/odd"
    got = queries.shift_restatements(spark, root).checkpoint()
    last = got.groupBy("shift_date").agg(F.max_by("loads", "report_date").alias("loads")).agg(F.sum("loads")).first()[0]
    assert last == queries.stage_movements(spark, root).where("required = 1").count() > 0
    assert got.where("valid_loads > loads or valid_loads < 0").isEmpty() and not got.where("valid_loads > 0").isEmpty()
