"""Building small input tables in tests."""

from __future__ import annotations

import datetime as dt

from orepass.sources.schemas import TABLE_SCHEMAS
from orepass.sources.tables import Tables

FEED_COLUMNS = [f.name for f in TABLE_SCHEMAS["haul_movements"].fields]


def movement(movement_id, **values):
    """One feed row; unnamed columns are NULL, required defaults to 1."""
    row = dict.fromkeys(FEED_COLUMNS)
    row.update(movement_id=movement_id, required=1, loaded_at=dt.datetime(2024, 3, 1, 12, 0))
    row.update(values)
    return tuple(row[c] for c in FEED_COLUMNS)


def make_tables(spark, **rows) -> Tables:
    """Tables from Python rows, each with its declared schema; missing tables are empty."""
    frames = {}
    for name, schema in TABLE_SCHEMAS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Tables(**frames)
