"""Shift assignment from the record time.

A shift day starts at `day_start_hour`: shift 1 covers [day_start, night_start)
and shift 2 the rest, and the shift date is the calendar date of the time minus
`day_start_hour` hours. Times carry no time zone. These are the site's roster
rules; pass other hours to the callers to change them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_date(ts: Column, day_start_hour: int = 6) -> Column:
    """Date of the shift day a time falls in; NULL for a NULL time."""
    return F.to_date(ts - F.make_dt_interval(hours=F.lit(day_start_hour)))


def shift_number(ts: Column, day_start_hour: int = 6, night_start_hour: int = 18) -> Column:
    """1 for the day shift, 2 for the night shift, NULL for a NULL time."""
    h = F.hour(ts)
    return (
        F.when(ts.isNull(), F.lit(None).cast("int"))
        .when((h >= day_start_hour) & (h < night_start_hour), F.lit(1))
        .otherwise(F.lit(2))
    )
