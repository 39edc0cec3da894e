"""Releases to the receiving system: the valid movements, and what changed since the last release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.operators.classify import class_is_valid
from orepass.sources.snapshots import SnapshotTable

# What the receiving system is sent of each movement.
RELEASED_COLUMNS = [
    "source_key", "scenario_id", "shift_date", "shift_id", "source_unit_id", "dest_unit_id", "crusher_unit_id",
    "haul_equip_id", "load_equip_id", "load_attr_id", "class_attr_id", "source_category_id", "dest_category_id",
    "zone_attr_id", "ore_waste_attr_id",
]


def release(enriched: DataFrame) -> DataFrame:
    """The movements fit for release. `enriched` has one row per movement_id."""
    return enriched.where(class_is_valid()).select("movement_id", *RELEASED_COLUMNS)


def changes(last: DataFrame, current: DataFrame) -> DataFrame:
    """Movements that are new, changed or withdrawn between two releases.

    Values are the current ones, and for withdrawn movements the last ones.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("movement_id", F.struct(*RELEASED_COLUMNS).alias(name))

    both = side(last, "last").join(side(current, "current"), "movement_id", "full")
    action = F.when(F.col("last").isNull(), "new").when(F.col("current").isNull(), "withdrawn").otherwise("changed")
    return both.where(~F.col("last").eqNullSafe(F.col("current"))).select(
        "movement_id", action.alias("action"), F.coalesce("current", "last").alias("r")).select("movement_id", "action", "r.*")


def publish(enriched: DataFrame, releases: SnapshotTable) -> DataFrame:
    """Store the next release and return its changes against the one before (all new if it is the first)."""
    last = releases.read() if releases.versions() else None
    current = enriched.sparkSession.read.parquet(releases.write(release(enriched)))
    return changes(current.limit(0) if last is None else last, current)
