"""Bringing stored movements up to date after master data was corrected, without recomputing them all.

A movement can only change if a row of master data that it looks up has changed, or
if it shares a dump with such a movement, since a dump has one ore/waste label. The
prepared dimensions of before and after the correction are compared key by key. The keys
whose rows differ are few, so that one pass over the stored movements, with lookups
alone, finds the movements to recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.shifts import shift_number
from orepass.functions.text import fold
from orepass.operators import locations, spotting, zones
from orepass.operators.lookup import lookup, sized_broadcasts
from orepass.plans import enrich
from orepass.sources.schemas import ENRICHED_MOVEMENTS
from orepass.sources.snapshots import SnapshotTable
from orepass.sources.tables import Tables

# The lookup keys of each prepared dimension.
KEYS = {
    "locations": ["key"], "spot_originals": ["code_key"], "spot_verdicts": ["code_key"],
    "equipment": ["name_key", "feed_number"], "units": ["unit_id"], "zones": ["operation_id", "pit_id", "v"],
    "shifts": ["shift_id"],
}


def changed_keys(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose one row is new, gone or different."""
    def side(dim: DataFrame, name: str) -> DataFrame:
        return dim.select(*keys, F.struct(*[c for c in after.columns if c not in keys]).alias(name))

    both = side(before, "_before").join(side(after, "_after"), keys, "full")
    return both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(*keys)


def mark_affected(stored: DataFrame, before: enrich.Prepared, after: enrich.Prepared, cfg: EnrichConfig) -> DataFrame:
    """`stored`, the enriched table, with `touched`: whether the change from `before` to `after` can touch the movement.

    Rows are not shuffled for it, unless the dumps that hold both touched and other movements are too many to broadcast.
    """
    changed = sized_broadcasts({n: changed_keys(getattr(before, n), getattr(after, n), k) for n, k in KEYS.items()},
                               cfg.broadcast_bytes, materialize=True)
    req = F.coalesce(F.col("required") == 1, F.lit(False))
    when = lambda value: F.when(req, value)
    # Where the source lies; if its own row has changed, the movement counts as touched anyway.
    place = after.units.select("unit_id", F.col("operation_id").alias("_op"), F.col("pit_id").alias("_pit"))
    m = lookup(stored, place, {"unit_id": when(F.col("source_unit_id"))}, None)
    checks = [
        ("locations", when(fold("source_location"))), ("locations", when(fold("dest_location"))), ("locations", when(fold("spotted_location"))),
        ("spot_originals", F.when(req & locations.at_spot_site(F.col("source_site"), cfg), locations.spot_code_key(F.col("source_location"), cfg))),
        ("spot_verdicts", spotting.spotted_code_key(F.col("spotted_location"), F.col("source_site"), cfg)),
        ("equipment", when(fold("haul_name")), F.col("haul_feed_id").cast("bigint")),
        ("equipment", when(fold("load_name")), F.col("load_feed_id").cast("bigint")),
        ("units", when(F.col("source_unit_id"))), ("units", F.col("dest_unit_id")),
        ("zones", when(F.col("_op")), F.col("_pit"), zones.shot_lookup_value(F.col("shot"), cfg)),
        ("shifts", shift_number(F.col("record_ts"), cfg.day_start_hour, cfg.night_start_hour)),
    ]
    hits = [f"_hit{i}" for i in range(len(checks))]
    for hit, (name, *values) in zip(hits, checks):
        m = lookup(m, changed[name].withColumn(hit, F.lit(True)), dict(zip(KEYS[name], values)), None)
    same_labels = stored.sparkSession.range(1).select(
        before.ore_attr.eqNullSafe(after.ore_attr) & before.waste_attr.eqNullSafe(after.waste_attr)).first()[0]
    touched = F.coalesce(*hits, F.lit(False)) | (F.lit(not same_labels) & req & F.col("dump_id").isNotNull())
    m = m.select(*stored.columns, touched.alias("_own"))
    dumps = m.where("dump_id is not null").groupBy("dump_id").agg(F.max("_own").alias("_shared"), F.min("_own").alias("_all"))
    partly = dumps.where("_shared and not _all").select("dump_id", "_shared").checkpoint(eager=True)
    return enrich.with_dumps(m, partly, cfg).select(*stored.columns, F.coalesce(F.col("_shared"), F.col("_own")).alias("touched"))


def affected_movements(stored: DataFrame, before: enrich.Prepared, after: enrich.Prepared, cfg: EnrichConfig) -> DataFrame:
    """`movement_id` of the movements that `mark_affected` marks."""
    return mark_affected(stored, before, after, cfg).where("touched").select("movement_id")


def as_staged(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """The feed columns of stored movements, ready to be enriched again as if they came from `staged`.

    Enriching stored values again gives what the staged ones would give, but for a shift name that was filled
    in a movement that is not required: it is cleared, since shifts may have other names now.
    """
    unnamed = staged.where("shift_name is null and not coalesce(required = 1, false)").select("movement_id", F.lit(True).alias("_unnamed"))
    m = lookup(enrich.feed_columns(stored), unnamed, {"movement_id": F.col("movement_id")}, None)
    return m.withColumn("shift_name", F.when(F.col("_unnamed").isNull(), F.col("shift_name"))).drop("_unnamed")


def value_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """`movement_id, column_name, old_value, new_value`: every value that differs between two tables of the same movements."""
    columns = [c for c in old.columns if c != "movement_id"]
    both = old.select("movement_id", F.struct(*columns).alias("o")).join(new.select("movement_id", F.struct(*columns).alias("n")), "movement_id")
    differing = F.filter(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"o.{c}").cast("string").alias("old_value"), F.col(f"n.{c}").cast("string").alias("new_value"))
        for c in columns]), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return both.where(~F.col("o").eqNullSafe(F.col("n"))).select("movement_id", F.inline(differing))


def rerun_affected(staged: DataFrame, stored: SnapshotTable, before: Tables, before_aliases: DataFrame, after: Tables, cfg: EnrichConfig) -> DataFrame:
    """Recompute what a correction touches, write the result as the next version of `stored`, and return what changed.

    `staged` holds the movements that the stored version was made of, one row each; `before` with `before_aliases`
    is the master data it was made with, and `after` the corrected one. New aliases are learnt from the feed as always.
    """
    found = locations.discover_aliases(staged, after.location_aliases, after.site_units, cfg)
    aliases = locations.append_aliases(after.location_aliases, found)
    now = enrich.prepare(after, aliases, cfg)
    last = stored.read(ENRICHED_MOVEMENTS)
    marked = mark_affected(last, enrich.prepare(before, before_aliases, cfg), now, cfg)
    old = marked.where("touched").select(*last.columns).checkpoint(eager=True)
    again = as_staged(old, staged).checkpoint(eager=True)
    fresh = enrich.enriched_columns(enrich.enrich_frame(again, after, aliases, cfg, prep=now)).checkpoint(eager=True)
    stored.write(marked.where("not touched").select(*last.columns).unionByName(fresh))
    return value_changes(old, fresh)
