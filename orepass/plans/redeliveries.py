"""What redeliveries of movements correct."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orepass.config import DEFAULT_CONFIG
from orepass.operators.lookup import sized_broadcast
from orepass.operators.staging import latest_deliveries
from orepass.session import checkpoint_root

_AT_ONCE = 6  # columns taken out of a set in one step, so that it gives at most 64 rows
_PARTS = 8


def _delivered_again(feed: DataFrame, broadcast_bytes: int) -> DataFrame:
    """The deliveries of movements that arrived at more than one moment; no others can hold a correction.

    Only ids and times are shuffled to find these movements, and whole rows only if they are too many to broadcast.
    Then the deliveries of one movement are spread over `_PARTS` parts.
    """
    checkpoint_root(feed.sparkSession)
    times = feed.groupBy("movement_id").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    again = times.where("first < last").select("movement_id").checkpoint(eager=True)
    small = sized_broadcast(again, broadcast_bytes)
    if small is not again:
        return feed.join(small, "movement_id", "left_semi")
    parts = again.select("movement_id", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("_part"))
    spread = feed.withColumn("_part", F.pmod(F.xxhash64("loaded_at"), F.lit(_PARTS)).cast("int"))
    return spread.join(parts, ["movement_id", "_part"], "left_semi").drop("_part")


def _corrections(feed: DataFrame, columns: list[str], broadcast_bytes: int) -> DataFrame:
    """`changed, n`: how many deliveries differ from the one before in exactly the columns whose bits are set.

    Deliveries are compared within a day, and the first of each day with the last of the day before it, so that no
    task needs all deliveries of a movement.
    """
    row = F.struct("loaded_at", *columns).alias("now")
    one = latest_deliveries(_delivered_again(feed, broadcast_bytes), each=(F.col("loaded_at"),))
    in_day = Window.partitionBy("movement_id", "day").orderBy("now.loaded_at")
    placed = one.select("movement_id", F.to_date("loaded_at").alias("day"), row).select(
        "movement_id", "now", F.lag("now").over(in_day).alias("was"), F.lead("now").over(in_day).isNull().alias("last"))
    ends = placed.where("was is null or last").select("now", F.col("was").isNull().alias("first"), F.lag("now").over(
        Window.partitionBy("movement_id").orderBy("now.loaded_at")).alias("was"))
    pairs = placed.select("now", "was").unionByName(ends.where("first").select("now", "was"))
    bits = [F.when(F.col(f"now.{c}").eqNullSafe(F.col(f"was.{c}")), 0).otherwise(1 << i).cast("long") for i, c in enumerate(columns)]
    changed = sum(bits[1:], bits[0])
    return pairs.where("was is not null").select(changed.alias("changed")).where("changed != 0").groupBy("changed").agg(F.count("*").alias("n"))


def _superset_sums(sets: DataFrame, width: int) -> DataFrame:
    """For every part of the sets `changed` of `width` columns, the sum of `n` over the sets that hold it."""
    for low in range(0, width, _AT_ONCE):
        some = (1 << min(_AT_ONCE, width - low)) - 1
        kept = F.expr(f"filter(sequence(0L, {some}L), k -> (shiftright(changed, {low}) & k) = k)")
        part = F.col("changed").bitwiseAND(F.lit(~(some << low))).bitwiseOR(F.shiftleft("kept", low))
        sets = sets.select("changed", "n", F.explode(kept).alias("kept")).groupBy(part.alias("changed")).agg(F.sum("n").alias("n"))
    return sets


def corrections_together(feed: DataFrame, broadcast_bytes: int = DEFAULT_CONFIG.broadcast_bytes) -> DataFrame:
    """`columns, corrections, lift`: sets of two or more columns that redeliveries correct together.

    A correction is a delivery that differs from the movement's delivery before it; of deliveries at one moment,
    only the one that staging would keep counts. `corrections` counts those that change all columns of the set,
    maybe with others. `lift` is that number over the one expected if columns were corrected independently.
    A set is left out if a larger one has as many corrections, which then says more.
    """
    columns = [c for c in feed.columns if c not in ("movement_id", "loaded_at")]
    sets = _superset_sums(_corrections(feed, columns, broadcast_bytes), len(columns)).checkpoint(eager=True)
    # One row for the empty set, which all corrections hold, and one for each column.
    alone = {r["changed"]: r["n"] for r in sets.where(F.bit_count("changed") <= 1).collect()}
    total = alone.get(0, 0)
    members = F.array_compact(F.array(*[F.when(F.col("changed").bitwiseAND(F.lit(1 << i)) != 0, F.struct(
        F.lit(c).alias("name"), F.lit(1 << i).cast("long").alias("bit"),
        F.lit(math.log(alone[1 << i] / total) if alone.get(1 << i) else 0.0).alias("share"))) for i, c in enumerate(columns)]))
    named = sets.withColumn("members", members)
    smaller = F.explode(F.transform("members.bit", lambda bit: F.col("changed").bitwiseXOR(bit)))
    larger = named.select(smaller.alias("changed"), "n").groupBy("changed").agg(F.max("n").alias("more"))
    expected = F.exp(F.aggregate("members.share", F.lit(0.0), lambda a, b: a + b)) * F.lit(total)
    return named.join(larger, "changed", "left").where((F.size("members") > 1) & (F.col("n") > F.coalesce("more", F.lit(0)))).select(
        F.col("members.name").alias("columns"), F.col("n").alias("corrections"), (F.col("n") / expected).alias("lift"))
