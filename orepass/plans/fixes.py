"""Which master-data fixes release the most held movements.

A held movement is released once everything that it lacks is fixed, so the value of a fix
depends on those made before it. The order is greedy: next is always the fix that releases
the most movements at once. Movements are counted by the set of fixes that they lack.

A fix that movements only lack by itself has a value that no other fix changes. These, which are by
far the most, are ranked by sorting. Only the counts of sets that take several
fixes are gathered for the greedy choice, and its sequence is merged into the sorted ones.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orepass.functions.text import fold
from orepass.operators.classify import class_is_valid, movement_class
from orepass.operators.lookup import lookup
from orepass.operators.ranking import with_rank
from orepass.plans.reports import required

_NO_LOADER_NEEDED = ("reclaim", "ac_rehandle", "ac_to_opf")
_FIX = "struct<kind:string,name:string,number:bigint>"


def missing_fixes(enriched: DataFrame, equipment: DataFrame) -> DataFrame:
    """`fixes, movements`: held movements counted by the sorted set of fixes that they lack.

    Fixes are unresolved locations and equipment, and missing labels of loaders and of their types.
    Movements that no such fix can release are left out: without a shift, with a NULL name or feed
    number to be fixed, or between two known units that make no class.
    """
    held = required(enriched).where(~class_is_valid() & F.col("shift_id").isNotNull())
    loader = equipment.select("equip_id", fold("name").alias("_loader"), F.col("type_id").alias("_loader_type"))
    held = lookup(held.withColumn("_class", movement_class()), loader, {"equip_id": F.col("load_equip_id")}, None)
    none = F.lit(None)
    fix = lambda kind, name, number: F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"), number.cast("bigint").alias("number"))
    loaded = ~F.coalesce(F.col("_class").isin(*_NO_LOADER_NEEDED), F.lit(False))
    no, has = (lambda c: F.col(c).isNull()), (lambda c: F.col(c).isNotNull())
    fixes = F.array_sort(F.array_distinct(F.array_compact(F.array(
        F.when(no("source_unit_id"), fix("location", fold("source_location"), none)),
        F.when(no("dest_unit_id"), fix("location", fold("dest_location"), none)),
        F.when(no("haul_equip_id"), fix("equipment", fold("haul_name"), F.col("haul_feed_id"))),
        F.when(loaded & no("load_equip_id"), fix("equipment", fold("load_name"), F.col("load_feed_id"))),
        F.when(loaded & has("load_equip_id") & no("load_attr_id"), fix("loader_label", F.col("_loader"), none)),
        F.when(loaded & has("load_equip_id") & no("class_attr_id"), fix("class_label", none, F.col("_loader_type")))))))
    unknown = lambda x: (x["kind"].isin("location", "equipment") & x["name"].isNull()) | ((x["kind"] == "equipment") & x["number"].isNull())
    fixable = F.col("_class").isNotNull() | no("source_unit_id") | no("dest_unit_id")
    return held.where(fixable).select(fixes.alias("fixes")).where((F.size("fixes") > 0) & ~F.exists("fixes", unknown)).groupBy("fixes").agg(
        F.count("*").alias("movements"))


def greedy_order(sets: list[tuple[list, int]]) -> list[tuple]:
    """(fix, released, lacking) in greedy order, for sets of fixes and the movements that lack them.

    Next is the fix with the greatest number released, then the greatest number that lack it, then the smallest.
    """
    missing = [len(s) for s, _ in sets]
    by_fix: dict = {}
    for i, (s, _) in enumerate(sets):
        for f in s:
            by_fix.setdefault(f, []).append(i)
    released = {f: sum(sets[i][1] for i in at if missing[i] == 1) for f, at in by_fix.items()}
    lacking = {f: sum(sets[i][1] for i in at) for f, at in by_fix.items()}
    key = lambda f: (-released[f], -lacking[f], f)
    heap, order, done = [key(f) for f in by_fix], [], set()
    heapq.heapify(heap)
    while heap:
        best = heapq.heappop(heap)
        f = best[2]
        if f in done or best != key(f):  # a newer entry of this fix is in the heap
            continue
        done.add(f)
        order.append((f, released[f], lacking[f]))
        for i in by_fix[f]:
            missing[i] -= 1
            rest = [g for g in sets[i][0] if g not in done]
            if missing[i] == 1:
                released[rest[0]] += sets[i][1]
                heapq.heappush(heap, key(rest[0]))
    return order


def rank_fixes(sets: DataFrame) -> DataFrame:
    """`rank, kind, name, number, released` of every fix in `sets` (`fixes, movements`)."""
    sets = sets.checkpoint(eager=True)
    each = sets.select(F.explode("fixes").alias("fix"), (F.size("fixes") == 1).alias("alone"), "movements")
    known = each.groupBy("fix").agg(F.min("alone").alias("alone"), F.sum("movements").alias("released"))
    alone = known.where("alone").select("fix", "released", F.struct(-F.col("released"), -F.col("released"), "fix").alias("turn"), F.lit(0).alias("step"))
    # Sets of single fixes that also stand in larger sets count for those.
    shared = known.where("not alone").select(F.array("fix").alias("fixes"))
    several = sets.where(F.size("fixes") > 1).unionByName(sets.join(shared, "fixes", "left_semi"))
    plain = lambda f: (f["kind"], f["name"] or "", f["number"] if f["number"] is not None else -1)
    rows, names = [], {}
    collected = several.collect()
    for r in collected:
        names.update((plain(f), f) for f in r["fixes"])
    turn = None
    for step, (f, released, lacking) in enumerate(greedy_order([([plain(f) for f in r["fixes"]], r["movements"]) for r in collected])):
        # A fix comes after all others that are better than the worst one before it in its own sequence.
        turn = max(turn, (-released, -lacking, f)) if turn else (-released, -lacking, f)
        rows.append((names[f], released, (turn[0], turn[1], names[turn[2]]), step))
    chosen = sets.sparkSession.createDataFrame(rows, T.StructType.fromDDL(f"fix {_FIX}, released bigint, turn struct<a:bigint,b:bigint,fix:{_FIX}>, step int"))
    both = alone.select("fix", "released", F.col("turn").cast(chosen.schema["turn"].dataType).alias("turn"), "step").unionByName(chosen)
    return with_rank(both, "rank", F.col("turn"), F.col("step")).select(F.col("rank").cast("int"), "fix.*", "released")
