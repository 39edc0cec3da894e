"""Which truck or loader was meant by a name and feed number that match none.

Every such row and item agree in some way: the name is equal, similar (one character apart) or different, and so
is the number. How much each way counts is learnt by expectation maximisation: a row means at most one item, so
that ways of agreeing which rows share with many items are told from those that single one out. Only pairs that
share a name, a number or all but one character of a name are ever formed; no other pair can be a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.text import fold
from orepass.operators.equipment import feed_values

_EQUAL, _SIMILAR, _DIFFERENT = range(3)
# Name and number; rows that agree fully with an item have matched it already.
WAYS = [(_EQUAL, _SIMILAR), (_EQUAL, _DIFFERENT), (_SIMILAR, _EQUAL), (_SIMILAR, _SIMILAR), (_SIMILAR, _DIFFERENT), (_DIFFERENT, _EQUAL)]
_KEY = ["role", "equip_name", "feed_id"]


def _one_apart(a: Column, b: Column) -> Column:
    return F.coalesce(F.levenshtein(a, b, 1) >= 0, F.lit(False))


def _shortened(name: Column) -> Column:
    """A name, and the name without each of its characters: names one character apart share one of these."""
    return F.array_distinct(F.concat(F.array(name), F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.overlay(name, F.lit(""), i, F.lit(1)))))


def agreements(rows: DataFrame, equipment: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """The rows with, for way `i` of agreeing, the number of such items (`n<i>`) and the smallest id (`first<i>`)."""
    numbers = feed_values(equipment, cfg).where("feed_number is not null").groupBy("equip_id").agg(F.collect_set("feed_number").alias("numbers"))
    items = equipment.select("equip_id", fold("name").alias("item")).join(numbers, "equip_id", "left").checkpoint(eager=True)
    longest = items.agg(F.max(F.length("item"))).first()[0] or 0
    by_name = rows.where(F.length("equip_name") <= longest + 1).withColumn("part", F.explode(_shortened(F.col("equip_name")))).join(
        items.withColumn("part", F.explode(_shortened(F.col("item")))), "part").where(_one_apart(F.col("equip_name"), F.col("item"))).drop("part").distinct()
    by_number = rows.join(items.withColumn("number", F.explode("numbers")), F.col("feed_id") == F.col("number")).where(
        ~_one_apart(F.col("equip_name"), F.col("item"))).drop("number")
    name = F.when(F.col("equip_name") == F.col("item"), _EQUAL).when(_one_apart(F.col("equip_name"), F.col("item")), _SIMILAR).otherwise(_DIFFERENT)
    number = F.when(F.array_contains("numbers", F.col("feed_id").cast("bigint")), _EQUAL).when(
        F.exists("numbers", lambda n: _one_apart(n.cast("string"), F.col("feed_id").cast("string"))), _SIMILAR).otherwise(_DIFFERENT)
    pairs = by_name.unionByName(by_number).select(*rows.columns, "equip_id", name.alias("name"), number.alias("number"))
    is_way = [(F.col("name") == a) & (F.col("number") == b) for a, b in WAYS]
    return pairs.unionByName(rows, allowMissingColumns=True).groupBy(*_KEY).agg(
        F.max("movements").alias("movements"),
        *[F.count_if(w).alias(f"n{i}") for i, w in enumerate(is_way)],
        *[F.min(F.when(w, F.col("equip_id"))).alias(f"first{i}") for i, w in enumerate(is_way)])


def learn_odds(found: DataFrame, items: int, rounds: int = 50) -> list[float]:
    """For each way of agreeing, the odds that a row means such an item rather than none of them all."""
    ways = range(len(WAYS))
    alike = found.groupBy(*[f"n{i}" for i in ways]).agg(F.count("*").alias("rows")).checkpoint(eager=True)
    total = alike.agg(F.sum("rows"), *[F.sum(F.col("rows") * F.col(f"n{i}")) for i in ways]).first()
    rows, pairs = total[0] or 0, [n or 0 for n in total[1:]]
    matched = [rows / 2 / len(WAYS) if n else 0.0 for n in pairs]  # a first guess, the same for every way
    odds = [0.0] * len(WAYS)
    for _ in range(rounds if rows else 0):
        # One pair and one row more than were seen keep all odds finite.
        others = [(max(0.0, n - m) + 1) / (rows * items + 1) for n, m in zip(pairs, matched)]
        unmatched = max(0.0, rows - sum(matched)) + 1
        before, odds = odds, [m / unmatched / items / u for m, u in zip(matched, others)]
        if max(abs(a - b) for a, b in zip(before, odds)) <= 1e-4 * max(odds):
            break
        weights = [F.col(f"n{i}") * F.lit(odds[i]) for i in ways]
        matched = [x or 0.0 for x in alike.agg(*[F.sum(F.col("rows") * w / (1 + sum(weights))) for w in weights]).first()]
    return odds


def equipment_matches(rows: DataFrame, equipment: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Per row of `unresolved_equipment`, the item most probably meant (NULL if none is more likely than not) and its probability.

    Rows with neither a name nor a number are left out. Of equally likely items the smallest id is named.
    """
    found = agreements(rows.where("equip_name is not null or feed_id is not null"), equipment, cfg).checkpoint(eager=True)
    odds = learn_odds(found, max(1, equipment.count()))
    all_odds = 1 + sum(F.col(f"n{i}") * F.lit(o) for i, o in enumerate(odds))
    best = F.array_max(F.array(*[
        F.when(F.col(f"n{i}") > 0, F.struct((F.lit(o) / all_odds).alias("p"), (-F.col(f"first{i}")).alias("id"))) for i, o in enumerate(odds)]))
    likely = found.select(*_KEY, "movements", best.alias("best"))
    return likely.select(*_KEY, "movements", F.when(F.col("best.p") > 0.5, -F.col("best.id")).alias("equip_id"),
                         F.coalesce("best.p", F.lit(0.0)).alias("probability"))
