"""Master-data checks: alias conflicts and usage, spelling suggestions, the spotting matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.text import fold


def alias_conflicts(aliases: DataFrame, units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Folded aliases that point to more than one folded unit name, with the unit chosen."""
    pairs = aliases.select(fold("alias").alias("alias"), fold("unit_name").alias("unit_key")).distinct()
    u = units.select(fold("name").alias("unit_key"), "unit_id")
    return (
        pairs.join(u, "unit_key", "left")
        .groupBy("alias")
        .agg(
            F.countDistinct("unit_key").cast("bigint").alias("unit_names"),
            F.countDistinct("unit_id").cast("bigint").alias("units_reached"),
            F.min("unit_id").alias("chosen_unit_id"),
        )
        .where(F.col("unit_names") >= 2)
    )


def alias_usage(aliases: DataFrame, movements: DataFrame, units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Each stored alias pair: copies, required source and destination matches, unit exists.

    The feed is first reduced to counts per folded name (pre-aggregated per
    task), so the alias table joins one row per name.
    """
    req = movements.where(F.col("required") == 1)
    src = req.groupBy(fold("source_location").alias("k")).agg(F.count(F.lit(1)).alias("source_matches"))
    dst = req.groupBy(fold("dest_location").alias("k")).agg(F.count(F.lit(1)).alias("dest_matches"))
    names = units.select(fold("name").alias("uk")).distinct().withColumn("unit_exists", F.lit(True))
    pairs = aliases.groupBy("alias", "unit_name").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    pairs = pairs.withColumns({"k": fold("alias"), "uk": fold("unit_name")})
    out = (
        pairs.join(src, "k", "left")
        .join(dst, "k", "left")
        .join(names, "uk", "left")
    )
    return out.select(
        "alias", "unit_name", "copies",
        F.coalesce("source_matches", F.lit(0)).cast("bigint").alias("source_matches"),
        F.coalesce("dest_matches", F.lit(0)).cast("bigint").alias("dest_matches"),
        F.coalesce("unit_exists", F.lit(False)).alias("unit_exists"),
    )


def spotting_matrix_check(matrix: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Per folded (site, converted): distinct originals, the chosen one, and whether it converts."""
    rows = matrix.select(fold("site").alias("site"), fold("converted").alias("converted"), "original", "spotted")
    per = rows.groupBy("site", "converted").agg(
        F.countDistinct("original").cast("bigint").alias("originals"),
        F.min("original").alias("chosen_original"),
        F.count(F.when(F.col("spotted").isNull(), 1)).cast("bigint").alias("null_spotted"),
    )
    conv = rows.select(F.col("site").alias("c_site"), F.col("converted").alias("c_conv")).distinct().withColumn(
        "hit", F.lit(True)
    )
    joined = per.join(
        conv,
        (F.col("site") == F.col("c_site")) & (fold("chosen_original") == F.col("c_conv")),
        "left",
    )
    return joined.select(
        "site", "converted", "originals", "chosen_original",
        F.coalesce("hit", F.lit(False)).alias("original_is_converted"), "null_spotted",
    )


def _deletion_variants(s: F.Column, max_deletions: int = 2) -> F.Column:
    """Every string obtained from s by deleting at most two characters (deduplicated)."""
    n = F.length(s)

    def drop_at(t: F.Column, i: F.Column) -> F.Column:
        return F.concat(F.substring(t, 1, i - 1), F.substring(t, i + 1, 1 << 30))

    one = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: drop_at(s, i))
    one = F.when(n > 0, one).otherwise(F.array())
    out = F.array_union(F.array(s), one)
    if max_deletions >= 2:
        two = F.flatten(F.transform(one, lambda t: F.when(
            F.length(t) > 0,
            F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda j: drop_at(t, j)),
        ).otherwise(F.array())))
        out = F.array_union(out, two)
    return out


def alias_suggestions(unresolved: DataFrame, units: DataFrame, cfg: EnrichConfig,
                      max_distance: int = 2) -> DataFrame:
    """Unit names within edit distance 2 of unresolved location names.

    Candidate pairs are found exactly with deletion neighbourhoods: two strings
    within distance 2 share a string reachable from each by at most two
    deletions, so an equi-join on those variants finds every such pair without
    comparing all names with all names. A name longer than the longest unit
    name plus 2 cannot be within distance 2 of any unit, so it is skipped
    without generating variants. The exact distance is then checked per pair.
    """
    names = units.select(fold("name").alias("candidate")).distinct()
    longest = names.agg(F.max(F.length("candidate"))).scalar()
    locs = (
        unresolved.where(F.col("location").isNotNull())
        .select("location").distinct()
        .where(F.length("location") <= longest + max_distance)
    )
    lv = locs.select("location", F.explode(_deletion_variants(F.col("location"))).alias("v"))
    nv = names.select("candidate", F.explode(_deletion_variants(F.col("candidate"))).alias("v"))
    pairs = lv.join(nv, "v").select("location", "candidate").distinct()
    return pairs.select(
        "location", "candidate", F.levenshtein("location", "candidate").cast("int").alias("distance")
    ).where(F.col("distance") <= max_distance)
