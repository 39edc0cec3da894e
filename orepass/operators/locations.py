"""Location names to unit ids: alias discovery, the name key table and spotting.

Feed location names are free text. A name resolves through the alias table,
then by its own name, and for sources finally by its "spotted" name, in which
a converted material code in an ore-block name is turned back into the
original code.

All matching runs on one prepared key table: one row per folded name with the
smallest unit reached through an alias and by name, for any unit type and for
allowed destination types. It is built from master data (and the alias pairs
found in the feed), so it is small, and every fact row probes it with a single
hash lookup per role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.text import code_of, fold, replace_ignore_case
from orepass.operators.lookup import sized_broadcast


def alias_candidates(movements: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Distinct candidate aliases of the feed: one row per folded name containing the delimiter.

    Every source and destination name of the form `name~suffix` (any row,
    required or not) is a candidate; its unit name is the text before the
    first delimiter. Candidates are reduced per folded alias to the smallest
    spelling before anything else, with partial aggregation, so a name repeated
    on a large share of rows costs one row per map task.
    """
    names = movements.select(
        F.explode(F.array(F.col("source_location"), F.col("dest_location"))).alias("alias")
    ).where(F.col("alias").isNotNull() & (F.instr(F.col("alias"), cfg.alias_delimiter) > 0))
    best = names.groupBy(fold("alias").alias("alias_key")).agg(F.min("alias").alias("alias"))
    return best.select(
        "alias_key",
        "alias",
        F.substring_index(F.col("alias"), cfg.alias_delimiter, 1).alias("unit_name"),
    )


def discover_aliases(movements: DataFrame, aliases: DataFrame, units: DataFrame,
                     cfg: EnrichConfig) -> DataFrame:
    """New stockpile aliases found in the feed: (alias, unit_name), one per folded alias.

    A candidate is kept when no stored alias row has the same folded alias and
    folded unit name, and some unit's folded name equals its folded unit name.
    """
    cand = alias_candidates(movements, cfg).withColumn("unit_key", fold("unit_name"))
    known = aliases.select(fold("alias").alias("alias_key"), fold("unit_name").alias("unit_key")).distinct()
    unit_keys = units.select(fold("name").alias("unit_key")).distinct()
    limit = cfg.broadcast_bytes
    kept = cand.join(sized_broadcast(known, limit), ["alias_key", "unit_key"], "left_anti").join(
        sized_broadcast(unit_keys, limit), "unit_key", "left_semi"
    )
    return kept.select("alias", "unit_name")


def append_aliases(aliases: DataFrame, discovered: DataFrame) -> DataFrame:
    """The alias table after one append of the discovered pairs."""
    return aliases.select("alias", "unit_name").unionByName(discovered.select("alias", "unit_name"))


def location_keys(aliases: DataFrame, units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Key table: one row per folded name with its smallest unit by alias and by name.

    Columns: key, alias_any, alias_dest, name_any, name_dest. `*_dest` only
    considers units of an allowed destination type (filtered before the
    smallest id is taken, so an alias to a disallowed type falls through).
    """
    u = units.select(fold("name").alias("unit_key"), "unit_id", "type_id")
    is_dest = F.col("type_id").isin(list(cfg.dest_types))
    pairs = aliases.select(fold("alias").alias("key"), fold("unit_name").alias("unit_key")).distinct()
    via_alias = pairs.join(u, "unit_key").select(
        "key",
        F.col("unit_id").alias("alias_any"),
        F.when(is_dest, F.col("unit_id")).alias("alias_dest"),
        F.lit(None).cast("bigint").alias("name_any"),
        F.lit(None).cast("bigint").alias("name_dest"),
    )
    by_name = u.select(
        F.col("unit_key").alias("key"),
        F.lit(None).cast("bigint").alias("alias_any"),
        F.lit(None).cast("bigint").alias("alias_dest"),
        F.col("unit_id").alias("name_any"),
        F.when(is_dest, F.col("unit_id")).alias("name_dest"),
    )
    cols = ["alias_any", "alias_dest", "name_any", "name_dest"]
    return via_alias.unionByName(by_name).groupBy("key").agg(*[F.min(c).alias(c) for c in cols])


def spot_originals(matrix: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Converted code (folded) to its original code at the spotting site: smallest original."""
    return (
        matrix.where(fold("site") == cfg.spot_matrix_site)
        .groupBy(fold("converted").alias("code_key"))
        .agg(F.min("original").alias("original"))
    )


def spot_rewrite_expr(source_location: Column, original: Column, cfg: EnrichConfig) -> Column:
    """The source name with every occurrence of its converted code replaced by `original`."""
    code = code_of(source_location, cfg.token_delimiter, cfg.code_token, cfg.code_length)
    return F.when(original.isNotNull(), replace_ignore_case(source_location, code, original))


def spot_code_key(source_location: Column, cfg: EnrichConfig) -> Column:
    return fold(code_of(source_location, cfg.token_delimiter, cfg.code_token, cfg.code_length))


def at_spot_site(source_site: Column, cfg: EnrichConfig) -> Column:
    """Exactly the spotting site (the rewrite's rule)."""
    return fold(source_site) == cfg.spot_site

