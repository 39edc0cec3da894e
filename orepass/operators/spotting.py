"""Ore spotting: material codes in ore-block names and what they say about a dump.

At the spotting site a block's material code (the first characters of one
token of its name) may have been converted. The matrix maps each converted
code to its original and to a "spotted" category. A spotted category with a
description overrides the block's own category when a dump is labelled ore
or waste.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.text import code_of, fold


def spotted_descriptions(matrix: DataFrame, target_labels: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """(code_key, spotted, description) of the spotting site's matrix; no NULL descriptions.

    Waste codes always read 'Waste'; other codes take the description of the
    source-category target label spelled like them (smallest label id).
    """
    desc = (
        target_labels.where(F.col("attr_id") == cfg.target_source_category_attr)
        .groupBy(fold("label").alias("spot_key"))
        .agg(F.min(F.struct("label_id", "description")).alias("best"))
        .select("spot_key", F.col("best.description").alias("target_description"))
    )
    rows = matrix.where(fold("site") == cfg.spot_matrix_site).select(
        fold("converted").alias("code_key"), "spotted", fold("spotted").alias("spot_key")
    )
    return (
        rows.join(desc, "spot_key", "left")
        .select(
            "code_key",
            "spotted",
            F.when(F.col("spot_key").isin(list(cfg.waste_codes)), F.lit("Waste"))
            .otherwise(F.col("target_description"))
            .alias("description"),
        )
        .where(F.col("description").isNotNull())
    )


def spotted_verdicts(descriptions: DataFrame) -> DataFrame:
    """(code_key, spot_ore, spot_any): whether a code yields an ore reading, or any reading."""
    is_waste = F.lower(F.col("description")).contains("waste")
    return descriptions.groupBy("code_key").agg(
        F.max((~is_waste).cast("int")).alias("spot_ore"),
        F.lit(1).alias("spot_any"),
    )


def spotted_code_key(spotted_location: Column, source_site: Column, cfg: EnrichConfig) -> Column:
    """Folded material code of a spotted name at (or near) the spotting site, else NULL."""
    near = fold(source_site).startswith(cfg.spot_site)
    code = fold(code_of(spotted_location, cfg.token_delimiter, cfg.code_token, cfg.code_length))
    return F.when(near & spotted_location.isNotNull(), code)
