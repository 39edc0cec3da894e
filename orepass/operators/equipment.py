"""Trucks and loaders: feed numbers, name+number keys and the equipment profile.

A feed names a truck by its name and its own truck number; the number is kept
as text in the equipment's comments (comment 1). Both must match. Comment
values are parsed with a guarded rule, so 'n/a' or padded text never fails a
job: it simply matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.text import fold, integer_text_value, is_integer_text


def feed_values(equipment: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """(equip_id, value, feed_number): every feed-number comment with its integer, if any."""
    return (
        equipment.select("equip_id", F.explode("comments").alias("c"))
        .where(F.col("c.comment_id") == cfg.feed_comment_id)
        .select(
            "equip_id",
            F.col("c.value").alias("value"),
            integer_text_value(F.col("c.value")).alias("feed_number"),
        )
    )


def loader_label_ids(equipment: DataFrame, target_labels: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """(equip_id, load_attr_id): smallest target label, any attribute, spelled like the name."""
    labels = target_labels.groupBy(fold("label").alias("k")).agg(F.min("label_id").alias("load_attr_id"))
    return equipment.select("equip_id", fold("name").alias("k")).join(
        labels, "k"
    ).select("equip_id", "load_attr_id")


def class_label_ids(equipment: DataFrame, type_attrs: DataFrame, target_labels: DataFrame,
                    cfg: EnrichConfig) -> DataFrame:
    """(equip_id, class_attr_id): equipment type -> class labels -> target class label."""
    classes = type_attrs.where(F.col("attr_id") == cfg.equipment_class_attr).select(
        "type_id", fold("label").alias("k")
    )
    targets = target_labels.where(F.col("attr_id") == cfg.target_class_attr).select(
        fold("label").alias("k"), "label_id"
    )
    per_type = (
        classes.join(targets, "k")
        .groupBy("type_id")
        .agg(F.min("label_id").alias("class_attr_id"))
    )
    return equipment.select("equip_id", "type_id").join(
        per_type, "type_id"
    ).select("equip_id", "class_attr_id")


def equipment_profile(equipment: DataFrame, type_attrs: DataFrame, target_labels: DataFrame,
                      cfg: EnrichConfig) -> DataFrame:
    """One prepared row per equipment item: feed number, loader label and class label."""
    feed = feed_values(equipment, cfg).groupBy("equip_id").agg(F.min("feed_number").alias("feed_number"))
    out = equipment.select("equip_id", "name", "type_id")
    for side in (feed, loader_label_ids(equipment, target_labels, cfg),
                 class_label_ids(equipment, type_attrs, target_labels, cfg)):
        out = out.join(side, "equip_id", "left")
    return out.select("equip_id", "name", "type_id", "feed_number", "load_attr_id", "class_attr_id")


def named_equipment(equipment: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """(name_key, feed_number) -> smallest equip_id."""
    feeds = feed_values(equipment, cfg).where(F.col("feed_number").isNotNull())
    keyed = equipment.select("equip_id", fold("name").alias("name_key")).join(
        feeds.select("equip_id", "feed_number"), "equip_id"
    )
    return keyed.groupBy("name_key", "feed_number").agg(F.min("equip_id").alias("equip_id"))


def equipment_keys(equipment: DataFrame, type_attrs: DataFrame, target_labels: DataFrame,
                   cfg: EnrichConfig) -> DataFrame:
    """(name_key, feed_number) -> smallest equip_id, with that item's loader and class labels."""
    prof = equipment_profile(equipment, type_attrs, target_labels, cfg).select(
        "equip_id", "load_attr_id", "class_attr_id"
    )
    return named_equipment(equipment, cfg).join(prof, "equip_id", "left")


def equipment_feed_id_check(equipment: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Per equipment item: feed-number comments, distinct usable numbers, name sharers, status."""
    comments = F.filter(F.coalesce("comments", F.array()), lambda c: c["comment_id"] == cfg.feed_comment_id)
    numbers = F.array_distinct(
        F.filter(
            F.transform(comments, lambda c: F.when(is_integer_text(c["value"]),
                                                   F.trim(c["value"]).try_cast("bigint"))),
            lambda v: v.isNotNull(),
        )
    )
    sharers = equipment.groupBy(fold("name").alias("k")).agg(F.count(F.lit(1)).alias("name_sharers"))
    base = equipment.select(
        "equip_id",
        fold("name").alias("k"),
        F.size(comments).cast("int").alias("feed_values"),
        F.size(numbers).cast("int").alias("numeric_values"),
    )
    return base.join(sharers, "k", "left").select(
        "equip_id",
        "feed_values",
        "numeric_values",
        F.col("name_sharers").cast("bigint").alias("name_sharers"),
        F.when(F.col("feed_values") == 0, "missing")
        .when(F.col("numeric_values") > 1, "multiple")
        .when(F.col("numeric_values") == 0, "non_numeric")
        .otherwise("ok")
        .alias("status"),
    )
