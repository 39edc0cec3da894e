"""The location tree: ancestors, categories, hopper crushers and the unit profile.

Everything here is computed once per unit from master data, so the movements
table joins one prepared row per unit instead of walking the tree per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orepass.config import EnrichConfig
from orepass.functions.text import fold


def unit_ancestors(units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """unit_id, pit_id (the grandparent, when parent and grandparent exist) and operation_id.

    operation_id is the pit row's parent_id as stored. Unit types are not checked.
    """
    node = units.select("unit_id", "parent_id")
    parent = units.select(F.col("unit_id").alias("p_id"), F.col("parent_id").alias("p_parent"))
    grand = units.select(F.col("unit_id").alias("g_id"), F.col("parent_id").alias("g_parent"))
    return (
        node.join(parent, F.col("parent_id") == F.col("p_id"), "left")
        .join(grand, F.col("p_parent") == F.col("g_id"), "left")
        .select(
            "unit_id",
            F.col("g_id").alias("pit_id"),
            F.when(F.col("g_id").isNotNull(), F.col("g_parent")).alias("operation_id"),
        )
    )


def designated_labels(unit_attributes: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """(unit_id, label) of each unit's designated material category rows."""
    return unit_attributes.where(fold("attr_name") == cfg.unit_category_attr_name).select(
        "unit_id", "label"
    )


def category_ids(unit_attributes: DataFrame, target_labels: DataFrame, attr_name: str,
                 out: str, cfg: EnrichConfig) -> DataFrame:
    """(unit_id, out): smallest target label under `attr_name` matching a unit's category text."""
    cats = designated_labels(unit_attributes, cfg).select("unit_id", fold("label").alias("k"))
    targets = target_labels.where(fold("attr_name") == attr_name).select(
        fold("label").alias("k"), "label_id"
    )
    return (
        cats.join(targets, "k")
        .groupBy("unit_id")
        .agg(F.min("label_id").alias(out))
    )


def hopper_crushers(units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """(unit_id, crusher_unit_id, crushers) for hoppers with a parent: crushers sharing it."""
    hoppers = units.where(
        (F.col("type_id") == cfg.hopper_type) & F.col("parent_id").isNotNull()
    ).select("unit_id", "parent_id")
    crushers = (
        units.where(F.col("type_id") == cfg.crusher_type)
        .groupBy("parent_id")
        .agg(F.min("unit_id").alias("crusher_unit_id"), F.count(F.lit(1)).alias("crushers"))
    )
    return hoppers.join(crushers, "parent_id", "left").select(
        "unit_id", "crusher_unit_id", F.coalesce("crushers", F.lit(0)).alias("crushers")
    )


def unit_profile(units: DataFrame, unit_attributes: DataFrame, target_labels: DataFrame,
                 cfg: EnrichConfig) -> DataFrame:
    """One prepared row per unit: tree position, category text and ids, hopper crusher."""
    category = designated_labels(unit_attributes, cfg).groupBy("unit_id").agg(
        F.min("label").alias("category")
    )
    src = category_ids(unit_attributes, target_labels, cfg.source_category_attr_name,
                       "source_category_id", cfg)
    dst = category_ids(unit_attributes, target_labels, cfg.dest_category_attr_name,
                       "dest_category_id", cfg)
    crusher = hopper_crushers(units, cfg).select("unit_id", "crusher_unit_id")
    out = units.join(unit_ancestors(units, cfg), "unit_id", "left")
    for side in (category, src, dst, crusher):
        out = out.join(side, "unit_id", "left")
    return out.select(
        "unit_id", "name", "type_id", "parent_id", "pit_id", "operation_id", "category",
        "source_category_id", "dest_category_id", "crusher_unit_id",
    )


def orphan_units(units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Units whose parent id refers to no unit."""
    ids = units.select(F.col("unit_id").alias("parent_id"))
    return units.where(F.col("parent_id").isNotNull()).join(
        ids, "parent_id", "left_anti"
    ).select("unit_id", "name", "type_id", "parent_id")


def duplicate_unit_names(units: DataFrame) -> DataFrame:
    """Folded names held by several units, with the unit a name lookup would choose."""
    return (
        units.groupBy(fold("name").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.countDistinct("type_id").alias("types"),
            F.min("unit_id").alias("chosen_unit_id"),
        )
        .where(F.col("units") >= 2)
    )


def hopper_crusher_coverage(units: DataFrame, cfg: EnrichConfig) -> DataFrame:
    """Every hopper with the number of crushers sharing its parent and the one chosen."""
    hoppers = units.where(F.col("type_id") == cfg.hopper_type).select(
        F.col("unit_id").alias("hopper_id"), "parent_id"
    )
    found = hopper_crushers(units, cfg).withColumnRenamed("unit_id", "hopper_id").drop("parent_id")
    return hoppers.join(found, "hopper_id", "left").select(
        "hopper_id",
        "parent_id",
        F.coalesce(F.col("crushers"), F.lit(0)).cast("bigint").alias("crushers"),
        F.col("crusher_unit_id").alias("chosen_crusher_id"),
    )


def unit_tree_paths(units: DataFrame, checkpoint_every: int = 2) -> DataFrame:
    """Walk every unit's parent links to its root: depth, root_id, path, in_cycle.

    Pointer jumping: each unit holds the first nodes of its walk (`seg`) and the
    node that follows them (`nxt`). Every round joins each open walk to the
    state of its `nxt` and appends that node's segment, so segments double and
    a walk of any depth closes in O(log depth) rounds. A walk that meets a node
    twice, or runs into a walk known to cycle, is a cycle. The lineage is cut
    with a reliable checkpoint every few rounds.
    """
    ids = units.select(F.col("unit_id").alias("parent_id"), F.lit(True).alias("_known"))
    first = units.select("unit_id", "parent_id").join(ids, "parent_id", "left")
    ends = F.col("parent_id").isNull() | F.col("_known").isNull()
    self_loop = F.col("parent_id") == F.col("unit_id")
    state = first.select(
        "unit_id",
        F.array(F.col("unit_id")).alias("seg"),
        F.when(~ends & ~self_loop, F.col("parent_id")).alias("nxt"),
        F.when(ends, F.lit("root")).when(self_loop, F.lit("cycle")).otherwise(F.lit("open")).alias("status"),
    )
    rounds = 0
    while state.where(F.col("status") == "open").limit(1).count() > 0:
        other = state.select(
            F.col("unit_id").alias("nxt"), F.col("seg").alias("seg2"), F.col("nxt").alias("nxt2"),
            F.col("status").alias("status2"),
        )
        open_rows = state.where(F.col("status") == "open").join(other, "nxt", "left")
        joined = F.concat(F.col("seg"), F.col("seg2"))
        repeats = F.size(F.array_distinct(joined)) < F.size(joined)
        cycle = (F.col("status2") == "cycle") | repeats
        advanced = open_rows.select(
            "unit_id",
            F.when(cycle, F.col("seg")).otherwise(joined).alias("seg"),
            F.when(cycle, F.lit(None).cast("bigint")).otherwise(F.col("nxt2")).alias("nxt"),
            F.when(cycle, F.lit("cycle")).otherwise(F.col("status2")).alias("status"),
        )
        state = state.where(F.col("status") != "open").unionByName(advanced)
        rounds += 1
        if rounds % checkpoint_every == 0:
            state = state.checkpoint(eager=True)
    closed = F.col("status") == "root"
    return state.select(
        "unit_id",
        F.when(closed, F.size("seg") - 1).cast("int").alias("depth"),
        F.when(closed, F.element_at("seg", -1)).alias("root_id"),
        F.when(closed, F.col("seg")).alias("path"),
        (F.col("status") == "cycle").alias("in_cycle"),
    )


def unit_lines(units: DataFrame) -> DataFrame:
    """`unit_id, line`: the unit and every unit that its parent links lead to, each once, also in a cycle.

    Every round joins the units that were reached so far by those that the last of them reaches, so that
    lines double in length. A line ends at a root, at a missing parent, or where it meets itself.
    """
    known = units.select(F.col("unit_id").alias("parent_id"))
    up = units.join(known, "parent_id", "left_semi").select("unit_id", F.col("parent_id").alias("next"))
    state = units.select("unit_id").join(up, "unit_id", "left").select("unit_id", F.array("unit_id").alias("line"), "next")
    state = state.checkpoint(eager=True)
    goes_on = F.col("next").isNotNull() & ~F.array_contains("line", F.col("next"))
    while not state.where(goes_on).isEmpty():
        further = state.select(F.col("unit_id").alias("next"), F.col("line").alias("_line"), F.col("next").alias("_next"))
        state = state.where(goes_on).join(further, "next").select(
            "unit_id", F.array_distinct(F.concat("line", "_line")).alias("line"), F.col("_next").alias("next")).unionByName(
            state.where(~F.coalesce(goes_on, F.lit(False)))).checkpoint(eager=True)
    return state.select("unit_id", "line")
