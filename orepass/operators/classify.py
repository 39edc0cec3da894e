"""Movement classes by source and destination unit type, and their validity rules.

A movement is in at most one class. Mining, direct feed and rehandle are valid
only with the full set of ids (core ids plus the loader and equipment class
labels); reclaim, AC rehandle and AC-to-OPF need the core ids only. Core ids
are source, destination, truck and shift. Flags are 1 or NULL, never 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orepass.config import EnrichConfig

CLASS_NAMES = ["mining", "direct_feed", "rehandle", "reclaim", "ac_rehandle", "ac_to_opf"]
FULL_ID_CLASSES = {"mining", "direct_feed", "rehandle"}
CORE_ID_COLUMNS = ["source_unit_id", "dest_unit_id", "haul_equip_id", "shift_id"]
FULL_ID_COLUMNS = CORE_ID_COLUMNS + ["load_attr_id", "class_attr_id"]


def class_type_rules(cfg: EnrichConfig) -> dict[str, tuple[tuple[int, ...], tuple[int, ...]]]:
    """Class name -> (source unit types, destination unit types)."""
    return {
        "mining": (cfg.ore_block_types, cfg.stockpile_types),
        "direct_feed": (cfg.ore_block_types, cfg.hopper_types),
        "rehandle": (cfg.stockpile_types, cfg.stockpile_types),
        "reclaim": (cfg.stockpile_types, cfg.hopper_types),
        "ac_rehandle": (cfg.ac_stockpile_types, cfg.ac_stockpile_types),
        "ac_to_opf": (cfg.ac_stockpile_types, cfg.opf_types),
    }


def _in(column: str, values: tuple[int, ...]) -> str:
    return f"{column} IN ({', '.join(str(v) for v in values)})"


def class_flags(scope: str, source_type: str, dest_type: str, cfg: EnrichConfig) -> dict[str, Column]:
    """is_<class> columns: 1 when `scope` holds and the two unit types fit the class.

    Arguments are column names; each flag is one SQL expression.
    """
    out = {}
    for name, (src, dst) in class_type_rules(cfg).items():
        rule = f"{scope} AND {_in(source_type, src)} AND {_in(dest_type, dst)}"
        out[f"is_{name}"] = F.expr(f"CASE WHEN {rule} THEN 1 END")
    return out


def validity_flags(cfg: EnrichConfig) -> dict[str, Column]:
    """is_valid_<class> columns, from the class flags and the resolved ids."""
    out = {}
    for name in CLASS_NAMES:
        needed = FULL_ID_COLUMNS if name in FULL_ID_CLASSES else CORE_ID_COLUMNS
        rule = " AND ".join([f"is_{name} = 1"] + [f"{c} IS NOT NULL" for c in needed])
        out[f"is_valid_{name}"] = F.expr(f"CASE WHEN {rule} THEN 1 END")
    return out


def movement_class() -> Column:
    """Name of the class whose flag is 1, else NULL."""
    expr = F.lit(None).cast("string")
    for name in reversed(CLASS_NAMES):
        expr = F.when(F.col(f"is_{name}") == 1, F.lit(name)).otherwise(expr)
    return expr


def class_is_valid() -> Column:
    """1 when the row's class has its validity flag set."""
    expr = F.lit(False)
    for name in CLASS_NAMES:
        expr = expr | F.coalesce(F.col(f"is_valid_{name}") == 1, F.lit(False))
    return expr


def hold_reason() -> Column:
    """First reason a required movement is held back, NULL when it is valid."""
    full = F.col("is_mining").eqNullSafe(1) | F.col("is_direct_feed").eqNullSafe(1) | F.col(
        "is_rehandle"
    ).eqNullSafe(1)
    return (
        F.when(class_is_valid(), F.lit(None).cast("string"))
        .when(F.col("source_unit_id").isNull(), "source")
        .when(F.col("dest_unit_id").isNull(), "destination")
        .when(movement_class().isNull(), "class")
        .when(F.col("haul_equip_id").isNull(), "truck")
        .when(F.col("shift_id").isNull(), "shift")
        .when(full & F.col("load_attr_id").isNull(), "loader_attr")
        .when(full & F.col("class_attr_id").isNull(), "class_attr")
    )
