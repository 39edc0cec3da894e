"""Declared schemas of the movements feed and the master-data tables."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS, _D = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The delivered movements feed. The last six columns are values left by an
# earlier enrichment run.
HAUL_MOVEMENTS = _schema(
    ("movement_id", _L), ("dump_id", _L), ("record_ts", _TS), ("loaded_at", _TS),
    ("source_site", _S), ("source_location", _S), ("dest_location", _S),
    ("haul_name", _S), ("haul_feed_id", _I), ("load_name", _S), ("load_feed_id", _I),
    ("is_active", _I), ("required", _I), ("shot", _S),
    ("shift_date", _D), ("shift_name", _S), ("source_unit_id", _L),
    ("scenario_id", _I), ("source_key", _S), ("spotted_location", _S),
)

# Weights of the loads: a load can be weighed again, or never.
HAUL_PAYLOADS = _schema(
    ("weighing_id", _L), ("movement_id", _L), ("weighed_at", _TS), ("payload_t", T.DecimalType(18, 4)),
)

SITE_UNITS = _schema(("unit_id", _L), ("name", _S), ("type_id", _I), ("parent_id", _L))
LOCATION_ALIASES = _schema(("alias", _S), ("unit_name", _S))
SPOTTING_MATRIX = _schema(("site", _S), ("converted", _S), ("original", _S), ("spotted", _S))
SHIFT_TYPES = _schema(("shift_id", _L), ("name", _S))
EQUIPMENT_COMMENT = T.StructType(
    [T.StructField("comment_id", _I, True), T.StructField("value", _S, True)]
)
EQUIPMENT = _schema(
    ("equip_id", _L), ("name", _S), ("type_id", _I),
    ("comments", T.ArrayType(EQUIPMENT_COMMENT, True)),
)
EQUIPMENT_TYPE_ATTRS = _schema(("type_id", _I), ("attr_id", _I), ("label_id", _L), ("label", _S))
TARGET_LABELS = _schema(
    ("label_id", _L), ("attr_id", _I), ("attr_name", _S), ("label", _S), ("description", _S)
)
UNIT_ATTRIBUTES = _schema(
    ("unit_id", _L), ("attr_id", _I), ("attr_name", _S), ("label_id", _L), ("label", _S)
)
RANGE_ITEMS = _schema(("item_id", _L), ("unit_id", _L), ("type_id", _I), ("enabled", _I))
SHOT_MEASURES = _schema(
    ("measure_id", _L), ("item_id", _L), ("unit_id", _L), ("kind_id", _I),
    ("quantity", T.DecimalType(18, 4)),
)
MEASURE_ZONES = _schema(("measure_id", _L), ("attr_id", _I), ("label_id", _L), ("label", _S))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "haul_movements": HAUL_MOVEMENTS,
    "site_units": SITE_UNITS,
    "location_aliases": LOCATION_ALIASES,
    "spotting_matrix": SPOTTING_MATRIX,
    "shift_types": SHIFT_TYPES,
    "equipment": EQUIPMENT,
    "equipment_type_attrs": EQUIPMENT_TYPE_ATTRS,
    "target_labels": TARGET_LABELS,
    "unit_attributes": UNIT_ATTRIBUTES,
    "range_items": RANGE_ITEMS,
    "shot_measures": SHOT_MEASURES,
    "measure_zones": MEASURE_ZONES,
}

# Columns the enrichment adds to the movements table, with their types, in
# output order after the feed columns.
DERIVED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("dest_unit_id", _L), ("haul_equip_id", _L), ("load_equip_id", _L),
    ("load_attr_id", _L), ("class_attr_id", _L), ("shift_id", _I),
    ("crusher_unit_id", _L), ("source_category_id", _L), ("dest_category_id", _L),
    ("zone_id", _L), ("zone_attr_id", _L), ("ore_waste_attr_id", _L),
    ("is_mining", _I), ("is_direct_feed", _I), ("is_rehandle", _I),
    ("is_reclaim", _I), ("is_ac_rehandle", _I), ("is_ac_to_opf", _I),
    ("is_valid_mining", _I), ("is_valid_direct_feed", _I), ("is_valid_rehandle", _I),
    ("is_valid_reclaim", _I), ("is_valid_ac_rehandle", _I), ("is_valid_ac_to_opf", _I),
]

ENRICHED_MOVEMENTS = T.StructType(
    list(HAUL_MOVEMENTS.fields) + [T.StructField(n, t, True) for n, t in DERIVED_COLUMNS]
)

# Columns added to the movements table by the shot / dig-zone schema change.
SCHEMA_CHANGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("shot", _S), ("zone_id", _L), ("zone_attr_id", _L), ("ore_waste_attr_id", _L),
]

# The landing table's columns; shot was added by the schema change.
RAW_BASE_COLUMNS = [
    "movement_id", "dump_id", "record_ts", "source_site", "source_location",
    "dest_location", "haul_name", "haul_feed_id", "load_name", "load_feed_id",
    "is_active", "required",
]
MOVEMENTS_RAW = T.StructType(
    [HAUL_MOVEMENTS[c] for c in RAW_BASE_COLUMNS] + [HAUL_MOVEMENTS["shot"]]
)
