"""Scan the input tables with their declared schemas.

A file whose columns or types differ from the declaration fails the read
instead of being silently coerced, so a changed upstream extract is caught
before any enrichment runs.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orepass.operators.schema import add_missing_columns
from orepass.sources.schemas import DERIVED_COLUMNS, ENRICHED_MOVEMENTS, SCHEMA_CHANGE_COLUMNS, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless `found` has exactly the declared columns and types."""
    got = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    want = {f.name: _strip_nullability(f.dataType) for f in declared.fields}
    missing = [c for c in want if c not in got]
    extra = [c for c in got if c not in want]
    mistyped = [c for c in want if c in got and got[c] != want[c]]
    if missing or extra or mistyped:
        detail = "; ".join(
            part
            for part in (
                f"missing {missing}" if missing else "",
                f"unexpected {extra}" if extra else "",
                "mistyped " + ", ".join(f"{c}: {got[c].simpleString()} != {want[c].simpleString()}"
                                         for c in mistyped) if mistyped else "",
            )
            if part
        )
        raise SchemaMismatch(f"table {name}: {detail}")


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read `<root>/<name>.parquet` with its declared schema.

    The file footer schema is checked first (metadata only, no data scan); the
    data is then read with the declared schema so no type is inferred.
    """
    declared = schema if schema is not None else TABLE_SCHEMAS[name]
    path = f"{root.rstrip('/')}/{name}.parquet"
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_stored_movements(spark: SparkSession, path: str) -> DataFrame:
    """A movements table of any schema age: the feed as delivered, or as stored by the job.

    The columns that came with later schema changes may be absent, and read as NULL;
    every column that is present must have its declared type.
    """
    found = spark.read.parquet(path).schema
    optional = {n for n, _ in SCHEMA_CHANGE_COLUMNS + DERIVED_COLUMNS}
    declared = T.StructType([f for f in ENRICHED_MOVEMENTS.fields if f.name in found.names or f.name not in optional])
    check_schema(found, declared, "haul_movements")
    ordered = T.StructType([declared[n] for n in found.names])
    return add_missing_columns(spark.read.schema(ordered).parquet(path), SCHEMA_CHANGE_COLUMNS)


@dataclass(frozen=True)
class Tables:
    """The movements feed and the master tables, each read with its declared schema.

    Tables that were not asked for are None.
    """

    haul_movements: DataFrame
    site_units: DataFrame
    location_aliases: DataFrame
    spotting_matrix: DataFrame
    shift_types: DataFrame
    equipment: DataFrame
    equipment_type_attrs: DataFrame
    target_labels: DataFrame
    unit_attributes: DataFrame
    range_items: DataFrame
    shot_measures: DataFrame
    measure_zones: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, names: Iterable[str] = tuple(TABLE_SCHEMAS)) -> "Tables":
        # Each read checks a file footer; the checks are independent and run together.
        with ThreadPoolExecutor(max_workers=len(TABLE_SCHEMAS)) as pool:
            futures = {n: pool.submit(read_table, spark, root, n) for n in set(names)}
            return cls(**{n: futures[n].result() if n in futures else None for n in TABLE_SCHEMAS})

    def replace(self, **frames: DataFrame) -> "Tables":
        values = {n: getattr(self, n) for n in TABLE_SCHEMAS}
        values.update(frames)
        return Tables(**values)


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per input table: its name, row count and top-level column count.

    Every table is read through `read_table`, so a file that differs from its
    declared schema fails here. The counts come from one aggregate per table,
    unioned into a single result.
    """
    parts = []
    for name, schema in TABLE_SCHEMAS.items():
        df = read_table(spark, root, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(schema.fields)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
