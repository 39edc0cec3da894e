"""Schema evolution: add nullable columns a table lacks, keep everything else."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_missing_columns(df: DataFrame, columns: T.StructType | Iterable[tuple[str, T.DataType]]) -> DataFrame:
    """Append each named column that `df` lacks as a typed NULL, in the given order.

    Columns already present keep their values and position, so applying it
    twice equals applying it once.
    """
    fields = columns.fields if isinstance(columns, T.StructType) else [
        T.StructField(n, t, True) for n, t in columns
    ]
    have = set(df.columns)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in fields if f.name not in have}
    return df.withColumns(missing) if missing else df

