"""The landing table: raw feed files of different schema ages read as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orepass.sources.schemas import MOVEMENTS_RAW


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """All landing files under `folder` (any subfolder depth) with the current raw schema.

    The schema is declared on read, so files written before the shot column
    existed read it as NULL and no old file is rewritten.
    """
    return spark.read.schema(MOVEMENTS_RAW).option("recursiveFileLookup", "true").parquet(folder)
