"""Snapshot tables: every write is a new version, published whole or not at all.

Parquet files cannot be updated in place. A table here is a folder of written
attempts plus a small `commits` table. An attempt's data is written first, to a
folder that no other attempt uses; only after that write succeeds is a one-row
commit record appended that names the version and the folder. Readers take the
highest committed version, so what a failed write left behind is never seen and
never in the way of the next one. Old versions stay until removed by a retention
policy. A table has one writer at a time: of two that write at once, one result is lost.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = T.StructType([T.StructField("version", T.IntegerType(), False), T.StructField("folder", T.StringType(), False)])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


class SnapshotTable:
    """A versioned Parquet table under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/commits"

    def _committed(self) -> dict[int, str]:
        """Folder by committed version, oldest first."""
        if not path_exists(self.spark, self.commits):
            return {}
        rows = self.spark.read.schema(_COMMITS).parquet(self.commits).groupBy("version").agg(F.min("folder").alias("folder"))
        return {r["version"]: r["folder"] for r in rows.orderBy("version").collect()}

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return list(self._committed())

    def path(self, version: int) -> str:
        return f"{self.root}/{self._committed()[version]}"

    def latest_path(self) -> str | None:
        folders = list(self._committed().values())
        return f"{self.root}/{folders[-1]}" if folders else None

    def write(self, df: DataFrame) -> str:
        """Write `df` as the next version, then commit it; returns the version's path."""
        v = self.versions()
        version = (v[-1] + 1) if v else 0
        folder = f"v={version}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        self.spark.createDataFrame([(version, folder)], _COMMITS).coalesce(1).write.mode("append").parquet(self.commits)
        return f"{self.root}/{folder}"

    def read(self, schema=None) -> DataFrame:
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        r = self.spark.read
        return (r.schema(schema) if schema is not None else r).parquet(path)


class AppendTable:
    """An append-only Parquet table (the alias table): each append is one committed write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        return path_exists(self.spark, self.root)

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows, unless the table already exists (e.g. on a restart)."""
        if not self.exists():
            self.append(df)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.root)

    def read(self, schema=None) -> DataFrame:
        r = self.spark.read
        return (r.schema(schema) if schema is not None else r).parquet(self.root)
