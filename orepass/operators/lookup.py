"""Fact-to-dimension lookups that never change the fact's row count.

An update in the source system takes one arbitrary match per key; here every
dimension is first reduced to one row per key (the smallest value wins), and
then left-joined, so a lookup can neither drop nor multiply fact rows.

A dimension is broadcast only after its rows are counted and their estimated size is
within a limit. Beyond the limit the join is left to a shuffle, where adaptive
execution may still pick a broadcast from measured sizes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_bytes(dim: DataFrame) -> int:
    """Estimated size of one row in a hash table: short texts and a fixed part per row and column."""
    return 24 + sum(48 if isinstance(f.dataType, (T.StringType, T.ArrayType, T.StructType)) else 8 for f in dim.schema.fields)


def sized_broadcast(dim: DataFrame, max_bytes: int) -> DataFrame:
    """`dim` with a broadcast hint if it is proven small, else unchanged."""
    return F.broadcast(dim) if dim.count() * row_bytes(dim) <= max_bytes else dim


def sized_broadcasts(dims: dict[str, DataFrame], max_bytes: int,
                     materialize: bool = False) -> dict[str, DataFrame]:
    """`sized_broadcast` for several dimensions, checked together in one Spark job.

    Each dimension contributes one count, so the check costs one small job however
    many there are.
    With `materialize`, each dimension is first written to the checkpoint folder.
    """
    if not dims:
        return {}
    if materialize:
        # Write each dimension once to the checkpoint folder: later plans scan
        # the small stored copy instead of re-running its master-data joins.
        # The dimensions are independent, so their jobs are submitted together.
        with ThreadPoolExecutor(max_workers=len(dims)) as pool:
            done = {n: pool.submit(d.checkpoint, True) for n, d in dims.items()}
            dims = {n: f.result() for n, f in done.items()}
    names = list(dims)
    counts = None
    for n in names:
        c = dims[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("dim"), "n")
        counts = c if counts is None else counts.unionByName(c)
    sizes = {r["dim"]: r["n"] for r in counts.collect()}
    return {n: F.broadcast(d) if sizes[n] * row_bytes(d) <= max_bytes else d for n, d in dims.items()}


def lookup(fact: DataFrame, dim: DataFrame, on: dict[str, Column],
           broadcast_bytes: int | None) -> DataFrame:
    """Left-join a dimension that has one row per key.

    `on` maps each dimension key column to the fact expression it must equal.
    A NULL fact key matches nothing. `broadcast_bytes` enables the size-checked
    broadcast; None leaves the strategy to the planner.
    """
    d = sized_broadcast(dim, broadcast_bytes) if broadcast_bytes is not None else dim
    names = list(on)
    d2 = d.withColumnsRenamed({k: f"_dk_{k}" for k in names})
    cond = None
    for k, expr in on.items():
        c = expr == F.col(f"_dk_{k}")
        cond = c if cond is None else cond & c
    return fact.join(d2, cond, "left").drop(*[f"_dk_{k}" for k in names])


def scoped_update(df: DataFrame, scope: Column, updates: dict[str, Column]) -> DataFrame:
    """Set columns to new values on rows in `scope`; every other row keeps its values.

    The DataFrame form of an in-place `UPDATE ... WHERE scope`: the row count
    never changes and rows outside the scope are untouched.
    """
    return df.withColumns({c: F.when(scope, v).otherwise(F.col(c)) for c, v in updates.items()})
