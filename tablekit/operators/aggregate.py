"""Grouped aggregates, top-k and whole-table summaries.

Every aggregate here is decomposable, so Spark runs a partial aggregate before the
shuffle and a hot key never sends all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL is a group."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """Per-key sum of non-NULL values; NULL when the group has none."""
    return df.groupBy(*_cols(keys)).agg(F.sum(col).alias(name or f"sum_{col}"))


def avg_by(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """Per-key mean of non-NULL values."""
    return df.groupBy(*_cols(keys)).agg(F.avg(col).alias(name or f"avg_{col}"))


def collect_by(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """All values per key, duplicates kept, sorted ascending.

    The list of a key is built in one task: use only where the list is the result.
    """
    return df.groupBy(*_cols(keys)).agg(F.sort_array(F.collect_list(col)).alias(name or col))


def summarize(df: DataFrame, aggs: Sequence[Column], where: Column | None = None) -> DataFrame:
    """Whole-table aggregates after an optional filter; always one row."""
    return (df.filter(where) if where is not None else df).agg(*aggs)


def sort_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Global sort (range-partitioned by Spark)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order; Spark keeps a k-row heap per partition
    (TakeOrderedAndProject) instead of sorting the table."""
    return df.orderBy(*order).limit(k)


def missing_sequence_number(df: DataFrame, keys, col: str, name: str = "missing") -> DataFrame:
    """Per key, the value absent from ``0..n`` given its ``n`` distinct values.

    ``n*(n+1)/2 - sum`` is the gap when the values are 0..n with one missing, and
    ``n`` when 0..n-1 are all present. Duplicate values count once.
    """
    keys = _cols(keys)
    distinct = df.select(*keys, col).where(F.col(col).isNotNull()).distinct()
    n = F.count(F.lit(1)).cast("long")
    return distinct.groupBy(*keys).agg(
        F.shiftright(n * (n + 1), 1).alias("_tri"), F.sum(col).cast("long").alias("_sum")
    ).select(*keys, (F.col("_tri") - F.col("_sum")).alias(name))
