"""Column-level table steps: projections, derived columns, renames, arrays, previews
and SQL over named views."""

from __future__ import annotations

import re

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """Keep columns, or compute SQL expressions given as text."""
    if all(isinstance(e, str) for e in exprs) and any(not _is_name(df, e) for e in exprs):
        return df.selectExpr(*exprs)
    return df.select(*exprs)


def _is_name(df: DataFrame, text: str) -> bool:
    return text in df.columns


def derive_columns(df: DataFrame, **exprs: Column | object) -> DataFrame:
    """Add or replace columns; plain values become constants."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in exprs.items()})


def rename_drop(df: DataFrame, rename: Mapping[str, str] | Sequence[str] | None = None,
                drop: Sequence[str] = ()) -> DataFrame:
    """Rename by name (mapping) or by position (a full list of new names), then drop."""
    out = df
    if isinstance(rename, Mapping):
        out = out.withColumnsRenamed(dict(rename))
    elif rename is not None:
        out = out.toDF(*rename)
    return out.drop(*drop) if drop else out


def explode_array(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """One row per array element, other columns repeated (empty or NULL arrays give
    no row)."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(col).alias(name or col))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for inspection; no order is implied."""
    return df.limit(n)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register (or replace) each table as a temporary view under its keyword name and
    run ``query`` over them."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows matching a predicate given as a Column or as SQL text."""
    return df.filter(predicate)


def split_fields(lines: DataFrame, col: str, sep: str,
                 fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Delimited text to typed columns; fields past the declared ones are ignored and
    a line whose declared fields are missing or not numbers of their type gives no
    row."""
    parts = F.split(F.col(col), re.escape(sep), -1)  # the separator is literal text
    typed = lines.select(*[F.get(parts, i).try_cast(t).alias(name)
                           for i, (name, t) in enumerate(fields)])
    return typed.dropna(how="any")
