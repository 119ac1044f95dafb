"""Joins, set operations and dimension extraction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.session import cut_lineage


def hot_keys(fact: DataFrame, key: str, hot_share: float = 0.01,
             sample_fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keys holding at least ``hot_share`` of a sample of the fact table, at most
    ``1 / hot_share`` of them. Which keys are found only affects speed, never results."""
    sample = fact.select(key).where(F.col(key).isNotNull()).sample(fraction=sample_fraction,
                                                                   seed=seed)
    counts = cut_lineage(sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    sampled = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= max(1, int(hot_share * sampled))).select(key)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   hot_share: float = 0.01, sample_fraction: float = 0.01,
                   salts: int | None = None) -> DataFrame:
    """Join a (skewed) fact table to a dimension with a unique ``key``.

    Hot keys (see :func:`hot_keys`) are salted: their fact rows get a salt in
    ``0..salts-1`` and their dimension rows are copied once per salt, so a key holding a
    third of the facts spreads over ``salts`` tasks. Other keys keep salt 0. The salt is a
    hash of the row, and both sides use one stored table of hot keys, so a retried task
    salts alike. Spark still broadcasts a dimension of few bytes. ``how`` is ``inner`` or
    ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_dimension keeps fact rows: how must be 'inner' or 'left'")
    n = int(salts or fact.sparkSession.sparkContext.defaultParallelism)
    # At most 1 / hot_share keys, so the table may go to every executor.
    hot = F.broadcast(cut_lineage(hot_keys(fact, key, hot_share, sample_fraction)
                                  .withColumn("_hot", F.lit(True))))
    salted_fact = (fact.join(hot, key, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*fact.columns),
                                                                     F.lit(n)))
                               .otherwise(0).cast("int"))
                   .drop("_hot"))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0),
                                                                                  F.lit(n - 1)))
                                                 .otherwise(F.array(F.lit(0)))))
                  .drop("_hot"))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def _on(left: DataFrame, right: DataFrame, on) -> Column | list[str] | str:
    if isinstance(on, Mapping):  # differently named keys
        cond = None
        for lk, rk in on.items():
            c = left[lk] == right[rk]
            cond = c if cond is None else cond & c
        return cond
    return on


def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Matching rows; ``on`` is a name, a list of names, a {left: right} mapping or a
    condition."""
    return left.join(right, _on(left, right, on), "inner")


def left_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """All left rows; a key given by name yields one key column."""
    return left.join(right, _on(left, right, on), "left")


def right_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """All right rows."""
    return left.join(right, _on(left, right, on), "right")


def lookup_with_default(
    left: DataFrame, right: DataFrame, on, defaults: Mapping[str, object]
) -> DataFrame:
    """Left join, then replace NULL looked-up attributes with defaults ('Unknown')."""
    joined = left_join(left, right, on)
    return joined.withColumns(
        {name: F.coalesce(F.col(name), F.lit(value)) for name, value in defaults.items()}
    )


def star_join(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, object]]) -> DataFrame:
    """Chain of inner joins starting from the fact table."""
    out = fact
    for dim, on in dimensions:
        out = inner_join(out, dim, on)
    return out


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append by position, duplicates kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Set union by position."""
    return union_all(*dfs).distinct()


def union_by_name(*dfs: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Align by name; the first input sets the column order. With ``allow_missing``
    a column absent from an input is NULL there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=allow_missing)
    return out


def union_drifting(*dfs: DataFrame) -> DataFrame:
    """Align drifting inputs by name; missing columns become NULL."""
    return union_by_name(*dfs, allow_missing=True)


def surrogate_key(value: str | Column) -> Column:
    """Stable key of a value: lower-case hex MD5 of its UTF-8 bytes; NULL stays NULL."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.isNotNull(), F.md5(F.encode(c, "UTF-8")))


def extract_dimension(
    df: DataFrame, col: str, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Move distinct values of ``col`` to a dimension with surrogate keys.

    The key is a hash of the value, so the fact is re-keyed with a projection rather
    than a join, and keys never depend on partitioning or order.
    Returns ``(fact, dimension)``.
    """
    key = key or f"{col}_key"
    dim = (df.select(col).where(F.col(col).isNotNull()).distinct()
           .select(surrogate_key(col).alias(key), F.col(col)))
    fact = df.select(*[surrogate_key(col).alias(key) if c == col else F.col(c)
                       for c in df.columns])
    return fact, dim
