"""Intermediate tables and running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage and fixes values that depend on the partitioning, so a lost
    executor costs a re-read and never a different answer.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: Sequence[str], value: str | None = None,
                   within: Sequence[str] = ()) -> DataFrame:
    """Add ``run_before`` and ``run_total``: the sum of ``value`` (or the number of rows)
    over the rows that stand earlier in ``order``, and over all rows, of each group.

    The rows are range-sorted by (``within``, ``order``), so a group of any size spreads
    over many tasks. Each range is summed by itself, and the sums of the ranges, one row
    for each range and group, give every range its offset. ``order`` should end in a
    unique column; rows equal in all of it are numbered in any order. Groups may be NULL.
    """
    amount = F.lit(1).cast("long") if value is None else F.col(value).cast("long")
    keys = [*within, "run_id"]
    placed = stored(df.withColumn("run_amount", amount)
                    .repartitionByRange(*[F.col(c) for c in [*within, *order]])
                    .withColumn("run_id", F.spark_partition_id()), "runs")
    sums = placed.groupBy(*keys).agg(F.sum("run_amount").alias("run_sum"))
    whole = Window.partitionBy(*within)
    earlier = whole.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(c).alias(f"off_{c}") for c in keys],
        F.coalesce(F.sum("run_sum").over(earlier), F.lit(0)).alias("run_offset"),
        F.sum("run_sum").over(whole).alias("run_total"))
    inside = (Window.partitionBy(*keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = placed.withColumn("run_inside",
                             F.coalesce(F.sum("run_amount").over(inside), F.lit(0)))
    same = F.lit(True)
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"off_{c}"))
    return (rows.join(offsets, same)
            .withColumn("run_before", F.col("run_inside") + F.col("run_offset"))
            .drop("run_amount", "run_id", "run_inside", "run_offset",
                  *[f"off_{c}" for c in keys]))
