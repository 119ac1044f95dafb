"""Joins along time: overlapping periods, and the last event before each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import cut_lineage


def overlapping_periods(periods: DataFrame, key: str, name: str, start: str, end: str,
                        days: int = 7) -> DataFrame:
    """Pairs of rows of the same ``key`` whose periods, from date ``start`` to date ``end``,
    overlap: each begins before the other ends. One row per pair with ``key``, ``first``
    and ``second`` (the smaller and the larger ``name``), ``overlap_start``, ``overlap_end``.

    Names are unique. Two periods first overlap on the later start, so time is cut into
    stretches of ``days``: each row looks, in the stretch of its own start, for those that
    began before it and reach into that stretch. A key's rows thus spread over as many
    tasks as it has stretches, and each pair turns up once.
    """
    rows = periods.select(F.col(key).alias("k"), F.col(name).alias("n"), F.col(start).alias("s"),
                          F.col(end).alias("e"))
    # No row starts behind this day, so longer periods need no copies there.
    last = rows.agg(F.max("s")).first()[0]

    def stretch(day):
        return F.floor(F.unix_date(day) / days)

    later = rows.withColumn("part", stretch(F.col("s")))
    began = rows.toDF("k", "other", "other_s", "other_e").withColumn("part", F.explode(F.sequence(
        stretch(F.col("other_s")), stretch(F.least("other_e", F.lit(last).cast("date"))))))
    in_order = (F.col("other_s") < F.col("s")) | (
        (F.col("other_s") == F.col("s")) & (F.col("other") < F.col("n")))
    return (later.join(began, ["k", "part"])
            .where(in_order & (F.col("s") < F.col("other_e")) & (F.col("other_s") < F.col("e")))
            .select(F.col("k").alias(key), F.least("n", "other").alias("first"),
                    F.greatest("n", "other").alias("second"), F.col("s").alias("overlap_start"),
                    F.least("e", "other_e").alias("overlap_end")))


def last_before(rows: DataFrame, events: DataFrame, time: str, order: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``event``: the last of ``events``, as a struct of its columns, whose
    ``time`` lies strictly before the row's; NULL if there is none.

    Of events at the same time, the one last in ``order`` counts. All rows share one
    timeline, which is range-sorted, so that each task walks along one stretch of it. Rows
    at the start of a stretch take the last event of the stretches before, which is one
    row for each stretch.
    """
    # At equal times, rows stand before events.
    keys = ["at", "is_event", *[f"order_{i}" for i in range(len(order))]]
    types = [events.schema[c].dataType for c in order]
    line = rows.select(F.col(time), F.lit(False), *[F.lit(None).cast(t) for t in types],
                       F.struct(*rows.columns), F.lit(None).cast(events.schema)).toDF(*keys, "row", "event")
    line = line.union(events.select(F.col(time), F.lit(True), *order, F.lit(None).cast(rows.schema),
                                    F.struct(*events.columns)))
    # Stored, since another run could cut the ranges elsewhere.
    line = cut_lineage(line.repartitionByRange(*keys).withColumn("stretch", F.spark_partition_id()))
    within = Window.partitionBy("stretch").orderBy(*keys)
    ends = line.groupBy("stretch").agg(F.max_by("event", F.when(F.col("is_event"), F.struct(*keys)))
                                       .alias("own"))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("stretch", F.last("own", ignorenulls=True).over(earlier).alias("carried"))
    return (line.withColumn("last", F.last("event", ignorenulls=True).over(within))
            .where(~F.col("is_event")).join(carried, "stretch")
            .select("row.*", F.coalesce("last", "carried").alias("event")))
