"""Event-time windows, running counts and stateless filters over readings and text.

Windows are half-open ``[start, end)`` and aligned to the epoch; bounds are always
output as ``window_start`` and ``window_end``. A sliding window places each row in
``size / slide`` windows, multiplying rows before the (partial) aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.text import tokenize


def with_lateness(df: DataFrame, ts: str, delay: str) -> DataFrame:
    """Bound aggregation state: in update and append mode, rows for windows that
    ended more than ``delay`` before the largest event time seen are dropped.
    Complete mode keeps all state, so there the delay drops nothing."""
    return df.withWatermark(ts, delay)


def windowed(df: DataFrame, ts: str, size: str, slide: str | None, keys: Sequence[str | Column],
             aggs: Sequence[Column], watermark: str | None = None) -> DataFrame:
    """Aggregate per event-time window and keys."""
    src = with_lateness(df, ts, watermark) if watermark and df.isStreaming else df
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = src.groupBy(win.alias("w"), *keys).agg(*aggs)
    rest = [c for c in out.columns if c != "w"]
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *rest)


def tumbling_stats(df: DataFrame, ts: str = "event_time", key: str = "sensor_id",
                   value: str = "temperature", size: str = "30 seconds",
                   watermark: str | None = "5 minutes") -> DataFrame:
    """Mean and maximum of ``value`` per key in fixed windows."""
    return windowed(df, ts, size, None, [key],
                    [F.avg(value).alias(f"avg_{value}"), F.max(value).alias(f"max_{value}")],
                    watermark)


def sliding_stats(df: DataFrame, ts: str = "event_time", key: str = "sensor_id",
                  value: str = "temperature", size: str = "2 minutes", slide: str = "30 seconds",
                  watermark: str | None = "5 minutes",
                  stats: Sequence[str] = ("count", "avg", "sum", "min", "max")) -> DataFrame:
    """Count (rows, NULL values included) and mean, sum, min, max of ``value`` per key
    in sliding windows."""
    fns = {"count": lambda: F.count(F.lit(1)).alias("reading_count"),
           "avg": lambda: F.avg(value).alias(f"avg_{value}"),
           "sum": lambda: F.sum(value).alias(f"sum_{value}"),
           "min": lambda: F.min(value).alias(f"min_{value}"),
           "max": lambda: F.max(value).alias(f"max_{value}")}
    return windowed(df, ts, size, slide, [key], [fns[s]() for s in stats], watermark)


def sliding_by_value(df: DataFrame, ts: str = "event_time", value: str = "temperature",
                     size: str = "2 minutes", slide: str = "30 seconds",
                     watermark: str | None = "5 minutes") -> DataFrame:
    """Sum and mean per sliding window and per distinct reading value."""
    return windowed(df, ts, size, slide, [value],
                    [F.sum(value).alias(f"sum_{value}"), F.avg(value).alias(f"avg_{value}")],
                    watermark)


def windowed_word_count(df: DataFrame, text: str = "text", ts: str = "ts",
                        size: str = "30 seconds", slide: str = "5 seconds",
                        watermark: str | None = "2 minutes", mode: str = "space") -> DataFrame:
    """Word counts per sliding window of ``ts``; words split at single spaces by
    default (empty words kept)."""
    words = df.select(ts, F.explode(tokenize(text, mode)).alias("word"))
    return windowed(words, ts, size, slide, ["word"], [F.count(F.lit(1)).alias("count")],
                    watermark)


def running_word_count(df: DataFrame, text: str = "text", mode: str = "space") -> DataFrame:
    """Word counts over everything received so far (complete mode keeps every word's
    count in state for the life of the query)."""
    return (df.select(F.explode(tokenize(text, mode)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def running_count(df: DataFrame, key: str = "sensor_id", name: str = "readings") -> DataFrame:
    """Rows per key since the stream started."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def stream_filter(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Stateless filter; append mode emits matching rows as they arrive."""
    return df.filter(predicate)


def even_values(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows whose counter value is even."""
    return stream_filter(df, F.col(col) % 2 == 0)
