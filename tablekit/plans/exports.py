"""Raw export files of several formats as typed tables, and what their columns hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, FloatType, MapType, StructField,
                               StructType)

from tablekit.operators.relational import union_all
from tablekit.sources.files import (read_csv, read_csv_permissive, read_delimited, read_json,
                                    read_lines)

RATING_SCHEMA = "user_id int, movie_id int, rating float, ts bigint"
HEART_SCHEMA = (
    "patient_id bigint, male int, age int, education int, current_smoker int, cigs_per_day int, bp_meds int,"
    " prevalent_stroke int, prevalent_hyp int, diabetes int, tot_chol float, sys_bp float, dia_bp float,"
    " bmi float, heart_rate int, glucose int, ten_year_chd int")
# Quotes inside a quoted field are doubled, and it may hold line breaks.
CSV_TEXT = {"escape": '"', "multiLine": True}


def load_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw files in ``folder`` by name: flights and the heart study as CSV with a header
    (the latter with NA for a missing value), ratings with ``::`` between the fields, movies
    as JSON lines and the access log as plain text.

    Fields that are missing, or not of a declared type, are NULL; surplus ones are ignored.
    """
    return {
        "flights": read_csv(spark, f"{folder}/flights", **CSV_TEXT),
        "heart_study": read_csv_permissive(spark, f"{folder}/heart_study", HEART_SCHEMA, nullValue="NA",
                                           **CSV_TEXT),
        "ratings": read_delimited(spark, f"{folder}/ratings", "::", RATING_SCHEMA),
        "movies": read_json(spark, f"{folder}/movies"),
        "access_log": read_lines(spark, f"{folder}/access_log"),
    }


def comparable_text(field: StructField) -> Column:
    """The value of a column as text, which differs where values do."""
    value = F.col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = value + 0  # zero has no sign then
    return value.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``data_type``, ``row_count``, ``filled`` (values
    that aren't NULL) and ``distinct_values``, all exact.

    The table is read once, whatever the number of columns. Each row is taken apart into
    (column, value) pairs, which are counted before they are shuffled, so a value that
    fills a column costs one row per task.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), comparable_text(f).alias("value"))
                                for i, f in enumerate(df.schema)])).alias("pair")
    counts = df.select(pairs).groupBy("pair.place", "pair.value").agg(F.count("*").alias("n"))
    found = counts.groupBy("place").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"))
    names = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema)],
        "place int, column_name string, data_type string")
    return names.join(found, "place", "left").select("column_name", "data_type", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "filled", "distinct_values")])


def profile_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The column profile of every raw file in ``folder``, with its ``source``."""
    return union_all(*[column_profile(df).select(F.lit(name).alias("source"), "*")
                       for name, df in load_exports(spark, folder).items()])
