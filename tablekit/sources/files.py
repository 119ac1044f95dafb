"""File sources and sinks: rows, ranges, text lines, CSV, delimited text, JSON, Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Marker columns of partitioned tables: was this partition value empty text?
EMPTY = "_empty_"


def from_rows(spark: SparkSession, rows: Sequence, schema: StructType | str | Sequence[str] | None = None
              ) -> DataFrame:
    """Table from tuples or Rows, typed by ``schema`` or inferred."""
    return spark.createDataFrame(list(rows), schema)


def number_range(spark: SparkSession, n: int, name: str = "id") -> DataFrame:
    """Integers 0..n-1, generated in parallel."""
    return spark.range(n).toDF(name)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per text line (gzip and other codecs by file extension)."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_csv(spark: SparkSession, path: str, infer: bool = True, schema: StructType | str | None = None,
             mode: str = "PERMISSIVE", **options) -> DataFrame:
    """Header CSV. Types are declared (``schema``), inferred, or all strings.

    ``mode`` is PERMISSIVE (unparseable fields become NULL) or FAILFAST (the first
    malformed row fails the job). Surrounding spaces are kept. Gzip files are read by
    extension; gzip cannot be split, so one file is one task.
    """
    reader = (spark.read.option("header", True).option("mode", mode)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_csv_strict(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """Declared schema, no inference; a malformed row, or a header whose names differ from
    the schema or stand in another order, fails the job when read."""
    return read_csv(spark, path, schema=schema, mode="FAILFAST",
                    **{"enforceSchema": "false", **options})


def read_csv_permissive(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """Declared schema; fields that do not parse become NULL."""
    return read_csv(spark, path, schema=schema, mode="PERMISSIVE", **options)


def read_csv_compressed(spark: SparkSession, path: str, **options) -> DataFrame:
    """Gzip CSV, one file or a folder of them. Gzip cannot be split, so each file
    arrives as a single partition; the rows are rebalanced right after the read (AQE
    sizes the partitions) so later stages run in parallel."""
    return read_csv(spark, path, **options).hint("rebalance")


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str,
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Header-less text with a (multi-character) separator; surplus fields ignored."""
    return (spark.read.option("sep", sep).option("header", False).option("mode", mode)
            .schema(schema).csv(path))


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; schema declared or inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists",
                      max_records_per_file: int = 5_000_000) -> None:
    """Write Parquet into partition directories (``by`` in order).

    ``mode`` is ``errorifexists`` (fail if the folder exists) or ``overwrite``. Rows are
    range-sorted by the partition columns and a hash of the row, so that each task writes
    few directories and a hot value is shared by several tasks. A directory name can't
    tell empty text from NULL, so a marker column keeps it apart for
    :func:`read_partitioned`.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = [f.name for f in df.schema if f.name in by and isinstance(f.dataType, StringType)]
    marked = df.withColumns({EMPTY + c: F.col(c) == "" for c in text})
    (marked.repartitionByRange(tasks, *by, F.xxhash64(*df.columns)).write.mode(mode)
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet folder back with the given column types and order.
    NULL and empty partition values come back as they were."""
    text = [f.name for f in schema if isinstance(f.dataType, StringType)]
    stored = StructType([*schema, *[StructField(EMPTY + c, BooleanType()) for c in text]])
    return spark.read.schema(stored).parquet(path).select(*[
        F.when(F.col(EMPTY + c), "").otherwise(F.col(c)).alias(c) if c in text else F.col(c)
        for c in schema.fieldNames()])
