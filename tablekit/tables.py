"""Loading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``folder``; naming ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
