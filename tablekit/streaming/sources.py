"""Stream sources: generated rates, files, sockets, brokers and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablekit.tables import table_path


def rate_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """``(timestamp, value)`` counter rows generated at a fixed rate."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()


def file_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "json",
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """New files arriving in a folder, parsed with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines read from a TCP socket (column ``value``); for demonstrations only,
    as the socket source cannot replay after a failure."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .load())


def kafka_options(servers: str, topic: str, starting_offsets: str = "latest") -> dict[str, str]:
    """Options of a broker subscription; the caller supplies servers and topic."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "false"}


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """Records of a broker topic (needs the spark-sql-kafka connector on the class
    path): topic, partition, offset, timestamp, key and value."""
    return (spark.readStream.format("kafka")
            .options(**kafka_options(servers, topic, starting_offsets)).load())


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored Parquet table of a data folder, one file or a folder of part files, read
    as a stream of its files. A stream source takes a folder or a pattern but no single
    file, so the name is written as a pattern that only this table matches."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    return file_stream(spark, f"{table_path(folder, name)[:-1]}[t]", schema, fmt="parquet",
                       max_files_per_trigger=max_files_per_trigger)
