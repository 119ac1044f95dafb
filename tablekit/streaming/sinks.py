"""Running streams to completion and landing their output as tables.

Sinks here are restartable: output is written to shared storage with a checkpoint,
and replays of a micro-batch overwrite that batch's own folder, so a lost executor or
a restarted query never duplicates or loses rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the rows of the state costs a look-up with every write; only metrics show it.
ROCKSDB_ROW_COUNT = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def start_stream(df: DataFrame, sink: str = "console", mode: str = "append",
                 trigger: str | None = None, checkpoint: str | None = None,
                 query_name: str | None = None, **options) -> StreamingQuery:
    """Start a streaming query: ``mode`` is append, update or complete; ``trigger`` a
    processing-time interval such as '3 seconds' (default: as fast as possible)."""
    writer = df.writeStream.format(sink).outputMode(mode)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer.start()


def await_stream(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for the query to end (or for ``timeout_seconds``), then stop it and raise
    any error it ended with."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch overwrites its own folder: idempotent on retry.
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    return write


def start_with_state(writer, spark, state_partitions: int | None = None,
                     large_state: bool = False) -> StreamingQuery:
    """Start a query whose stateful operators get ``state_partitions`` partitions. With
    ``large_state``, state lives in RocksDB on the executors' disks instead of in memory.

    A stream fixes both when it first starts (they are kept in the checkpoint), so the
    settings are applied only around ``start()`` and then restored; other jobs of the
    session keep their own.
    """
    wanted = {}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    if large_state:
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
        wanted[ROCKSDB_ROW_COUNT] = "false"
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_to_table(df: DataFrame, target: str, checkpoint: str, mode: str = "update",
                   available_now: bool = True, state_partitions: int | None = None,
                   large_state: bool = False) -> StreamingQuery:
    """Start a streaming query that lands every micro-batch under
    ``target/batch_id=N`` (a replayed batch overwrites its own folder)."""
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(target)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_state(writer, df.sparkSession, state_partitions, large_state)


def final_table(df: DataFrame, target: str, mode: str, keys: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """The final result of a finished :func:`start_to_table` query over ``df``: in
    append mode all landed rows; in complete mode the last batch; in update mode the
    latest version of each ``keys`` group (a decomposable ``max_by`` over the batch
    id, so no group is sorted as a whole), found in ``partitions`` tasks if given.

    ``keys`` are the columns that the stream groups by, so each batch has a group once at
    most. If only one batch carried rows, they are the result as they stand."""
    spark = df.sparkSession
    columns = df.columns
    try:
        landed = spark.read.parquet(target)
    except Exception as error:  # no batch carried rows: an empty result
        if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
            raise
        return spark.createDataFrame([], df.schema)
    if mode == "append":
        return landed.select(*columns)
    if mode == "complete":
        last = landed.agg(F.max("batch_id")).first()[0]
        return landed.where(F.col("batch_id") == last).select(*columns)
    if not keys:
        raise ValueError("update mode needs the key columns of the result")
    first, last = landed.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first == last:
        return landed.select(*columns)
    values = [c for c in columns if c not in keys]
    # Dealt out by key first: a task that scans the landed files may hold far more groups.
    # One max_by for each column, as numbers can be aggregated in a hash table, structs can't.
    dealt = landed.repartition(*([partitions] if partitions else []), *keys)
    return (dealt.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
            .select(*columns))


def run_to_table(df: DataFrame, target: str, checkpoint: str, mode: str = "update",
                 keys: Sequence[str] = (), available_now: bool = True,
                 state_partitions: int | None = None, large_state: bool = False) -> DataFrame:
    """Run a streaming query over all available input and return its final table
    (see :func:`final_table`). ``state_partitions`` sizes the state of a stateful
    query (default: the session's shuffle setting)."""
    await_stream(start_to_table(df, target, checkpoint, mode, available_now, state_partitions,
                                large_state))
    return final_table(df, target, mode, keys, state_partitions)


def compare_output_modes(make_stream, batch: DataFrame, build, keys: Sequence[str],
                         scratch: str, modes: Sequence[str] = ("update", "append", "complete"),
                         state_partitions: int | None = None) -> DataFrame:
    """Run the aggregate ``build`` over a replayed stream in each output mode (the
    queries run side by side) and set each final table beside the batch aggregate
    over the same rows.

    ``make_stream()`` returns a fresh streaming DataFrame; ``build`` maps readings to
    an aggregate with key columns ``keys`` and one count column ``n``. Result: one row
    per mode and key with ``total`` (batch), ``counted`` (stream; NULL when the mode
    never emitted the group) and ``dropped`` = total - counted.
    """
    expected = build(batch).withColumnRenamed("n", "total")
    streams = {mode: build(make_stream()) for mode in modes}
    queries = {mode: start_to_table(df, f"{scratch}/{mode}-out", f"{scratch}/{mode}-checkpoint",
                                    mode, state_partitions=state_partitions)
               for mode, df in streams.items()}
    for query in queries.values():
        await_stream(query)
    out = None
    for mode, df in streams.items():
        streamed = final_table(df, f"{scratch}/{mode}-out", mode, keys)
        rows = (expected.join(streamed.withColumnRenamed("n", "counted"), list(keys), "left")
                .select(F.lit(mode).alias("mode"), *keys, "total", "counted",
                        (F.col("total") - F.coalesce("counted", F.lit(0))).alias("dropped")))
        out = rows if out is None else out.unionByName(rows)
    return out


def archive_stream(df: DataFrame, target: str, checkpoint: str,
                   partition_by: Sequence[str] = (), available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder with Spark's file sink.

    The sink commits each micro-batch in its metadata log together with the source
    offsets in the checkpoint, so the query can be stopped and restarted any number
    of times without losing or duplicating rows; readers of the folder see only
    committed files.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``key``/``value`` records to a broker topic (needs the Kafka connector).

    A batch DataFrame is written once; a streaming one starts a query (with its
    checkpoint) and the query is returned.
    """
    if df.isStreaming:
        writer = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic))
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
