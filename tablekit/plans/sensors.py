"""Sensor and text-topic jobs over raw broker records.

Records carry topic, partition, offset, broker time ``ts`` (zone-less, UTC), an
optional key and a UTF-8 ``value``. Sensor payloads are JSON objects; malformed
ones decode to NULL fields rather than failing. Each job is a stream (the stored
records read as a file stream, standing in for a broker subscription) whose final
table is returned; the same operators run on batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import parse_utc_time, utc_instant
from tablekit.functions.json import decode_json, encode_json
from tablekit.functions.text import NON_WHITESPACE
from tablekit.session import scratch_path
from tablekit.streaming import windows as W
from tablekit.streaming.sinks import (archive_stream, await_stream, compare_output_modes,
                                     kafka_sink, run_to_table, start_stream)
from tablekit.streaming.sources import table_stream
from tablekit.tables import load

SENSOR_TOPIC = "sensor-readings"
TEXT_TOPIC = "text-lines"
SENSOR_PAYLOAD = "sensor_id string, event_time string, temperature double"
# Bytes of record values to each partition of a windowed stream. A text line stands in
# several windows with each of its words, so a task makes of this some 100 times as much.
WINDOW_INPUT_BYTES = 4 << 20
READING_COLUMNS = ("partition", "offset", "ts", "sensor_id", "event_time", "temperature")


def decode_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Broker records with key and value as text; optionally one topic only."""
    src = records.where(F.col("topic") == topic) if topic else records
    return src.select("topic", "partition", "offset", "ts",
                      F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def decode_sensor_payloads(records: DataFrame, *others: str) -> DataFrame:
    """Typed readings of the sensor topic, one per record (re-deliveries included), with
    ``others`` of the record's columns.

    event_time is read as UTC from 'yyyy-MM-dd HH:mm:ss' or ISO '...T...Z'; a quoted
    or missing temperature is NULL; a value that is not a JSON object gives NULLs.
    """
    payload = decode_json("value", SENSOR_PAYLOAD)
    return (records.where(F.col("topic") == SENSOR_TOPIC)
            .select("partition", "offset", "ts", *others, payload.alias("p"))
            .select("partition", "offset", "ts", *others, F.col("p.sensor_id").alias("sensor_id"),
                    parse_utc_time(F.col("p.event_time")).alias("event_time"),
                    F.col("p.temperature").alias("temperature")))


def text_lines(records: DataFrame) -> DataFrame:
    """Text-topic lines with the broker time as an instant."""
    return (records.where(F.col("topic") == TEXT_TOPIC)
            .select(utc_instant("ts").alias("ts"), F.col("value").cast("string").alias("text")))


def timed_readings(records: DataFrame) -> DataFrame:
    """Readings that carry an event time."""
    return decode_sensor_payloads(records).where(F.col("event_time").isNotNull())


def sensor_tumbling_stats(records: DataFrame) -> DataFrame:
    """Mean and max temperature per sensor in 30-second windows (5-minute watermark)."""
    return W.tumbling_stats(timed_readings(records), size="30 seconds", watermark="5 minutes")


def sensor_sliding_stats(records: DataFrame) -> DataFrame:
    """Count, mean, sum, min and max per sensor in 2-minute windows every 30 seconds."""
    return W.sliding_stats(timed_readings(records), size="2 minutes", slide="30 seconds",
                           watermark="5 minutes")


def sensor_sliding_count_mean_10m(records: DataFrame) -> DataFrame:
    """Count and mean per sensor in 10-minute windows every 5 minutes."""
    return W.sliding_stats(timed_readings(records), size="10 minutes", slide="5 minutes",
                           watermark="10 minutes", stats=("count", "avg"))


def sensor_sliding_by_value(records: DataFrame) -> DataFrame:
    """Sum and mean per 2-minute window (every 30 seconds) and reading value."""
    return W.sliding_by_value(timed_readings(records), size="2 minutes", slide="30 seconds",
                              watermark="5 minutes")


def sensor_running_count(records: DataFrame) -> DataFrame:
    """Readings per sensor since the stream started."""
    return W.running_count(decode_sensor_payloads(records), "sensor_id", "readings")


def hot_readings(records: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Readings with a temperature strictly above ``threshold``."""
    return W.stream_filter(decode_sensor_payloads(records), F.col("temperature") > threshold)


def windowed_word_count(records: DataFrame) -> DataFrame:
    """Words of the text topic per 30-second window every 5 seconds of broker time."""
    return W.windowed_word_count(text_lines(records), "text", "ts", "30 seconds", "5 seconds",
                                 "2 minutes", mode="space")


def running_word_count(records: DataFrame) -> DataFrame:
    """Words of the text topic over everything received so far."""
    return W.running_word_count(text_lines(records), "text", mode="space")


def sensor_payloads(readings: DataFrame) -> DataFrame:
    """Broker records to publish: key = sensor id bytes, value = UTF-8 JSON with the
    event time as 'yyyy-MM-dd HH:mm:ss' UTC and the temperature rounded half-up to 2
    places. Readings without sensor or event time are skipped."""
    ready = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    # Rendered as UTC wall-clock time whatever the session time zone.
    event_time = F.date_format(F.to_utc_timestamp(F.col("event_time"), F.current_timezone()),
                               "yyyy-MM-dd HH:mm:ss")
    return ready.select(
        F.encode(F.col("sensor_id"), "UTF-8").alias("key"),
        encode_json({"sensor_id": F.col("sensor_id"), "event_time": event_time,
                     "temperature": F.round(F.col("temperature"), 2)}).alias("value"))


def print_records(records: DataFrame, topic: str = SENSOR_TOPIC, trigger: str | None = "3 seconds"):
    """Print the decoded records of one topic to the console as they arrive (a
    subscription from the latest offset prints only new records); returns the
    running query."""
    return start_stream(decode_records(records, topic), sink="console", mode="append",
                        trigger=trigger, truncate="false")


def publish_to_topic(payloads: DataFrame, servers: str, topic: str,
                     checkpoint: str | None = None):
    """Write key/value records to a broker topic (needs the Kafka connector); a
    stream of payloads starts a query, which is returned."""
    return kafka_sink(payloads, servers, topic, checkpoint)


# ---- jobs: the stored records read as a stream ------------------------------------------

def _records_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "broker_records")


def state_partitions(spark: SparkSession) -> int:
    """State partitions of the jobs' streams: one per core of the cluster, so state
    spreads over every executor whatever the batch shuffle setting is."""
    return spark.sparkContext.defaultParallelism


def window_partitions(records: DataFrame) -> int:
    """Partitions of a windowed stream over ``records``: at least one per core, and more as
    the records grow, so that the windows of one task stay about the same size."""
    size = records.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    return max(state_partitions(records.sparkSession), -(-size // WINDOW_INPUT_BYTES))


def by_time(records: DataFrame, partitions: int) -> DataFrame:
    """``records`` dealt out to ``partitions`` tasks by stretches of broker time with about
    as many records each. A task then sums up most rows of a window before they are
    shuffled. Records of a busy instant are told apart by offset, so several tasks share
    them."""
    return records.repartitionByRange(partitions, "ts", "offset")


def run_stream(spark: SparkSession, folder: str, build, mode: str, keys=(), name: str = "stream",
               large_state: bool = False, partitions: int | None = None) -> DataFrame:
    """Final table of ``build`` over the stored records read as a stream. With
    ``partitions``, the records are dealt out by time to that many tasks first, and the state
    has as many partitions (default: one per core)."""
    records = _records_stream(spark, folder)
    result = build(by_time(records, partitions) if partitions else records)
    return run_to_table(result, scratch_path(spark, f"{name}-out"),
                        scratch_path(spark, f"{name}-checkpoint"), mode, keys,
                        state_partitions=partitions or state_partitions(spark),
                        large_state=large_state)


def run_windows(spark: SparkSession, folder: str, build, mode: str, keys=(),
                name: str = "windows") -> DataFrame:
    """:func:`run_stream` for event-time windows, which outgrow the records they come from:
    tasks of bounded size, and state on the executors' disks."""
    return run_stream(spark, folder, build, mode, keys, name, large_state=True,
                      partitions=window_partitions(load(spark, folder, "broker_records")))


def run_decode_sensor_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream(spark, folder, decode_sensor_payloads, "append", name="decode")


def run_hot_readings_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings above 25.0 degrees, passed through as they arrive."""
    return run_stream(spark, folder, hot_readings, "append", name="hot")


def run_sensor_tumbling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return run_windows(spark, folder, sensor_tumbling_stats, "update",
                ["window_start", "window_end", "sensor_id"], "tumbling")


def run_sensor_sliding_stats(spark: SparkSession, folder: str) -> DataFrame:
    return run_windows(spark, folder, sensor_sliding_stats, "complete", name="sliding")


def run_sensor_sliding_count_mean_10m(spark: SparkSession, folder: str) -> DataFrame:
    return run_windows(spark, folder, sensor_sliding_count_mean_10m, "complete", name="sliding10")


def run_sensor_sliding_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return run_windows(spark, folder, sensor_sliding_by_value, "update",
                ["window_start", "window_end", "temperature"], "byvalue")


def run_sensor_running_count(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream(spark, folder, sensor_running_count, "complete", name="running")


def run_windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return run_windows(spark, folder, windowed_word_count, "update",
                ["window_start", "window_end", "word"], "wordwin")


def run_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream(spark, folder, running_word_count, "complete", name="words")


def run_topic_consume_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records of the sensor topic as a subscription delivers them."""
    return run_stream(spark, folder, lambda r: decode_records(r, SENSOR_TOPIC), "append",
                name="consume")


def run_publish_sensor_json(spark: SparkSession, folder: str) -> DataFrame:
    """The records a publish of the decoded readings would send."""
    return sensor_payloads(decode_sensor_payloads(load(spark, folder, "broker_records")))


def run_sensor_archive_stream(spark: SparkSession, folder: str, target: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Land decoded readings as Parquet partitioned by the UTC date of ``ts`` and return
    the landed rows. Run again with the same ``target`` and ``checkpoint``, the job goes
    on where it stopped; without them each run makes a new archive."""
    target = target or scratch_path(spark, "sensor-archive")
    checkpoint = checkpoint or scratch_path(spark, "sensor-archive-ckpt")
    readings = decode_sensor_payloads(_records_stream(spark, folder)).withColumn(
        "ts_date", F.to_date("ts"))
    await_stream(archive_stream(readings, target, checkpoint, ["ts_date"]))
    return spark.read.parquet(target).select(*READING_COLUMNS)


def run_rate_source_even_values(spark: SparkSession, folder: str) -> DataFrame:
    """Even counter values of a rate-shaped stream: the events table read as a stream
    of (timestamp, value) rows stands in for the generated rate source."""
    events = table_stream(spark, folder, "events").select(
        utc_instant("ts").alias("timestamp"), F.col("event_id").alias("value"))
    return run_to_table(W.even_values(events), scratch_path(spark, "even-out"),
                        scratch_path(spark, "even-checkpoint"), "append",
                        state_partitions=state_partitions(spark))


def run_socket_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over text lines; the lines of the documents, read as a
    stream, stand in for a socket connection."""
    docs = table_stream(spark, folder, "documents").select(
        F.explode(F.split(F.col("text"), "\n")).alias("text"))
    return run_to_table(W.running_word_count(docs, "text", mode="whitespace"),
                        scratch_path(spark, "socket-out"), scratch_path(spark, "socket-ckpt"),
                        "complete", state_partitions=state_partitions(spark))


# ---- the same final results in SQL ------------------------------------------------------

_READINGS_CTE = """
WITH raw AS (
  SELECT "partition", "offset", ts, decode(value) AS v FROM broker_records
  WHERE topic = 'sensor-readings'),
valid AS (
  SELECT "partition", "offset", ts, CASE WHEN json_valid(v) THEN v END AS v FROM raw),
parsed AS (
  SELECT "partition", "offset", ts,
         CASE WHEN json_type(v) = 'OBJECT' THEN v END AS v,
         json_type(v) = 'OBJECT' AS ok FROM valid),
readings AS (
  SELECT "partition", "offset", ts,
         CASE WHEN ok THEN json_extract_string(v, '$.sensor_id') END AS sensor_id,
         CASE WHEN ok THEN COALESCE(
           try_strptime(json_extract_string(v, '$.event_time'), '%Y-%m-%d %H:%M:%S'),
           try_strptime(json_extract_string(v, '$.event_time'), '%Y-%m-%dT%H:%M:%SZ'))
         END AS event_time,
         CASE WHEN ok AND json_type(v, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(v, '$.temperature') AS DOUBLE) END AS temperature
  FROM parsed)
"""


def _sliding_windows(ts: str, size_s: int, slide_s: int) -> str:
    """Window starts of a timestamp: every slide-aligned start whose window holds it."""
    return (f"time_bucket(INTERVAL '{slide_s} seconds', {ts}) - "
            f"to_seconds(k * {slide_s}) AS window_start, "
            f"time_bucket(INTERVAL '{slide_s} seconds', {ts}) - to_seconds(k * {slide_s}) "
            f"+ INTERVAL '{size_s} seconds' AS window_end")


DECODE_SENSOR_PAYLOADS_SQL = _READINGS_CTE + "SELECT * FROM readings"

SENSOR_TUMBLING_STATS_SQL = _READINGS_CTE + """
SELECT time_bucket(INTERVAL '30 seconds', event_time) AS window_start,
       time_bucket(INTERVAL '30 seconds', event_time) + INTERVAL '30 seconds' AS window_end,
       sensor_id, AVG(temperature) AS avg_temperature, MAX(temperature) AS max_temperature
FROM readings WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

SENSOR_SLIDING_STATS_SQL = _READINGS_CTE + f"""
SELECT window_start, window_end, sensor_id, COUNT(*) AS reading_count,
       AVG(temperature) AS avg_temperature, SUM(temperature) AS sum_temperature,
       MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature
FROM (SELECT sensor_id, temperature, {_sliding_windows('event_time', 120, 30)}
      FROM readings, range(4) AS r(k) WHERE event_time IS NOT NULL)
GROUP BY 1, 2, 3
"""

SENSOR_SLIDING_COUNT_MEAN_10M_SQL = _READINGS_CTE + f"""
SELECT window_start, window_end, sensor_id, COUNT(*) AS reading_count,
       AVG(temperature) AS avg_temperature
FROM (SELECT sensor_id, temperature, {_sliding_windows('event_time', 600, 300)}
      FROM readings, range(2) AS r(k) WHERE event_time IS NOT NULL)
GROUP BY 1, 2, 3
"""

SENSOR_SLIDING_BY_VALUE_SQL = _READINGS_CTE + f"""
SELECT window_start, window_end, temperature, SUM(temperature) AS sum_temperature,
       AVG(temperature) AS avg_temperature
FROM (SELECT temperature, {_sliding_windows('event_time', 120, 30)}
      FROM readings, range(4) AS r(k) WHERE event_time IS NOT NULL)
GROUP BY 1, 2, 3
"""

SENSOR_RUNNING_COUNT_SQL = _READINGS_CTE + """
SELECT sensor_id, COUNT(*) AS readings FROM readings GROUP BY sensor_id
"""

HOT_READINGS_FILTER_SQL = _READINGS_CTE + "SELECT * FROM readings WHERE temperature > 25.0"

_TEXT = "SELECT ts, decode(value) AS text FROM broker_records WHERE topic = 'text-lines'"

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM ({_TEXT}))
GROUP BY word
"""

WINDOWED_WORD_COUNT_SQL = f"""
SELECT window_start, window_end, word, COUNT(*) AS count FROM (
  SELECT word, {_sliding_windows('ts', 30, 5)}
  FROM (SELECT ts, unnest(string_split(text, ' ')) AS word FROM ({_TEXT})), range(6) AS r(k))
GROUP BY 1, 2, 3
"""

TOPIC_CONSUME_LATEST_SQL = """
SELECT topic, "partition", "offset", ts, decode(key) AS key, decode(value) AS value
FROM broker_records WHERE topic = 'sensor-readings'
"""

SENSOR_ARCHIVE_STREAM_SQL = DECODE_SENSOR_PAYLOADS_SQL

RATE_SOURCE_EVEN_VALUES_SQL = """
SELECT ts AS "timestamp", event_id AS value FROM events WHERE event_id % 2 = 0
"""

SOCKET_WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_extract_all(text, '{NON_WHITESPACE}+')) AS word FROM documents)
GROUP BY word
"""


def late_reading_report(make_stream, records: DataFrame, scratch: str,
                        size: str = "30 seconds", delay: str = "5 minutes") -> DataFrame:
    """Which late readings a watermark drops, per output mode.

    Readings are counted per ``size`` event-time window with a ``delay`` watermark in
    update, append and complete mode over records replayed in several micro-batches
    (``make_stream`` gives the records as a stream). Each window appears once per
    mode with the batch count, the count the stream delivered and the difference:
    late readings are dropped in update and append mode, never in complete mode;
    append mode also never emits windows still open when the input ends.
    """
    def build(recs: DataFrame) -> DataFrame:
        return W.windowed(timed_readings(recs), "event_time", size, None, [],
                          [F.count(F.lit(1)).alias("n")], delay)

    return compare_output_modes(make_stream, records, build, ["window_start", "window_end"],
                                scratch, state_partitions=state_partitions(records.sparkSession))
