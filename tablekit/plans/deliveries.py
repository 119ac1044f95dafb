"""What the broker delivers, and when: each reading once, sensor sessions, repeated
payloads, and text lines beside the temperatures that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import utc_instant
from tablekit.operators.timeline import last_before
from tablekit.plans.sensors import (SENSOR_TOPIC, TEXT_TOPIC, decode_sensor_payloads, run_stream,
                                    timed_readings)
from tablekit.tables import load


def unique_sensor_readings(records: DataFrame) -> DataFrame:
    """Each reading once, when its first copy arrives. Readings equal in sensor, event time
    and temperature are copies.

    A stream keeps every reading it has delivered as state, without a watermark: neither
    is a late reading lost, nor does a copy pass, however late it comes.
    """
    return (timed_readings(records).where("sensor_id IS NOT NULL")
            .select("sensor_id", "event_time", "temperature").dropDuplicates())


def sensor_sessions(records: DataFrame, pause: str = "10 minutes", lateness: str = "12 hours") -> DataFrame:
    """Periods in which a sensor reported without a pause longer than ``pause``: first and
    last event time, number of readings and mean temperature.

    In a stream, a reading up to ``lateness`` behind may still lengthen a session or join
    two, whose states then merge.
    """
    readings = timed_readings(records).where("sensor_id IS NOT NULL")
    if readings.isStreaming:
        readings = readings.withWatermark("event_time", lateness)
    # A session ends where nothing follows within its gap, so a pause of just that length
    # needs a gap a little longer.
    gap = F.session_window("event_time", f"{pause} 1 microsecond")
    return readings.groupBy("sensor_id", gap.alias("session")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count("*").alias("readings"), F.avg("temperature").alias("avg_temperature")).drop("session")


def later_deliveries(records: DataFrame, within: str = "24 hours", disorder: str = "1 hour") -> DataFrame:
    """Each record of the sensor topic beside every later delivery of the same payload, at
    most ``within`` later: ``partition``, ``offset``, ``sensor_id``, ``delivered_at`` and
    ``delivered_again_at``.

    A stream is joined with itself. It may be out of order by ``disorder``; a record too
    old to be matched any more leaves the state.
    """
    broken = F.col("sensor_id").isNull() | F.col("event_time").isNull()
    payloads = (decode_sensor_payloads(records, "value").where(~broken)
                .withColumn("at", utc_instant("ts")))
    first, again = (payloads.withWatermark("at", disorder) if records.isStreaming else payloads
                    for _ in range(2))
    again = again.select(F.col("value").alias("same"), F.col("at").alias("again"),
                         F.col("ts").alias("delivered_again_at"))
    in_time = (F.col("again") > F.col("at")) & (F.col("again") <= F.col("at") + F.expr(f"INTERVAL {within}"))
    return first.join(again, (F.col("value") == F.col("same")) & in_time).select(
        "partition", "offset", "sensor_id", F.col("ts").alias("delivered_at"), "delivered_again_at")


def redelivery_times(deliveries: DataFrame) -> DataFrame:
    """The next delivery of each record's payload and the seconds until then, from the rows
    of :func:`later_deliveries`."""
    micros = [F.unix_micros(utc_instant(c)) for c in ("delivered_again_at", "delivered_at")]
    return (deliveries.groupBy("partition", "offset", "sensor_id", "delivered_at")
            .agg(F.min("delivered_again_at").alias("delivered_again_at"))
            .withColumn("seconds", (micros[0] - micros[1]) / 1e6))


def last_temperature_before_text(records: DataFrame) -> DataFrame:
    """Each text line with the last temperature that any sensor had delivered before it, by
    broker time; of several at one time, that of the largest partition and offset."""
    lines = records.where(F.col("topic") == TEXT_TOPIC).select("partition", "offset", "ts", "value")
    readings = decode_sensor_payloads(records).where("temperature IS NOT NULL").drop("event_time")
    return last_before(lines, readings, "ts", ["partition", "offset"]).select(
        "partition", "offset", F.col("ts").alias("line_ts"), "value",
        F.col("event.ts").alias("reading_ts"), "event.sensor_id", "event.temperature")


def run_unique_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream(spark, folder, unique_sensor_readings, "append", name="unique", large_state=True)


def run_sensor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of every sensor, those still open at the end included."""
    return run_stream(spark, folder, sensor_sessions, "complete", name="sessions")


def run_payload_redelivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds until each sensor payload was delivered again, within a day."""
    return redelivery_times(run_stream(spark, folder, later_deliveries, "append", name="redelivery",
                                       large_state=True))


def run_last_temperature_before_text(spark: SparkSession, folder: str) -> DataFrame:
    return last_temperature_before_text(load(spark, folder, "broker_records"))
