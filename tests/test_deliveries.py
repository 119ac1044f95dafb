"""Streams over broker records made up for these tests, against plain Python."""

import datetime as dt
import json
import random
import tempfile

import pytest

from tablekit.plans import deliveries as D
from tablekit.plans.sensors import SENSOR_TOPIC, TEXT_TOPIC
from tablekit.streaming.sinks import await_stream, final_table, start_to_table
from tablekit.streaming.sources import file_stream
from tablekit.tables import load

START = dt.datetime(2024, 3, 4)
SCHEMA = "topic string, partition int, offset long, ts timestamp_ntz, value binary"


def record(offset, seconds, event, sensor="s1", temperature=20.5, topic=SENSOR_TOPIC):
    payload = json.dumps({"sensor_id": sensor, "temperature": temperature,
                          "event_time": None if event is None else str(START + dt.timedelta(seconds=event))})
    return topic, offset % 3, offset, START + dt.timedelta(seconds=seconds), payload.encode()


def run_in_batches(spark, build, batches, mode="append", large_state=True):
    """Final table of a stream that gets each batch as one micro-batch and is stopped and
    restarted from its checkpoint in between, and the rows of state at the end."""
    source, target, checkpoint = (tempfile.mkdtemp(prefix="tablekit-stream-") for _ in range(3))
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        df = build(file_stream(spark, source, SCHEMA, fmt="parquet", max_files_per_trigger=1))
        query = start_to_table(df, target, checkpoint, mode, state_partitions=2, large_state=large_state)
        await_stream(query)
    state = sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"])
    return final_table(df, target, mode), state


def test_a_reading_is_delivered_once_across_restarts(spark):
    day = 86400
    batches = [[record(0, 0, 0), record(1, 1, 0), record(2, 2, 5, temperature=None), record(3, 3, None)],
               [record(4, 9 * day, 9 * day), record(5, 9 * day, 0), record(6, 9 * day, 5, temperature=None)],
               [record(7, 9 * day, 1), record(8, 9 * day, 0, sensor=None), record(9, 9 * day, 0, temperature=1.0)]]
    got, _ = run_in_batches(spark, D.unique_sensor_readings, batches)
    seen = sorted(((r["event_time"] - START).total_seconds(), r["temperature"] or 0) for r in got.collect())
    assert seen == [(0, 1.0), (0, 20.5), (1, 20.5), (5, 0), (9 * day, 20.5)]


def test_unique_readings_of_the_table(spark, odd):
    got = D.run_unique_sensor_readings(spark, odd)
    assert got.count() == D.unique_sensor_readings(load(spark, odd, "broker_records")).count() > 0


def sessions(records):
    out, by_sensor = [], {}
    for r in records:
        p = json.loads(r[4])
        by_sensor.setdefault(p["sensor_id"], []).append(p["event_time"])
    for sensor, times in by_sensor.items():
        times, run = sorted(dt.datetime.fromisoformat(t) for t in times), []
        for t in [*times, dt.datetime.max]:
            if run and t - run[-1] > dt.timedelta(minutes=10):
                out.append((sensor, run[0], run[-1], len(run), 20.5))
                run = []
            run.append(t)
    return sorted(out)


def test_late_readings_lengthen_and_join_sessions(spark):
    chance = random.Random(4)
    # ten minutes apart is one session, a second more are two, until a late one joins them
    rows = [record(0, 0, 0), record(1, 0, 600), record(2, 0, 1201), record(3, 0, 5000), record(4, 0, 5900)]
    rows += [record(i, i, chance.randrange(40000), f"s{i % 4}") for i in range(5, 200)]
    late = [record(300, 300, 900), record(301, 301, 5450), *[record(i, i, chance.randrange(40000)) for i in range(302, 320)]]
    got, _ = run_in_batches(spark, D.sensor_sessions, [rows[:90], rows[90:], late], "complete")
    assert sorted(map(tuple, got.collect())) == sessions(rows + late)


def test_sessions_of_the_table_match_the_batch(spark, odd):
    got = D.run_sensor_sessions(spark, odd)
    expected = D.sensor_sessions(load(spark, odd, "broker_records"))
    names = ["sensor_id", "session_start", "session_end", "readings"]
    assert got.columns == [*names, "avg_temperature"]
    assert sorted(got.select(names).collect()) == sorted(expected.select(names).collect())


def redelivered(records):
    out = []
    for _, partition, offset, at, value in records:
        p = json.loads(value)
        later = [t for *_, t, v in records if v == value and at < t <= at + dt.timedelta(hours=24)]
        if later and p["sensor_id"] and p["event_time"]:
            out.append((partition, offset, p["sensor_id"], at, min(later), (min(later) - at).total_seconds()))
    return sorted(out)


def test_redelivery_times_and_bounded_state(spark):
    chance, hour = random.Random(6), 3600
    rows = [record(i, int(i * hour / 4) + chance.randrange(-1500, 1500), chance.randrange(25)) for i in range(800)]
    rows += [record(900, 5, 99), record(901, 5 + 24 * hour, 99), record(902, 6, 98), record(903, 7 + 24 * hour, 98),
             record(904, 8, None), record(905, 9, None), record(906, 10, 97), record(907, 10, 97)]
    rows.sort(key=lambda r: r[3])
    batches = [rows[i:i + 270] for i in range(0, len(rows), 270)]
    pairs, state = run_in_batches(spark, D.later_deliveries, batches)
    assert sorted(map(tuple, D.redelivery_times(pairs).collect())) == redelivered(rows)
    # Both sides of the join hold little more than the last day and the last batch.
    assert state < 2 * (4 * 26 + 270) < 2 * len(rows)


def test_redeliveries_of_the_table_match_the_batch(spark, odd):
    got = sorted(D.run_payload_redelivery_times(spark, odd).collect())
    assert got == sorted(D.redelivery_times(D.later_deliveries(load(spark, odd, "broker_records"))).collect())
    assert got


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_last_temperature_before_text(spark, request, folder):
    records = load(spark, request.getfixturevalue(folder), "broker_records")
    readings = sorted((r["ts"], r["partition"], r["offset"], r["sensor_id"], r["temperature"])
                      for r in D.decode_sensor_payloads(records).where("temperature IS NOT NULL").collect())
    at, last, expected = 0, (None,) * 5, []
    for r in records.where(f"topic = '{TEXT_TOPIC}'").orderBy("ts").collect():
        while at < len(readings) and readings[at][0] < r["ts"]:
            last, at = readings[at], at + 1
        expected.append((r["partition"], r["offset"], r["ts"], bytes(r["value"]), last[0], last[3], last[4]))
    got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r)
           for r in D.last_temperature_before_text(records).collect()]
    assert sorted(got, key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])
