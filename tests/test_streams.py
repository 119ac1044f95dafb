"""Streams end equal to the batch aggregate over the same records, and sinks survive
restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablekit.plans import sensors as SN
from tablekit.streaming import windows as W
from tablekit.streaming.sinks import archive_stream, await_stream, final_table, run_to_table
from tablekit.streaming.sources import file_stream
from tablekit.tables import load

from .oracle import assert_same_rows, normalise

STREAM_VS_BATCH = [
    (SN.run_decode_sensor_payloads, SN.decode_sensor_payloads),
    (SN.run_hot_readings_filter, SN.hot_readings),
    (SN.run_sensor_tumbling_stats, SN.sensor_tumbling_stats),
    (SN.run_sensor_sliding_stats, SN.sensor_sliding_stats),
    (SN.run_sensor_sliding_count_mean_10m, SN.sensor_sliding_count_mean_10m),
    (SN.run_sensor_sliding_by_value, SN.sensor_sliding_by_value),
    (SN.run_sensor_running_count, SN.sensor_running_count),
    (SN.run_windowed_word_count, SN.windowed_word_count),
    (SN.run_running_word_count, SN.running_word_count),
]


@pytest.mark.parametrize("job,batch", STREAM_VS_BATCH, ids=[j[0].__name__ for j in STREAM_VS_BATCH])
def test_stream_equals_batch(spark, odd, job, batch):
    streamed = job(spark, odd)
    expected = batch(load(spark, odd, "broker_records"))
    assert streamed.columns == expected.columns
    assert normalise(streamed.collect()) == normalise(expected.collect())


@pytest.mark.parametrize("job,sql", [
    (SN.run_decode_sensor_payloads, SN.DECODE_SENSOR_PAYLOADS_SQL),
    (SN.run_sensor_tumbling_stats, SN.SENSOR_TUMBLING_STATS_SQL),
    (SN.run_sensor_sliding_stats, SN.SENSOR_SLIDING_STATS_SQL),
    (SN.run_sensor_running_count, SN.SENSOR_RUNNING_COUNT_SQL),
    (SN.run_running_word_count, SN.RUNNING_WORD_COUNT_SQL),
    (SN.run_windowed_word_count, SN.WINDOWED_WORD_COUNT_SQL),
    (SN.run_sensor_sliding_count_mean_10m, SN.SENSOR_SLIDING_COUNT_MEAN_10M_SQL),
    (SN.run_sensor_sliding_by_value, SN.SENSOR_SLIDING_BY_VALUE_SQL),
    (SN.run_hot_readings_filter, SN.HOT_READINGS_FILTER_SQL),
    (SN.run_topic_consume_latest, SN.TOPIC_CONSUME_LATEST_SQL),
    (SN.run_sensor_archive_stream, SN.SENSOR_ARCHIVE_STREAM_SQL),
    (SN.run_rate_source_even_values, SN.RATE_SOURCE_EVEN_VALUES_SQL),
    (SN.run_socket_word_count, SN.SOCKET_WORD_COUNT_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_window_tasks_grow_in_number_with_the_records(spark, tmp_path, monkeypatch):
    tasks = 2 * spark.sparkContext.defaultParallelism
    lines = spark.range(600).select(
        F.lit(SN.TEXT_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id") * 7).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("binary").alias("key"),
        F.concat(F.lit("word  number "), F.col("id") % 50).cast("binary").alias("value"))
    lines.write.parquet(f"{tmp_path}/broker_records.parquet")
    records = load(spark, str(tmp_path), "broker_records")
    size = records.agg(F.sum(F.octet_length("value"))).first()[0]
    monkeypatch.setattr(SN, "WINDOW_INPUT_BYTES", -(-size // tasks))
    checkpoints = []
    monkeypatch.setattr(SN, "scratch_path", lambda _, purpose: checkpoints.append(
        f"{tmp_path}/{purpose}") or checkpoints[-1])
    got = SN.run_windowed_word_count(spark, str(tmp_path))
    assert normalise(got.collect()) == normalise(SN.windowed_word_count(records).collect())
    state = next(c for c in checkpoints if c.endswith("checkpoint")) + "/state/0"
    assert len([p for p in os.listdir(state) if p.isdigit()]) == tasks


def test_records_of_one_time_meet_in_one_task_unless_they_are_many(spark):
    # a thousand seconds with one record each, and one second with as many as all others
    seconds = F.when(F.col("id") < 1000, F.col("id")).otherwise(2000)
    records = spark.range(2000).select(F.timestamp_seconds(seconds).alias("ts"),
                                       F.col("id").alias("offset")).repartition(8)
    tasks = (SN.by_time(records, 10).groupBy(F.spark_partition_id().alias("task"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                  F.count(F.lit(1)).alias("n")).orderBy("task").collect())
    assert len(tasks) == 10 and max(t.n for t in tasks) < 500
    assert all(a.last <= b.first for a, b in zip(tasks, tasks[1:]))


def test_groups_of_a_single_batch_are_not_shuffled_again(spark, tmp_path):
    schema = "k string, n long"
    counts = spark.createDataFrame([("a", 1), (None, 2), ("b", None)], schema)
    later = spark.createDataFrame([("a", 5), ("b", None), ("c", 7)], schema)

    def final():
        return final_table(counts, str(tmp_path), "update", ["k"])

    def plan():
        return final()._jdf.queryExecution().executedPlan().toString()

    counts.write.parquet(f"{tmp_path}/batch_id=0")
    counts.limit(0).write.parquet(f"{tmp_path}/batch_id=1")
    assert "Exchange" not in plan()
    assert normalise(final().collect()) == normalise(counts.collect())
    later.write.parquet(f"{tmp_path}/batch_id=2")
    assert "Exchange" in plan()
    assert {r.k: r.n for r in final().collect()} == {"a": 5, None: 2, "b": None, "c": 7}


def test_running_word_count_law(spark, sf001):
    got = SN.run_running_word_count(spark, sf001).agg(F.sum("count")).first()[0]
    text = SN.text_lines(load(spark, sf001, "broker_records"))
    spaces = text.agg(F.sum(F.length("text") - F.length(F.regexp_replace("text", " ", ""))),
                      F.count(F.lit(1))).first()
    assert got == spaces[0] + spaces[1]


def test_payloads_decode_back(spark, odd):
    readings = SN.decode_sensor_payloads(load(spark, odd, "broker_records"))
    payloads = SN.sensor_payloads(readings)
    back = SN.decode_sensor_payloads(payloads.select(
        F.lit(SN.SENSOR_TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        "value"))
    want = readings.where("sensor_id IS NOT NULL AND event_time IS NOT NULL").select(
        "sensor_id", "event_time", F.round("temperature", 2).alias("temperature"))
    assert normalise(back.select("sensor_id", "event_time", "temperature").collect()) == \
        normalise(want.collect())


def _late_events(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "ts string").selectExpr(
            "CAST(ts AS TIMESTAMP) AS ts").write.mode("overwrite").parquet(f"{folder}/b{i}")
        os.utime(os.path.join(folder, f"b{i}"), None)


def test_watermark_drops_late_rows_except_in_complete_mode(spark):
    root = tempfile.mkdtemp(prefix="late-")
    src = f"{root}/src"
    os.makedirs(src)
    # one made-up event per batch; the last is more than 5 minutes behind
    times = ["2024-01-01 00:00:10", "2024-01-01 01:00:00", "2024-01-01 01:00:40",
             "2024-01-01 00:00:20"]
    for i, t in enumerate(times):
        spark.createDataFrame([(t,)], "ts string").selectExpr(
            "CAST(ts AS TIMESTAMP) AS ts").coalesce(1).write.parquet(f"{src}/part{i}")
    results = {}
    for mode in ("update", "append", "complete"):
        stream = file_stream(spark, f"{src}/*", "ts timestamp", fmt="parquet",
                             max_files_per_trigger=1)
        counts = W.windowed(stream, "ts", "30 seconds", None, [],
                            [F.count(F.lit(1)).alias("n")], "5 minutes")
        out = run_to_table(counts, f"{root}/{mode}-out", f"{root}/{mode}-ckpt", mode,
                           ["window_start", "window_end"])
        results[mode] = {str(r.window_start): r.n for r in out.collect()}
    first = "2024-01-01 00:00:00"
    assert results["update"][first] == 1
    assert results["append"] == {first: 1}
    assert results["complete"][first] == 2


def test_archive_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    src, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    schema = "k long, day date"
    spark.range(0, 50).selectExpr("id AS k", "DATE'2024-01-01' AS day").write.parquet(f"{src}/a")
    await_stream(archive_stream(file_stream(spark, f"{src}/*", schema, fmt="parquet"),
                                out, ckpt, ["day"]))
    spark.range(50, 80).selectExpr("id AS k", "DATE'2024-01-02' AS day").write.parquet(f"{src}/b")
    await_stream(archive_stream(file_stream(spark, f"{src}/*", schema, fmt="parquet"),
                                out, ckpt, ["day"]))
    await_stream(archive_stream(file_stream(spark, f"{src}/*", schema, fmt="parquet"),
                                out, ckpt, ["day"]))
    keys = sorted(r.k for r in spark.read.parquet(out).collect())
    assert keys == list(range(80))


def test_sensor_archive_one_row_per_record(spark, odd):
    landed = SN.run_sensor_archive_stream(spark, odd)
    want = load(spark, odd, "broker_records").where(F.col("topic") == SN.SENSOR_TOPIC)
    assert landed.count() == want.count()
    assert landed.select("partition", "offset").distinct().count() == \
        want.select("partition", "offset").distinct().count()


def test_rate_stream_even_values_with_interval_trigger(spark):
    from tablekit.streaming.sinks import start_stream
    from tablekit.streaming.sources import rate_stream
    query = start_stream(W.even_values(rate_stream(spark, 20)), sink="memory", mode="append",
                         trigger="1 second", query_name="even_values_check")
    try:
        query.awaitTermination(6)
    finally:
        query.stop()
    values = [r.value for r in spark.sql("SELECT value FROM even_values_check").collect()]
    assert values and all(v % 2 == 0 for v in values)


def test_json_file_stream_filter(spark):
    from tablekit.streaming.sinks import run_to_table
    root = tempfile.mkdtemp(prefix="students-")
    os.makedirs(f"{root}/in")
    # made-up student records, two files arriving in the folder
    with open(f"{root}/in/a.json", "w") as fh:
        fh.write('{"student_id": 1, "student_first_name": "Ana", "student_last_name": "Ruiz", "gpa": 3.5}\n'
                 '{"student_id": 2, "student_first_name": "Beto", "student_last_name": "Gil", "gpa": 2.9}\n')
    with open(f"{root}/in/b.json", "w") as fh:
        fh.write('{"student_id": 3, "student_first_name": "Cruz", "student_last_name": "Paz", "gpa": 3.0}\n'
                 '{"student_id": 4, "student_first_name": "Dana", "student_last_name": "Sol", "gpa": 3.9}\n')
    schema = "student_id int, student_first_name string, student_last_name string, gpa float"
    stream = file_stream(spark, f"{root}/in", schema, fmt="json", max_files_per_trigger=1)
    out = run_to_table(W.stream_filter(stream, F.col("gpa") > 3), f"{root}/out", f"{root}/ckpt",
                       "append")
    assert sorted(r.student_id for r in out.collect()) == [1, 4]


def test_print_records_to_console(spark, odd):
    from tablekit.streaming.sources import table_stream
    query = SN.print_records(table_stream(spark, odd, "broker_records"), trigger=None)
    try:
        query.processAllAvailable()
        assert query.lastProgress["numInputRows"] > 0
    finally:
        query.stop()


def test_a_table_stored_as_a_folder_streams_all_its_rows(spark, tiny, tmp_path):
    records = load(spark, tiny, "broker_records")
    records.repartition(4).write.parquet(str(tmp_path / "broker_records.parquet"))
    want = SN.run_decode_sensor_payloads(spark, tiny)
    got = SN.run_decode_sensor_payloads(spark, str(tmp_path))
    assert want.count() > 0
    assert normalise(got.collect()) == normalise(want.collect())


def test_archive_job_goes_on_where_it_stopped(spark, tiny, tmp_path):
    records = load(spark, tiny, "broker_records")
    places = {"target": str(tmp_path / "archive"), "checkpoint": str(tmp_path / "checkpoint")}
    folder = tmp_path / "in"
    for part in (0, 1):  # the second half arrives while the job is stopped
        records.where(F.pmod("offset", F.lit(2)) == part).write.mode("append").parquet(
            str(folder / "broker_records.parquet"))
        landed = SN.run_sensor_archive_stream(spark, str(folder), **places)
    assert normalise(landed.collect()) == normalise(SN.decode_sensor_payloads(records).select(
        *landed.columns).collect())
