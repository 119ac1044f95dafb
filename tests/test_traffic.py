import pytest
from pyspark.sql import functions as F

from tablekit.plans import logs as L
from tablekit.session import scratch_path
from tablekit.tables import load

from .oracle import assert_same_rows

# Lines made up for this test, and whether they can be read.
GOOD = '1.2.3.4 - - [06/May/2024:23:30:00 +0530] "GET /a HTTP/1.1" 200 10'
LINES = [
    (GOOD, True), (GOOD, True), ("\u00a0 \t" + GOOD + ' "-" "agent"', True), (GOOD.replace(" 10", " -"), True),
    (GOOD.replace("200 10", "404 7 "), True), (GOOD.replace("1.2.3.4", "host.example"), True),
    (GOOD.replace("May", "may"), False), (GOOD.replace("06/May", "31/Apr"), False), (GOOD + "x", False),
    (GOOD.replace("23:30", "24:30"), False), (GOOD.replace(" - -", "  - -"), False), (GOOD[:40], False),
    (GOOD.replace("/a", '/"a'), False), (GOOD.replace("200", "2000"), False), (GOOD.replace("- -", "- \u00a0"), False),
    ("1.2.3.4 06/May/2024:23:30:00 +0530 200 10", False), ("", None), (" \t\u00a0", None),
]


def test_every_line_is_reported_skipped_or_set_aside(spark):
    lines = spark.createDataFrame([(line,) for line, _ in LINES], "line string")
    report, aside = L.hourly_traffic_report(lines, scratch_path(spark, "traffic-test"))
    rows = report.withColumn("hour", F.col("hour").cast("string")).collect()
    assert [tuple(r) for r in rows] == [("2024-05-06 18:00:00", 6, 2, 1, 47)]
    assert sorted(r["line"] for r in aside.collect()) == sorted(line for line, ok in LINES if ok is False)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_report_matches_sql_and_accounts_for_all_lines(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = load(spark, path, "access_log")
    report, aside = L.hourly_traffic_report(lines, scratch_path(spark, "traffic-test"))
    assert_same_rows(report, path, L.HOURLY_TRAFFIC_SQL)
    read = report.agg(F.sum("requests")).first()[0]
    assert read + aside.count() == L.drop_blank_lines(lines, "line").count()
    assert aside.count() > 0
    assert aside.exceptAll(lines).isEmpty()
