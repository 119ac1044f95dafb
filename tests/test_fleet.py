import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablekit.operators.timeline import last_before, overlapping_periods
from tablekit.plans import fleet as FL

from .oracle import assert_same_rows

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("job,sql", [(FL.run_double_booked_cars, FL.DOUBLE_BOOKED_CARS_SQL),
                                     (FL.run_fleet_utilisation, FL.FLEET_UTILISATION_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


@pytest.mark.parametrize("days", [1, 7, 100])
def test_overlaps_match_brute_force(spark, days):
    chance = random.Random(days)
    rows = []
    for i in range(150):
        start = chance.randrange(60)
        rows.append((f"r{i}", f"c{i % 3}", start, start + chance.choice([0, 0, 1, 2, 9, 400])))
    df = spark.createDataFrame([(n, k, DAY + dt.timedelta(s), DAY + dt.timedelta(e)) for n, k, s, e in rows],
                               "n string, k string, s date, e date")
    got = overlapping_periods(df, "k", "n", "s", "e", days).collect()
    expected = sorted((k, min(n, m), max(n, m), DAY + dt.timedelta(max(s, t)), DAY + dt.timedelta(min(e, f)))
                      for n, k, s, e in rows for m, j, t, f in rows
                      if n < m and k == j and s < f and t < e)
    assert sorted(map(tuple, got)) == expected


def test_no_task_holds_all_rentals_of_a_popular_car(spark):
    rentals = spark.range(20000).select(
        F.col("id").cast("string").alias("rental_id"), F.lit("hot").alias("car_id"),
        F.date_add(F.lit(DAY), (F.col("id") % 1000).cast("int")).alias("rental_date")
    ).withColumn("return_date", F.date_add("rental_date", 1))
    assert FL.double_booked_cars(rentals).count() == 1000 * 20 * 19 // 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = [r["count"] for r in FL.double_booked_cars(rentals).withColumn(
            "task", F.spark_partition_id()).groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spread) > 1 and max(spread) < 0.6 * sum(spread)


def test_no_rentals(spark):
    empty = spark.createDataFrame([], "rental_id string, car_id string, rental_date date, return_date date")
    assert FL.double_booked_cars(empty).collect() == []


def test_extracts_of_any_shape(spark):
    # An alias beside its target column, text prices, columns in another order, extra ones.
    a = spark.createDataFrame([("a1", "A", "b1", 10, "g1", "x")],
                              "car_id string, car_name string, brand_id string, price_per_day int, agency_id string, id string")
    b = spark.createDataFrame([("g2", p, "b2", "B", f"i{i}") for i, p in enumerate(["12", " 7", "9.5", "n/a", "", None, "99999999999"])],
                              "agency_id string, price_per_day string, brand string, name string, id string")
    got = FL.conform_car_extracts([a.select(*reversed(a.columns)), b]).collect()
    assert tuple(got[0]) == ("a1", "A", "b1", 10, "g1")
    assert [r["price_per_day"] for r in got[1:]] == [12, 7, None, None, None, None, None]
    assert {(r["car_name"], r["brand_id"], r["agency_id"]) for r in got[1:]} == {("B", "b2", "g2")}


@pytest.mark.parametrize("tasks", [1, 8])
def test_last_event_before_each_row(spark, tasks):
    chance = random.Random(tasks)
    rows = [(i, chance.randrange(400)) for i in range(300)]
    events = [(chance.randrange(50, 350), chance.randrange(5), i) for i in range(60)]
    spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    try:
        got = last_before(spark.createDataFrame(rows, "id int, t int"),
                          spark.createDataFrame(events, "t int, turn int, value int"), "t", ["turn", "value"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(got) == len(rows)
    for r in got:
        assert r["event"] == max((e for e in events if e[0] < r["t"]), default=None)
    nothing = spark.createDataFrame(events, "t int, turn int, value int").limit(0)
    assert {r["event"] for r in last_before(spark.createDataFrame(rows, "id int, t int"), nothing, "t").collect()} == {None}
