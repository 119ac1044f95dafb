"""Empty inputs, ties at a top-k cut and window boundaries."""

from pyspark.sql import functions as F
from tablekit.plans import rentals as R
from tablekit.streaming import windows as W


def test_ties_at_the_cut_go_by_name(spark):
    rows = [("r%d" % i, "u", c, None, None) for i, c in enumerate(["c1", "c2", "c3", "c4", "c4"])]
    rentals = spark.createDataFrame(rows, "rental_id string, customer_id string, car_id string, "
                                          "rental_date date, return_date date")
    cars = spark.createDataFrame([(c, c, b, 1, "a") for c, b in
                                  [("c1", "b1"), ("c2", "b2"), ("c3", "b3"), ("c4", "b4")]],
                                 "car_id string, car_name string, brand_id string, "
                                 "price_per_day int, agency_id string")
    brands = spark.createDataFrame([("b1", "Delta", "X"), ("b2", "Alpha", "X"),
                                    ("b3", "Charlie", "X"), ("b4", "Bravo", "X")],
                                   "brand_id string, brand_name string, country string")
    got = [tuple(r) for r in R.popular_brands(rentals, cars, brands).collect()]
    assert got == [("Bravo", 2), ("Alpha", 1), ("Charlie", 1)]


def test_event_on_a_window_boundary_opens_the_next_window(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:29",), ("2024-01-01 00:00:30",)], "t string") \
        .select(F.to_timestamp("t").alias("ts"))
    out = W.windowed(df, "ts", "30 seconds", None, [], [F.count(F.lit(1)).alias("n")])
    got = sorted((str(r.window_start), r.n) for r in out.collect())
    assert got == [("2024-01-01 00:00:00", 1), ("2024-01-01 00:00:30", 1)]
    sliding = W.windowed(df.limit(1), "ts", "2 minutes", "30 seconds", [],
                         [F.count(F.lit(1)).alias("n")])
    assert sliding.count() == 4
