"""Fleet reports: double bookings, utilisation, and car extracts of differing shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.operators.cleaning import conform_schema
from tablekit.operators.relational import union_all
from tablekit.operators.timeline import overlapping_periods
from tablekit.tables import load

CAR_SCHEMA = (StructType().add("car_id", "string").add("car_name", "string").add("brand_id", "string")
              .add("price_per_day", "integer").add("agency_id", "string"))
CAR_ALIASES = {"id": "car_id", "name": "car_name", "brand": "brand_id"}


def rental_periods(rentals: DataFrame) -> DataFrame:
    """Each rental once, with its car and both dates. Open rentals, and those returned
    before they began, are left out."""
    return (rentals.where("return_date >= rental_date")
            .select("rental_id", "car_id", "rental_date", "return_date").dropDuplicates(["rental_id"]))


def double_booked_cars(rentals: DataFrame) -> DataFrame:
    """Pairs of rentals of one car whose periods overlap. A car returned and rented again
    on the same day isn't double-booked."""
    found = overlapping_periods(rental_periods(rentals), "car_id", "rental_id", "rental_date",
                                "return_date")
    return found.withColumnsRenamed({"first": "first_rental_id", "second": "second_rental_id"})


def fleet_utilisation(rentals: DataFrame, cars: DataFrame, agencies: DataFrame) -> DataFrame:
    """Share of its car days that each agency rented out, per month with a rented day.

    A rental takes its car from its first day up to, but not including, the day of return;
    a day taken twice counts once. Rentals are cut into months, and a month of a car is a
    mask of days, so a hot car costs one row per month and task, not one per day.
    """
    owned = cars.join(agencies.select("agency_id", "agency_name"), "agency_id").select(
        "car_id", "agency_name")
    fleet = owned.groupBy("agency_name").agg(F.count("*").alias("cars"))
    months = (rental_periods(rentals).where("return_date > rental_date")
              .select("car_id", "rental_date", F.date_sub("return_date", 1).alias("last_day"))
              .withColumn("month", F.explode(F.sequence(
                  F.trunc("rental_date", "month"), F.trunc("last_day", "month"),
                  F.expr("INTERVAL 1 MONTH")))))
    first = F.greatest(F.datediff("rental_date", "month"), F.lit(0))
    last = F.least(F.datediff("last_day", "month"), F.day(F.last_day("month")) - 1)
    # Bits first to last: all bits up to last, less those below first.
    mask = F.expr("shiftleft(2L, last) - shiftleft(1L, first)")
    taken = (months.select("car_id", "month", first.alias("first"), last.alias("last"))
             .groupBy("car_id", "month").agg(F.bit_or(mask).alias("days")))
    return (taken.join(owned, "car_id").groupBy("agency_name", "month")
            .agg(F.sum(F.bit_count("days")).alias("rented_days")).join(fleet, "agency_name")
            .select("agency_name", "month", "cars", "rented_days", (
                F.col("rented_days") / (F.col("cars") * F.day(F.last_day("month")))).alias("utilisation")))


def conform_car_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Car extracts of any shape brought to :data:`CAR_SCHEMA` and put together."""
    return union_all(*[conform_schema(e, CAR_SCHEMA, CAR_ALIASES) for e in extracts])


def run_double_booked_cars(spark: SparkSession, folder: str) -> DataFrame:
    return double_booked_cars(load(spark, folder, "rentals"))


def run_fleet_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_utilisation(*[load(spark, folder, t) for t in ("rentals", "cars", "agencies")])


# ---- the same answers in SQL ---------------------------------------------------------

_PERIODS = """WITH periods AS (
  SELECT DISTINCT ON (rental_id) rental_id, car_id, rental_date, return_date FROM rentals
  WHERE return_date >= rental_date)"""

DOUBLE_BOOKED_CARS_SQL = f"""{_PERIODS}
SELECT a.car_id, a.rental_id, b.rental_id, greatest(a.rental_date, b.rental_date),
       least(a.return_date, b.return_date)
FROM periods a JOIN periods b ON a.car_id = b.car_id AND a.rental_id < b.rental_id
  AND a.rental_date < b.return_date AND b.rental_date < a.return_date
"""

FLEET_UTILISATION_SQL = f"""{_PERIODS},
owned AS (SELECT car_id, agency_name FROM cars JOIN agencies USING (agency_id)),
days AS (
  SELECT DISTINCT car_id, CAST(unnest(generate_series(rental_date, return_date - 1, INTERVAL 1 DAY))
                               AS DATE) AS day
  FROM periods WHERE return_date > rental_date)
SELECT agency_name, CAST(date_trunc('month', day) AS DATE) AS month, any_value(cars), COUNT(*),
       COUNT(*) / (any_value(cars) * day(last_day(any_value(day))))
FROM days JOIN owned USING (car_id)
JOIN (SELECT agency_name, COUNT(*) AS cars FROM owned GROUP BY 1) USING (agency_name)
GROUP BY 1, 2
"""
