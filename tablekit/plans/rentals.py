"""Car-rental reports over rentals, cars, brands, agencies and renters.

Revenue of a rental is its signed length in days (return minus rental date, never
clamped) times the car's daily price, in exact 64-bit integers. Reports group by
names, and several ids may share a name.

Scale: rentals are the fact table and are skewed towards some cars and customers.
Every revenue report first pre-aggregates rentals by car (a partial aggregate runs
before the shuffle, so a hot car costs one row per task), and only then joins the
car dimension. Joins therefore see at most one row per car, whatever the skew.
Row-level reports join cars with :func:`join_dimension`: the rentals of hot
cars are salted across several join tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import days_between
from tablekit.operators.aggregate import count_by
from tablekit.operators.relational import (
    join_dimension,
    lookup_with_default,
    union_distinct,
    union_drifting,
)
from tablekit.tables import load

CAR_COLUMNS = ("car_id", "car_name", "brand_id", "price_per_day", "agency_id")


def rental_days_by(rentals: DataFrame, *keys: str) -> DataFrame:
    """Per key: ``days`` = sum of signed rental lengths (NULL when none is known) and
    ``rental_rows`` = number of rental rows with a rental_id."""
    return rentals.groupBy(*keys).agg(
        F.sum(days_between("rental_date", "return_date")).alias("days"),
        F.count("rental_id").alias("rental_rows"),
    )


def car_revenue(rentals: DataFrame, cars: DataFrame, *keys: str) -> DataFrame:
    """Revenue per car (and extra ``keys``): price_per_day times summed days.

    Equal to summing days * price per rental: price is constant per car, NULL
    prices or days give NULL, and a sum skips NULLs.
    """
    per_car = rental_days_by(rentals.where(F.col("car_id").isNotNull()), "car_id", *keys)
    priced = cars.select("car_id", "car_name", "brand_id", "agency_id", "price_per_day")
    # One row per car needs no skew care; with extra keys a popular car repeats.
    joined = join_dimension(per_car, priced, "car_id") if keys else per_car.join(priced, "car_id")
    return joined.withColumn("revenue", F.col("days") * F.col("price_per_day").cast("long"))


def revenue_by_agency(rentals: DataFrame, cars: DataFrame, agencies: DataFrame) -> DataFrame:
    """Total rental revenue per agency name, highest first (NULL totals last)."""
    per_car = car_revenue(rentals, cars)
    names = agencies.select("agency_id", "agency_name")
    return (per_car.join(names, "agency_id")
            .groupBy("agency_name").agg(F.sum("revenue").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("agency_name")))


def popular_brands(rentals: DataFrame, cars: DataFrame, brands: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` brand names with the most rentals; ids sharing a name pool together."""
    per_car = rental_days_by(rentals.where(F.col("car_id").isNotNull()), "car_id")
    names = brands.select("brand_id", "brand_name")
    return (per_car.join(cars.select("car_id", "brand_id"), "car_id")
            .join(names, "brand_id")
            .groupBy("brand_name").agg(F.sum("rental_rows").cast("long").alias("rental_count"))
            .orderBy(F.desc("rental_count"), F.asc_nulls_first("brand_name"))
            .limit(k))


def top_customers_by_spend(rentals: DataFrame, cars: DataFrame, renters: DataFrame,
                           k: int = 5) -> DataFrame:
    """The ``k`` customer names with the largest total spend (NULL totals last)."""
    spend = (car_revenue(rentals.where(F.col("customer_id").isNotNull()), cars, "customer_id")
             .groupBy("customer_id").agg(F.sum("revenue").alias("spent")))
    return (spend.join(renters.select("customer_id", "customer_name"), "customer_id")
            .groupBy("customer_name").agg(F.sum("spent").alias("total_spent"))
            .orderBy(F.desc_nulls_last("total_spent"), F.asc_nulls_first("customer_name"))
            .limit(k))


def renter_age_by_city(rentals: DataFrame, renters: DataFrame, k: int = 10) -> DataFrame:
    """Cities whose renters are oldest on average, each customer weighted by their
    number of rental rows (customers without rentals are left out)."""
    per_customer = (rentals.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    joined = per_customer.join(renters.select("customer_id", "city", "age"), "customer_id")
    weight = F.when(F.col("age").isNotNull(), F.col("n"))
    return (joined.groupBy("city")
            .agg(F.try_divide(F.sum(F.col("age").cast("long") * F.col("n")).cast("double"),
                              F.sum(weight).cast("double")).alias("average_age"))
            .orderBy(F.desc_nulls_last("average_age"), F.asc_nulls_first("city"))
            .limit(k))


def top_models_by_revenue(rentals: DataFrame, cars: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` car names with the most revenue (NULL totals last)."""
    return (car_revenue(rentals, cars)
            .groupBy("car_name").agg(F.sum("revenue").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("car_name"))
            .limit(k))


def rental_star_join(rentals: DataFrame, cars: DataFrame, brands: DataFrame,
                     agencies: DataFrame) -> DataFrame:
    """Flat rental facts with car, brand and agency names; unmatched rows drop out."""
    brand_names = brands.select("brand_id", "brand_name")
    agency_names = agencies.select("agency_id", "agency_name", "city")
    car_cols = cars.select("car_id", "car_name", "brand_id", "agency_id", "price_per_day")
    return (join_dimension(rentals, car_cols, "car_id")
            .join(brand_names, "brand_id")
            .join(agency_names, "agency_id")
            .select("rental_id", "rental_date", "return_date",
                    days_between("rental_date", "return_date").alias("days"),
                    "car_name", "brand_name", "agency_name", "city", "price_per_day"))


def rentals_with_cars(rentals: DataFrame, cars: DataFrame) -> DataFrame:
    """Every rental row with its car's attributes (NULL when the car is unknown)."""
    car_cols = cars.select(*CAR_COLUMNS)
    return join_dimension(rentals, car_cols, "car_id", "left").select(
        "rental_id", "customer_id", "car_id", "rental_date", "return_date",
        "car_name", "brand_id", "price_per_day", "agency_id")


def cars_with_brands(cars: DataFrame, brands: DataFrame) -> DataFrame:
    """Every car with brand name and country, 'Unknown' where nothing matches."""
    return lookup_with_default(
        cars.select(*CAR_COLUMNS), brands.select("brand_id", "brand_name", "country"),
        "brand_id", {"brand_name": "Unknown", "country": "Unknown"},
    ).select(*CAR_COLUMNS, "brand_name", "country")


def rental_cities(agencies: DataFrame, renters: DataFrame) -> DataFrame:
    """Distinct cities of agencies and customers, compared exactly as stored."""
    return union_distinct(agencies.select("city"), renters.select("city"))


def merge_car_extracts(*extracts: DataFrame) -> DataFrame:
    """Fleet extracts whose columns differ in order and presence, aligned by name.

    The first extract sets the column order; a column an extract lacks is NULL of
    the type it has elsewhere. Duplicates are kept.
    """
    return union_drifting(*extracts)


# ---- jobs over a data folder -------------------------------------------------------

def run_revenue_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_agency(
        load(spark, folder, "rentals", "car_id", "rental_date", "return_date", "rental_id"),
        load(spark, folder, "cars"), load(spark, folder, "agencies"))


def run_popular_brands(spark: SparkSession, folder: str) -> DataFrame:
    return popular_brands(load(spark, folder, "rentals"), load(spark, folder, "cars"),
                          load(spark, folder, "brands"))


def run_top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_by_spend(load(spark, folder, "rentals"), load(spark, folder, "cars"),
                                  load(spark, folder, "renters"))


def run_renter_age_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return renter_age_by_city(load(spark, folder, "rentals"), load(spark, folder, "renters"))


def run_top_models_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return top_models_by_revenue(load(spark, folder, "rentals"), load(spark, folder, "cars"))


def run_rental_star_join(spark: SparkSession, folder: str) -> DataFrame:
    return rental_star_join(load(spark, folder, "rentals"), load(spark, folder, "cars"),
                            load(spark, folder, "brands"), load(spark, folder, "agencies"))


def run_rentals_with_cars(spark: SparkSession, folder: str) -> DataFrame:
    return rentals_with_cars(load(spark, folder, "rentals"), load(spark, folder, "cars"))


def run_cars_with_brands(spark: SparkSession, folder: str) -> DataFrame:
    return cars_with_brands(load(spark, folder, "cars"), load(spark, folder, "brands"))


def run_rental_cities(spark: SparkSession, folder: str) -> DataFrame:
    return rental_cities(load(spark, folder, "agencies"), load(spark, folder, "renters"))


# ---- the same answers in SQL, over views named after the tables --------------------

REVENUE = "CAST(date_diff('day', r.rental_date, r.return_date) AS BIGINT) * c.price_per_day"

REVENUE_BY_AGENCY_SQL = f"""
SELECT a.agency_name, CAST(SUM({REVENUE}) AS BIGINT) AS total_revenue
FROM rentals r JOIN cars c ON r.car_id = c.car_id JOIN agencies a ON c.agency_id = a.agency_id
GROUP BY a.agency_name
ORDER BY total_revenue DESC NULLS LAST, agency_name ASC NULLS FIRST
"""

POPULAR_BRANDS_SQL = """
SELECT b.brand_name, CAST(COUNT(r.rental_id) AS BIGINT) AS rental_count
FROM rentals r JOIN cars c ON r.car_id = c.car_id JOIN brands b ON c.brand_id = b.brand_id
GROUP BY b.brand_name
ORDER BY rental_count DESC, brand_name ASC NULLS FIRST
LIMIT 3
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT u.customer_name, CAST(SUM({REVENUE}) AS BIGINT) AS total_spent
FROM renters u JOIN rentals r ON u.customer_id = r.customer_id JOIN cars c ON r.car_id = c.car_id
GROUP BY u.customer_name
ORDER BY total_spent DESC NULLS LAST, customer_name ASC NULLS FIRST
LIMIT 5
"""

RENTER_AGE_BY_CITY_SQL = """
SELECT u.city, AVG(u.age) AS average_age
FROM rentals r JOIN renters u ON r.customer_id = u.customer_id
GROUP BY u.city
ORDER BY average_age DESC NULLS LAST, city ASC NULLS FIRST
LIMIT 10
"""

TOP_MODELS_BY_REVENUE_SQL = f"""
SELECT c.car_name, CAST(SUM({REVENUE}) AS BIGINT) AS revenue
FROM cars c JOIN rentals r ON c.car_id = r.car_id
GROUP BY c.car_name
ORDER BY revenue DESC NULLS LAST, car_name ASC NULLS FIRST
LIMIT 5
"""

RENTAL_STAR_JOIN_SQL = """
SELECT r.rental_id, r.rental_date, r.return_date,
       CAST(date_diff('day', r.rental_date, r.return_date) AS INTEGER) AS days,
       c.car_name, b.brand_name, a.agency_name, a.city, c.price_per_day
FROM rentals r JOIN cars c ON r.car_id = c.car_id
JOIN brands b ON c.brand_id = b.brand_id JOIN agencies a ON c.agency_id = a.agency_id
"""

RENTALS_WITH_CARS_SQL = """
SELECT r.rental_id, r.customer_id, r.car_id, r.rental_date, r.return_date,
       c.car_name, c.brand_id, c.price_per_day, c.agency_id
FROM rentals r LEFT JOIN cars c ON r.car_id = c.car_id
"""

CARS_WITH_BRANDS_SQL = """
SELECT c.car_id, c.car_name, c.brand_id, c.price_per_day, c.agency_id,
       COALESCE(b.brand_name, 'Unknown') AS brand_name, COALESCE(b.country, 'Unknown') AS country
FROM cars c LEFT JOIN brands b ON c.brand_id = b.brand_id
"""

RENTAL_CITIES_SQL = """
SELECT city FROM agencies UNION SELECT city FROM renters
"""


def renters_per_city(renters: DataFrame) -> DataFrame:
    """Customers per city as stored (case and spaces distinguish cities; NULL is a
    group), the frequency table behind city-level reports."""
    return count_by(renters, "city", "customers")


def run_renters_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return renters_per_city(load(spark, folder, "renters", "city"))


RENTERS_PER_CITY_SQL = "SELECT city, COUNT(*) AS customers FROM renters GROUP BY city"
