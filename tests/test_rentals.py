import pytest

from tablekit.plans import rentals as R

from .oracle import assert_same_rows

JOBS = [
    (R.run_revenue_by_agency, R.REVENUE_BY_AGENCY_SQL, True),
    (R.run_popular_brands, R.POPULAR_BRANDS_SQL, True),
    (R.run_top_customers_by_spend, R.TOP_CUSTOMERS_BY_SPEND_SQL, True),
    (R.run_renter_age_by_city, R.RENTER_AGE_BY_CITY_SQL, True),
    (R.run_top_models_by_revenue, R.TOP_MODELS_BY_REVENUE_SQL, True),
    (R.run_rental_star_join, R.RENTAL_STAR_JOIN_SQL, False),
    (R.run_rentals_with_cars, R.RENTALS_WITH_CARS_SQL, False),
    (R.run_cars_with_brands, R.CARS_WITH_BRANDS_SQL, False),
    (R.run_rental_cities, R.RENTAL_CITIES_SQL, False),
    (R.run_renters_per_city, R.RENTERS_PER_CITY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql, ordered=ordered)


def test_rentals_with_cars_keeps_every_rental(spark, odd):
    from tablekit.tables import load
    assert R.run_rentals_with_cars(spark, odd).count() == load(spark, odd, "rentals").count()


def test_negative_durations_and_missing_price(spark):
    rentals = spark.createDataFrame(
        [("r1", "u1", "c1", "2024-01-10", "2024-01-05"),   # returned before rented
         ("r2", "u1", "c2", "2024-01-01", "2024-01-03"),   # car without a price
         ("r3", "u2", "c1", "2024-01-01", None)],          # open rental
        "rental_id string, customer_id string, car_id string, rental_date string, return_date string",
    ).selectExpr("rental_id", "customer_id", "car_id", "to_date(rental_date) AS rental_date",
                 "to_date(return_date) AS return_date")
    cars = spark.createDataFrame(
        [("c1", "A", "b1", 100, "a1"), ("c2", "B", "b1", None, "a2")],
        "car_id string, car_name string, brand_id string, price_per_day int, agency_id string")
    agencies = spark.createDataFrame([("a1", "North", "X"), ("a2", "South", "Y")],
                                     "agency_id string, agency_name string, city string")
    got = [tuple(r) for r in R.revenue_by_agency(rentals, cars, agencies).collect()]
    assert got == [("North", -500), ("South", None)]
