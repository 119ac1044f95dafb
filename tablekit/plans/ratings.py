"""Movie ratings: parsing '::'-delimited lines and explicit matrix factorisation.

Held-out ratings are those with ``(user_id + movie_id) mod 5 = 0``, so the split
depends only on the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import ml
from tablekit.operators.columns import split_fields
from tablekit.tables import load

RATING_FIELDS = (("user_id", "int"), ("movie_id", "int"), ("rating", "float"), ("ts", "bigint"))


def parse_ratings(lines: DataFrame, col: str = "line") -> DataFrame:
    """'user::movie::rating::seconds' lines as typed rows; unparseable lines dropped."""
    return split_fields(lines, col, "::", RATING_FIELDS)


def is_held_out() -> F.Column:
    """Held-out ratings: ``(user_id + movie_id) mod 5 = 0``."""
    return F.pmod(F.col("user_id").cast("bigint") + F.col("movie_id"), F.lit(5)) == 0


def als_recommendations(lines: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` movies per user from a factorisation fitted on all ratings."""
    ratings = parse_ratings(lines)
    model = ml.fit_als(ratings, rank=5, max_iter=10, reg=0.1)
    return ml.recommend(model, n)


def als_predict_ratings(lines: DataFrame) -> DataFrame:
    """Held-out ratings scored by a model fitted on the rest (unseen users or movies dropped)."""
    ratings = parse_ratings(lines).select("user_id", "movie_id", "rating")
    train, test = ml.keyed_split(ratings, is_held_out())
    model = ml.fit_als(train, rank=5, max_iter=10, reg=0.1)
    return ml.predict_ratings(model, test).select("user_id", "movie_id", "rating", "prediction")


def als_rating_rmse(lines: DataFrame) -> DataFrame:
    """Root-mean-square error and count of the scored held-out ratings."""
    return ml.rmse(als_predict_ratings(lines))


def run_parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_ratings(load(spark, folder, "ratings"))


def run_als_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return als_recommendations(load(spark, folder, "ratings"))


def run_als_predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return als_predict_ratings(load(spark, folder, "ratings"))


def run_als_rating_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return als_rating_rmse(load(spark, folder, "ratings"))


_F = "string_split(line, '::')"
PARSE_RATINGS_SQL = f"""
SELECT * FROM (
  SELECT TRY_CAST({_F}[1] AS INTEGER) AS user_id, TRY_CAST({_F}[2] AS INTEGER) AS movie_id,
         TRY_CAST({_F}[3] AS FLOAT) AS rating, TRY_CAST({_F}[4] AS BIGINT) AS ts
  FROM ratings)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
"""
