"""Box-office analysis: margins, outcomes, release years from mixed date formats,
rating bands, per-distributor and per-genre summaries, and a distributor dimension.

Every derived column is a built-in expression (no Python per row), safe under ANSI
mode: division by a zero budget and unparseable dates give NULL instead of failing.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import MOVIE_DATE_FORMATS, parse_date
from tablekit.functions.scalar import band, relative_change
from tablekit.operators.columns import sql_over_views
from tablekit.operators.relational import extract_dimension
from tablekit.session import scratch_path
from tablekit.tables import load

MOVIE_COLUMNS = ("title", "release_date", "worldwide_gross", "production_budget", "imdb_rating",
                 "distributor", "mpaa_rating", "major_genre", "director")

# Two-digit years past this year belong to the previous century.
LATEST_RELEASE_YEAR = 2024


def profit_margin() -> F.Column:
    """(gross - budget) / budget; NULL for a NULL input or a zero budget."""
    return relative_change("worldwide_gross", "production_budget")


def outcome() -> F.Column:
    """'Hit' when gross is strictly more than twice the budget, else 'Flop'."""
    hit = F.col("worldwide_gross") > F.col("production_budget").cast("decimal(20,0)") * 2
    return F.when(hit, F.lit("Hit")).otherwise(F.lit("Flop"))


def release_year(max_year: int = LATEST_RELEASE_YEAR) -> F.Column:
    """Year of a release date in any of the known formats, two-digit years fixed."""
    return F.year(parse_date("release_date", MOVIE_DATE_FORMATS, max_year))


def rating_category() -> F.Column:
    """'High' from 7.0, 'Medium' from 5.0, else (and for NULL) 'Low'."""
    return band("imdb_rating", [(7.0, "High"), (5.0, "Medium")], "Low")


def movie_release_year(movies: DataFrame) -> DataFrame:
    """Title, release date as given and the release year parsed from it."""
    return movies.select("title", "release_date", release_year().alias("release_year"))


def movie_profit_margin(movies: DataFrame) -> DataFrame:
    """Title, gross, budget and profit margin (NULL for a zero budget)."""
    return movies.select("title", "worldwide_gross", "production_budget",
                         profit_margin().alias("profit_margin"))


def box_office_outcome(movies: DataFrame) -> DataFrame:
    """Title and 'Hit' or 'Flop' by gross against twice the budget."""
    return movies.select("title", outcome().alias("outcome"))


def movie_rating_category(movies: DataFrame) -> DataFrame:
    """Title, rating and its band: High, Medium or Low."""
    return movies.select("title", "imdb_rating", rating_category().alias("rating_category"))


def enrich_movies(movies: DataFrame) -> DataFrame:
    """All movie columns plus margin, outcome, release year and rating band, in one
    projection."""
    return movies.select(*MOVIE_COLUMNS, profit_margin().alias("profit_margin"),
                         outcome().alias("outcome"), release_year().alias("release_year"),
                         rating_category().alias("rating_category"))


def rating_by_distributor(movies: DataFrame) -> DataFrame:
    """Mean IMDB rating per distributor (NULL is a group)."""
    return movies.groupBy("distributor").agg(F.avg("imdb_rating").alias("avg_rating"))


def recent_movies(movies: DataFrame, after: int = 2000, mpaa: str = "R") -> DataFrame:
    """Movies released strictly after ``after`` with certificate ``mpaa`` exactly.
    The certificate test is pushed to the scan; the year is parsed first."""
    return (movies.where(F.col("mpaa_rating") == F.lit(mpaa))
            .select("title", release_year().alias("release_year"), "mpaa_rating")
            .where(F.col("release_year") > after))


def highly_rated(movies: DataFrame, above: float = 8.0) -> DataFrame:
    """Title and rating of movies rated strictly above ``above``."""
    return movies.where(F.col("imdb_rating") > F.lit(above)).select("title", "imdb_rating")


# Highly rated movies with the size of their genre; movies without a genre are one group.
GENRE_HIGHLIGHTS = """
SELECT m.title, m.imdb_rating, m.major_genre, g.genre_count
FROM movies m
JOIN (SELECT major_genre, COUNT(*) AS genre_count FROM movies GROUP BY major_genre) g
  ON m.major_genre IS NOT DISTINCT FROM g.major_genre
WHERE m.imdb_rating > 8.0
"""


def genre_highlights(movies: DataFrame) -> DataFrame:
    """:data:`GENRE_HIGHLIGHTS` over ``movies`` registered as a view."""
    return sql_over_views(movies.sparkSession, GENRE_HIGHLIGHTS, movies=movies)


def genre_counts(movies: DataFrame) -> DataFrame:
    """Movies per major genre, NULL included."""
    return movies.groupBy("major_genre").agg(F.count(F.lit(1)).alias("movie_count"))


def genre_index(movies: DataFrame) -> DataFrame:
    """Genres numbered 0..k-1 by descending movie count, ties alphabetical (NULL gets
    no index). The index is fitted by MLlib's StringIndexer, so the same encoding feeds
    classifiers."""
    counts = genre_counts(movies).where(F.col("major_genre").isNotNull())
    model = StringIndexer(inputCol="major_genre", outputCol="genre_index",
                          stringOrderType="frequencyDesc", handleInvalid="skip").fit(
        movies.select("major_genre"))
    return model.transform(counts).select("major_genre", "genre_index", "movie_count")


def distributor_dimension(movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(re-keyed movie facts, distributor dimension); keys are MD5 of the name."""
    return extract_dimension(movies, "distributor", "distributor_key")


def run_movie_release_year(spark: SparkSession, folder: str) -> DataFrame:
    return movie_release_year(load(spark, folder, "movies"))


def run_movie_profit_margin(spark: SparkSession, folder: str) -> DataFrame:
    return movie_profit_margin(load(spark, folder, "movies"))


def run_box_office_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return box_office_outcome(load(spark, folder, "movies"))


def run_movie_rating_category(spark: SparkSession, folder: str) -> DataFrame:
    return movie_rating_category(load(spark, folder, "movies"))


def run_enrich_movies(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_movies(load(spark, folder, "movies"))


def run_rating_by_distributor(spark: SparkSession, folder: str) -> DataFrame:
    return rating_by_distributor(load(spark, folder, "movies"))


def run_recent_r_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """R-rated movies released after 2000."""
    return recent_movies(load(spark, folder, "movies"))


def run_highly_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Title and rating of movies rated strictly above 8.0."""
    return highly_rated(load(spark, folder, "movies"))


def run_genre_highlights(spark: SparkSession, folder: str) -> DataFrame:
    return genre_highlights(load(spark, folder, "movies", "title", "imdb_rating", "major_genre"))


def run_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    return genre_counts(load(spark, folder, "movies"))


def run_genre_index(spark: SparkSession, folder: str) -> DataFrame:
    return genre_index(load(spark, folder, "movies"))


def publish_distributor_dimension(movies: DataFrame, target: str) -> DataFrame:
    """Write the re-keyed movie facts and the distributor dimension as Parquet tables
    (``target/movies`` and ``target/distributors``) and return the dimension read
    back. Keys are hashes, so both tables are written without a join."""
    fact, dim = distributor_dimension(movies)
    fact.write.mode("errorifexists").parquet(f"{target}/movies")
    dim.write.mode("errorifexists").parquet(f"{target}/distributors")
    return movies.sparkSession.read.parquet(f"{target}/distributors")


def run_distributor_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distributor dimension with MD5 keys; the re-keyed facts are published beside it."""
    return publish_distributor_dimension(load(spark, folder, "movies"),
                                         scratch_path(spark, "distributor-dimension"))


# ---- the same answers in SQL ---------------------------------------------------------

# Each release-date format: a whole-text shape, the equivalent strptime format, and
# whether its year has two digits.
_SHAPES = [
    (r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}", "%d-%b-%y", True),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d", False),
    (r"[A-Za-z]+, [0-9]{4}", "%B, %Y", False),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{2}", "%m/%d/%y", True),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y", False),
    (r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y", False),
]


def _year_sql(col: str) -> str:
    s = f"trim({col})"
    arms = []
    for shape, fmt, two_digit in _SHAPES:
        parsed = f"try_strptime({s}, '{fmt}')"
        cond = f"regexp_full_match({s}, '{shape}') AND {parsed} IS NOT NULL"
        if two_digit:
            yy = f"(2000 + CAST(right({s}, 2) AS INTEGER))"
            value = f"CASE WHEN {yy} > {LATEST_RELEASE_YEAR} THEN {yy} - 100 ELSE {yy} END"
        else:
            value = f"CAST(year({parsed}) AS INTEGER)"
        arms.append(f"WHEN {cond} THEN {value}")
    return "CASE " + " ".join(arms) + " END"


RELEASE_YEAR_SQL = _year_sql("release_date")
_MARGIN = ("CASE WHEN production_budget <> 0 THEN "
           "CAST(worldwide_gross - production_budget AS DOUBLE) / production_budget END")
_OUTCOME = ("CASE WHEN worldwide_gross > 2 * CAST(production_budget AS HUGEINT) "
            "THEN 'Hit' ELSE 'Flop' END")
_BAND = ("CASE WHEN imdb_rating >= 7.0 THEN 'High' WHEN imdb_rating >= 5.0 THEN 'Medium' "
         "ELSE 'Low' END")

MOVIE_RELEASE_YEAR_SQL = f"SELECT title, release_date, {RELEASE_YEAR_SQL} AS release_year FROM movies"
MOVIE_PROFIT_MARGIN_SQL = (f"SELECT title, worldwide_gross, production_budget, {_MARGIN} AS profit_margin "
                           "FROM movies")
BOX_OFFICE_OUTCOME_SQL = f"SELECT title, {_OUTCOME} AS outcome FROM movies"
MOVIE_RATING_CATEGORY_SQL = f"SELECT title, imdb_rating, {_BAND} AS rating_category FROM movies"
ENRICH_MOVIES_SQL = f"""
SELECT title, release_date, worldwide_gross, production_budget, imdb_rating, distributor,
       mpaa_rating, major_genre, director, {_MARGIN} AS profit_margin, {_OUTCOME} AS outcome,
       {RELEASE_YEAR_SQL} AS release_year, {_BAND} AS rating_category
FROM movies
"""
RATING_BY_DISTRIBUTOR_SQL = "SELECT distributor, AVG(imdb_rating) AS avg_rating FROM movies GROUP BY distributor"
RECENT_R_RATED_MOVIES_SQL = f"""
SELECT title, release_year, mpaa_rating FROM (
  SELECT title, {RELEASE_YEAR_SQL} AS release_year, mpaa_rating FROM movies)
WHERE release_year > 2000 AND mpaa_rating = 'R'
"""
HIGHLY_RATED_MOVIES_SQL = "SELECT title, imdb_rating FROM movies WHERE imdb_rating > 8.0"
GENRE_COUNTS_SQL = "SELECT major_genre, COUNT(*) AS movie_count FROM movies GROUP BY major_genre"
GENRE_INDEX_SQL = """
SELECT major_genre,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, major_genre) - 1 AS DOUBLE) AS genre_index,
       COUNT(*) AS movie_count
FROM movies WHERE major_genre IS NOT NULL GROUP BY major_genre
"""
DISTRIBUTOR_DIMENSION_SQL = """
SELECT DISTINCT md5(distributor) AS distributor_key, distributor FROM movies
WHERE distributor IS NOT NULL
"""
