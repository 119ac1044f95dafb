import pytest
from tablekit.plans import movies as MV


def test_release_year_formats(spark):
    rows = [("12-Jun-98",), ("5-Jan-24",), ("5-Jan-25",), ("2013-02-30",), ("October, 2006",),
            ("01/05/60",), ("01/05/1960",), (" June 5, 2001 ",), ("TBD",), (None,), ("29-Feb-00",)]
    df = spark.createDataFrame(rows, "release_date string").withColumn("title", MV.F.lit("t"))
    got = [r["release_year"] for r in MV.movie_release_year(df).collect()]
    assert got == [1998, 2024, 1925, None, 2006, 1960, 1960, 2001, None, None, 2000]


def test_margin_and_outcome_edges(spark):
    df = spark.createDataFrame(
        [("a", 200, 100, 7.0), ("b", 100, 0, 5.0), ("c", None, 10, None), ("d", 201, 100, 4.9)],
        "title string, worldwide_gross long, production_budget long, imdb_rating double")
    got = MV.enrich_movies(df.select(*[MV.F.lit(None).cast("string").alias(c) if c not in df.columns
                                       else MV.F.col(c) for c in MV.MOVIE_COLUMNS])).collect()
    assert [(r.profit_margin, r.outcome, r.rating_category) for r in got] == [
        (1.0, "Flop", "High"), (None, "Hit", "Medium"), (None, "Flop", "Low"), (1.01, "Hit", "Low")]


def test_distributor_facts_are_rekeyed(spark, odd):
    import os
    import tempfile
    from tablekit.tables import load
    target = os.path.join(tempfile.mkdtemp(), "dims")
    dim = MV.publish_distributor_dimension(load(spark, odd, "movies"), target)
    fact = spark.read.parquet(f"{target}/movies")
    assert "distributor" not in fact.columns and "distributor_key" in fact.columns
    assert fact.count() == load(spark, odd, "movies").count()
    missing = fact.where("distributor_key IS NOT NULL").join(dim, "distributor_key", "left_anti")
    assert missing.count() == 0


def test_genre_highlights_equal_the_report_without_sql(spark):
    films = spark.createDataFrame(
        [("A", 9.0, "Drama"), ("B", 8.0, "Drama"), ("C", 8.5, None), ("D", None, None), ("A", 9.0, "Drama")],
        "title string, imdb_rating double, major_genre string")
    got = sorted(map(tuple, MV.genre_highlights(films).collect()))
    assert got == [("A", 9.0, "Drama", 3), ("A", 9.0, "Drama", 3), ("C", 8.5, None, 2)]
