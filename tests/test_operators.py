"""Small hand-made cases for the generic operators: NULLs, ties, repeats, empty input."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablekit.functions import dates
from tablekit.functions.json import decode_json, encode_json
from tablekit.operators import aggregate as AG
from tablekit.operators import columns as CO
from tablekit.operators import ml
from tablekit.operators import relational as RE
from tablekit.plans.ratings import parse_ratings
from tablekit.sources import files as IO


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_from_rows_range_and_lines(spark):
    assert rows(IO.number_range(spark, 3, "n")) == [(0,), (1,), (2,)]
    df = IO.from_rows(spark, [(1, "a"), (2, None)], "id int, name string")
    assert rows(df) == [(1, "a"), (2, None)]
    folder = tempfile.mkdtemp()
    with gzip.open(os.path.join(folder, "x.txt.gz"), "wt") as fh:
        fh.write("one\n\ntwo\n")
    assert rows(IO.read_lines(spark, folder)) == [("one",), ("",), ("two",)]


def test_csv_modes(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "a.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,NA,3\n")
    schema = "a int, b int, c int"
    assert rows(IO.read_csv_permissive(spark, path, schema)) == [(1, None, 3)]
    with pytest.raises(Exception):
        IO.read_csv_strict(spark, path, schema).collect()
    inferred = IO.read_csv(spark, path)
    assert inferred.columns == ["a", "b", "c"]


def test_delimited_ignores_surplus_fields(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "r.dat")
    with open(path, "w") as fh:
        fh.write("1::2::3::99\n")
    assert rows(IO.read_delimited(spark, path, "::", "a int, b int, c int")) == [(1, 2, 3)]


def test_parse_ratings_rules(spark):
    lines = spark.createDataFrame(
        [("1::2::4::100",), ("1::2::4::100::extra",), ("1::2",), ("x::2::4::100",), ("",),
         ("1::2::4.5::100",), ("1::2::bad::100",)], "line string")
    assert rows(parse_ratings(lines)) == [(1, 2, 4.0, 100), (1, 2, 4.0, 100), (1, 2, 4.5, 100)]


def test_json_round_trip(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "s.json"), "w") as fh:
        fh.write('{"student_id": 1, "gpa": 3.5}\n{"student_id": 2, "gpa": 2.0}\n')
    df = IO.read_json(spark, folder, "student_id int, gpa double")
    enc = df.select(encode_json({"id": F.col("student_id"), "gpa": F.col("gpa")}).alias("v"))
    back = enc.select(decode_json("v", "id int, gpa double").alias("s")).select("s.*")
    assert sorted(rows(back)) == [(1, 3.5), (2, 2.0)]


def test_write_partitioned_fails_then_overwrites(spark):
    target = os.path.join(tempfile.mkdtemp(), "out")
    df = spark.createDataFrame([(1, "x", None), (2, "y", "b")], "v int, p string, q string")
    IO.write_partitioned(df, target, ["p", "q"])
    with pytest.raises(Exception):
        IO.write_partitioned(df, target, ["p", "q"])
    IO.write_partitioned(df.where("v = 1"), target, ["p", "q"], "overwrite")
    schema = StructType([StructField("v", IntegerType()), StructField("p", StringType()),
                         StructField("q", StringType())])
    assert rows(IO.read_partitioned(spark, target, schema)) == [(1, "x", None)]


def test_joins_and_sets(spark):
    books = spark.createDataFrame([("B1", 10, 1), ("B2", 20, 9)], "book string, cost int, writer_id int")
    writers = spark.createDataFrame([("W1", 1), ("W3", 3)], "writer string, writer_id int")
    assert rows(RE.inner_join(books, writers, "writer_id").select("book", "writer")) == [("B1", "W1")]
    left = RE.lookup_with_default(books, writers, "writer_id", {"writer": "Unknown"})
    assert sorted(rows(left.select("book", "writer"))) == [("B1", "W1"), ("B2", "Unknown")]
    right = RE.right_join(books, writers, "writer_id")
    assert sorted(r.writer for r in right.collect()) == ["W1", "W3"]
    renamed = writers.withColumnRenamed("writer_id", "wid")
    assert RE.inner_join(books, renamed, {"writer_id": "wid"}).count() == 1
    a = spark.createDataFrame([("x",), ("y",)], "c string")
    b = spark.createDataFrame([("y",), (None,)], "c string")
    assert RE.union_all(a, b).count() == 4 and RE.union_distinct(a, b).count() == 3
    c = spark.createDataFrame([(1, "q")], "n int, c string")
    assert RE.union_by_name(a, c.select("c")).count() == 3
    assert RE.union_drifting(a, c).columns == ["c", "n"]
    fact, dim = RE.extract_dimension(
        spark.createDataFrame([("m1", "D"), ("m2", None), ("m3", "D")], "t string, d string"), "d")
    assert dim.count() == 1 and fact.where("d_key IS NULL").count() == 1


def test_aggregates_and_top_k(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", None), (None, 4), ("c", 2)],
                               "k string, v int")
    assert sorted(rows(AG.count_by(df, "k")), key=repr) == sorted(
        [("a", 2), ("b", 1), (None, 1), ("c", 1)], key=repr)
    assert dict(rows(AG.sum_by(df, "k", "v")))["a"] == 1
    assert dict(rows(AG.avg_by(df, "k", "v")))["b"] == 2.0
    assert rows(AG.collect_by(df.where("k = 'a'"), "k", "v")) == [("a", [1])]
    assert rows(AG.summarize(df, [F.count(F.lit(1))], F.col("v") > 100)) == [(0,)]
    top = AG.top_k(AG.sum_by(df, "k", "v", "s"), [F.desc("s"), F.asc("k")], 2)
    assert rows(top) == [(None, 4), ("b", 2)]
    seqs = spark.createDataFrame([(1, 0), (1, 1), (1, 3), (2, 0), (2, 1), (2, 1), (3, 0)],
                                 "key int, n int")
    assert sorted(rows(AG.missing_sequence_number(seqs, "key", "n"))) == [(1, 2), (2, 2), (3, 1)]


def test_dates(spark):
    df = spark.createDataFrame([("01/02/2024", "2024-01-10")], "a string, b string")
    out = df.select(dates.parse_date("a", ["yyyy-MM-dd", "MM/dd/yyyy"]).alias("d"),
                    F.to_date("b").alias("e"))
    assert rows(out.select(dates.days_between("d", "e"))) == [(8,)]
    assert dates.date_parts(out, "d").columns[-2:] == ["d_year", "d_month"]


def test_column_steps(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [])], "id int, xs array<int>")
    assert CO.explode_array(df, "xs").count() == 2
    assert CO.rename_drop(df, ["a", "b"], ["b"]).columns == ["a"]
    assert CO.derive_columns(df, c=3).columns == ["id", "xs", "c"]
    assert CO.project(df, "id * 2 AS twice").columns == ["twice"]
    assert CO.preview(df, 1).count() == 1
    out = CO.sql_over_views(spark, "SELECT COUNT(*) AS n FROM t", t=df)
    assert rows(out) == [(2,)]


def test_classify_categories_on_separable_made_up_flowers(spark):
    # made-up measurements: three well separated species
    data = [(float(i % 5) + 10 * s, float(i % 3) + 10 * s, ["a", "b", "c"][s], i)
            for s in range(3) for i in range(40)]
    df = spark.createDataFrame(data, "x double, y double, species string, id int")
    pred, metrics = ml.classify_categories(df, ["x", "y"], "species", "tree", key="id")
    assert metrics.first().accuracy > 0.9
    assert {r.prediction for r in pred.collect()} == {"a", "b", "c"}
    pred, metrics = ml.classify_categories(df, ["x", "y"], "species", "svm", key="id")
    assert metrics.first().accuracy > 0.5


def test_connector_options_come_from_the_caller():
    from tablekit.sources.documents import mongodb_options
    from tablekit.streaming.sources import kafka_options
    assert mongodb_options("mongodb://h:1", "db", "titles") == {
        "connection.uri": "mongodb://h:1", "database": "db", "collection": "titles"}
    opts = kafka_options("b:9092", "sensor-readings")
    assert opts["subscribe"] == "sensor-readings" and opts["startingOffsets"] == "latest"


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_splits_hot_keys_without_changing_rows(spark, how):
    # made-up facts: key 0 holds half of all rows, key 99 has no dimension row
    facts = spark.range(0, 4000).selectExpr("id AS fact_id",
                                            "CASE WHEN id % 2 = 0 THEN 0 ELSE id % 100 END AS k")
    dim = spark.range(0, 99).selectExpr("id AS k", "concat('name', id) AS name")
    hot = [r.k for r in RE.hot_keys(facts, "k", hot_share=0.1, sample_fraction=0.5).collect()]
    assert hot == [0]
    split = RE.join_dimension(facts, dim, "k", how, hot_share=0.1,
                              sample_fraction=0.5)
    plain = facts.join(dim, "k", how)
    assert sorted(rows(split.select("fact_id", "k", "name"))) == \
        sorted(rows(plain.select("fact_id", "k", "name")))


def test_gzip_csv_and_sorting(spark):
    folder = tempfile.mkdtemp()
    with gzip.open(os.path.join(folder, "flights.csv.gz"), "wt") as fh:
        fh.write("airline,passengers\nB,2\nA,3\nC,1\n")
    df = IO.read_csv_compressed(spark, folder)
    assert df.count() == 3
    ordered = AG.sort_rows(df, F.desc("passengers"))
    assert [r.airline for r in ordered.collect()] == ["A", "B", "C"]


def test_split_and_address_wrappers(spark):
    from tablekit.functions.text import extract_ipv4
    df = spark.range(0, 2000).withColumnRenamed("id", "pid")
    train, test = ml.train_test_split(df, (0.7, 0.3), key="pid")
    assert train.count() + test.count() == 2000
    assert abs(test.count() / 2000 - 0.3) < 0.05
    again = ml.train_test_split(df.repartition(7), (0.7, 0.3), key="pid")[1]
    assert sorted(r.pid for r in again.collect()) == sorted(r.pid for r in test.collect())
    lines = spark.createDataFrame([("1.2.3.4 x 5.6.7.8",)], "line string")
    got = lines.select(extract_ipv4("line").alias("a"), extract_ipv4("line", False).alias("b"))
    assert [tuple(r) for r in got.collect()] == [("1.2.3.4", ["1.2.3.4", "5.6.7.8"])]
    assert CO.filter_rows(df, "pid < 5").count() == 5


def test_split_fields_takes_the_separator_literally(spark):
    lines = spark.createDataFrame([("1|2.5|x",), ("3|4|5|6",), ("7",)], "line string")
    out = CO.split_fields(lines, "line", "|", [("a", "int"), ("b", "double")])
    assert rows(out) == [(1, 2.5), (3, 4.0)]


def test_join_dimension_keeps_every_row_of_an_aggregated_input(spark):
    # made-up facts that arrive in another order whenever they are computed again
    facts = (spark.range(0, 3000).selectExpr("id % 1500 AS fact_id", "id % 2 * (id % 7) AS k")
             .groupBy("fact_id", "k").count())
    dim = spark.range(0, 7).selectExpr("id AS k", "id * 2 AS v")
    joined = RE.join_dimension(facts, dim, "k", hot_share=0.05, sample_fraction=0.5, salts=5)
    assert joined.count() == facts.count()
    assert joined.where("v <> k * 2").count() == 0


def test_partitioned_table_keeps_empty_text_and_null_apart(spark, tmp_path):
    rows_in = [("", 1), (None, 2), ("Peru", 3)]
    df = spark.createDataFrame(rows_in, "country string, n int")
    IO.write_partitioned(df, str(tmp_path / "t"), ["country"])
    back = IO.read_partitioned(spark, str(tmp_path / "t"), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows_in


def test_strict_csv_rejects_a_reordered_header(spark, tmp_path):
    (tmp_path / "f.csv").write_text("origin,airline\nPeru,Inca Air\n")
    with pytest.raises(Exception, match="(?i)header"):
        IO.read_csv_strict(spark, str(tmp_path), "airline string, origin string").collect()


def test_dates_must_have_the_shape_of_their_format(spark):
    texts = ["12-Jun-98", "12-jun-98", "012-Jun-98", "October, 2006", "OCTOBER, 2006"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dates.parse_date("t", dates.MOVIE_DATE_FORMATS, 2024)).collect()]
    assert [d and d.isoformat() for d in got] == ["1998-06-12", None, None, "2006-10-01", None]


def test_json_must_be_one_whole_object(spark):
    # made-up payloads: a good one, junk behind it, a cut-off one, a quoted number
    texts = ['{"t": 1.5}', '{"t": 1.5} x', '{"t": 1.5}, {"t": 2}', '{"t": 1', '{"t": "NaN"}', None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(decode_json("v", "t double").alias("s")).select("s.t").collect()]
    assert got == [1.5, None, None, None, None, None]


def test_order_details_of_hand_written_orders(spark):
    from tablekit.plans.orders import order_details
    made_up = [("Ann", "Lee", "2024-03-09", "F"), ("Ann", None, "12/31/2023", "P"),
               ("Bo", "Ray", "31.12.2023", "x")]
    got = order_details(spark.createDataFrame(
        made_up, "first_name string, last_name string, order_date_text string, status string"))
    assert rows(got.select("full_name", "order_year", "order_month", "status_code")) == [
        ("Ann Lee", 2024, 3, 1), (None, 2023, 12, 3), ("Bo Ray", None, None, None)]
