import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.operators import ml
from tablekit.plans import heart as HT
from tablekit.plans import ratings as RT
from tablekit.tables import load

from .oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (RT.run_parse_ratings, RT.PARSE_RATINGS_SQL),
    (HT.run_assemble_heart_features, HT.ASSEMBLE_HEART_FEATURES_SQL),
    (HT.run_keyed_train_test_split, HT.KEYED_TRAIN_TEST_SPLIT_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _majority(labels):
    return max(labels.count(v) for v in set(labels)) / len(labels)


def test_heart_risk_model_laws(spark, sf001):
    rows = HT.run_heart_risk_model(spark, sf001).collect()
    assert rows and all(r.patient_id % 10 >= 7 for r in rows)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.prediction == int(r.probability > 0.5) for r in rows)
    labels = [r.label for r in rows]
    assert _auc(labels, [r.probability for r in rows]) >= 0.60
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    assert accuracy >= _majority(labels) - 0.02


def test_heart_model_summary_laws(spark, sf001):
    terms = {r.term: r.coefficient for r in HT.run_heart_model_summary(spark, sf001).collect()}
    assert len(terms) == 16 and "intercept" in terms
    assert all(math.isfinite(v) for v in terms.values())
    assert terms["age"] > 0 and terms["sys_bp"] > 0


def test_heart_svm_laws(spark, sf001):
    rows = HT.run_heart_svm(spark, sf001).collect()
    assert all(r.prediction == int(r.margin > 0) for r in rows)
    labels = [r.label for r in rows]
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    assert accuracy >= _majority(labels) - 0.02


def test_tree_rules_are_lines(spark, sf001):
    lines = [r.line for r in HT.run_heart_tree_rules(spark, sf001).orderBy("line_number").collect()]
    assert lines[0].startswith("DecisionTreeClassificationModel")
    assert any("If (feature" in line for line in lines)


def test_kmeans_goes_on_until_its_centres_settle(spark):
    line = spark.range(0, 20_000, 1, 2).select(
        "id", F.array(F.col("id").cast("double")).alias("place"))
    model = ml.fit_kmeans(ml.array_features(line, "place"), 20)
    assert model.summary.numIter > 200
    centres = sorted(float(c[0]) for c in model.clusterCenters())
    # Each centre is the mean of the numbers that are nearer to it than to any other.
    edges = [-1.0, *[(a + b) / 2 for a, b in zip(centres, centres[1:])], 20_000.0]
    numbers = np.arange(20_000)
    for centre, low, high in zip(centres, edges, edges[1:]):
        own = numbers[(numbers > low) & (numbers < high)]
        assert abs(own.mean() - centre) <= 0.5


def _silhouette(points, clusters):
    points = np.asarray(points, dtype=float)
    clusters = np.asarray(clusters)
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    out = []
    for i, c in enumerate(clusters):
        own = clusters == c
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, clusters == o].mean() for o in set(clusters) if o != c)
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_small_case(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (4.0, 1), (5.0, 1)], "x double, c int")
    data = ml.assemble_features(df, ["x"]).withColumn("c", F.col("c").cast("double"))
    assert ml.silhouette(data, cluster="c") == pytest.approx(0.935610, abs=1e-6)


def test_kmeans_k_sweep_laws(spark, sf001):
    study = load(spark, sf001, "heart_study")
    rows = HT.kmeans_k_sweep(study).collect()
    assert [r.k for r in rows] == [2, 10, 15, 20]
    assert all(-1.0 <= r.silhouette <= 1.0 for r in rows)
    data = HT.heart_features(study).select("features").cache()
    points = [r.features.toArray() for r in data.collect()]
    for r in rows[:2]:
        model = ml.fit_kmeans(data, r.k, 1, max_iter=20, tol=1e-4)
        assigned = [x.prediction for x in model.transform(data).collect()]
        assert r.silhouette == pytest.approx(_silhouette(points, assigned), abs=1e-6)


def test_classification_metrics_small_case(spark):
    pred = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)], "label int, prediction int")
    row = ml.classification_metrics(pred).first()
    assert row.accuracy == pytest.approx(0.6)
    assert row.weighted_precision == pytest.approx(0.666667, abs=1e-6)
    assert row.weighted_recall == pytest.approx(0.6)
    assert row.weighted_f1 == pytest.approx(0.58, abs=1e-6)


def test_random_split_share(spark, sf001):
    rows = HT.run_random_train_test_split(spark, sf001).collect()
    n = len(rows)
    assert len({r.patient_id for r in rows}) == n
    share = sum(r.split == "test" for r in rows) / n
    assert abs(share - 0.2) <= 0.01 + 3 * math.sqrt(0.16 / n)


def test_als_jobs(spark, sf001):
    recs = RT.run_als_recommendations(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    users = {r.user_id for r in RT.run_parse_ratings(spark, sf001).select("user_id").distinct().collect()}
    assert set(by_user) == users
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == [1, 2, 3]
        assert len({r.movie_id for r in rows}) == 3
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    scored = RT.run_als_predict_ratings(spark, sf001)
    parsed = RT.run_parse_ratings(spark, sf001)
    train = parsed.where(~RT.is_held_out())
    expected = (parsed.where(RT.is_held_out())
                .join(train.select("user_id").distinct(), "user_id", "left_semi")
                .join(train.select("movie_id").distinct(), "movie_id", "left_semi"))
    assert scored.count() == expected.count()
    row = RT.run_als_rating_rmse(spark, sf001).first()
    assert row.scored == expected.count() and 0 <= row.rmse < 2.0


def test_recommendations_join_a_unique_item_table(spark):
    # made-up ratings and titles; one title id is listed twice
    ratings = spark.createDataFrame(
        [(u, m, float((u * m) % 5 + 1)) for u in range(1, 6) for m in range(1, 8)],
        "user_id int, movie_id int, rating float")
    titles = spark.createDataFrame([(m, f"T{m}") for m in range(1, 8)] + [(1, "T1 again")],
                                   "movie_id int, title string")
    model = ml.fit_als(ratings, rank=3, max_iter=5)
    recs = ml.recommend(model, 2, items=titles)
    assert recs.count() == 10 and "title" in recs.columns
