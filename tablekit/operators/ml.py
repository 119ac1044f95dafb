"""Machine learning on MLlib: features, splits, classifiers, clustering, factorisation
and evaluation. Fitting runs distributed in MLlib; predictions and metrics are
DataFrames, and fitted models stay in the session for summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       OneVsRest)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# MLlib wants a limit of steps; k-means ends by itself long before this one.
UNTIL_SETTLED = 2**31 - 1


# ---- features and splits ----------------------------------------------------------------

def assemble_features(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Numeric columns to one vector (rows with NULL must be dropped first)."""
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def array_features(df: DataFrame, col: str, output: str = "features") -> DataFrame:
    """An array<float|double> column as an ML vector."""
    return df.withColumn(output, array_to_vector(F.col(col)))


def index_labels(df: DataFrame, col: str, output: str | None = None) -> DataFrame:
    """Label text to 0..k-1, most frequent first, ties alphabetical; NULL rows skipped."""
    out = output or f"{col}_index"
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                          handleInvalid="skip").fit(df)
    return model.transform(df)


def keyed_split(df: DataFrame, test: Column) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a rule on a key column: the same split on any cluster."""
    return df.where(~test), df.where(test)


def hashed_split(df: DataFrame, key: str, test_share: float, seed: int = 42
                 ) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a seeded hash of ``key``; independent of partitioning."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10_000))
    return keyed_split(df, bucket < int(round(test_share * 10_000)))


def random_split(df: DataFrame, weights: Sequence[float], seed: int = 42) -> list[DataFrame]:
    """Seeded random split; which rows fall where can change with partitioning."""
    return df.randomSplit(list(weights), seed)


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test): by a seeded hash of ``key`` when given (the same on any cluster),
    else seeded at random."""
    test_share = weights[1] / float(sum(weights))
    if key is not None:
        return hashed_split(df, key, test_share, seed)
    train, test = random_split(df, weights, seed)
    return train, test


# ---- classifiers ---------------------------------------------------------------------------

def fit_logistic(train: DataFrame, max_iter: int = 10, reg: float = 0.01,
                 features: str = "features", label: str = "label") -> Model:
    """Binary logistic regression (unscaled features are used as given)."""
    return LogisticRegression(maxIter=max_iter, regParam=reg, featuresCol=features,
                              labelCol=label).fit(train)


def fit_tree(train: DataFrame, max_depth: int = 5, impurity: str = "gini",
             features: str = "features", label: str = "label") -> Model:
    """Decision-tree classifier (Gini impurity and depth 5 by default)."""
    return DecisionTreeClassifier(maxDepth=max_depth, impurity=impurity, featuresCol=features,
                                  labelCol=label).fit(train)


def fit_svm(train: DataFrame, max_iter: int = 10, reg: float = 0.01,
            features: str = "features", label: str = "label") -> Model:
    """Binary linear SVM (hinge loss, L2 regularisation)."""
    return LinearSVC(maxIter=max_iter, regParam=reg, featuresCol=features,
                     labelCol=label).fit(train)


def fit_svm_multiclass(train: DataFrame, max_iter: int = 10, reg: float = 0.01,
                       features: str = "features", label: str = "label",
                       parallelism: int = 10) -> Model:
    """One linear SVM per class against the rest; the largest margin wins."""
    return OneVsRest(classifier=LinearSVC(maxIter=max_iter, regParam=reg),
                     featuresCol=features, labelCol=label, parallelism=parallelism).fit(train)


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Adds ``prediction``; for probabilistic models also ``probability_1`` (class 1)
    and for margin models ``margin`` (raw score of class 1)."""
    out = model.transform(df)
    if "probability" in out.columns:
        out = out.withColumn("probability_1", vector_to_array("probability")[1])
    elif "rawPrediction" in out.columns:
        out = out.withColumn("margin", vector_to_array("rawPrediction")[1])
    return out


def linear_model_summary(model: Model, feature_names: Sequence[str]) -> DataFrame:
    """One row per feature with its coefficient, plus the intercept."""
    rows = [(n, float(c)) for n, c in zip(feature_names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return SparkSession.getActiveSession().createDataFrame(rows, "term string, coefficient double")


def training_summary(model: Model) -> DataFrame:
    """How the fit of a binary linear model went, as (metric, iteration, value): the loss at
    the start (0) and after each iteration, then accuracy and area under the ROC curve on
    the training rows."""
    fit = model.summary
    rows = [("loss", i, float(x)) for i, x in enumerate(fit.objectiveHistory)]
    last = len(rows) - 1
    rows += [("accuracy", last, float(fit.accuracy)), ("area_under_roc", last, float(fit.areaUnderROC))]
    return SparkSession.getActiveSession().createDataFrame(
        rows, "metric string, iteration int, value double")


def tree_rules(model: Model) -> DataFrame:
    """The learned splits, one row per line of the tree's description."""
    lines = model.toDebugString.splitlines()
    return SparkSession.getActiveSession().createDataFrame(
        list(enumerate(lines)), "line_number int, line string")


# ---- evaluation -----------------------------------------------------------------------------

def confusion_matrix(pred: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return pred.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))


def classification_metrics(pred: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Accuracy and precision, recall and F1 weighted by true-class share, as one row.

    Computed from the confusion matrix (one row per class pair), so the prediction
    table is read once and only that small table is combined afterwards.
    """
    conf = confusion_matrix(pred, label, prediction)
    actual = conf.groupBy("label").agg(
        F.sum("count").alias("actual"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0))
        .alias("tp"))
    predicted = conf.groupBy(F.col("prediction").alias("label")).agg(
        F.sum("count").alias("predicted"))
    per = actual.join(predicted, "label", "left")
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("actual")), F.lit(0.0))
    per = per.select("actual", "tp", precision.alias("p"), recall.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0,
                2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    total = F.sum("actual").cast("double")
    return per.withColumn("f1", f1).agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("p") * F.col("actual")) / total).alias("weighted_precision"),
        (F.sum(F.col("r") * F.col("actual")) / total).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("actual")) / total).alias("weighted_f1"))


def silhouette(pred: DataFrame, features: str = "features", cluster: str = "prediction") -> float:
    """Mean silhouette on squared Euclidean distance (MLlib's evaluator, which needs
    only per-cluster sums, so it is linear in the rows)."""
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol=cluster,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(pred))


def rmse(pred: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """Root-mean-square error and the number of scored rows, as one row."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return pred.agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                    F.count(F.lit(1)).alias("scored"))


# ---- clustering ----------------------------------------------------------------------------

def fit_kmeans(df: DataFrame, k: int, seed: int = 1, features: str = "features",
               max_iter: int | None = None, tol: float | None = None) -> Model:
    """k-means on unscaled features. Without ``max_iter`` it goes on until the centres stop
    moving, so that every row sits at its nearest final centre; large tables without clear
    clusters take more steps.

    Centres stand still once a step moves them by ``tol`` at most. The default is a
    billionth of the rows' mean length: the sums of a step are added up in any order, so
    that the last digits of a centre may never settle."""
    if tol is None:
        tol = 1e-9 * _mean_length(df, features)
    steps = UNTIL_SETTLED if max_iter is None else max_iter
    return KMeans(k=k, seed=seed, featuresCol=features, maxIter=steps, tol=tol).fit(df)


def _mean_length(df: DataFrame, features: str) -> float:
    """Root mean square of the Euclidean length of the vectors (0 without rows)."""
    stats = Summarizer.metrics("normL2", "count").summary(F.col(features))
    row = df.agg(stats.alias("s")).select("s.normL2", "s.count").first()
    return float(row["normL2"].norm(2)) / row["count"] ** 0.5 if row["count"] else 0.0


def sweep_k(df: DataFrame, ks: Sequence[int] = (2, 10, 15, 20), seed: int = 1,
            features: str = "features", max_iter: int = 20, tol: float = 1e-4) -> DataFrame:
    """Silhouette of a k-means clustering for each k, to choose the number of
    clusters. The features are cached once for all fits and released afterwards."""
    data = df.select(features).cache()
    try:
        rows = []
        for k in ks:
            model = fit_kmeans(data, k, seed, features, max_iter, tol)
            rows.append((int(k), silhouette(model.transform(data), features)))
    finally:
        data.unpersist()
    return df.sparkSession.createDataFrame(rows, "k int, silhouette double")


def cluster_centers(model: Model) -> DataFrame:
    """One row per cluster with its centre."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return SparkSession.getActiveSession().createDataFrame(rows, "cluster int, centre array<double>")


# ---- factorisation ----------------------------------------------------------------------------

def fit_als(ratings: DataFrame, rank: int = 5, max_iter: int = 10, reg: float = 0.1,
            nonnegative: bool = False, user: str = "user_id", item: str = "movie_id",
            rating: str = "rating", seed: int = 42) -> Model:
    """Explicit-feedback matrix factorisation; predictions for users or items unseen
    in training are dropped. Users and items are dealt into as many blocks as the cluster
    has cores, 10 at least."""
    blocks = max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    return ALS(numUserBlocks=blocks, numItemBlocks=blocks, rank=rank, maxIter=max_iter, regParam=reg,
               nonnegative=nonnegative, userCol=user, itemCol=item, ratingCol=rating, coldStartStrategy="drop",
               implicitPrefs=False, seed=seed).fit(ratings)


def recommend(model: Model, n: int = 3, user: str = "user_id", item: str = "movie_id",
              items: DataFrame | None = None) -> DataFrame:
    """Top ``n`` items per user, flattened to (user, rank, item, score); items the
    user already rated are not excluded. With ``items`` (e.g. titles) the item
    attributes are joined on, one row per item id, so no recommendation repeats."""
    recs = model.recommendForAllUsers(n)
    flat = recs.select(user, F.posexplode("recommendations").alias("pos", "r")).select(
        F.col(user), (F.col("pos") + 1).alias("rank"), F.col(f"r.{item}").alias(item),
        F.col("r.rating").alias("score"))
    if items is None:
        return flat
    return flat.join(items.dropDuplicates([item]), item, "left")


def predict_ratings(model: Model, pairs: DataFrame) -> DataFrame:
    """Scores of (user, item) pairs; pairs with an unseen user or item are dropped."""
    return model.transform(pairs)


def risk_model(df: DataFrame, features: Sequence[str], label: str, test: Column,
               key: str, max_iter: int = 10, reg: float = 0.01) -> tuple[DataFrame, Model]:
    """Binary risk workflow: drop rows missing a feature, assemble, split by the rule
    ``test`` on the rows, fit logistic regression on the rest and score the held-out
    rows. Returns (``key``, ``label``, ``probability`` of class 1, ``prediction``
    with threshold 0.5) and the fitted model."""
    rows = df.dropna(subset=list(features)).select(
        key, *features, F.col(label).cast("double").alias("label"), test.alias("_test"))
    data = assemble_features(rows, features)
    train, held_out = keyed_split(data, F.col("_test"))
    model = fit_logistic(train, max_iter, reg)
    scored = predict(model, held_out).select(
        key, F.col("label").cast("int").alias("label"),
        F.col("probability_1").alias("probability"),
        (F.col("probability_1") > 0.5).cast("int").alias("prediction"))
    return scored, model


def classify_categories(df: DataFrame, features: Sequence[str], label: str,
                        algorithm: str = "tree", test_share: float = 0.2, seed: int = 42,
                        key: str | None = None, test: Column | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """Classify rows into the categories that the text column ``label`` names.

    Rows with a NULL label or feature take no part. The held-out rows are those of the rule
    ``test`` when given, else ``test_share`` of all, by a hash of ``key`` or seeded at
    random. A depth-5 tree (``tree``) or one linear SVM per category (``svm``) learns from
    the others. Returns the held-out rows with ``prediction``, a category seen in training,
    and their metrics in one row.
    """
    rows = df.dropna(subset=[*features, label])
    if test is not None:
        train, held_out = keyed_split(rows, test)
    else:
        train, held_out = train_test_split(rows, (1 - test_share, test_share), seed, key)
    indexer = StringIndexer(inputCol=label, outputCol="label_number", stringOrderType="frequencyDesc").fit(train)
    train = assemble_features(indexer.transform(train), features)
    if algorithm == "tree":
        model = fit_tree(train, label="label_number")
    elif algorithm == "svm":
        model = fit_svm_multiclass(train, label="label_number")
    else:
        raise ValueError(f"unknown algorithm {algorithm!r}; expected 'tree' or 'svm'")
    names = F.array(*[F.lit(name) for name in indexer.labels])
    predicted = model.transform(assemble_features(held_out, features)).withColumn(
        "prediction", F.get(names, F.col("prediction").cast("int"))).select(*df.columns, "prediction")
    return predicted, classification_metrics(predicted, label)
