"""Ten-year heart-disease risk from a study's measurements.

Rows missing any measurement are dropped (the feature assembler cannot take NULL);
participants are split by key so the split is the same on any cluster: test rows
have ``patient_id mod 10 >= 7``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import ml
from tablekit.operators.cleaning import drop_missing
from tablekit.tables import load

FEATURES = ("male", "age", "education", "current_smoker", "cigs_per_day", "bp_meds",
            "prevalent_stroke", "prevalent_hyp", "diabetes", "tot_chol", "sys_bp", "dia_bp",
            "bmi", "heart_rate", "glucose")
LABEL = "ten_year_chd"
SWEEP_KS = (2, 10, 15, 20)


def is_test(key: str = "patient_id") -> F.Column:
    """Held-out participants: ``patient_id mod 10 >= 7``."""
    return F.pmod(F.col(key), F.lit(10)) >= 7


def complete_rows(study: DataFrame) -> DataFrame:
    """Participants with every measurement present."""
    return drop_missing(study, FEATURES)


def heart_features(study: DataFrame) -> DataFrame:
    """patient_id, features (vector of the 15 measurements), label."""
    rows = complete_rows(study).select("patient_id", *FEATURES,
                                       F.col(LABEL).cast("double").alias("label"))
    return ml.assemble_features(rows, FEATURES).select("patient_id", "features", "label")


def assemble_heart_features(study: DataFrame) -> DataFrame:
    """The feature vector as an array of doubles (table column order) and the label."""
    return complete_rows(study).select(
        "patient_id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col(LABEL).alias("label"))


def keyed_train_test_split(study: DataFrame) -> DataFrame:
    """Each participant's split ('train' or 'test') by key, the same on any cluster."""
    return study.select("patient_id", F.when(is_test(), "test").otherwise("train").alias("split"))


def random_train_test_split(study: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Each participant's split from a seeded random 80/20 split."""
    train, test = ml.random_split(study.select("patient_id"), weights, seed)
    return train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test")))


def risk_model_outputs(study: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One fit of the risk model, kept for both of its outputs: (held-out predictions,
    coefficient summary)."""
    predictions, model = ml.risk_model(study, FEATURES, LABEL, is_test(), "patient_id",
                                       max_iter=10, reg=0.01)
    return predictions, ml.linear_model_summary(model, FEATURES)


def heart_risk_model(study: DataFrame) -> DataFrame:
    """Held-out participants with label, probability of disease and prediction."""
    return risk_model_outputs(study)[0]


def heart_model_summary(study: DataFrame) -> DataFrame:
    """Coefficient of each measurement, plus the intercept, of the risk model."""
    return risk_model_outputs(study)[1]


def heart_training_summary(study: DataFrame) -> DataFrame:
    """Loss per iteration, accuracy and area under the ROC curve of the risk model's fit."""
    return ml.training_summary(ml.risk_model(study, FEATURES, LABEL, is_test(), "patient_id",
                                             max_iter=10, reg=0.01)[1])


def heart_svm(study: DataFrame) -> DataFrame:
    """Held-out participants with label, SVM margin and prediction (margin > 0)."""
    data = heart_features(study)
    train, test = ml.keyed_split(data, is_test())
    scored = ml.predict(ml.fit_svm(train, max_iter=10, reg=0.01), test)
    return scored.select("patient_id", F.col("label").cast("int").alias("label"), "margin",
                         (F.col("margin") > 0).cast("int").alias("prediction"))


def heart_tree_rules(study: DataFrame) -> DataFrame:
    """Splits of a depth-5 Gini tree fitted on the training participants."""
    data = heart_features(study)
    train, _ = ml.keyed_split(data, is_test())
    return ml.tree_rules(ml.fit_tree(train))


def kmeans_k_sweep(study: DataFrame, ks=SWEEP_KS, seed: int = 1) -> DataFrame:
    """Silhouette of a k-means clustering of the complete rows for each k (MLlib's
    default iteration limits)."""
    return ml.sweep_k(heart_features(study), ks, seed)


def run_heart_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return heart_risk_model(load(spark, folder, "heart_study"))


def run_heart_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    return heart_model_summary(load(spark, folder, "heart_study"))


def run_heart_training_summary(spark: SparkSession, folder: str) -> DataFrame:
    return heart_training_summary(load(spark, folder, "heart_study"))


def run_heart_svm(spark: SparkSession, folder: str) -> DataFrame:
    return heart_svm(load(spark, folder, "heart_study"))


def run_heart_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    return heart_tree_rules(load(spark, folder, "heart_study"))


def run_assemble_heart_features(spark: SparkSession, folder: str) -> DataFrame:
    return assemble_heart_features(load(spark, folder, "heart_study"))


def run_keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_train_test_split(load(spark, folder, "heart_study"))


def run_random_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return random_train_test_split(load(spark, folder, "heart_study"))


def run_kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_k_sweep(load(spark, folder, "heart_study"))


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)

ASSEMBLE_HEART_FEATURES_SQL = (
    "SELECT patient_id, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)
    + f"] AS features, ten_year_chd AS label FROM heart_study WHERE {_COMPLETE}")

KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT patient_id, CASE WHEN patient_id % 10 >= 7 THEN 'test' ELSE 'train' END AS split
FROM heart_study
"""
