"""Flower species told from measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.ml import classify_categories
from tablekit.operators.relational import union_all
from tablekit.session import scratch_path
from tablekit.tables import load

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def classify_species(specimens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Species of every fifth specimen as a decision tree and linear SVMs tell it after
    learning from the others, and the metrics of both."""
    predictions, metrics = [], []
    for algorithm in ("tree", "svm"):
        found, measured = classify_categories(specimens, MEASUREMENTS, "species", algorithm,
                                              test=F.col("specimen_id") % 5 == 0)
        name = F.lit(algorithm).alias("algorithm")
        predictions.append(found.select(name, "specimen_id", "species", "prediction"))
        metrics.append(measured.select(name, "*"))
    return union_all(*predictions), union_all(*metrics)


def run_classify_species(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted species of the held-out specimens; the metrics go to the scratch folder."""
    predictions, metrics = classify_species(load(spark, folder, "specimens"))
    metrics.write.parquet(scratch_path(spark, "species-metrics"))
    return predictions
