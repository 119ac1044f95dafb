"""The corpus pipeline: from raw documents to mixed and sharded training data.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``docs`` is what the stage
before it has kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import decontaminate, mixing, near_duplicates, shards, toxicity
from tablekit.llm.scratch import stored
from tablekit.tables import load

# Text that goes to a Python worker at once. Spark's own limits allow tens of megabytes, which
# each task of an executor holds several times: as rows, as Arrow buffers and in Python.
BATCH = "2m"


def send_small_batches(spark: SparkSession) -> None:
    """From here on the session sends Python at most about ``BATCH`` of rows at a time.

    Stages are lazy, so the setting stays for whoever writes their result."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon, learned from the labelled ones, doesn't call toxic."""
    send_small_batches(spark)
    labels = load(spark, folder, "labels", "doc_id", "toxic").where(~toxicity.is_held_out())
    lexicon = toxicity.learn_lexicon(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, by five-word
    shingles and a similarity of 0.8; documents without words or id stay."""
    send_small_batches(spark)
    groups = near_duplicates.near_duplicates(docs, width=5, percent=80)
    later = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    send_small_batches(spark)
    return decontaminate.without_leaks(docs, load(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard, in the order of the shards."""
    return shards.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
