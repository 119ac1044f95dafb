"""Mixing sources of documents to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.scratch import running_totals, stored
from tablekit.tables import load

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# No source is repeated more often than this.
MOST_EPOCHS = 3


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, NULL last, weigh 1, 2, 3 and so on repeating, and share
    the size of all of them by weight. No target exceeds ``most_epochs`` times its
    source; what is cut off goes to the others by weight. That is one water level:
    target = min(level * weight, cap), and each pass below raises the level by what the
    sources capped so far leave over, until no further source is capped.
    """
    ranked = running_totals(sources.withColumn("no_source", F.col("source").isNull()),
                            ["no_source", "source"])
    weighed = stored(ranked.select(
        "source", "source_size", (F.col("run_before") % 3 + 1).alias("weight"),
        (most_epochs * F.col("source_size")).alias("cap")), "weights")
    level, capped = 0.0, -1
    while True:
        full = F.col("cap") <= level * F.col("weight")
        row = weighed.agg(
            F.sum("source_size").alias("all"), F.count(F.when(full, 1)).alias("capped"),
            F.sum(F.when(full, F.col("cap")).otherwise(0)).alias("spent"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight")).first()
        if row["capped"] == capped or not row["weight"]:
            break
        capped, level = row["capped"], (row["all"] - row["spent"]) / row["weight"]
    return weighed.select("source", "source_size", F.least(
        level * F.col("weight"), F.col("cap").cast("double")).alias("target"))


def mixed_sizes(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Takes ``doc_id`` and ``source``, and ``size`` in words. Documents get hash-random
    keys and are range-sorted by key within their source; distributed prefix sums of the
    sizes place each one. A source is taken whole as often as its target allows, and in
    the last epoch up to the exact word at which the budget ends, so ``taken`` is a part
    of a document at most once in a source. The same input always gives the same mix.
    """
    sized = stored(docs.select("doc_id", "source", "size",
                               F.xxhash64(F.lit(seed), "doc_id").alias("mix_key")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    placed = running_totals(sized, ["mix_key", "doc_id"], "size", within=["source"])
    targets = targets.select(F.col("source").alias("its_source"), "source_size", "target")
    budget = F.round("target").cast("long")
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("its_source")))
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
                budget / F.col("source_size"))).otherwise(0))
            .withColumn("left", budget - F.col("epochs") * F.col("source_size"))
            .withColumn("taken", F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(
                F.col("size"), F.col("left") - F.col("run_before"))))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "mix_key",
                    "epochs"))


def mix_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of the mix, whole rows, each as often as it is taken.

    The document in which a budget ends is kept whole. Documents without words carry no
    weight and stay once. Only the keys are sorted: every source's cut is one row, which
    tells the documents as they are read how often they occur, so no text is shuffled.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    cuts = stored(mixed_sizes(sized, seed).groupBy("source").agg(
        F.max("epochs").alias("mix_epochs"),
        F.max(F.when(F.col("taken") > F.col("epochs") * F.col("size"), F.col("mix_key")))
        .alias("mix_last")).withColumnRenamed("source", "mix_source"), "cuts")
    # The documents are packed, so their columns may have any names.
    packed = docs.select(F.struct("*").alias("doc"))
    words = word_count("doc.text")
    last = (F.xxhash64(F.lit(seed), "doc.doc_id") <= F.col("mix_last")).cast("int")
    times = F.when(words == 0, 1).otherwise(F.col("mix_epochs") + F.coalesce(last, F.lit(0)))
    return (packed.join(cuts, F.col("doc.source").eqNullSafe(F.col("mix_source")))
            .withColumn("mix_times", times.cast("int")).where("mix_times > 0")
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_times"))))
            .select("doc.*"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when all sources are mixed to their targets."""
    docs = load(spark, folder, "documents", "doc_id", "source", "text")
    mixed = mixed_sizes(docs.select("doc_id", "source", word_count().alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
