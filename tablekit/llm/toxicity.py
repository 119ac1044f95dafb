"""Toxicity of whole texts from a weighted lexicon."""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.scratch import stored
from tablekit.tables import load

# Labelled documents the weights are learned from, and lexicon entries tried on them.
TRAINING_ROWS = 20_000
CANDIDATES = 3_000
# An entry must occur in so many training documents.
LEAST_DOCUMENTS = 8
THRESHOLD = 0.3
# Lengths of word beginnings that can become entries, so that one covers all endings.
BEGINNINGS = range(3, 10)

# Letters of other alphabets that look like Latin ones, and digits and signs that stand
# for letters inside words.
LOOKALIKES = str.maketrans(
    "аеорсухіјһԁαορνı"
    "013457@$", "aeopcyxijhdaopvioieasta" "s")
# Harmless uses of words that are otherwise insults.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "loser bracket",
              "disgusting smell")
WORD = re.compile(r"[^\W_]+")


def folded(text: str) -> str:
    """Lower case, with look-alike letters and digits in place of letters undone."""
    return text.lower().translate(LOOKALIKES)


@functools.lru_cache(maxsize=1)
def matcher(entries: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for i, entry in enumerate(entries):
        found.add_word(entry, (i, len(entry)))
    for phrase in EXCEPTIONS:
        found.add_word(phrase, (-1, len(phrase)))
    found.make_automaton()
    return found


def entry_shares(text: str, entries: tuple[str, ...]) -> dict[int, float]:
    """Weight of each entry's hits in ``text``, from 0 to 1, falling with its length.

    An entry counts where a word begins, unless an exception phrase covers it.
    """
    if not entries:
        return {}
    text = folded(text)
    hits, excused = [], []
    for last, (i, length) in matcher(entries).iter(text):
        start = last - length + 1
        if i < 0:
            excused.append((start, last))
        elif not start or not text[start - 1].isalnum():
            hits.append((start, i))
    if excused:
        hits = [h for h in hits if not any(a <= h[0] <= b for a, b in excused)]
    thousands = (1 + len(text)) / 6000
    return {i: n / (n + thousands) for i, n in Counter(i for _, i in hits).items()}


def entry_counts(texts: DataFrame) -> DataFrame:
    """Toxic and clean documents that hold each word beginning; partial sums per batch."""
    # A batch may have no text of one kind, and empty lists don't tell their type.
    kinds = pa.schema({"term": pa.string(), "toxic": pa.int64(), "clean": pa.int64()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_label = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(WORD.findall(folded(text or "")))
                by_label[toxic].update({w[:n] for w in words for n in BEGINNINGS if len(w) >= n})
            clean, toxic = by_label[0], by_label[1]
            terms = list(toxic)  # an entry never seen in a toxic text is of no use
            yield pa.RecordBatch.from_pydict({
                "term": terms, "toxic": [toxic[t] for t in terms],
                "clean": [clean[t] for t in terms]}, kinds)
            terms = [t for t in clean if t not in toxic]
            yield pa.RecordBatch.from_pydict({
                "term": terms, "toxic": [0] * len(terms), "clean": [clean[t] for t in terms]}, kinds)

    counts = texts.mapInArrow(count, "term string, toxic bigint, clean bigint")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS
                  ) -> tuple[tuple[str, ...], tuple[float, ...], float]:
    """Entries, their weights and the intercept of a lexicon of toxic word beginnings.

    ``labels`` (``doc_id``, ``toxic``) are the rows to learn from; the ``rows`` with the
    smallest hash are used, a bound that lets them be broadcast. Candidates are the word
    beginnings that set toxic documents apart the most; a sparse logistic regression
    keeps and weighs those that add something. Without labels of both kinds the lexicon
    is empty and every document scores 0.
    """
    sample = (labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled")
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return (), (), -10.0
    # Signed root of the likelihood ratio against an even spread over both kinds.
    share = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("toxic") + F.col("clean")
    gain = (F.col("toxic") * F.log(F.col("toxic") / (both * share))
            + F.when(F.col("clean") > 0, F.col("clean")
                     * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0))
    found = {r["term"]: (r["toxic"], r["clean"]) for r in entry_counts(texts)
             .where((both >= LEAST_DOCUMENTS) & (F.col("toxic") > both * share))
             .orderBy(F.desc(gain), "term").limit(CANDIDATES).collect()}
    # Of beginnings that occur in the same documents, the longest says the most.
    shorter = {t[:n] for t in found for n in BEGINNINGS
               if n < len(t) and found.get(t[:n]) == found[t]}
    entries = tuple(sorted(found.keys() - shorter))

    @F.udf(VectorUDT())
    def shares(text):
        return SparseVector(len(entries), entry_shares(text or "", entries))

    if not entries:
        return (), (), -10.0
    fit = LogisticRegression(labelCol="toxic", elasticNetParam=1.0, regParam=0.0005, maxIter=60,
                             standardization=False).fit(
        stored(texts.select("toxic", shares("text").alias("features")), "shares"))
    kept = [(e, float(w)) for e, w in zip(entries, fit.coefficients.toArray()) if w]
    return tuple(e for e, _ in kept), tuple(w for _, w in kept), float(fit.intercept)


def toxicity(text: Column, lexicon: tuple[tuple[str, ...], tuple[float, ...], float]) -> Column:
    """Score of each whole text from 0 to 1; NULL and empty texts get the lowest."""
    entries, weights, base = lexicon

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from math import exp

        for series in batches:
            yield pd.Series([1 / (1 + exp(-max(-50.0, base + sum(
                weights[i] * s for i, s in entry_shares(t, entries).items())))) for t in series],
                dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def is_held_out() -> Column:
    """A quarter of the documents, by the CRC-32 of the id as text, is never learned from."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2


def run_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = load(spark, folder, "documents", "doc_id", "text")
    labels = load(spark, folder, "labels", "doc_id", "toxic")
    lexicon = learn_lexicon(docs, labels.where(~is_held_out()))
    return (docs.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
                        toxicity(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
