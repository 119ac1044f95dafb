"""Word statistics and indexes over documents.

Tokens are maximal runs of non-white-space characters (Unicode white space), kept
exactly: case, punctuation and accents distinguish words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import NON_WHITESPACE, tokenize, whitespace_pieces
from tablekit.operators.aggregate import top_k
from tablekit.tables import load

# Bytes of text to each task that counts words by document. The task holds all its (word,
# document) pairs at once, which take some 25 times as much memory.
COUNTED_TEXT_BYTES = 8 << 20


def words(docs: DataFrame, text: str = "text", mode: str = "whitespace",
          *keep: str) -> DataFrame:
    """One row per token occurrence, column ``word`` (plus ``keep`` columns).

    Pieces are exploded and empty ones filtered as rows, which stays inside
    whole-stage code generation (no per-array lambda)."""
    if mode != "whitespace":
        return docs.select(*keep, F.explode(tokenize(text, mode)).alias("word"))
    return (docs.select(*keep, F.explode(whitespace_pieces(text)).alias("word"))
            .where(F.col("word") != ""))


def word_count(docs: DataFrame, text: str = "text", mode: str = "whitespace") -> DataFrame:
    """Occurrences of every token over all documents."""
    return words(docs, text, mode).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def most_common_words(docs: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """The ``k`` most frequent tokens, ties by code-point order of the word."""
    return top_k(word_count(docs, text), [F.desc("count"), F.asc("word")], k)


def average_word_length(docs: DataFrame, text: str = "text") -> DataFrame:
    """Mean code points per token occurrence; 0.0 without tokens.

    Tokens stream through a pipelined explode into one partial aggregate per task;
    only (sum, count) pairs are shuffled.
    """
    return words(docs, text).agg(
        F.coalesce(F.avg(F.length("word")), F.lit(0.0)).alias("avg_length"))


def document_partitions(docs: DataFrame, text: str = "text") -> int:
    """Partitions for :func:`word_document_counts` over ``docs``: at least one per core, and
    more as the texts grow, so that the pairs of one task stay about the same size."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // COUNTED_TEXT_BYTES))


def word_document_counts(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                         partitions: int | None = None) -> DataFrame:
    """One row per (word, document) with the word's occurrences in that document:
    the flat, scalable form of the inverted index.

    With ``partitions``, the documents are dealt out by id to that many tasks, and each
    task counts its own to the end: the texts are shuffled instead of their pairs, which
    are larger."""
    docs = docs.withColumnRenamed(id_col, "doc_id")
    if partitions:
        docs = docs.repartition(partitions, "doc_id")
    return (words(docs, text, "whitespace", "doc_id")
            .groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("occurrences")))


def inverted_index(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   partitions: int | None = None) -> DataFrame:
    """Word to the ascending list of document ids, one entry per occurrence.

    Occurrences are first counted per (word, document), so the shuffle carries one
    entry per pair; each word's list is expanded from those counts. A word's whole
    list is one value, so very common words make very large rows: use
    :func:`word_document_counts` where the list is not itself the result. It also says
    what ``partitions`` does.
    """
    pairs = word_document_counts(docs, id_col, text, partitions)
    return pairs.groupBy("word").agg(
        F.flatten(F.transform(
            F.sort_array(F.collect_list(F.struct("doc_id", "occurrences"))),
            lambda e: F.array_repeat(e["doc_id"], e["occurrences"].cast("int")),
        )).alias("doc_ids"))


def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(load(spark, folder, "documents", "text"))


def run_most_common_words(spark: SparkSession, folder: str) -> DataFrame:
    return most_common_words(load(spark, folder, "documents", "text"))


def run_average_word_length(spark: SparkSession, folder: str) -> DataFrame:
    return average_word_length(load(spark, folder, "documents", "text"))


def run_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    docs = load(spark, folder, "documents", "doc_id", "text")
    return inverted_index(docs, partitions=document_partitions(docs))


def run_word_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    docs = load(spark, folder, "documents", "doc_id", "text")
    return word_document_counts(docs, partitions=document_partitions(docs))


_TOKENS = f"regexp_extract_all(text, '{NON_WHITESPACE}+')"

WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM documents)
GROUP BY word
"""

MOST_COMMON_WORDS_SQL = f"""
SELECT word, COUNT(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM documents)
GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

AVERAGE_WORD_LENGTH_SQL = f"""
SELECT COALESCE(AVG(length(word)), 0.0) AS avg_length
FROM (SELECT unnest({_TOKENS}) AS word FROM documents)
"""

WORD_DOCUMENT_COUNTS_SQL = f"""
SELECT word, doc_id, COUNT(*) AS occurrences
FROM (SELECT doc_id, unnest({_TOKENS}) AS word FROM documents)
GROUP BY word, doc_id
"""

INVERTED_INDEX_SQL = f"""
SELECT word, list_sort(list(doc_id)) AS doc_ids
FROM (SELECT doc_id, unnest({_TOKENS}) AS word FROM documents)
GROUP BY word
"""
