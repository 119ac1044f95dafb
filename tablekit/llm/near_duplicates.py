"""Near-duplicate documents by exact Jaccard similarity of their word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.hashing import shingle_sets
from tablekit.llm.scratch import stored
from tablekit.llm.texts import portions
from tablekit.tables import load

# Counters of the sketch that estimates in how many documents a shingle occurs.
SLOTS = 1 << 20
# A prefix grows by one shingle for each of its shingles estimated in so many times the
# documents of an average counter, up to MOST_SHARED.
COSTLY, MOST_SHARED = 8, 4
# Each set is summed up in so many 64-bit words of parity bits.
MARKS = 8
# Bytes of text whose shingles are in memory at once.
PORTION = 1 << 22


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Documents per counter over all documents. Its size is fixed; with more data the
    counters fill up evenly, and still tell the frequent shingles from the rest."""
    block = SLOTS // 32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int32)
        for batch in (part for rows in batches for part in portions(rows, PORTION)):
            own = [x >> np.uint64(44) for x in shingle_sets(batch["text"], width)]
            if own:
                total += np.bincount(np.concatenate(own).astype(np.int64), minlength=SLOTS).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(range(32), pa.int32()),
            "counts": [total[i * block:(i + 1) * block].tobytes() for i in range(32)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
                sums[i] = sums.get(i, np.int64(0)) + np.frombuffer(counts, np.int32)
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int32()), "counts":
                                          pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    kind = "block int, counts binary"
    parts = docs.select("text").mapInArrow(count, kind).repartition(32, "block").mapInArrow(add, kind)
    total = np.zeros(SLOTS, dtype=np.int64)
    for row in parts.collect():
        total[row["block"] * block:(row["block"] + 1) * block] += np.frombuffer(row["counts"], np.int64)
    return total


def parity_bits(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` bits, a power of two, that tell whether an odd number of the set's shingles
    fall on each of them. The halves of a longer one make up the next shorter one."""
    bits = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((bits & 1).astype(np.uint8))


def bits_apart(x: np.ndarray, y: np.ndarray) -> int:
    """Bits in which two sets' parities differ, at the length of the shorter one."""
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: ``n_shingles``, ``digest`` of the set, its parity ``marks`` and,
    as long as the set, its ``parity``, ``shared`` and ``prefix``.

    Shingles are ordered from rare to frequent. Two sets that are similar enough share
    ``shared`` shingles at least (the smaller of both numbers) within their prefixes. It
    is 1 where the prefix is cheap, and larger, with a longer prefix, where frequent
    shingles would bring many candidates.
    """
    counts = shingle_frequencies(docs, width)
    # Rounded to powers of two, so that noise doesn't reorder shingles of like frequency.
    order = np.log2(np.maximum(counts, 1)).astype(np.uint8)
    costly = np.log2(COSTLY * max(1.0, counts.mean()))
    ids = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for rows in batches for part in portions(rows, PORTION)):
            sizes, digests, marks, parity, shared, tokens = [], [], [], [], [], []
            for own in shingle_sets(batch["text"], width):
                n = len(own)
                rank = order[own >> np.uint64(44)]
                base = n - (percent * n + 99) // 100 + 1
                by_rank = np.argsort(rank, kind="stable")[:base + MOST_SHARED - 1]
                need = min(MOST_SHARED, 1 + int((rank[by_rank[:base]] > costly).sum()),
                           max(1, n - base + 1))
                sizes.append(n)
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if n else None)
                marks.append(parity_bits(own, 64 * MARKS).view(np.int64))
                parity.append(parity_bits(own, 64 * MARKS << max(0, (n // (64 * MARKS)).bit_length()))
                              .tobytes())
                shared.append(need)
                tokens.append(own[by_rank[:base + need - 1]].view(np.int64) if n else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(marks, pa.list_(pa.int64())), pa.array(parity, pa.binary()), pa.array(shared, pa.int32()),
                 pa.array(tokens, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "marks", "parity", "shared", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {ids}, n_shingles bigint, digest binary, marks array<bigint>, parity binary,"
                  " shared int, prefix array<bigint>")


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` without most of the rows not among ``ids`` (one
    column).

    The test is a table of fixed size indexed by a hash of the id, so what is sent to the
    executors doesn't grow with the ids. It may let others through, but drops none that is
    asked for, and spares the texts of most documents a shuffle.
    """
    size = SLOTS

    def slot(column: str):
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(size)).cast("int").alias("slot")

    taken = ids.select(slot(ids.columns[0])).distinct().toArrow()["slot"].to_numpy()
    table = np.zeros(size, dtype=bool)
    table[taken] = True
    packed = np.packbits(table)

    @F.arrow_udf("boolean")
    def wanted(slots: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = np.unpackbits(packed).astype(bool)
        for batch in slots:
            yield pa.array(known[batch.to_numpy(zero_copy_only=False)])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").where(wanted(slot("doc_id")))


def alike_by_parity(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole parities leave room for the similarity.

    A parity takes a bit or two for each shingle, so it costs little to fetch, and tells
    long texts apart for which the marks are too short.
    """
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch["x_size"].to_numpy() + batch["y_size"].to_numpy()
            common = -(-percent * total // (100 + percent))
            apart = [bits_apart(*(np.frombuffer(p, np.uint8) for p in both))
                     for both in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
            keep = np.array(apart, dtype=np.int64) + 2 * common <= total
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    x = described.select(F.col("doc_id").alias("a"), F.col("parity").alias("x"), F.col("n_shingles").alias("x_size"))
    return (pairs.join(x, "a").join(x.toDF("b", "y", "y_size"), "b")
            .select("a", "b", "x", "y", "x_size", "y_size").mapInArrow(close, pairs.select("a", "b").schema))


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose texts are similar enough, by their whole shingle sets."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (shingle_sets(batch[c], width) for c in ("left", "right"))
            keep = []
            for x, y in zip(left, right):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = rows_of(docs, pairs.select("a").union(pairs.select("b")))
    found = (pairs.join(texts, F.col("b") == F.col("doc_id")).select("a", "b", F.col("text").alias("right"))
             .join(texts, F.col("a") == F.col("doc_id"))
             .select("a", "b", F.col("text").alias("left"), "right"))
    return found.mapInArrow(similar, pairs.select("a", "b").schema)


def common_shingles(x: str, y: str, percent: int):
    """Common shingles that two sets of these sizes need to be similar."""
    total = F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")
    return F.ceil(percent * total / (100 + percent))


def needed(x: str, y: str, percent: int):
    """Shingles that two similar sets share within their prefixes at least.

    The set whose prefix ends first holds all its other common shingles behind that, so
    the prefixes share what the similarity asks for less what fits there.
    """
    behind = F.greatest(*[F.col(f"{c}.n_shingles") - F.col(f"{c}.length") for c in (x, y)])
    return F.greatest(F.least(f"{x}.shared", f"{y}.shared"),
                      common_shingles(x, y, percent) - behind)


def alike_in_size(x: str, y: str, percent: int):
    """Whether the smaller set is large enough to be similar to the larger one."""
    sizes = [F.col(f"{c}.n_shingles") for c in (x, y)]
    return 100 * F.least(*sizes) >= percent * F.greatest(*sizes)


def not_marked_apart(x: str, y: str, percent: int):
    """Whether the parity marks ``x_marks`` and ``y_marks`` leave room for the similarity.

    A common shingle flips the same bit of both, so each bit that differs is due to
    another shingle that one set lacks.
    """
    apart = sum((F.bit_count(F.get(f"{x}_marks", F.lit(i)).bitwiseXOR(F.get(f"{y}_marks", F.lit(i))))
                 for i in range(MARKS)), F.lit(0))
    return (apart + 2 * common_shingles(x, y, percent)
            <= F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; a component is named after its smallest
    ``doc_id``. Texts without words, and NULL ones, are linked with nothing. Rows without
    a ``doc_id`` keep a NULL component.

    Equal sets count once. Documents that share prefix shingles are first compared with
    one partner each, the first document of a list they share most with, which joins
    groups of near copies of any size by as many links as they have members. Only
    documents of different components are then paired in full: every pair that shares
    enough of its prefixes, and whose parities don't prove it too different, is verified on
    the whole sets, so no link is lost.
    """
    described = stored(prefixes(docs, width, percent), "prefixes")
    sets = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = stored(sets.groupBy("digest").agg(F.min(F.struct(
        "doc_id", "n_shingles", "shared", "prefix", "marks")).alias("f")).select("digest", "f.*"), "sets")
    sizes = F.struct("doc_id", "n_shingles", "shared", F.size("prefix").alias("length"))
    sizes = firsts.select(F.col("doc_id").alias("sized"), sizes.alias("x"))
    # Most shingles stand in one prefix only, so they travel with nothing but the id.
    tokens = firsts.select("doc_id", F.posexplode("prefix").alias("at", "token"))
    lists = tokens.groupBy("token").agg(F.min("doc_id").alias("head"), F.count("*").alias("n"))
    lists = lists.where("n > 1").join(sizes, F.col("head") == F.col("sized")).select(
        "token", F.col("x").alias("first"))
    common = stored(tokens.join(lists, "token").join(sizes, F.col("doc_id") == F.col("sized"))
                    .select("token", "x", "at", "first"), "common")
    x_marks = firsts.select(F.col("doc_id").alias("x_id"), F.col("marks").alias("x_marks"))
    first_marks = x_marks.toDF("first_id", "first_marks")
    # Most of a group's lists start with its first document, but not all.
    partner = (common.where("first.doc_id < x.doc_id").where(alike_in_size("first", "x", percent))
               .groupBy("first", "x")
               .agg(F.count("*").alias("n")).where(F.col("n") >= needed("first", "x", percent))
               .join(x_marks, F.col("x.doc_id") == F.col("x_id"))
               .join(first_marks, F.col("first.doc_id") == F.col("first_id"))
               .where(not_marked_apart("first", "x", percent))
               .groupBy(F.col("x.doc_id").alias("b"))
               .agg(F.max_by("first.doc_id", F.struct("n", "first.doc_id")).alias("a")))
    partner = alike_by_parity(partner.select("a", "b"), described, percent)
    links = stored(verified(stored(partner, "partners"), docs, width, percent), "links")
    groups = stored(connected_components(links), "groups")
    member = common.join(groups, F.col("x.doc_id") == F.col("node"), "left").select(
        "token", "x", "at", F.coalesce("component", "x.doc_id").alias("part"))
    open_lists = (member.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                  .where("low < high").select("token"))
    member = stored(member.join(open_lists, "token").join(x_marks, F.col("x.doc_id") == F.col("x_id"))
                    .drop("x_id"), "open")
    other = member.select("token", F.col("x").alias("y"), F.col("at").alias("y_at"),
                          F.col("part").alias("other"), F.col("x_marks").alias("y_marks"))
    shared = F.least("x.shared", "y.shared")
    # Of the first ``shared`` common shingles, none stands so far back in either set that
    # too few are left behind it. Frequent shingles stand last, so they rarely pair.
    left = F.least(F.col("x.n_shingles") - F.col("at"), F.col("y.n_shingles") - F.col("y_at"))
    pairs = (member.join(other, "token").where(
        (F.col("part") < F.col("other"))
        & alike_in_size("x", "y", percent)
        & (left + shared > common_shingles("x", "y", percent))
        & not_marked_apart("x", "y", percent))
        .groupBy("x", "y").agg(F.count("*").alias("n")).where(F.col("n") >= shared)
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
    pairs = alike_by_parity(pairs, described, percent)
    more = verified(stored(pairs, "pairs"), docs, width, percent)
    groups = connected_components(links.union(more))
    named = firsts.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    return described.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
            "component_id", "doc_id")).alias("component_id"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or in steps."""
    return near_duplicates(load(spark, folder, "documents", "doc_id", "text"), 4, 85)
