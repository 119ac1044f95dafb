"""Exact top-k search by inner product with the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.tables import load

# Vectors in one block of items and one block of queries.
ITEM_BLOCK = 4096
QUERY_BLOCK = 1024
# Entries read from both ends of every list before the first test of the bound.
FIRST_DEPTH = 8


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, items: np.ndarray,
                item_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best items of a block for each query as (query row, item row, score).

    Every dimension has its list of items sorted by that component. The lists are read
    from both ends at once, since a negative weight prefers small components, and an
    item is scored in full when it first turns up. After each stretch, an item not seen
    yet scores at most the sum of each weight times the next component of its list; a
    query whose kth score beats that bound is done. Ties go to the smaller id, so a
    bound equal to the kth score goes on.
    """
    n, dims = items.shape
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(items).max(initial=0))
    kind = np.float64 if largest * dims < 2 ** 53 else np.int64  # exact either way
    queries, items = queries.astype(kind), items.astype(kind)
    lists = np.argsort(items, axis=0, kind="stable")
    values = np.take_along_axis(items, lists, axis=0)
    rank = np.empty_like(lists)
    np.put_along_axis(rank, lists, np.arange(n)[:, None], axis=0)
    depth_seen = np.minimum(rank, n - 1 - rank).min(axis=1)  # when either end meets an item
    by_depth = np.argsort(depth_seen, kind="stable")
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    least = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    worst = np.full(len(queries), least, dtype=kind)  # kth best score so far
    best = np.full((len(queries), k), least, dtype=kind)
    active = np.arange(len(queries))
    found, read, depth = [], 0, FIRST_DEPTH
    while len(active) and read < n:
        stop = int(np.searchsorted(depth_seen[by_depth], depth))
        new = by_depth[read:stop]
        if len(new):
            scores = queries[active] @ items[new].T
            own = query_ids[active][:, None] == item_ids[new][None, :]
            scores[own] = least
            merged = np.concatenate([best[active], scores], axis=1)
            best[active] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
            worst[active] = best[active].min(axis=1)
            q, i = np.nonzero((scores >= worst[active][:, None]) & ~own)
            found.append((active[q], new[i], scores[q, i]))
        read = stop
        if read < n:
            bound = positive[active] @ values[n - 1 - depth] + negative[active] @ values[depth]
            active = active[bound >= worst[active]]
        depth = min(2 * depth, n)
    if not found:
        return (np.empty(0, int),) * 3
    q, i, s = (np.concatenate(x) for x in zip(*found))
    keep = s >= worst[q]
    q, i, s = q[keep], i[keep], s[keep]
    order = np.lexsort((item_ids[i], -s, q))
    q, i, s = q[order], i[order], s[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], i[place < k], s[place < k]


def top_k_by_product(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the largest inner product for each query.

    Both sides have ``vec_id`` and ``vector``, an array of whole numbers. A query never
    finds the item of its own id; ties go to the smaller id. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``. Only vectors of equal length are compared.

    Queries and items are dealt into blocks of bounded size, every pair of blocks is one
    task's work, and each block returns its own top k, which a ranked window merges.
    """
    q_blocks = -(-max(queries.count(), 1) // QUERY_BLOCK)
    i_blocks = -(-max(items.count(), 1) // ITEM_BLOCK)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select(
            "vec_id", "vector", F.size("vector").alias("dims"),
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    asked = dealt(queries, "q", q_blocks, "i", i_blocks)
    given = dealt(items, "i", i_blocks, "q", q_blocks)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return flat.reshape(len(table), -1)

        if not len(left) or not len(right) or not left["dims"][0].as_py():
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        q, i, s = block_top_k(matrix(left), ids, matrix(right), others, k)
        return pa.table({"query_id": ids[q], "vec_id": others[i], "score": s.astype(np.int64)})

    found = (asked.groupBy("q", "i", "dims").cogroup(given.groupBy("q", "i", "dims"))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 64, *others: str) -> DataFrame:
    """``vec_id``, ``vector`` with every component x as floor(scale * x), and ``others``.
    Vectors that are NULL or empty, or hold a NULL or non-finite component, are left out."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v.cast("double")) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & usable)
            .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale))
                    .alias("vector"), *others))


def run_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by whole-number inner product, of every twentieth embedding."""
    vectors = whole_vectors(load(spark, folder, "embeddings", "vec_id", "embedding"))
    return top_k_by_product(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)
