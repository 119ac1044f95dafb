"""Hard negatives for contrastive training, mined for all positives of an anchor at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.scratch import stored

# Anchor vectors sent along with one pass over all rows; more take more passes.
PASS_BYTES = 32_000_000
# Anchors and rows multiplied at once.
ANCHOR_BLOCK, ROW_BLOCK = 1024, 4096
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers. No sum on the way is
    larger than the product of the largest norms, so a float that can hold that is exact."""
    norms = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=1)).max(initial=0) for m in (left, right)]
    bound = norms[0] * norms[1] * 1.01
    kind = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


class SlotCombiner:
    """The best ``k`` rows of each slot of scores for a block of anchors.

    Slot j of an anchor takes the scores from ``low[:, j]`` to ``high[:, j]``. With
    ``same``, only rows with the anchor's label count, otherwise only rows without it.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray,
                 high: np.ndarray, k: int, same: bool):
        self.ids, self.labels, self.vectors, self.k, self.same = ids, labels, vectors, k, same
        self.low, self.high = low.copy(), high
        self.slot, self.score, self.row = (np.empty(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.vectors, vectors)
        allowed = (self.labels[:, None] == labels[None, :]) == self.same
        allowed &= self.ids[:, None] != ids[None, :]
        slots, found = self.low.shape[1], [(self.slot, self.score, self.row)]
        for j in range(slots):
            low, high = (x[:, j].astype(scores.dtype) for x in (self.low, self.high))
            if (low <= high).any():
                a, i = np.nonzero(allowed & (scores >= low[:, None]) & (scores <= high[:, None]))
                found.append((a * slots + j, scores[a, i].astype(np.int64), ids[i]))
        slot, score, row = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((row, -score, slot))
        slot = slot[order]
        order = order[np.arange(len(slot)) - np.searchsorted(slot, slot) < self.k]
        self.score, self.row = score[order], row[order]
        self.slot = np.concatenate([x[0] for x in found])[order]
        # A full slot takes nothing below its last score any more.
        last = np.flatnonzero(np.bincount(self.slot, minlength=self.low.size) == self.k)
        self.low.reshape(-1)[last] = self.score[np.searchsorted(self.slot, last, "right") - 1]

    def rows(self) -> list[np.ndarray]:
        """Columns anchor_id, slot, vec_id and score."""
        slots = self.low.shape[1]
        return [self.ids[self.slot // slots], self.slot % slots, self.row, self.score]


def matrices(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows of each length of vector."""
    table = pa.table(table)
    sizes = table["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        part = table.filter(pa.array(sizes == size))
        flat = part["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        yield (part["vec_id"].to_numpy(), part["label"].to_numpy(), flat.reshape(len(part), -1))


def best_per_slot(rows: DataFrame, anchors: pa.Table, limits: dict[int, np.ndarray], slots: int,
                  k: int, same: bool) -> DataFrame:
    """The best ``k`` of ``rows`` in each slot of each anchor, as (anchor_id, slot, vec_id,
    score). ``limits`` gives the lowest and highest scores of an anchor's slots.

    Each task scans its own rows once and keeps only the best of every slot, so neither the
    rows nor the scores are shuffled.
    """
    blocks = []
    for ids, labels, vectors in matrices(anchors):
        bounds = np.array([limits[i] for i in ids.tolist()]).reshape(len(ids), 2, slots)
        for at in range(0, len(ids), ANCHOR_BLOCK):
            own = slice(at, at + ANCHOR_BLOCK)
            blocks.append((ids[own], labels[own], vectors[own], bounds[own, 0], bounds[own, 1]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combiners = [SlotCombiner(*block, k, same) for block in blocks]
        for batch in batches:
            for ids, labels, vectors in matrices(batch):
                for at in range(0, len(ids), ROW_BLOCK):
                    own = slice(at, at + ROW_BLOCK)
                    for c in combiners:
                        if c.vectors.shape[1] == vectors.shape[1]:
                            c.add(ids[own], labels[own], vectors[own])
        for c in combiners:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in c.rows()],
                                             ["anchor_id", "slot", "vec_id", "score"])

    found = rows.select("vec_id", "label", "vector").mapInArrow(
        scan, "anchor_id bigint, slot bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def window_limits(scores: np.ndarray, low: int, high: int, slots: int) -> np.ndarray:
    """Lowest and highest score of each slot, for the falling scores of an anchor's positives.

    A positive's window goes from ``low`` to ``high`` percent of its score. The upper ends
    of the windows part all scores into slots: slot j lies below the upper end of positive
    j and above the next one, and goes down no further than the windows reach.
    """
    def share(x: np.ndarray, percent: int) -> np.ndarray:  # without overflow
        return x // 100 * percent + x % 100 * percent // 100

    tops = share(scores, high)
    bottoms = np.maximum(-share(-scores, low), np.append(tops[1:] + 1, LOWEST))
    unused = np.zeros(slots - len(scores), dtype=np.int64)
    return np.array([[*bottoms, *unused], [*tops, *(unused - 1)]])


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score
    between ``low`` and ``high`` percent of the positive.

    Both sides have ``vec_id``, ``label`` and ``vector``, an array of whole numbers; scores
    are inner products, and ties go to the smaller id. An anchor's positives are its best
    ``positives`` rows of the same label. Returns ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``; a positive with an
    empty window has no rows. Rows with a NULL take no part, vectors of different lengths
    are never compared, repeated rows count each time, and of anchors with one id the
    smallest counts.

    The windows of an anchor overlap. Their upper ends part the scores into disjoint slots,
    of which each task keeps the best few, and the best of any window are among those of
    the slots from its own one on.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
    rows = stored(rows.where(usable).select("vec_id", "label", "vector"), "vectors")
    anchors = stored(anchors.where(usable).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*"), "anchors")
    size = anchors.agg(F.sum(8 * F.size("vector").cast("long"))).first()[0] or 0
    out = rows.sparkSession.createDataFrame(
        [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint,"
            " positive_score bigint, negative_score bigint")
    passes = -(-size // PASS_BYTES)
    for i in range(passes):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow()
        everything = dict.fromkeys(part["vec_id"].to_pylist(), np.array([[LOWEST], [HIGHEST]]))
        close = stored(best_per_slot(rows, part, everything, 1, positives, True).select(
            "anchor_id", (F.col("place") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score")), "positives")
        scores = close.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive_score"), False)
                                                .alias("scores")).toArrow()
        limits = {a: window_limits(np.array(s), low, high, positives)
                  for a, s in zip(scores["anchor_id"].to_pylist(), scores["scores"].to_pylist())}
        part = part.filter(pa.array([a in limits for a in part["vec_id"].to_pylist()], pa.bool_()))
        best = best_per_slot(rows, part, limits, positives, negatives, False)
        # Slots follow each other in the order of scores, so a window is a stretch of this
        # list, at most as long as all slots together.
        merged = best.groupBy(F.col("anchor_id").alias("anchor")).agg(F.array_sort(F.collect_list(
            F.struct((-F.col("score")).alias("below"), "vec_id", "slot"))).alias("best"))
        lowest = F.col("positive_score").cast("decimal(28,0)") * low
        window = F.filter("best", lambda b: (b["slot"] >= F.col("slot")) & (
            b["below"].cast("decimal(28,0)") * -100 >= lowest))
        found = close.join(merged, F.col("anchor_id") == F.col("anchor")).select(
            "anchor_id", "positive_id", "positive_score",
            F.posexplode(F.slice(window, 1, negatives)).alias("place", "negative"))
        out = out.union(stored(found.select(
            "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "negative.vec_id",
            "positive_score", -F.col("negative.below")), "negatives"))
    return out
