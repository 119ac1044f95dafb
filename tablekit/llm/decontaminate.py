"""Benchmark passages in documents, found by shared q-grams and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import portions
from tablekit.tables import load

# A passage of PROBE bytes leaks if a document holds it with at most EDITS edits.
# A probe starts at every byte of a benchmark text; shorter texts are one probe, with edits
# in proportion, and without any under two q-grams. Texts shorter than a q-gram say too
# little to be searched for: see unsearched_items.
PROBE, EDITS = 80, 4
Q = 12
# Benchmark text that one pass over the documents looks for; more takes more passes.
PASS_BYTES = 8_000_000
PIECE = 4000
# Bytes of documents searched at once.
PORTION = 1 << 22
SLICE = 1 << 18
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A-Z to a-z
FOLD[9:14] = 32


def grams(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position on."""
    n = max(0, len(text) - Q + 1)
    if not n:
        return np.empty(0, "<u8")
    eight = np.ndarray((n + Q - 8,), "<u8", np.ascontiguousarray(text), strides=(1,))
    mixed = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= eight[Q - 8:] >> np.uint64(7)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def align(whole: np.ndarray, starts: np.ndarray, size: int, text: np.ndarray, diagonal: int
          ) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each probe, the ``size`` bytes of ``whole`` from each of
    ``starts``, and any stretch of ``text`` near the diagonal, and where each stops."""
    first, width = diagonal - EDITS, 4 * EDITS + 2
    low = int(starts[0]) + first
    high = int(starts[-1]) + first + size + width
    near = np.full(high - low, -1, dtype=np.int16)  # -1 stands for what lies outside the text
    inside = slice(max(0, low), max(0, min(len(text), high)))
    near[inside.start - low:inside.stop - low] = text[inside]
    near = np.lib.stride_tricks.sliding_window_view(near, width)
    places = np.arange(width, dtype=np.int16)
    row = np.zeros((len(starts), width), dtype=np.int16)
    at = starts - starts[0]
    for i in range(size):
        new = row + (near[at + i] != whole[starts + i, None])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - places, axis=1) + places
    stops = starts + first + size + row.argmin(axis=1)
    return row.min(axis=1), np.minimum(stops, len(text))


class Passages:
    """Probes of some benchmark texts with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        self.texts = [(i, FOLD[np.frombuffer(t.encode(), np.uint8)]) for i, t in items]
        self.texts = [(i, t) for i, t in self.texts if len(t) >= Q]
        found = [grams(t) for _, t in self.texts]
        gram = np.concatenate(found) if found else np.empty(0, "<u8")
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.item = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in found] or [order])[order]
        self.shift = np.uint64(64 - max(18, int(16 * len(gram) + 1).bit_length()))
        self.known = np.zeros(1 << int(64 - self.shift), dtype=bool)
        self.known[self.slot(gram)] = True
        # By the q-gram lemma, a passage of n bytes with e edits keeps n - q + 1 - q * e.
        shortest = min([PROBE, *(len(t) for _, t in self.texts)])
        self.least = min(self.shared(n) for n in range(shortest, PROBE + 1))

    @staticmethod
    def budget(length: int) -> int:
        return min(EDITS, length * EDITS // PROBE) if length >= 2 * Q else 0

    def shared(self, length: int) -> int:
        return length - Q + 1 - Q * self.budget(length)

    def slot(self, gram: np.ndarray) -> np.ndarray:
        return gram >> self.shift

    def suspects(self, data: np.ndarray) -> np.ndarray:
        """Positions where a stretch as long as a probe shares enough q-grams with all
        probes together, whatever their order."""
        width, out = PROBE + EDITS, []
        for start in range(0, max(1, len(data)), SLICE):
            known = self.known[self.slot(grams(data[start:start + SLICE + width + Q]))]
            total = np.zeros(len(known) + width + 1, dtype=np.int32)
            np.cumsum(known, out=total[1:len(known) + 1])
            total[len(known) + 1:] = total[len(known)]
            out.append(start + np.flatnonzero(total[width:] - total[:-width] >= self.least))
        return np.concatenate(out)

    def leaks(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, stop, edits) of each benchmark text in one document: the stretch
        from its first to its last probe found, and the most edits in a probe."""
        gram = grams(text)
        place = np.flatnonzero(self.known[self.slot(gram)])
        gram = gram[place]
        low = np.searchsorted(self.gram, gram)
        count = np.searchsorted(self.gram, gram, side="right") - low
        place = np.repeat(place, count)
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, at = self.item[entry], self.at[entry]
        # Edits move a match off its diagonal by as much as the budget at most. Bands of
        # twice that width, each half over the next, hold every match as a whole.
        band = (place - at) // (EDITS + 1)
        found: dict[int, list[int]] = {}
        for half in (0, 1):
            key = item * (1 << 40) + (band + half) // 2
            keys, sizes = np.unique(key, return_counts=True)
            for k in keys[sizes >= self.least]:
                i = (int(k) + (1 << 39)) >> 40
                diagonal = ((int(k) - (i << 40)) * 2 - half) * (EDITS + 1)
                own = np.sort(at[key == k])
                whole = self.texts[i][1]
                size = min(PROBE, len(whole))
                starts = np.arange(len(whole) - size + 1)
                shared = np.searchsorted(own, starts + size - Q + 1) - np.searchsorted(own, starts)
                starts = starts[shared >= self.shared(size)]
                if not len(starts):
                    continue
                edits, stops = align(whole, starts, size, text, diagonal)
                close = edits <= self.budget(size)
                if close.any():
                    edits, stops = edits[close], stops[close]
                    span = found.setdefault(i, [len(text), 0, 0])
                    span[:] = (max(0, min(span[0], int(stops.min()) - size)),
                               max(span[1], int(stops.max())), max(span[2], int(edits.max())))
        return [(self.texts[i][0], *span) for i, span in sorted(found.items())]

    def search(self, column: pa.Array) -> Iterator[tuple[int, list]]:
        """Row and leaks of each text of an Arrow column that has any."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        if not len(column) or data is None or not len(self.gram):
            return
        ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        folded = FOLD[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]]
        ends = ends - ends[0]
        spots = self.suspects(folded)
        # A stretch that starts in one text may reach into the next.
        rows = np.searchsorted(ends, np.concatenate([spots, spots + PROBE + EDITS]), "right") - 1
        for row in np.unique(rows[rows < len(column)]):
            if found := self.leaks(folded[ends[row]:ends[row + 1]]):
                yield int(row), found


def passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark as lists of (item_id, text) of about :data:`PASS_BYTES` at most, so
    that what is sent to the executors has a bound. Long texts are cut into pieces that
    overlap by a probe; an end that the piece before it holds is no piece of its own."""
    pieces = (benchmark.where(F.col("item_id").isNotNull() & (F.length("text") > 0))
              .select("item_id", "text", F.explode(F.sequence(
                  F.lit(1), F.greatest(F.lit(1), F.length("text") - PROBE), F.lit(PIECE))).alias("at"))
              .select("item_id", F.col("text").substr(F.col("at"), F.lit(PIECE + PROBE))
                      .alias("text")))
    size = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // PASS_BYTES)
    for i in range(count):
        part = pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i)
        yield [(r["item_id"], r["text"]) for r in part.collect()]


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """The benchmark rows that no search looks for, as they have no id or under Q bytes."""
    return benchmark.where(F.col("item_id").isNull() | (F.coalesce(F.octet_length("text"), F.lit(0)) < Q))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, stop, edits) of every benchmark item of which a document
    holds a passage: the stretch from the first to the last passage found, in bytes, and
    the most edits in one. Letter case and kinds of white space don't matter.

    Each document and item give one row at most, however long the item is and however often
    either is repeated. Documents without text give none.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    out = None
    for items in passes(benchmark):
        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            passages = Passages(items)
            for batch in (part for rows in batches for part in portions(rows, PORTION)):
                hits = [(row, *leak) for row, found in passages.search(batch["text"])
                        for leak in found]
                columns = [pa.array(c, pa.int64()) for c in zip(*hits)] or \
                    [pa.array([], pa.int64())] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(columns[0]), *columns[1:]],
                    ["doc_id", "item_id", "start", "stop", "edits"])

        found = docs.select("doc_id", "text").mapInArrow(
            search, f"doc_id {ids}, item_id bigint, start bigint, stop bigint, edits bigint")
        out = found if out is None else out.union(found)
    if out is None:
        return docs.sparkSession.createDataFrame(
            [], f"doc_id {ids}, item_id bigint, start bigint, stop bigint, edits bigint")
    return out.groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.max("edits").alias("edits"))


def holds_no_passage(text: Column, items: list[tuple[int, str]]) -> Column:
    """Whether a text holds no passage of the benchmark texts ``items``; NULL holds none."""
    @F.arrow_udf("boolean")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = Passages(items)
        for batch in batches:
            out, first = np.ones(len(batch), dtype=bool), 0
            for part in portions(batch, PORTION):
                out[[first + row for row, _ in passages.search(part)]] = False
                first += len(part)
            yield pa.array(out)

    return clean(text)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    for items in passes(benchmark):
        docs = docs.where(holds_no_passage(F.col("text"), items))
    return docs


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return benchmark_leaks(load(spark, folder, "documents", "doc_id", "text"),
                           load(spark, folder, "benchmark"))
