"""Removal of byte strings that stand earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.hashing import Ranges, mixed, text_bytes
from tablekit.llm.scratch import stored
from tablekit.tables import load

# Repeats of this many bytes are removed.
LENGTH = 100
# Bytes of an anchor. Every string of LENGTH bytes holds one at the same place wherever
# the string stands.
ANCHOR = 20
# Most pieces with one anchor that are searched together, with all their suffixes in memory.
GROUP = 2000
SLICE = 1 << 20
PLACE = np.uint64((1 << 22) - 1)


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int = LENGTH):
    """Runs of neighbouring strings of ``length`` bytes that share their anchor, the
    ANCHOR bytes with the smallest hash, as arrays: text, first start, number of strings,
    hash of the anchor, hash of all bytes of the run."""
    window = length - ANCHOR + 1
    out = []
    for base in range(0, max(0, len(data) - length + 1), SLICE):
        part = data[base:base + SLICE + length - 1]
        ranges = Ranges(part)
        at = np.arange(len(part) - ANCHOR + 1)
        gram = mixed((ranges.sums[ANCHOR:] - ranges.sums[:-ANCHOR]) * ranges.down[:len(at)])
        low = gram & ~PLACE | at.astype(np.uint64)  # ties go to the first place
        width = 1
        while 2 * width <= window:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < window:
            low = np.minimum(low[:len(low) - window + width], low[window - width:])
        starts = np.arange(len(low))  # a string from each position
        text = np.searchsorted(ends, base + starts, "right") - 1
        whole = base + starts + length <= ends[text + 1]
        anchor = (low & PLACE).astype(np.int64)
        new = np.ones(len(low), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
        first = np.flatnonzero(new & whole)
        stops = np.append(np.flatnonzero(new | ~whole), len(low))
        count = stops[np.searchsorted(stops, first, "right")] - first
        out.append((text[first], base + first - ends[text[first]], count, gram[anchor[first]],
                    ranges.hash(first, first + count + length - 1)
                    ^ mixed((anchor[first] - first).astype(np.uint64))))
    return [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 5


RUN = "gram bigint, content bigint, doc_id bigint, start bigint, strings bigint, covered boolean"


def run_batch(gram: np.ndarray, content: np.ndarray, doc: np.ndarray, text: np.ndarray,
              start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Runs as a batch of :data:`RUN`. Of runs with equal bytes only the first can be the
    first of the corpus; the others are marked ``covered``, joined where they touch and
    dealt out by document, so that common passages don't pile up in one task."""
    order = np.lexsort((start, doc, content, gram))
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = ((gram[order[1:]] == gram[order[:-1]])
                        & (content[order[1:]] == content[order[:-1]]))
    new = ~again
    new[1:] |= (text[1:] != text[:-1]) | again[1:] & ~again[:-1] | \
        (start[1:] != start[:-1] + count[:-1])
    kept = np.flatnonzero(new)
    count = np.add.reduceat(count, kept) if len(kept) else count
    gram = np.where(again[kept], mixed(doc[kept].astype(np.uint64)), gram[kept])
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (gram.view(np.int64), content[kept].view(np.int64),
                               doc[kept].astype(np.int64), start[kept], count, again[kept])],
        ["gram", "content", "doc_id", "start", "strings", "covered"])


def corpus_runs(docs: DataFrame) -> DataFrame:
    """Runs of all texts; those that repeat another one of their batch are ``covered``."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            text, start, count, gram, content = anchored_runs(data, ends)
            doc = batch["doc_id"].to_numpy(zero_copy_only=False)[text]
            yield run_batch(gram, content, doc, text, start, count)

    return docs.select("doc_id", "text").mapInArrow(runs, RUN)


def settled(runs: DataFrame) -> DataFrame:
    """Runs that repeat an earlier one, ``covered``, and runs new in the corpus whose
    anchor also stands in other surroundings, whose single strings are still open.

    The runs are sorted by anchor, bytes and place, and read as a stream, so an anchor
    that is in every document needs no more memory than a rare one.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last first run of an anchor, which is open if another follows
        last = (None, None)
        for batch in batches:
            if not len(batch):
                continue
            gram, content = (batch[c].to_numpy() for c in ("gram", "content"))
            known = batch["covered"].to_numpy(zero_copy_only=False)
            same_gram = np.append(gram[0] == last[0], gram[1:] == gram[:-1])
            same = same_gram & np.append(content[0] == last[1], content[1:] == content[:-1])
            last = (gram[-1], content[-1])
            firsts = np.flatnonzero(~same & ~known)
            later = same_gram[firsts]  # this anchor has had other surroundings before
            opened = later.copy()
            opened[:-1] |= later[1:]
            if held is not None:
                if len(firsts) and later[0]:
                    yield held
                if len(firsts):
                    held = None
            keep = known | same
            keep[firsts[opened]] = True
            if len(firsts) and not opened[-1]:
                held = batch.slice(firsts[-1], 1)
            yield batch.set_column(5, "covered", pa.array(known | same)).filter(pa.array(keep))

    ordered = (runs.repartition("gram")
               .sortWithinPartitions("gram", "covered", "content", "doc_id", "start"))
    return ordered.mapInArrow(settle, RUN)


def repeat_groups(pieces: list[bytes], counts: list[int], length: int = LENGTH
                  ) -> list[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``length`` bytes among some pieces of text: for each
    its length and all its places as (piece, start).

    The suffixes that can start a string of ``length`` bytes are sorted, with the common
    prefix of each and the one before. A scan with a stack then visits the tree of
    intervals with a common prefix. An interval is put out if its places are preceded by
    different bytes, or one of them by none: otherwise the repeat is longer on the left.
    """
    places = [(p, s) for p, n in enumerate(counts) for s in range(n)]
    places.sort(key=lambda x: pieces[x[0]][x[1]:])
    common = [0]
    for (p, s), (q, t) in zip(places, places[1:]):
        a, b = pieces[p][s:], pieces[q][t:]
        n = min(len(a), len(b))
        if n < length or a[:length] != b[:length]:
            common.append(0)
            continue
        x, y = np.frombuffer(a, np.uint8, n), np.frombuffer(b, np.uint8, n)
        differ = np.flatnonzero(x != y)
        common.append(int(differ[0]) if len(differ) else n)
    out, stack = [], []  # (common prefix, first place) of the open intervals
    for i, n in enumerate([*common[1:], 0]):
        first = i
        while stack and stack[-1][0] > n:
            size, first = stack.pop()
            own = places[first:i + 1]
            before = {pieces[p][s - 1] if s else -1 for p, s in own}
            if len(before) > 1 or -1 in before:
                out.append((size, own))
        if n >= length and (not stack or stack[-1][0] < n):
            stack.append((n, first))
    return out


def run_pieces(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """(gram, doc_id, start, strings, piece): the bytes of each run, cut from its document."""
    return (runs.join(docs.select(F.col("doc_id").alias("its_id"), "text"),
                      F.col("doc_id") == F.col("its_id"))
            .select("gram", "doc_id", "start", "strings", F.encode("text", "UTF-8").substr(
                (F.col("start") + 1).cast("int"), (F.col("strings") + LENGTH - 1).cast("int"))
                .alias("piece")))


def single_strings(pieces: DataFrame) -> DataFrame:
    """Every string of LENGTH bytes in some pieces as a run of its own, dealt out by all its
    bytes instead of its anchor. A frequent anchor thus spreads over all tasks."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = Ranges(np.frombuffer(b"".join(batch["piece"].to_pylist()), np.uint8))
            gram, doc, start, count = (batch[c].to_numpy() for c in
                                       ("gram", "doc_id", "start", "strings"))
            piece = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(piece))
            at = place + piece * (LENGTH - 1)  # a piece has LENGTH - 1 bytes more than strings
            yield run_batch(ranges.hash(at, at + LENGTH), gram[piece].view(np.uint64), doc[piece],
                            piece, start[piece] + place - (np.cumsum(count) - count)[piece],
                            np.ones(len(piece), np.int64))

    return pieces.mapInArrow(strings, RUN)


def repeated_strings(pieces: DataFrame) -> DataFrame:
    """Spans (doc_id, start, stop) of pieces that stand earlier in other surroundings.

    Pieces with one anchor, at most GROUP, meet in one task, where the repeats among them
    are found; all places but the first are spans.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []

        def spans(group: list[tuple]) -> Iterator[tuple]:
            later = []
            for size, places in repeat_groups([g[4] for g in group], [g[3] for g in group]):
                found = sorted((group[p][1], group[p][2] + s) for p, s in places)
                later += ((doc, start, start + size) for doc, start in found[1:])
            doc, start, stop = None, 0, 0
            for span in sorted(later):  # repeats inside longer ones add no bytes
                if span[0] == doc and span[1] <= stop:
                    stop = max(stop, span[2])
                    continue
                if doc is not None:
                    yield doc, start, stop
                doc, start, stop = span
            if doc is not None:
                yield doc, start, stop

        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[0][0] != row[0]:
                    out += spans(group)
                    group = []
                group.append(row)
            yield spans_batch(out)
        yield spans_batch(list(spans(group)))

    return pieces.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        search, "doc_id bigint, start bigint, stop bigint")


def spans_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      ["doc_id", "start", "stop"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc_id, start, stop), in bytes, whose every byte lies in a string of LENGTH
    bytes that also starts earlier: in a document with a smaller ``doc_id``, or further
    to the front of the same one. Spans of a document may overlap."""
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    runs = stored(settled(corpus_runs(docs)), "runs")
    open_runs = runs.where("NOT covered")
    frequent = stored(open_runs.groupBy("gram").count().where(F.col("count") > GROUP).select("gram"),
                      "frequent")
    single = settled(single_strings(run_pieces(
        open_runs.join(frequent, "gram", "left_semi"), docs)))
    known = runs.union(single).where("covered").select("doc_id", "start", (
        F.col("start") + F.col("strings") + LENGTH - 1).alias("stop"))
    return known.union(repeated_strings(run_pieces(
        open_runs.join(frequent, "gram", "left_anti"), docs)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, its remaining bytes. NULL counts as empty; a document without ``doc_id``
    stays as it is."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data, kept, end, removed, runs = (text or "").encode(), [], 0, 0, 0
                for span in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if span[0] > end or not runs:
                        kept.append(data[end:span[0]])
                        runs += 1
                        end = span[0]
                    removed += max(0, span[1] - end)
                    end = max(end, span[1])
                rows.append((len(data), removed, runs, b"".join([*kept, data[end:]])))
            sizes, gone, runs, kept = zip(*rows) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, gone, runs)),
                 pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("its_id")).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("its_id"), "left")
            .select("doc_id", "text", "spans").mapInArrow(
                cut, f"doc_id {ids}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that stand earlier."""
    rest = remove_repeats(load(spark, folder, "documents", "doc_id", "text"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
