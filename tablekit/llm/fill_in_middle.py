"""Fill-in-the-middle training text: documents cut at two places and put in a new order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.hashing import text_bytes
from tablekit.tables import load

# Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
# Classes of bytes: the last one of a character is a blank, a line end or another; all bytes
# before it are of class 0.
OTHER, BLANK, LINE_END = 1, 2, 3
# The classes that end each kind of unit. What follows the last end is a unit too.
UNITS = {"character": (OTHER, BLANK, LINE_END), "word": (BLANK, LINE_END), "line": (LINE_END,)}
# Bytes of text that one matrix holds; a longer text gets one for itself.
MATRIX_BYTES = 1 << 23


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of each byte of some UTF-8 text."""
    classes = np.full(len(data), OTHER, dtype=np.uint8)
    classes[(data == 32) | (data == 9)] = BLANK
    classes[data == 10] = LINE_END
    classes[:-1][(data[1:] & 0xC0) == 0x80] = 0
    return classes


class WaveletMatrix:
    """Counts of each class before any place of a sequence, in a few bits an element.

    Level by level, from the highest bit of the classes on, it holds one bit for each
    element, and sorts those with a 0 before those with a 1 for the next level.
    """

    def __init__(self, classes: np.ndarray, bits: int = 2):
        self.size, self.levels = len(classes), []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, dtype="<u8")
            packed.view(np.uint8)[:-(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.zeros(len(packed), dtype=np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, places: np.ndarray) -> np.ndarray:
        """How many elements of class ``kind`` stand before each of ``places``."""
        first = np.zeros(1, dtype=np.int64)
        for bit, packed, before, zeros in self.levels:
            def ones(at: np.ndarray) -> np.ndarray:
                below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                return before[at >> 6] + np.bitwise_count(packed[at >> 6] & below)

            if kind >> bit & 1:
                first, places = zeros + ones(first), zeros + ones(places)
            else:
                first, places = first - ones(first), places - ones(places)
        return places - first

    def count(self, kinds: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        return sum(self.rank(k, places) for k in kinds)

    def after(self, kinds: tuple[int, ...], counts: np.ndarray, low: np.ndarray,
              high: np.ndarray) -> np.ndarray:
        """The first place from ``low`` to ``high`` with ``counts`` elements of ``kinds``
        before it, by bisection; ``high`` where there are fewer."""
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.count(kinds, middle) >= counts
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low


def cut_texts(texts: pa.Array, one: np.ndarray, two: np.ndarray, unit: str) -> Iterator[np.ndarray]:
    """Rows of (units, characters before the first cut, characters between the cuts) for
    each text, some texts at a time. The cuts stand behind as many units as ``one`` and
    ``two`` give, modulo one more than the text has."""
    data, ends = text_bytes(texts)
    ends, first = ends.astype(np.int64), 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + MATRIX_BYTES, "right")) - 1)
        part = data[ends[first]:ends[last]]
        start, stop = ends[first:last] - ends[first], ends[first + 1:last + 1] - ends[first]
        classes = byte_classes(part)
        matrix, kinds = WaveletMatrix(classes), UNITS[unit]
        base = matrix.count(kinds, start)
        units = matrix.count(kinds, stop) - base
        filled = stop > start
        units[filled] += ~np.isin(classes[stop[filled] - 1], kinds)
        cuts = np.sort([one[first:last] % (units + 1), two[first:last] % (units + 1)], axis=0)
        places = [start, *(np.where(c == 0, start, matrix.after(kinds, base + c, start, stop))
                           for c in cuts)]
        before, low, high = (matrix.count(UNITS["character"], p) for p in places)
        yield np.stack([units, low - before, high - low])
        first = last


def random_cuts(text: Column, one: Column, two: Column, unit: str) -> Column:
    """``units``, ``prefix`` and ``middle`` (both in characters) of each whole text, cut
    behind as many units as the random numbers ``one`` and ``two`` give."""
    names = ["units", "prefix", "middle"]

    @F.arrow_udf("units bigint, prefix bigint, middle bigint")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, first, second in batches:
            rows = np.concatenate([np.empty((3, 0), np.int64), *cut_texts(
                texts, first.to_numpy(), second.to_numpy(), unit)], axis=1)
            yield pa.StructArray.from_arrays([pa.array(r) for r in rows], names)

    return cut(text, one, two)


def fill_in_middle(docs: DataFrame, seed: int = 7, unit: str = "line", percent: int = 100,
                   suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``doc_id``, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of
    every document.

    Each text is cut behind two random numbers of its units (``character``, ``word`` or
    ``line``) into prefix, middle and suffix, any of which may be empty. ``form`` is

    * ``psm``: prefix, suffix, middle, each behind its marker;
    * ``spm``: suffix, prefix, middle likewise, for ``suffix_first`` percent of the texts cut;
    * ``plain``: the text as it is, where it is NULL or empty, holds a marker already, or
      isn't among the ``percent`` of documents to cut. Both lengths are then NULL.

    The random numbers depend on ``seed`` and ``doc_id`` alone, so reruns agree.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    numbers = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}")
               for i in range(4)]
    text, (p, s, m) = F.col("text"), markers
    drawn = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
             .select("doc_id", "text", *numbers))
    cut = drawn.withColumn("cut", random_cuts(text, F.col("h1"), F.col("h2"), unit))
    marked = F.contains(text, F.lit(p)) | F.contains(text, F.lit(s)) | F.contains(text, F.lit(m))
    form = (F.when((text == "") | marked | (F.col("h3") % 100 >= percent), "plain")
            .when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm"))
    behind = F.col("cut.prefix") + F.col("cut.middle")
    prefix = F.substring(text, F.lit(1), F.col("cut.prefix").cast("int"))
    middle = F.substring(text, (F.col("cut.prefix") + 1).cast("int"), F.col("cut.middle").cast("int"))
    suffix = F.substring(text, (behind + 1).cast("int"), F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(p), prefix, F.lit(s), suffix, F.lit(m), middle))
              .otherwise(F.concat(F.lit(s), suffix, F.lit(p), prefix, F.lit(m), middle)))
    is_cut = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", F.col("cut.units").alias("units"), "form",
        F.when(is_cut, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(is_cut, F.col("cut.middle")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which :func:`fill_in_middle` made ``output`` in the given ``form``."""
    p, s, m = markers

    def between(first: str, last: str) -> Column:
        return F.substring_index(F.substring_index(output, last, 1), first, -1)

    middle = F.substring_index(output, m, -1)
    return (F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
            .when(form == "spm", F.concat(between(p, m), middle, between(s, p))).otherwise(output))


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, cut between lines and put in a new order: where they were cut, and
    digests of the result and of the text restored from it."""
    made = fill_in_middle(load(spark, folder, "documents", "doc_id", "text"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
