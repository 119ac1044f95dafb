"""Texts in portions of bounded size, and a bounded memory of what was made of them."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# No token of a byte-pair vocabulary spans the place before this blank.
SEAM = re.compile(r"(?<=\S) (?=\S)")


def portions(rows: pa.Array | pa.RecordBatch, size: int) -> Iterator[pa.Array | pa.RecordBatch]:
    """Texts or binary values, or rows with a column ``text``, in turn: about ``size`` bytes
    at a time, or one longer value."""
    column = rows["text"] if isinstance(rows, pa.RecordBatch) else rows
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield rows.slice(first, last - first)
        first = last


def stretches(text: str, size: int) -> Iterator[str]:
    """``text`` in stretches of ``size`` characters or somewhat more, cut before blanks."""
    start = 0
    while len(text) - start > size and (seam := SEAM.search(text, start + size)):
        yield text[start:seam.start()]
        start = seam.start()
    yield text[start:]


class Remembered(dict):
    """What ``make`` returns for each text asked for. Results of texts up to ``longest``
    characters are remembered, until they take ``limit`` bytes; then it starts anew."""

    def __init__(self, make: Callable[[str], bytes], limit: int, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest, self.held = make, limit, longest, 0

    def __missing__(self, text: str) -> bytes:
        result = self.make(text)
        if len(text) <= self.longest:
            self.held += 100 + sys.getsizeof(text) + sys.getsizeof(result)
            if self.held > self.limit:
                self.clear()
                self.held = 0
            self[text] = result
        return result
