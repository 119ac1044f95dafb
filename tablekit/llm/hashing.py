"""Hashes of words and byte ranges for whole Arrow columns of texts at once."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(20240501).integers(1, 2 ** 63, 256, dtype=np.uint64)
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A-Z to a-z
# Powers are remembered up to this number.
KEPT = 1 << 21
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each starts and the last ends; NULL
    counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


@functools.lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2 ** 64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2 ** 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Ranges:
    """Hashes of any ranges of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data) + 1).bit_length())
        # A worker doesn't keep the powers that only a very long text needs.
        up, self.down = (powers if size <= KEPT else powers.__wrapped__)(size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTES[data] * up[:len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.down[starts]
                     + (stops - starts).astype(np.uint64))


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``width`` words of each text.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A text
    with fewer words has its whole sequence as its one shingle; without words it has none.
    """
    data, ends = text_bytes(column)
    out, first = [], 0
    while first < len(ends) - 1:  # half a megabyte at a time, or one longer text
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + (1 << 19), "right")) - 1)
        part, edges = FOLD[data[ends[first]:ends[last]]], ends[first:last + 1] - ends[first]
        gap = np.ones(len(part) + 2, dtype=bool)
        gap[1:-1] = SPACE[part]
        change = gap[1:] != gap[:-1]
        change[edges] |= ~gap[edges + 1]  # a text's first word may follow another text's last
        starts = np.flatnonzero(change & ~gap[1:])
        # A word ends at the next gap, text end or start of the next text.
        stop = np.append(np.flatnonzero(gap[1:]), len(part))
        stops = np.minimum(stop[np.searchsorted(stop, starts)],
                           edges[np.searchsorted(edges, starts, "right")])
        words = Ranges(part).hash(starts, stops)
        bounds = np.searchsorted(starts, edges)
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for i in range(width):
            runs = (runs + words[i:i + len(runs)]) * np.uint64(BASE)
        runs = mixed(runs)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= width:
                own = np.sort(runs[a:b - width + 1])
                out.append(own[np.append(True, own[1:] != own[:-1])])
            else:
                few = 0
                for w in words[a:b]:
                    few = (few * 31 + int(w) + 1) % 2 ** 64
                out.append(np.array([few][:b - a], dtype=np.uint64))
        first = last
    return out
