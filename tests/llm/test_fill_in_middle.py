"""Cuts for filling in the middle against plain string code."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import fill_in_middle as fim

UNITS = {"character": r"(?s).", "word": r"[^ \t\n]*[ \t\n]|[^ \t\n]+", "line": r"[^\n]*\n|[^\n]+"}
TEXTS = [None, "", "one line", "a\nb\nc", "a\n\n\n", "\n", "é€\U0001F600\n" * 40, "tab\tand  blanks \n", "has <S> inside",
         "<\n<P\n>", "long line\n" * 5000, "x" * 70000, "same\ntext", "same\ntext"]


def expected(doc_id, text, unit, percent):
    text = text or ""
    parts = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in fim.MARKERS) or h[2] % 100 >= percent:
        return len(parts), "plain", None, None, text
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if h[3] % 100 < 50:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit,percent", [("line", 100), ("word", 100), ("character", 60)])
def test_cuts_match_plain_code_and_can_be_undone(spark, monkeypatch, unit, percent):
    monkeypatch.setattr(fim, "MATRIX_BYTES", 1000)
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string, units int").repartition(3)
    out = fim.fill_in_middle(docs, unit=unit, percent=percent)
    out = out.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(rows)
    for r in out:
        text = rows[r["doc_id"]][1]
        assert tuple(r)[1:6] == expected(r["doc_id"], text, unit, percent), (r["doc_id"], unit)
        assert r["back"] == (text or "")
    assert fim.fill_in_middle(docs.limit(0)).collect() == []


def test_wavelet_matrix_counts_every_class():
    classes = np.random.default_rng(2).integers(0, 4, 1000).astype(np.uint8)
    for size in (0, 1, 63, 64, 65, 1000):
        matrix, places = fim.WaveletMatrix(classes[:size]), np.arange(size + 1)
        for kind in range(4):
            counts = np.append(0, np.cumsum(classes[:size] == kind))
            assert (matrix.rank(kind, places) == counts).all()
        ends = matrix.after((2, 3), np.array([3]), np.array([0]), np.array([size]))
        found = np.flatnonzero(classes[:size] >= 2)
        assert ends[0] == (found[2] + 1 if len(found) > 2 else size)
