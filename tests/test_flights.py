import pytest

from tablekit.operators.graph import page_rank, property_graph
from tablekit.tables import load


def test_page_rank_small_graph(spark):
    edges = spark.createDataFrame(
        [(0, 1), (0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (2, 4)], "src int, dst int")
    vertices = spark.createDataFrame([(i,) for i in range(5)], "id int")
    got = {r["id"]: r["rank"] for r in page_rank(property_graph(vertices, edges), 0.85).collect()}
    want = [0.969523, 0.976038, 1.205830, 0.879086, 0.969523]
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w, abs=1e-6)


def _brute_force_page_rank(edges, vertices, reset, iterations=20):
    rank = {v: 1.0 for v in vertices}
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    for _ in range(iterations):
        incoming = {v: 0.0 for v in vertices}
        for s, d in edges:
            incoming[d] += rank[s] / out[s]
        rank = {v: reset + (1 - reset) * incoming[v] for v in vertices}
    total = sum(rank.values())
    return {v: r * len(vertices) / total for v, r in rank.items()}
