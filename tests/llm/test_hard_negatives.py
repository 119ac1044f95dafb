"""Hard negatives against brute force over random vectors made for these tests."""

import numpy as np
import pytest

from tablekit.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<bigint>, score int"


def expected(rows, anchors, positives, negatives, low, high):
    out = []
    for a, label, v, _ in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w, _ in rows
                        if i != a and len(w) == len(v))
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and low * -score <= -100 * s[0] <= high * -score]
            out += [(a, p, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("scale,passes", [(3, 1), (40, 1), (40, 400), (2 ** 27, 1)])
def test_windows_match_brute_force(spark, monkeypatch, scale, passes):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 5)
    monkeypatch.setattr(hard_negatives, "PASS_BYTES", hard_negatives.PASS_BYTES if passes == 1 else passes)
    chance = np.random.default_rng(scale)
    rows = [(i, int(chance.integers(0, 3)), [int(x) for x in chance.integers(-scale, 2 * scale, 4 + i % 2)], 0)
            for i in range(160)]
    # ties, a label of its own, and many copies of one vector
    rows += [(1000 + i, 1, rows[0][2], 0) for i in range(30)] + [(2000, 9, rows[0][2], 0)]
    odd = [(3000, None, [1, 2, 3, 4], 0), (3001, 1, None, 0)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    got = hard_negatives.mine_hard_negatives(df, df.where("vec_id % 12 = 0 OR vec_id = 3000"))
    anchors = [r for r in rows if r[0] % 12 == 0]
    assert sorted(map(tuple, got.collect())) == expected(rows, anchors, 5, 3, 50, 95)


def test_no_anchors_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 1, [1], 0), (2, 2, [1], 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows, rows.limit(0)).collect() == []
    assert hard_negatives.mine_hard_negatives(rows.limit(0), rows).collect() == []
    assert hard_negatives.mine_hard_negatives(rows, rows).collect() == []
