import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import adrlens.llm.hard_negatives as hard
from adrlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_id string"


def expected(rows, is_anchor):
    """All pairs, one by one."""
    known = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i in filter(is_anchor, known):
        own, label = known[i]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), j, other) for j, (v, other) in known.items() if j != i and len(v) == len(own))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(-n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(i, positive, k, j, -p, n) for k, (n, j) in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1 << 12, 1 << 14, 1 << 21), (7, 30, 50)])
def test_same_as_all_pairs(spark, monkeypatch, blocks):
    for name, size in zip(("ANCHOR_BLOCK", "ROW_BLOCK", "PAIRS"), blocks):
        monkeypatch.setattr(hard, name, size)
    draw = np.random.default_rng(5)
    steps = np.repeat(draw.normal(size=(12, 4)), 6, axis=1)  # vectors whose segments have means of their own
    rows = [(i, (steps[i % 12] + draw.normal(size=24) * 0.4).round(2).tolist(), int(draw.integers(3)) if i % 3 else 1, "clash") for i in range(240)]
    rows += [(300 + i, rows[10][1], i % 4, "copy") for i in range(12)]  # ties
    rows += [(400, None, 1, ""), (402, [], 1, ""), (404, [1.0] * 23 + [None], 1, ""), (406, [float("nan")] * 24, 1, ""), (408, [math.inf] * 24, 2, ""), (410, rows[0][1], None, "")]
    rows += [(420 + i, [1.0 - i / 9, 0.3], i % 2, "short") for i in range(5)] + [(430, [0.0] * 24, 1, "zero"), (440, [3e8] * 24, 1, "large"), (441, [2.5e8] * 24, 2, "large")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_bounds_hold_and_settle_pairs():
    draw = np.random.default_rng(6)
    vectors = np.floor(256 * (np.repeat(draw.normal(size=(300, 4)), 16, axis=1) + 0.1 * draw.normal(size=(300, 64)))).astype(np.int64)
    seen = []

    def settle(low, high, wanted):
        seen.append((low, high))
        return high >= hard._highest(low, wanted, 5)

    a, b, scores = hard.open_scores(hard.Summaries(vectors[:20]), hard.Summaries(vectors), np.ones((20, 300), bool), settle)
    low, high = seen[0]
    exact = vectors[:20] @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    assert seen[-1][0].shape[1] < 200  # rows that were never scored
    assert (scores == exact[a, b]).all() and len(a) >= 100


def test_no_rows_no_anchors_one_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 0, "")], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).count() == hard_negatives(one, F.lit(True)).count() == hard_negatives(one, F.lit(False)).count() == 0
