"""Hard negatives are compared with scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from giftgrid.llm.hard_negatives import bounded_scores, mine_hard_negatives, spanning_tree

COLUMNS = "vec_id long, embedding array<float>, label int, id string"


def plain(rows, every):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows if usable_vector(v) and label is not None]
    out = []
    for i, label, v in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            out += [(i, j, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fits, 1)]
    return sorted(out)


def usable_vector(v):
    return v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) and abs(x) < 1e4 for x in v)


def some_rows(seed, n):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((5, 8))
    points = (centres[rng.integers(0, 5, n)] + 0.4 * rng.standard_normal((n, 8))).astype(np.float32)
    return [(k, points[k].tolist(), int(rng.integers(0, 4)), "clash") for k in range(n)]


def test_equals_scoring_every_pair(spark):
    rows = some_rows(1, 500)
    rows[7:9] = [(7, None, 1, None), (8, [0.0] * 8, 1, None)]
    rows[20:25] = [
        (20, [math.nan] + [0.0] * 7, 1, None),
        (21, [math.inf] + [0.0] * 7, 1, None),
        (22, [None] + [0.0] * 7, 1, None),
        (23, rows[23][1], None, None),
        (24, [1e30] * 8, 2, None),
    ]
    rows += [(500 + k, rows[40][1], k % 3, None) for k in range(120)]  # one very common vector
    rows += [(900, [1.0] * 3, 1, None), (910, [], 1, None)]
    df = spark.createDataFrame([*rows, rows[40], rows[40], rows[41]], COLUMNS)
    found = mine_hard_negatives(df, F.col("vec_id") % 10 == 0, anchors_together=20, rows_together=150)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_little_to_choose_from(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert mine_hard_negatives(spark.createDataFrame([], COLUMNS), anchor).count() == 0
    one = [(0, [1.0] * 8, 1, None)]
    assert mine_hard_negatives(spark.createDataFrame(one, COLUMNS), anchor).count() == 0
    few = [*one, (1, [1.0] * 8, 1, None), (2, [0.5] * 8, 2, None), (3, [0.1] * 8, 2, None)]
    assert sorted(map(tuple, mine_hard_negatives(spark.createDataFrame(few, COLUMNS), anchor).collect())) == plain(few, 10)


def test_tree_is_the_shortest_and_bounds_hold():
    rng = np.random.default_rng(3)
    anchors = np.floor(rng.standard_normal((40, 6)) * 50)
    points = np.vstack([anchors, np.zeros(6)])
    lengths = np.linalg.norm(points[:, None] - points[None], axis=2)
    joined, total = {40}, 0.0
    while len(joined) < 41:  # grow the tree by its shortest outgoing edge
        d, k = min((lengths[a, b], b) for a in joined for b in range(41) if b not in joined)
        joined.add(k)
        total += d
    edges = spanning_tree(anchors)
    assert math.isclose(sum(d for _, _, d in edges), total)
    seen = {-1}
    for k, above, _ in edges:
        assert above in seen
        seen.add(k)
    rows = np.floor(rng.standard_normal((300, 6)) * 50)
    exact = rows @ anchors.T
    picker = random.Random(1)

    def wanted(k, low, high):
        assert (low <= exact[:, k]).all() and (exact[:, k] <= high).all()
        return np.array([picker.random() < 0.3 for _ in low])

    for k, picked, scores in bounded_scores(anchors, rows, wanted):
        assert (scores == exact[picked, k]).all()
