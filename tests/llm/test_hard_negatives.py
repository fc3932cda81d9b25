"""Hard-negative mining against the scores of all pairs, on small rows with odd ones among them."""

from __future__ import annotations

import random

import numpy as np

from tickline.llm import hard_negatives

ROWS = "vec_id long, label int, vector array<long>, rank string, id int"  # the last two names clash with results


def mined(rows, anchors, positives=5, negatives=10):
    single = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and None not in vector:
            single[i] = min(single.get(i, (label, vector)), (label, vector))
    found = []
    for anchor in anchors & single.keys():
        label, vector = single[anchor]
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in single.items() if len(v) == len(vector) and i != anchor}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if single[i][0] == label][:positives]:
            top = scores[positive]
            near = [i for i in ranked if single[i][0] != label and 30 * top <= 100 * scores[i] <= 90 * top]
            found += [(anchor, positive, rank, i, top, scores[i]) for rank, i in enumerate(near[:negatives], 1)]
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 100)  # several shards
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_GROUP", 20)
    draw = random.Random(2)
    centres = [[draw.gauss(0, 60) for _ in range(18)] for _ in range(6)]
    rows = [(i, i % 4, [int(c + draw.gauss(0, 40)) for c in centres[i % 6]]) for i in range(600)]
    rows += [(700 + i, i % 2, rows[5][2]) for i in range(30)]  # ties
    rows += [(5, 3, rows[5][2]), (9, 1, rows[9][2]), (9, 1, rows[9][2])]  # repeated keys and rows
    rows += [(None, 1, rows[0][2]), (800, None, rows[0][2]), (801, 1, None), (802, 1, [1, None]), (803, 1, []), (804, 2, []), (805, 1, [3, 4]), (806, 1, [3, 5]), (807, 0, [2, 2])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    found = hard_negatives.mine_hard_negatives(table, table.filter("vec_id % 10 = 0 or vec_id > 799"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = mined(rows, {i for i, *_ in rows if i is not None and (i % 10 == 0 or i > 799)})
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 1000


def test_summaries_bound_scores():
    draw = np.random.default_rng(3)
    for size in (1, 7, 64, 100):
        vectors = draw.integers(-500, 500, (50, size)).astype(float)
        means, deviations = hard_negatives.summarise(vectors)
        lengths = np.diff(np.append(hard_negatives.segment_starts(size), size))
        for m, d, n in ((means, deviations, lengths), hard_negatives.join_segments(means, deviations, lengths)):
            middle, width = (m * n) @ m.T, (d * n) @ d.T
            assert (np.abs(vectors @ vectors.T - middle) <= width + 1e-3).all()


def test_empty_table(spark):
    empty = spark.createDataFrame([], ROWS)
    assert hard_negatives.mine_hard_negatives(empty, empty).count() == 0
