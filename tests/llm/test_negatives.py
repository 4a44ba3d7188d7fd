"""Hard negatives against ranking all vectors once per window."""

import math

import numpy as np

from subledger.llm.negatives import hard_negatives, labelled_vectors

SCHEMA = "vec_id long, label int, embedding array<double>"


def _expected(rows, anchors):
    rows = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows}
    out = set()
    for a, label, v in (r for r in rows if r[0] in anchors):
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for positive, p, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(s, i) for s, i, other in ranked if other != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            out |= {(a, p, n, i, -positive, -s) for n, (s, i) in enumerate(near[:5], 1)}
    return out


def test_windows_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6)).round(1)
    vectors[50:120] = vectors[0]  # many ties
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, 9, [1.0, 2.0]), (401, 9, [1.0, 1.0]), (402, 8, [0.5, 2.0]), (500, 7, [1e6, 1e6]), (501, 7, [1e5, 1e6]), (502, 6, [1e5, 9e5])]
    rows.append(rows[3])
    odd = [(600, None, [1.0, 2.0]), (601, 1, None), (602, 1, [None, 1.0]), (603, 1, [float("nan"), 1.0]), (604, 1, [float("inf"), 1.0])]
    table = labelled_vectors(spark.createDataFrame(rows + odd, SCHEMA))
    anchors = {i for i, _, _ in rows if i % 20 == 0}
    got = [tuple(r) for r in hard_negatives(table, table.where("vec_id % 20 = 0"), block=(150, 9)).collect()]
    want = _expected(rows, anchors)
    assert len(got) == len(set(got)) == len(want) > 100 and set(got) == want


def test_nothing_to_compare(spark):
    none = labelled_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives(none, none).count() == 0
    alone = labelled_vectors(spark.createDataFrame([(0, 1, [1.0]), (1, 2, [1.0])], SCHEMA))
    assert hard_negatives(alone, alone).count() == 0
