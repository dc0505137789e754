import math

import numpy as np
import pytest

from factloom.llm import negatives
from factloom.llm.negatives import Best, Query, Segment, hard_negatives, learn_codebook

SCHEMA = "vec_id long, label int, embedding array<float>"
IS_ANCHOR = "vec_id % 10 = 0"


def expected(rows: list[tuple]) -> list[tuple]:
    whole = {}
    for vec, label, vector in sorted(rows, key=str):
        if vec is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole.setdefault(vec, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    result = []
    for anchor, (label, query) in whole.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, (other, v) in whole.items() if i != anchor)
        for below, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-s, i) for s, i, other in scored if other != label and -30 * below <= -100 * s <= -90 * below]
            result += [(anchor, positive, k + 1, i, -below, s) for k, (s, i) in enumerate(fits[:10])]
    return sorted(result)


def mined(spark, rows):
    return sorted(tuple(r) for r in hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), IS_ANCHOR).collect())


@pytest.mark.parametrize("limits", [{}, {"SEGMENT": 50, "QUERIES": 7, "LEAST_ROWS": 40, "TASK_ROWS": 100}])
def test_equals_a_search_over_all_rows(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(negatives, name, value)
    random = np.random.default_rng(1)
    rows = [(i, int(random.integers(4)), (random.normal(size=6) + [3, 0, 0, 1, 0, 0]).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 3, [3.0, 0.5, 0.0, 1.0, 0.0, 0.0]) for i in range(300)]  # many equal vectors
    assert mined(spark, rows) == expected(rows)


def test_odd_rows(spark):
    good = [(i, i % 2, [1.0, i / 10, 0.5]) for i in range(30)]
    odd = [(40, None, [1.0, 1.0, 1.0]), (41, 1, None), (42, 1, [1.0, None, 1.0]), (43, 0, [math.nan, 1.0, 1.0]), (44, 0, [math.inf, 1.0, 1.0]), (50, 1, []), (60, 0, [2.0]), (None, 1, [1.0, 1.0, 1.0])]
    assert mined(spark, good + odd + good[:5]) == expected(good + odd)
    assert mined(spark, [(10, 1, [1.0, 2.0])]) == []
    assert mined(spark, odd[:2]) == []
    far = [(i, i % 2, [3e4 * (i + 1), -1e-3]) for i in range(12)]  # scores beyond 2**53
    assert mined(spark, far) == expected(far)
    beyond = [(70, 0, [1e30, 1.0, 1.0])]
    assert mined(spark, good + beyond) == expected(good)


def test_few_cells_are_read_where_vectors_cluster():
    random = np.random.default_rng(2)
    centres = random.normal(size=(16, 32)) * 1000
    rows = np.floor(centres[random.integers(16, size=8000)] + random.normal(size=(8000, 32)) * 10)
    books = [learn_codebook(rows[:1000, :16]), learn_codebook(rows[:1000, 16:])]
    segment = Segment(np.arange(8000), np.zeros(8000, dtype=int), rows, books)
    read = []
    for k in range(0, 8000, 500):
        query = Query(k, 0, rows[k], True, [Best(5)])
        read.append(query.read(segment, segment.rows))
        scores = rows @ rows[k]
        order = [i for i in np.lexsort([np.arange(8000), -scores]) if i != k][:5]
        assert query.results[0].ids.tolist() == order
    assert np.mean(read) < len(segment.cells) / 2
