"""Hard negatives against a search of all rows."""

import numpy as np
import pytest

from almoner.llm import hard_negatives


def _expected(ids, labels, vectors, is_anchor):
    found = set()
    for a in np.flatnonzero(is_anchor(ids)):
        scores = vectors @ vectors[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fitting = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found |= {(int(ids[a]), int(ids[p]), rank + 1, int(ids[k]), int(scores[p]), int(scores[k])) for rank, k in enumerate(fitting[:3])}
    return found


@pytest.mark.parametrize("bucket_rows", [50, 4096])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(40, 8)), 12, axis=0) + rng.normal(size=(480, 8)) * 0.3
    vectors *= rng.choice([0.2, 1, 3], 480)[:, None]
    vectors[7], vectors[20:40] = 0, vectors[20]  # a zero vector and equal ones
    ids, labels = np.arange(480) + 2**60, rng.integers(0, 4, 480)
    labels[100:260] = 1
    rows = [(int(i), v.tolist(), int(k), "x", 1) for i, v, k in zip(ids, vectors, labels)]
    # Rows that take no part, and one row twice.
    rows += [(1, None, 1, "x", 1), (2, [1.0] * 8, None, "x", 1), (3, [float("nan")] + [1.0] * 7, 1, "x", 1), (4, [None] + [1.0] * 7, 1, "x", 1),
             (5, [float("inf")] * 8, 1, "x", 1), (6, [1.0], 1, "x", 1), (None, [1.0] * 8, 1, "x", 1), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, anchor string, low int")
    found = hard_negatives.hard_negatives(table, lambda i: i % 10 == 0).collect()
    expected = _expected(ids, labels, np.floor(vectors * 256).astype(np.int64), lambda i: i % 10 == 0)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert hard_negatives.hard_negatives(table.limit(0), lambda i: i % 10 == 0).count() == 0


def test_a_bucket_scores_few_rows_and_loses_none():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 16))
    vectors = np.round(1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.int64)  # a bucket's rows are about as long
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000, np.int64), vectors)
    checked = 0
    for k in range(50):
        scores = vectors @ vectors[k]
        low = int(scores[k] * 0.9)
        rows = bucket.candidates(vectors[k], low)
        assert set(np.flatnonzero(scores >= low)) <= set(rows.tolist())
        checked += len(rows)
    assert checked < 50 * 2000 / 4
    assert len(bucket.candidates(vectors[0] // 1000, 10**9)) == 0
