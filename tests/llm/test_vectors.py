"""Vector operators against brute force."""

import numpy as np

from almoner.llm import near_vectors, neighbour_graph


def _table(spark, seed=0):
    """Vectors made up for the test: clusters of near copies, equal vectors, and ones without a cosine."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(300, 16))
    vectors = np.concatenate([vectors, vectors[:1] + rng.normal(size=(80, 16)) * 0.15, vectors[5:25] + rng.normal(size=(20, 16)) * 0.3, vectors[7:9], vectors[7:8]])
    rows = [(k, v.astype(np.float32).tolist(), "x") for k, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [1.0] * 15 + [None], "x"), (904, [1.0], "x")]
    unit = np.array([r[1] for r in rows[:len(vectors)]], np.float64)
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string"), unit / np.linalg.norm(unit, axis=1, keepdims=True)


def test_links_equal_brute_force(spark):
    table, unit = _table(spark)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.array([group[row].min() for row in near])
    found = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    assert [found[k].n_links for k in range(len(unit))] == (near.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(len(unit))] == group.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 905))
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_search_finds_the_nearest(spark):
    table, unit = _table(spark)
    rows = neighbour_graph.nearest_rows(table, lambda i: i % 10 == 0, count=5).collect()
    hits = 0
    for q in range(0, len(unit), 10):
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        cosines = unit @ unit[q]
        cosines[q] = -2
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and np.allclose([r.score for r in own], cosines[[r.vec_id for r in own]])
        hits += sum(r.score >= np.sort(cosines)[-5] - 1e-12 for r in own)
    assert hits >= 0.9 * len(rows) and not any(r.query_id >= 900 or r.vec_id >= 900 for r in rows)
    assert neighbour_graph.nearest_rows(table.limit(0), lambda i: i >= 0).count() == 0


def test_blocks_are_sent_to_few_tasks(spark, monkeypatch):
    """Many small blocks in few groups still find every link."""
    table, unit = _table(spark)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(near_vectors, "GROUPS", 3)
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    assert [found[k] for k in range(len(unit))] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
