"""The prefix forest against brute force, on invented vectors."""

import numpy as np
import pytest

from threadline.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def _best(vectors, query, own, count):
    scores = {k: float((v.astype(float) * query.astype(float)).sum()) for k, v in vectors.items() if k != own and len(v) == len(query)}
    return sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:count]


def test_recall_of_a_forest():
    """Random vectors have no near neighbours, the hardest case; lengths differ widely."""
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((6000, 48)) * rng.choice([0.5, 1, 1.2], (6000, 1))
    vectors[:2000] = vectors[0] + 0.05 * rng.standard_normal((2000, 48))
    forest, hits, looked = nearest.Forest(vectors), [], []
    queries = vectors[::40]
    for query, (near, scores) in zip(queries, forest.search(queries, 20)):
        exact = vectors @ query
        hits.append(len(set(near[np.argsort(-scores)[:20]]) & set(np.argsort(-exact)[:20])) / 20)
        assert np.allclose(scores, exact[near], rtol=1e-12)
    assert np.mean(hits) > 0.93


def test_search_prunes(monkeypatch):
    """Only a part of the vectors is compared, and it has the near ones."""
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((300, 32))
    vectors = np.repeat(centres, 20, axis=0) + 0.1 * rng.standard_normal((6000, 32))
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    forest = nearest.Forest(vectors)
    compared = []
    monkeypatch.setattr(nearest.np, "partition", lambda rough, k, p=np.partition: compared.append(len(rough)) or p(rough, k))
    for i, (near, scores) in enumerate(forest.search(vectors[::200], 20, share=0.01, least=40)):
        assert set(near[np.argsort(-scores)[:20]]) == set(np.argsort(-(vectors @ vectors[200 * i]))[:20])
    assert np.mean(compared) < 600


def test_small_tables_are_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_ROWS", 7)
    rng = np.random.default_rng(8)
    vectors = {i: rng.integers(-3, 4, 6).astype(np.float32) for i in range(0, 200)}
    vectors = {k: v for k, v in vectors.items() if v.any()} | {200 + i: np.ones(6, np.float32) for i in range(40)} | {300: np.ones(4, np.float32), 310: -np.ones(4, np.float32)}
    rows = [(k, v.tolist(), "x", "y") for k, v in vectors.items()]
    odd = [(None, [1.0] * 6, "", ""), (400, None, "", ""), (410, [0.0] * 6, "", ""), (420, [1.0, None] * 3, "", ""), (430, [float("nan")] * 6, "", ""),
           (440, [float("inf")] * 6, "", ""), (450, [], "", ""), rows[0], rows[10], rows[10]]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = nearest.nearest_neighbours(table, table.where("vec_id % 10 = 0"), 20)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    expected = {k: _best(vectors, v, k, 20) for k, v in vectors.items() if k % 10 == 0}
    assert got == {k: v for k, v in expected.items() if v}
    assert len(got[300]) == 1


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert nearest.nearest_neighbours(table, table).collect() == []
