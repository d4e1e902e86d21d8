"""Attention of authors, against a direct solution of its equations."""

import numpy as np
import pytest

from threadline.operators.attention import author_attention
from threadline.plans import reporting


def _solved(pairs):
    """Attention of each author, from the full matrix."""
    pairs = [p for p in pairs if p[0] != p[1]]
    names = sorted({n for p in pairs for n in p[:2]})
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    follow = np.zeros((n, n))
    for author, answered, replies in pairs:
        follow[place[answered], place[author]] += replies
    given = follow.sum(axis=0)
    follow = np.where(given > 0, follow / np.where(given > 0, given, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("pairs", [
    [("a", "b", 3), ("b", "c", 1), ("b", "a", 2), ("d", "d", 9)],
    [("a", "b", 1), ("b", "a", 1)],
    [("a", "hub", 1), ("b", "hub", 5), ("hub", "a", 1), ("hub", "b", 1), ("c", "hub", 2)],
    [(f"n{i}", f"n{i + 1}", 1) for i in range(6)],
], ids=["silent author", "pair", "star without silent authors", "chain"])
def test_small_networks(spark, pairs):
    got = author_attention(spark.createDataFrame(pairs, "author string, answered_author string, replies long")).collect()
    want = _solved(pairs)
    assert {r.author: r.attention for r in got} == pytest.approx(want, rel=1e-4)
    others = [p for p in pairs if p[0] != p[1]]
    assert all(r.answered_by == sum(p[1] == r.author for p in others) for r in got)
    assert all(r.replies_received == sum(p[2] for p in others if p[1] == r.author) for r in got)


def test_no_replies(spark):
    assert author_attention(spark.createDataFrame([("a", "a", 1)], "author string, answered_author string, replies long")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exported_replies(spark, data_dir, scale):
    network = reporting.author_reply_network(spark, f"{data_dir}/{scale}").select("author", "answered_author", "replies")
    got = {r.author: r.attention for r in reporting.author_attention(spark, f"{data_dir}/{scale}").collect()}
    assert got == pytest.approx(_solved(network.collect()), rel=1e-4)
    assert sum(got.values()) == pytest.approx(1, rel=1e-4)
