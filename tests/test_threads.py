"""Reply trees: small known shapes, long chains and cycles."""

import random

import pytest

from threadline.operators import threads


def _nodes(spark, edges):
    rows = [(i, "p", p) for i, p in edges]
    df = spark.createDataFrame(rows, "id string, post_id string, parent_id string")
    return threads.comment_nodes(df)


def test_chain_counts_and_depths(spark):
    nodes = _nodes(spark, [("a", "t3_p"), ("b", "t1_a"), ("c", "t1_b"), ("d", "t1_gone")])
    counts = {r.id: r.num_replies for r in threads.reply_counts(nodes).collect()}
    assert counts == {"a": 2, "b": 1, "c": 0, "d": 0}
    depth = {r.id: (r.depth, r.root_id, r.complete) for r in threads.depth_and_root(nodes).collect()}
    assert depth == {"a": (1, "a", True), "b": (2, "a", True), "c": (3, "a", True), "d": (1, "d", False)}


def test_long_chain(spark):
    n = 300
    edges = [("n0", "t3_p")] + [(f"n{i}", f"t1_n{i - 1}") for i in range(1, n)]
    nodes = _nodes(spark, edges)
    counts = {r.id: r.num_replies for r in threads.reply_counts(nodes).collect()}
    assert counts["n0"] == n - 1 and counts[f"n{n - 1}"] == 0 and counts["n100"] == n - 101
    depth = {r.id: r.depth for r in threads.depth_and_root(nodes).collect()}
    assert depth[f"n{n - 1}"] == n


def test_cycle_raises(spark):
    nodes = _nodes(spark, [("a", "t1_b"), ("b", "t1_a"), ("c", "t3_p")])
    with pytest.raises(threads.CycleError):
        threads.reply_counts(nodes).collect()
    with pytest.raises(threads.CycleError):
        threads.depth_and_root(nodes).collect()


def test_counts_match_a_walk_with_one_row_per_comment(spark, monkeypatch):
    rng = random.Random(5)
    parents = {f"n{i}": f"n{rng.randrange(max(0, i - 4), i)}" if i % 40 else None for i in range(400)}
    want = dict.fromkeys(parents, 0)
    for node in parents:
        while node := parents[node]:
            want[node] += 1
    # every comment is written twice at most, then only those with unfinished replies
    sizes, checkpoint = [], threads._checkpoint

    def counted(df):
        df = checkpoint(df)
        sizes.append(df.count())
        return df

    monkeypatch.setattr(threads, "_checkpoint", counted)
    nodes = _nodes(spark, [(i, f"t1_{p}" if p else "t3_p") for i, p in parents.items()])
    assert {r.id: r.num_replies for r in threads.reply_counts(nodes).collect()} == want
    assert max(sizes) == len(parents) and sizes == sorted(sizes, reverse=True) and sizes.count(len(parents)) == 2
