"""The join checksum and the key checks catch every broken input."""

import pytest

from threadline.operators import quality


def _check(spark, posts, comments):
    p = spark.createDataFrame(posts, "id string")
    c = spark.createDataFrame(comments, "id string, post_id string")
    return quality.join_checksum(p, c).first()["passed"]


@pytest.mark.parametrize("posts,comments,ok", [
    ([("p1",), ("p2",)], [("c1", "p1"), ("c2", "p1")], True),     # clean, one post without comments
    ([], [], True),                                              # both empty
    ([("p1",), ("p1",)], [("c1", "p1")], False),                 # duplicate post id
    ([("p1",), (None,)], [("c1", "p1")], False),                 # NULL post id
    ([("p1",)], [("c1", "p1"), ("c1", "p1")], False),            # duplicate comment id
    ([("p1",)], [("c1", "p1"), (None, "p1")], False),            # NULL comment id
    ([("p1",)], [("c1", "p1"), ("c2", "p9")], False),            # orphan comment
])
def test_join_checksum(spark, posts, comments, ok):
    assert _check(spark, posts, comments) is ok


def test_failed_checksum_raises_with_counts(spark):
    p = spark.createDataFrame([("p1",)], "id string")
    c = spark.createDataFrame([("c2", "p9")], "id string, post_id string")
    with pytest.raises(quality.ChecksumError) as err:
        quality.require_checksum(quality.join_checksum(p, c))
    assert err.value.counts == {"post_rows": 1, "comment_rows": 1, "joined_posts": 1, "joined_comments": 0}


def test_duplicate_keys_treat_null_as_equal(spark):
    df = spark.createDataFrame([("p1", None), ("p1", None), ("p1", "c1")], "post_id string, comment_id string")
    rows = quality.duplicate_keys(df).collect()
    assert [(r.post_id, r.comment_id, r.n) for r in rows] == [("p1", None, 2)]


def test_column_checks(spark):
    posts = spark.createDataFrame([], "id string, title string")
    got = quality.check_columns(spark, {"posts": posts}).collect()
    assert ("posts", "score") in [(r.dataset, r.missing) for r in got]
    counts = quality.check_column_count(spark, {"posts": posts}).first()
    assert (counts.columns, counts.expected, counts.passed) == (2, 13, False)
    assert [r.passed for r in quality.check_not_empty(spark, {"a": posts, "b": None}).collect()] == [False, False]
