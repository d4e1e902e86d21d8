"""Listing selection and collection-window filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.times import timestamp_to_epoch

FETCH_KEY = ["community", "fetched_at"]


def top_listing(posts: DataFrame, k: int = 50, group=FETCH_KEY) -> DataFrame:
    """The first ``k`` posts of each listing fetch by listing position.

    Order is (listing_pos, id); exact repeats share a rank, so ``dense_rank``
    counts distinct posts. A rank filter over a window lets Spark insert a
    per-partition group limit before the shuffle, so only about ``k`` rows per
    fetch and input partition cross the network. Adds ``rank``.
    """
    w = Window.partitionBy(*group).orderBy(F.col("listing_pos").asc(), F.col("id").asc())
    ranked = posts.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
    return ranked.dropDuplicates(list(group) + ["id"])


def in_window(value: Column, start: Column, end: Column) -> Column:
    """``start < value < end``: both bounds excluded."""
    return (value > start) & (value < end)


def filter_window(df: DataFrame, start, end, col: str = "created_utc") -> DataFrame:
    """Rows whose epoch-seconds ``col`` lies strictly inside (start, end).

    ``start`` and ``end`` are instants (Columns or literals); they are
    compared as epoch seconds including microseconds.
    """
    s = timestamp_to_epoch(start if isinstance(start, Column) else F.lit(start))
    e = timestamp_to_epoch(end if isinstance(end, Column) else F.lit(end))
    return df.where(in_window(F.col(col), s, e))


def kept_post_ids(posts: DataFrame, start, end, k: int = 50) -> DataFrame:
    """Distinct ids of posts in the top ``k`` of their fetch and inside the window."""
    top = top_listing(posts, k)
    return filter_window(top, start, end).select("id").distinct()


def comments_of_kept_posts(comments: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """Comments whose post was kept, once per comment row however often the
    post was listed (a left semi join never multiplies rows)."""
    return comments.join(kept_ids.select(F.col("id").alias("post_id")), "post_id", "left_semi")
