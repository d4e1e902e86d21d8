"""Collapsing repeated fetches of the same post or comment.

Exports repeat a record once per fetch, and about 1% of rows arrive twice
identically. Rows with the same (id, fetched_at) are copies, so the latest
version of an id is well defined. Everything here is a grouped aggregation
with map-side partial aggregation (``max_by`` over the fetch time) rather
than a window sort, so a hot id never forces one task to sort a whole group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_fetches(df: DataFrame, key: Sequence[str] = ("id", "fetched_at")) -> DataFrame:
    """Drop exact repeats: rows equal in ``key`` are copies of each other."""
    return df.dropDuplicates(list(key))


def latest_by(df: DataFrame, key: Sequence[str], order_col: str,
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Ties on ``order_col`` must be exact copies (true for fetch times).
    """
    key = list(key)
    cols = [c for c in (columns or df.columns) if c not in key]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("__v")
    return df.groupBy(*key).agg(latest).select(*key, *[F.col(f"__v.{c}").alias(c) for c in cols])


def latest_posts(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest fetched version of each post id (``columns``, default all).

    Name the columns a job needs: pruning cannot see inside the ``max_by``
    struct, so unnamed long texts would be read and shuffled.
    """
    return latest_by(posts, ["id"], "fetched_at", columns)


def latest_comments(comments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest fetched version of each comment id (``columns``, default all)."""
    return latest_by(comments, ["id"], "fetched_at", columns)


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """Current row per post with ``first_seen``, the earliest fetch time."""
    cols = ["score", "num_comments", "author", "edited", "community", "fetched_at"]
    return (posts.groupBy("id")
            .agg(F.max_by(F.struct(*cols), "fetched_at").alias("v"),
                 F.min("fetched_at").alias("first_seen"))
            .select("id", *[F.col(f"v.{c}").alias(c) for c in cols], "first_seen"))


def latest_comment_versions(comments: DataFrame) -> DataFrame:
    """Current row per comment with ``fetches``, its number of distinct fetches."""
    cols = ["post_id", "parent_id", "score", "edited", "author", "fetched_at"]
    return (comments.groupBy("id")
            .agg(F.max_by(F.struct(*cols), "fetched_at").alias("v"),
                 F.count_distinct("fetched_at").alias("fetches"))
            .select("id", *[F.col(f"v.{c}").alias(c) for c in cols], "fetches"))


def version_periods(fetches: DataFrame, key: str, columns: Sequence[str], at: str = "fetched_at") -> DataFrame:
    """Every state that a record went through, with the period in which it held.

    A fetch opens a period if one of ``columns`` differs from the fetch before; a state
    that comes back later gets a period of its own. Returns ``key``, ``version`` (from
    1), ``valid_from``, ``valid_to`` (null for the current state), ``fetches`` and
    ``columns``. Fetches of one record must have different times.
    """
    in_order, state = Window.partitionBy(key).orderBy(at), F.struct(*columns)
    opened = (~F.lag(state).over(in_order).eqNullSafe(state)).cast("long")
    periods = (fetches.select(key, at, state.alias("__state"), opened.alias("__opened"))
               .withColumn("version", F.sum("__opened").over(in_order))
               .groupBy(key, "version").agg(F.min(at).alias("valid_from"), F.count("*").alias("fetches"), F.min_by("__state", at).alias("__state")))
    next_one = F.lead("valid_from").over(Window.partitionBy(key).orderBy("version"))
    return periods.select(key, "version", "valid_from", next_one.alias("valid_to"), "fetches", *[f"__state.{c}" for c in columns if c != key])
