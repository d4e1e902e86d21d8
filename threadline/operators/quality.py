"""Data-quality checks. Each returns a small DataFrame of observed values and
``passed`` so the results can be queried, stored or gated on."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import schemas


class ChecksumError(RuntimeError):
    """Raised when the post/comment join lost or duplicated rows."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        super().__init__("join checksum failed: " + ", ".join(f"{k}={v}" for k, v in counts.items()))


def join_checksum(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compare row counts with distinct ids after posts LEFT JOIN comments.

    Every post survives a left join, so the distinct non-null post ids of the
    joined table are those of ``posts``; its distinct comment ids are those
    of the comments whose post_id matches a post. Computing them that way
    needs no fan-out join: one semi join and three one-row aggregates, read
    in a single action. Duplicate ids, NULL ids and orphan comments fail;
    empty inputs pass.
    """
    post_counts = posts.agg(F.count("*").alias("post_rows"),
                            F.count_distinct("id").alias("joined_posts"))
    matched = comments.join(posts.select(F.col("id").alias("post_id")).distinct(),
                            "post_id", "left_semi")
    comment_rows = comments.agg(F.count("*").alias("comment_rows"))
    joined_comments = matched.agg(F.count_distinct("id").alias("joined_comments"))
    return (post_counts.crossJoin(comment_rows).crossJoin(joined_comments)
            .select("post_rows", "comment_rows", "joined_posts", "joined_comments",
                    ((F.col("post_rows") == F.col("joined_posts"))
                     & (F.col("comment_rows") == F.col("joined_comments"))).alias("passed")))


def join_checksums(posts: DataFrame, comments: DataFrame, by: str) -> DataFrame:
    """``join_checksum`` for each value of the column ``by``, in one pass."""
    known = posts.select(by, F.col("id").alias("post_id"), F.lit(True).alias("known")).distinct()
    matched = comments.select(by, "post_id", "id").join(known, [by, "post_id"], "left")
    counts = (posts.groupBy(by).agg(F.count("*").alias("post_rows"), F.count_distinct("id").alias("joined_posts"))
              .join(matched.groupBy(by).agg(F.count("*").alias("comment_rows"),
                                            F.count_distinct(F.when(F.col("known"), F.col("id"))).alias("joined_comments")),
                    by, "full_outer")
              .fillna(0, ["post_rows", "joined_posts", "comment_rows", "joined_comments"]))
    return counts.withColumn("passed", (F.col("post_rows") == F.col("joined_posts"))
                             & (F.col("comment_rows") == F.col("joined_comments")))


def require_checksum(result: DataFrame) -> dict:
    """Collect a one-row checksum result; raise ChecksumError if it failed."""
    row = result.first()
    counts = {k: int(row[k]) for k in ("post_rows", "comment_rows", "joined_posts", "joined_comments")}
    if not row["passed"]:
        raise ChecksumError(counts)
    return counts


REQUIRED_COLUMNS = {
    "posts": schemas.POST_FIELDS,
    "comments": schemas.COMMENT_FIELDS,
    "state": schemas.STATE_FIELDS,
}
EXPECTED_COUNTS = {"posts": 13, "comments": 11, "state": 5}


def check_columns(spark: SparkSession, tables: Mapping[str, DataFrame],
                  required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row (dataset, missing) per required column absent from a table."""
    rows = [(name, col) for name, df in tables.items()
            for col in required[name] if col not in df.columns]
    return spark.createDataFrame(rows, "dataset string, missing string")


def check_column_count(spark: SparkSession, tables: Mapping[str, DataFrame],
                       expected: Mapping[str, int] = EXPECTED_COUNTS) -> DataFrame:
    """One row per table: its column count, the expected count and passed."""
    rows = [(name, len(df.columns), int(expected[name]), len(df.columns) == expected[name])
            for name, df in tables.items()]
    return spark.createDataFrame(
        rows, "dataset string, columns bigint, expected bigint, passed boolean")


def has_rows(df: DataFrame) -> bool:
    """True when the table has at least one row (reads at most one row)."""
    return not df.isEmpty()


def check_not_empty(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per table name: passed = the table exists and has rows.

    A table given as None (absent) fails instead of raising.
    """
    rows = [(name, df is not None and has_rows(df)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "name string, passed boolean")


def duplicate_keys(df: DataFrame, keys: Sequence[str] = schemas.HISTORY_KEY,
                   dataset: str | None = None) -> DataFrame:
    """Keys occurring more than once, NULL equal to NULL (grouping treats
    NULLs as one group), with their row counts ``n``."""
    out = df.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    if dataset is not None:
        out = out.select(F.lit(dataset).alias("dataset"), *keys, "n")
    return out
