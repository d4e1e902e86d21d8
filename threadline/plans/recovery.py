"""Merge what the daily collection runs missed into the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import schemas
from threadline.functions.sentiment import Lexicon
from threadline.functions.times import utc_date
from threadline.operators.enrich import comment_side, left_join_posts_comments, normalize_comments, normalize_posts, post_side
from threadline.operators.threads import comment_links, reply_counts
from threadline.operators.versions import latest_comments, latest_posts
from threadline.plans.collection import exported_items
from threadline.plans.transform import HistoryStore, consolidate_batches, gate
from threadline.session import settled, work_path
from threadline.sources import tables


def missed_rows(posts: DataFrame, comments: DataFrame, missed: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Staging rows of missed posts and comments (``kind``, ``id``), from their latest fetches.

    A comment comes with its post, whether or not that was missed; without a post in the
    exports it gives no row. A missed post without a missed comment gives a placeholder.
    Replies are counted over all exported comments. ``run_date`` is the day of the fetch
    that a row comes from, so the rows take their place among those of the daily runs.
    Raises ChecksumError if the join of posts and comments would lose or repeat any.
    """
    ids = lambda kind: missed.where(F.col("kind") == kind).select("id")
    # ids decide what is needed before any text moves
    known = posts.select(F.col("id").alias("post_id")).distinct()
    replies = reply_counts(comment_links(latest_comments(comments, ["post_id", "parent_id"])))
    wanted = settled(replies.join(ids("comment"), "id", "left_semi").join(known, "post_id", "left_semi").select("id", "num_replies"), "wanted")
    answers = settled(latest_comments(comments.join(wanted.select("id"), "id", "left_semi")).join(wanted, "id"), "answers")
    used = ids("post").unionByName(answers.select(F.col("post_id").alias("id"))).distinct()
    threads = settled(latest_posts(posts.join(used, "id", "left_semi")), "threads")
    gate(threads, answers)
    fetched = utc_date("fetched_at")
    rows = left_join_posts_comments(
        post_side(normalize_posts(threads.withColumn("post_run", fetched), keep=["community", "post_run"]), lexicon, ["community", "post_run"]),
        comment_side(normalize_comments(answers.withColumn("comment_run", fetched), keep=["comment_run"]), lexicon, ["comment_run"]))
    return rows.withColumn("run_date", F.coalesce("comment_run", "post_run")).select(*schemas.STAGED.names)


def recover_missed_items(spark: SparkSession, root: str) -> DataFrame:
    """Find what the daily runs missed and merge it into the history; returns the merged rows.

    The stored run state is left alone, so the next daily run continues as planned.
    """
    missed = settled(exported_items(spark, root).where("kept is null").select("kind", "id"), "missed")
    rows = missed_rows(tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root),
                       missed, Lexicon.from_table(tables.read_lexicon(spark, root)))
    rows = settled(rows, "recovered")
    consolidate_batches(HistoryStore(spark, work_path(spark, "history"), initial=tables.read_history(spark, root)), rows)
    return rows.select("post_id", "comment_id", "community", "score", "comment_score", "comment_num_replies",
                       "post_sentiment_label", "comment_sentiment_label")
