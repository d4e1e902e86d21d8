"""Normalising, scoring and joining posts and comments into staging rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline import schemas
from threadline.functions.normalize import author_to_string, edited_flag
from threadline.functions.sentiment import Lexicon, with_sentiment
from threadline.functions.times import epoch_to_timestamp


def normalize_posts(posts: DataFrame, edited_mode: str = "edit_time",
                    keep: Sequence[str] = ()) -> DataFrame:
    """The 13 exported post fields in order, ``edited`` reduced to a boolean
    and a missing author written as 'None'; ``keep`` columns follow."""
    exprs = []
    for name in schemas.POST_FIELDS:
        if name == "edited":
            exprs.append(edited_flag("edited", edited_mode).alias("edited"))
        elif name == "author":
            exprs.append(author_to_string("author").alias("author"))
        else:
            exprs.append(F.col(name))
    return posts.select(*exprs, *keep)


def normalize_comments(comments: DataFrame, num_replies: str | None = "num_replies",
                       edited_mode: str = "edit_time", keep: Sequence[str] = ()) -> DataFrame:
    """The 11 comment fields in order with edited and author normalised.

    ``num_replies`` names the column holding the reply count (NULL if None).
    """
    exprs = []
    for name in schemas.COMMENT_FIELDS:
        if name == "edited":
            exprs.append(edited_flag("edited", edited_mode).alias("edited"))
        elif name == "author":
            exprs.append(author_to_string("author").alias("author"))
        elif name == "num_replies":
            src = F.col(num_replies) if num_replies else F.lit(None)
            exprs.append(src.cast("long").alias("num_replies"))
        else:
            exprs.append(F.col(name))
    return comments.select(*exprs, *keep)


def enrich(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Add sentiment_score and sentiment_label of ``text_col`` and created_ts."""
    out = with_sentiment(df, text_col, "sentiment_score", lexicon, "sentiment_label")
    return out.withColumn("created_ts", epoch_to_timestamp("created_utc"))


def post_side(posts: DataFrame, lexicon: Lexicon, keep: Sequence[str] = ()) -> DataFrame:
    """Normalised posts shaped as the 15 post columns of a staging row."""
    scored = with_sentiment(posts, "selftext", "post_sentiment_score", lexicon,
                            "post_sentiment_label")
    return scored.select(
        F.col("id").alias("post_id"), "title", "score", "num_comments",
        F.col("author").alias("post_author"),
        epoch_to_timestamp("created_utc").alias("post_created_utc"), "url", "upvote_ratio",
        "over_18", "edited", "spoiler", "stickied", "selftext", "post_sentiment_score",
        "post_sentiment_label", *keep)


def comment_side(comments: DataFrame, lexicon: Lexicon, keep: Sequence[str] = ()) -> DataFrame:
    """Normalised comments shaped as the 12 comment columns plus post_id."""
    scored = with_sentiment(comments, "body", "comment_sentiment_score", lexicon,
                            "comment_sentiment_label")
    return scored.select(
        "post_id", F.col("id").alias("comment_id"), F.col("body").alias("comment_body"),
        F.col("author").alias("comment_author"),
        epoch_to_timestamp("created_utc").alias("comment_created_utc"),
        F.col("score").alias("comment_score"), F.col("edited").alias("comment_edited"),
        F.col("stickied").alias("comment_stickied"), F.col("parent_id").alias("comment_parent_id"),
        F.col("num_replies").alias("comment_num_replies"), "permalink",
        "comment_sentiment_score", "comment_sentiment_label", *keep)


def left_join_posts_comments(posts: DataFrame, comments: DataFrame,
                             key: Sequence[str] = ("post_id",)) -> DataFrame:
    """Posts left-joined to comments on the columns ``key``, written as an inner join plus
    one placeholder row for each post without comments.

    The result equals ``posts.join(comments, key, 'left')``. Written this way
    adaptive execution may split a post whose comments are heavily skewed
    (an outer join could only split the preserved side), and placeholders
    come from an anti join against the distinct commented post ids, which are
    pre-aggregated on the map side.
    """
    key = list(key)
    matched = posts.join(comments, key, "inner")
    commented = comments.select(*key).distinct()
    lonely = posts.join(commented, key, "left_anti")
    for f in comments.schema.fields:
        if f.name not in key:
            lonely = lonely.withColumn(f.name, F.lit(None).cast(f.dataType))
    return matched.unionByName(lonely)


def staging_rows(posts: DataFrame, comments: DataFrame, lexicon: Lexicon,
                 keep: Sequence[str] = ()) -> DataFrame:
    """The 27-column staging rows (plus ``keep`` post-side columns).

    ``posts`` are normalised posts, ``comments`` normalised comments with
    num_replies. Scoring happens before the join, so each text is scored once
    however many rows it fans out to.
    """
    joined = left_join_posts_comments(post_side(posts, lexicon, keep), comment_side(comments, lexicon))
    return joined.select(*[f.name for f in schemas.STAGING_27.fields], *keep)
