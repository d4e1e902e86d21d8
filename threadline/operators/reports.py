"""Reports over the consolidated history and the raw comment exports.

Post columns repeat on every comment row of the history, so post-level
reports first return to one row per post: the row with the newest
comment_created_utc (NULLs last), then the greatest comment_id (NULL last).
That choice is a grouped ``max_by`` with map-side partial aggregation, so a
post with a huge share of the rows (a megathread) is reduced before the
shuffle rather than sorted in one task as a window would do.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline import schemas
from threadline.functions.times import epoch_to_timestamp, utc_date, utc_date_of_epoch
from threadline.operators.versions import latest_comments, latest_posts

POST_COLUMNS = schemas.POST_SIDE_COLUMNS[1:] + ["community"]


def _post_row_order() -> Column:
    return F.struct(F.col("comment_created_utc").isNotNull(), F.col("comment_created_utc"),
                    F.col("comment_id").isNotNull(), F.col("comment_id"))


def history_post_rows(history: DataFrame, with_comment_count: bool = False,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One row per post_id with the chosen row's post columns and community.

    ``columns`` limits the post columns carried (default: all). Column
    pruning cannot see inside the ``max_by`` struct, so reports name the
    columns they need and long texts are neither read nor shuffled. With
    ``with_comment_count`` adds ``collected_comments``, the number of the
    post's rows that carry a comment, computed in the same aggregation.
    """
    wanted = POST_COLUMNS if columns is None else list(columns)
    cols = [c for c in wanted if c in history.columns and c != "post_id"]
    aggs = [F.max_by(F.struct(*cols), _post_row_order()).alias("__v")]
    if with_comment_count:
        aggs.append(F.count("comment_id").alias("collected_comments"))
    out = history.groupBy("post_id").agg(*aggs)
    extra = ["collected_comments"] if with_comment_count else []
    return out.select("post_id", *[F.col(f"__v.{c}").alias(c) for c in cols], *extra)


def history_comment_rows(history: DataFrame) -> DataFrame:
    """The history rows that carry a comment (placeholders excluded)."""
    return history.where(F.col("comment_id").isNotNull())


def daily_activity(history: DataFrame) -> DataFrame:
    """Posts, comments and their score totals per UTC day; posts counted once."""
    posts = (history_post_rows(history, columns=["post_created_utc", "score"])
             .groupBy(utc_date("post_created_utc").alias("day"))
             .agg(F.count("*").alias("posts"), F.sum("score").alias("post_score")))
    comments = (history_comment_rows(history)
                .groupBy(utc_date("comment_created_utc").alias("day"))
                .agg(F.count("*").alias("comments"), F.sum("comment_score").alias("comment_score")))
    joined = posts.join(comments, posts["day"].eqNullSafe(comments["day"]), "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        F.coalesce(posts["day"], comments["day"]).alias("day"),
        F.coalesce("posts", zero).alias("posts"), F.coalesce("comments", zero).alias("comments"),
        F.coalesce("post_score", zero).alias("post_score"),
        F.coalesce("comment_score", zero).alias("comment_score"))


def daily_post_sentiment(history: DataFrame) -> DataFrame:
    """Posts and their mean sentiment per UTC day and stored label."""
    cols = ["post_created_utc", "post_sentiment_label", "post_sentiment_score"]
    return (history_post_rows(history, columns=cols)
            .groupBy(utc_date("post_created_utc").alias("day"),
                     F.col("post_sentiment_label").alias("label"))
            .agg(F.count("*").alias("posts"),
                 F.avg(F.col("post_sentiment_score").cast("double")).alias("avg_sentiment")))


def daily_comment_sentiment(history: DataFrame) -> DataFrame:
    """Comments and their mean sentiment per UTC day and stored label."""
    return (history_comment_rows(history)
            .groupBy(utc_date("comment_created_utc").alias("day"),
                     F.col("comment_sentiment_label").alias("label"))
            .agg(F.count("*").alias("comments"),
                 F.avg(F.col("comment_sentiment_score").cast("double")).alias("avg_sentiment")))


def daily_author_sentiment(history: DataFrame, skip_authors=("None",)) -> DataFrame:
    """Each author's posts and comments per UTC day, by stored label.

    Authors are exact strings; NULL and the placeholder string 'None' (what a
    missing author was stored as) are left out.
    """
    cols = ["post_created_utc", "post_author", "post_sentiment_score", "post_sentiment_label"]
    posts = history_post_rows(history, columns=cols).select(
        utc_date("post_created_utc").alias("day"), F.col("post_author").alias("author"),
        F.lit("post").alias("kind"), F.col("post_sentiment_score").alias("score"),
        F.col("post_sentiment_label").alias("label"))
    comments = history_comment_rows(history).select(
        utc_date("comment_created_utc").alias("day"), F.col("comment_author").alias("author"),
        F.lit("comment").alias("kind"), F.col("comment_sentiment_score").alias("score"),
        F.col("comment_sentiment_label").alias("label"))
    items = posts.unionByName(comments).where(
        F.col("author").isNotNull() & ~F.col("author").isin(*skip_authors))
    return items.groupBy("day", "author", "kind").agg(
        F.count("*").alias("items"),
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"),
        F.count_if(F.col("label") == "neutral").alias("neutral"),
        F.avg(F.col("score").cast("double")).alias("avg_sentiment"))


def community_daily_sentiment(history: DataFrame) -> DataFrame:
    """Comments per community, UTC day and stored label, with each label's
    share of that community-day's comments (placeholders excluded).

    The share is a window over the already aggregated rows (at most one per
    label), so the window partitions stay a few rows each.
    """
    from pyspark.sql import Window
    counts = (history_comment_rows(history)
              .groupBy("community", utc_date("comment_created_utc").alias("day"),
                       F.col("comment_sentiment_label").alias("label"))
              .agg(F.count("*").alias("comments")))
    day_total = F.sum("comments").over(Window.partitionBy("community", "day"))
    return counts.withColumn("share", F.col("comments") / day_total)


def default_dimensions() -> dict[str, Column]:
    return {"community": F.col("community"), "day": utc_date("post_created_utc")}


def default_measures() -> dict[str, Column]:
    return {"posts": F.count("*"), "total_score": F.sum("score"),
            "total_num_comments": F.sum("num_comments"),
            "collected_comments": F.sum("collected_comments")}


DEFAULT_METRIC_COLUMNS = ["community", "post_created_utc", "score", "num_comments"]


def metric_by_dimension(history: DataFrame, dimensions: Mapping[str, Column] | None = None,
                        measures: Mapping[str, Column] | None = None,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Dashboard table at one row per post: measures grouped by dimensions.

    Dimension and measure expressions see the post columns of the chosen row
    (``columns``; by default those the default dimensions and measures use,
    or every post column when custom expressions are given) and
    ``collected_comments`` (the post's rows that carry a comment). NULL
    dimension values form their own group; sums skip NULLs.
    """
    custom = dimensions is not None or measures is not None
    dims = dict(dimensions or default_dimensions())
    meas = dict(measures or default_measures())
    if columns is None and not custom:
        columns = DEFAULT_METRIC_COLUMNS
    posts = history_post_rows(history, with_comment_count=True, columns=columns)
    return posts.groupBy(*[e.alias(n) for n, e in dims.items()]).agg(
        *[e.alias(n) for n, e in meas.items()])


def thread_summary(comments: DataFrame) -> DataFrame:
    """Per-post activity from the latest version of each exported comment."""
    latest = latest_comments(comments, ["post_id", "parent_id", "author", "created_utc"])
    return latest.groupBy("post_id").agg(
        F.count("*").alias("comments"),
        F.count_if(F.coalesce(F.col("parent_id").startswith("t3_"), F.lit(False))).alias("top_level"),
        F.count_distinct("author").alias("commenters"),
        epoch_to_timestamp(F.min("created_utc")).alias("first_comment_at"),
        epoch_to_timestamp(F.max("created_utc")).alias("last_comment_at"),
        F.count_if(F.col("author").isNull()).alias("deleted"))


def approx_daily_distinct_authors(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct commenting authors per UTC day (HyperLogLog++).

    The sketch keeps a fixed-size register set per day, so the aggregation
    costs the same memory however many authors a day has.
    """
    latest = latest_comments(comments, ["author", "created_utc"])
    return (latest.groupBy(utc_date_of_epoch("created_utc").alias("day"))
            .agg(F.approx_count_distinct("author", rsd).cast("double").alias("authors")))


def approx_score_quantiles(comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of comment scores per community.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most n/accuracy.
    """
    latest = latest_comments(comments, ["score", "community"]).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (latest.groupBy("community").agg(q.alias("q"))
            .select("community", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def first_rows(history: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows in key order (comment_id NULL first): a top-n,
    so each partition keeps only its own first ``n`` before the final merge."""
    return history.orderBy(F.col("post_id").asc_nulls_first(),
                           F.col("comment_id").asc_nulls_first()).limit(n)


def lookup_comment(history: DataFrame, comment_id: str) -> DataFrame:
    """Rows of one comment id, compared exactly; NULL never matches."""
    return history.where(F.col("comment_id") == F.lit(comment_id))


def author_activity_streaks(history: DataFrame) -> DataFrame:
    """Each author's active UTC days and longest run of consecutive ones (the earliest of equals)."""
    posts = history_post_rows(history, columns=["post_author", "post_created_utc"]).select(
        F.col("post_author").alias("author"), utc_date("post_created_utc").alias("day"))
    comments = history_comment_rows(history).select(
        F.col("comment_author").alias("author"), utc_date("comment_created_utc").alias("day"))
    days = posts.unionByName(comments).where("author <> 'None' and day is not null").distinct()
    # Consecutive days share the date that their rank leads back to.
    rank = F.row_number().over(Window.partitionBy("author").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", rank)).groupBy("author", "run").agg(
        F.count("*").alias("length"), F.min("day").alias("first"), F.max("day").alias("last"))
    longest = F.max_by(F.struct("length", "first", "last"), F.struct("length", -F.unix_date("first")))
    return runs.groupBy("author").agg(F.sum("length").alias("active_days"), longest.alias("v")).select(
        "author", "active_days", F.col("v.length").alias("longest_streak"),
        F.col("v.first").alias("streak_start"), F.col("v.last").alias("streak_end"))


def term_sentiment(history: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Posts and comments that name each term (a lower-case word) per week, with their sentiment."""
    posts = history_post_rows(history, columns=["title", "selftext", "post_created_utc", "post_sentiment_score",
                                                "post_sentiment_label"])
    items = posts.select(F.concat_ws(" ", "title", "selftext").alias("text"), F.col("post_created_utc").alias("at"),
                         F.col("post_sentiment_score").alias("score"), F.col("post_sentiment_label").alias("label"))
    items = items.unionByName(history_comment_rows(history).select(
        F.col("comment_body").alias("text"), F.col("comment_created_utc").alias("at"),
        F.col("comment_sentiment_score").alias("score"), F.col("comment_sentiment_label").alias("label")))
    words = F.transform(F.regexp_extract_all("text", F.lit(r"(\p{L}+)")), F.lower)
    named = items.where("at is not null").select(
        F.explode(F.array_intersect(words, F.array(*map(F.lit, terms)))).alias("term"),
        F.date_sub(F.next_day(utc_date("at"), "Mon"), 7).alias("week"), "score", "label")
    return named.groupBy("term", "week").agg(
        F.count("*").alias("items"), F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"),
        F.avg(F.col("score").cast("double")).alias("avg_sentiment"))


def author_reply_network(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Direct replies between each pair of authors, from the latest versions."""
    comments = latest_comments(comments, ["parent_id", "author", "created_utc"]).where("author is not null")
    answered = comments.select(F.concat(F.lit("t1_"), "id").alias("parent_id"), F.col("author").alias("answered_author"))
    answered = answered.unionByName(latest_posts(posts, ["author"]).where("author is not null").select(
        F.concat(F.lit("t3_"), "id").alias("parent_id"), F.col("author").alias("answered_author")))
    return comments.join(answered, "parent_id").groupBy("author", "answered_author").agg(
        F.count("*").alias("replies"), epoch_to_timestamp(F.min("created_utc")).alias("first_reply_at"),
        epoch_to_timestamp(F.max("created_utc")).alias("last_reply_at"))
