"""Report jobs over the consolidated history and the comment exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions.times import utc_date_of_epoch
from threadline.operators import activity, attention, reports, trends, versions
from threadline.session import work_path
from threadline.sources import tables
from threadline.sources.folders import FolderTable

TERMS = ("spark", "parquet", "cron", "schema", "cluster", "bucket")


def history_post_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.history_post_rows(tables.read_history(spark, root))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_activity(tables.read_history(spark, root))


def daily_post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_post_sentiment(tables.read_history(spark, root))


def daily_comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_comment_sentiment(tables.read_history(spark, root))


def daily_author_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_author_sentiment(tables.read_history(spark, root))


def community_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return reports.community_daily_sentiment(tables.read_history(spark, root))


def metric_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return reports.metric_by_dimension(tables.read_history(spark, root))


def thread_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.thread_summary(tables.read_comment_dumps(spark, root))


def approx_daily_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_distinct_authors(tables.read_comment_dumps(spark, root))


def rolling_active_authors(spark: SparkSession, root: str) -> DataFrame:
    """Different authors of posts and comments in each community over the last 1, 7 and 28 days.

    The daily summaries are stored first, by community; any other period can be
    answered from them with ``activity.period_authors``.
    """
    columns = ["community", "author", "created_utc"]
    items = (versions.latest_posts(tables.read_post_dumps(spark, root), columns)
             .unionByName(versions.latest_comments(tables.read_comment_dumps(spark, root), columns)))
    summaries = activity.daily_authors(items.withColumn("day", utc_date_of_epoch("created_utc")))
    stored = FolderTable(spark, work_path(spark, "daily-authors"), ["community"])
    stored.write(summaries, everything=True)
    return activity.rolling_authors(stored.read(stored.schema()))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_score_quantiles(tables.read_comment_dumps(spark, root))


def author_activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    return reports.author_activity_streaks(tables.read_history(spark, root))


def term_sentiment(spark: SparkSession, root: str, terms=TERMS) -> DataFrame:
    return reports.term_sentiment(tables.read_history(spark, root), terms)


def author_reply_network(spark: SparkSession, root: str) -> DataFrame:
    return reports.author_reply_network(tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root))


def author_attention(spark: SparkSession, root: str) -> DataFrame:
    """How much attention each author draws, by who answers them."""
    return attention.author_attention(author_reply_network(spark, root))


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten words of each community and week whose use grew most."""
    posts = versions.latest_posts(tables.read_post_dumps(spark, root), ["community", "created_utc", "title", "selftext"])
    comments = versions.latest_comments(tables.read_comment_dumps(spark, root), ["community", "created_utc", "body"])
    items = posts.select("community", "created_utc", F.concat_ws(" ", "title", "selftext").alias("text")).unionByName(
        comments.select("community", "created_utc", F.col("body").alias("text")))
    week = F.date_sub(F.next_day(utc_date_of_epoch("created_utc"), "Mon"), 7)
    return trends.trending_words(items.withColumn("week", week))


def first_rows(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return reports.first_rows(tables.read_history(spark, root), n).select("post_id", "comment_id", "score")


def lookup_comment(spark: SparkSession, root: str, comment_id: str | None = None) -> DataFrame:
    """Rows of one comment id; by default the smallest comment id present,
    so the lookup finds a real row at any scale."""
    history = tables.read_history(spark, root)
    if comment_id is None:
        first = history.where("comment_id is not null").agg({"comment_id": "min"}).first()[0]
        comment_id = first if first is not None else ""
    return reports.lookup_comment(history, comment_id).select(
        "post_id", "comment_id", "comment_body", "comment_score")


# DuckDB statements of what the reports return, over views named after the
# tables; tests compare the Spark jobs with them.
_POST_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY comment_created_utc DESC NULLS LAST, comment_id DESC NULLS LAST) AS rn
  FROM thread_history) WHERE rn = 1
"""

HISTORY_POST_ROWS_SQL = f"""
SELECT post_id, title, score, num_comments, post_author, post_created_utc, url, upvote_ratio,
       over_18, edited, spoiler, stickied, selftext, post_sentiment_score, post_sentiment_label,
       community
FROM ({_POST_ROWS_SQL})
"""

DAILY_ACTIVITY_SQL = f"""
WITH p AS (SELECT CAST(post_created_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
                  CAST(coalesce(sum(score), 0) AS BIGINT) AS post_score
           FROM ({_POST_ROWS_SQL}) GROUP BY 1),
     c AS (SELECT CAST(comment_created_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS comments,
                  CAST(coalesce(sum(comment_score), 0) AS BIGINT) AS comment_score
           FROM thread_history WHERE comment_id IS NOT NULL GROUP BY 1)
SELECT coalesce(p.day, c.day) AS day, coalesce(posts, 0) AS posts, coalesce(comments, 0) AS comments,
       coalesce(post_score, 0) AS post_score, coalesce(comment_score, 0) AS comment_score
FROM p FULL JOIN c ON p.day IS NOT DISTINCT FROM c.day
"""

DAILY_POST_SENTIMENT_SQL = f"""
SELECT CAST(post_created_utc AT TIME ZONE 'UTC' AS DATE) AS day, post_sentiment_label AS label,
       count(*) AS posts, avg(CAST(post_sentiment_score AS DOUBLE)) AS avg_sentiment
FROM ({_POST_ROWS_SQL}) GROUP BY 1, 2
"""

DAILY_COMMENT_SENTIMENT_SQL = """
SELECT CAST(comment_created_utc AT TIME ZONE 'UTC' AS DATE) AS day, comment_sentiment_label AS label,
       count(*) AS comments, avg(CAST(comment_sentiment_score AS DOUBLE)) AS avg_sentiment
FROM thread_history WHERE comment_id IS NOT NULL GROUP BY 1, 2
"""

DAILY_AUTHOR_SENTIMENT_SQL = f"""
WITH items AS (
  SELECT CAST(post_created_utc AT TIME ZONE 'UTC' AS DATE) AS day, post_author AS author, 'post' AS kind,
         post_sentiment_score AS score, post_sentiment_label AS label FROM ({_POST_ROWS_SQL})
  UNION ALL
  SELECT CAST(comment_created_utc AT TIME ZONE 'UTC' AS DATE), comment_author, 'comment',
         comment_sentiment_score, comment_sentiment_label
  FROM thread_history WHERE comment_id IS NOT NULL)
SELECT day, author, kind, count(*) AS items,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'neutral') AS neutral,
       avg(CAST(score AS DOUBLE)) AS avg_sentiment
FROM items WHERE author IS NOT NULL AND author <> 'None' GROUP BY 1, 2, 3
"""

METRIC_BY_DIMENSION_SQL = f"""
WITH cc AS (SELECT post_id, count(comment_id) AS collected FROM thread_history GROUP BY 1)
SELECT community, CAST(post_created_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
       CAST(sum(score) AS BIGINT) AS total_score, CAST(sum(num_comments) AS BIGINT) AS total_num_comments,
       CAST(sum(collected) AS BIGINT) AS collected_comments
FROM ({_POST_ROWS_SQL}) p JOIN cc USING (post_id) GROUP BY 1, 2
"""

COMMUNITY_DAILY_SENTIMENT_SQL = """
SELECT community, day, label, comments,
       comments / sum(comments) OVER (PARTITION BY community, day) AS share
FROM (SELECT community, CAST(comment_created_utc AT TIME ZONE 'UTC' AS DATE) AS day,
             comment_sentiment_label AS label, count(*) AS comments
      FROM thread_history WHERE comment_id IS NOT NULL GROUP BY 1, 2, 3)
"""

_LATEST_COMMENTS_SQL = """
SELECT * FROM comment_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

THREAD_SUMMARY_SQL = f"""
SELECT post_id, count(*) AS comments, count(*) FILTER (WHERE starts_with(parent_id, 't3_')) AS top_level,
       count(DISTINCT author) AS commenters, to_timestamp(floor(min(created_utc))) AS first_comment_at,
       to_timestamp(floor(max(created_utc))) AS last_comment_at,
       count(*) FILTER (WHERE author IS NULL) AS deleted
FROM ({_LATEST_COMMENTS_SQL}) GROUP BY 1
"""

AUTHOR_ACTIVITY_STREAKS_SQL = f"""
WITH days AS (
  SELECT post_author AS author, CAST(post_created_utc AT TIME ZONE 'UTC' AS DATE) AS day FROM ({_POST_ROWS_SQL})
  UNION
  SELECT comment_author, CAST(comment_created_utc AT TIME ZONE 'UTC' AS DATE)
  FROM thread_history WHERE comment_id IS NOT NULL),
runs AS (SELECT author, count(*) AS length, min(day) AS first, max(day) AS last FROM (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY author ORDER BY day) AS INTEGER) AS run
    FROM days WHERE author <> 'None' AND day IS NOT NULL) GROUP BY author, run)
SELECT author, CAST(sum(length) OVER (PARTITION BY author) AS BIGINT) AS active_days, length AS longest_streak,
       first AS streak_start, last AS streak_end
FROM runs QUALIFY row_number() OVER (PARTITION BY author ORDER BY length DESC, first) = 1
"""

TERM_SENTIMENT_SQL = f"""
WITH items AS (
  SELECT concat_ws(' ', title, selftext) AS text, post_created_utc AS created, post_sentiment_score AS score,
         post_sentiment_label AS label FROM ({_POST_ROWS_SQL})
  UNION ALL
  SELECT comment_body, comment_created_utc, comment_sentiment_score, comment_sentiment_label
  FROM thread_history WHERE comment_id IS NOT NULL)
SELECT term, CAST(date_trunc('week', created AT TIME ZONE 'UTC') AS DATE) AS week, count(*) AS items,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative, avg(CAST(score AS DOUBLE)) AS avg_sentiment
FROM items JOIN (SELECT unnest({list(TERMS)}) AS term) ON regexp_matches(lower(text), '(^|[^\\pL])' || term || '($|[^\\pL])')
WHERE created IS NOT NULL GROUP BY 1, 2
"""

AUTHOR_REPLY_NETWORK_SQL = f"""
WITH c AS ({_LATEST_COMMENTS_SQL}),
answered AS (
  SELECT 't1_' || id AS name, author FROM c
  UNION ALL
  SELECT 't3_' || id, author FROM (
    SELECT * FROM post_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1))
SELECT c.author, a.author AS answered_author, count(*) AS replies,
       to_timestamp(floor(min(created_utc))) AS first_reply_at, to_timestamp(floor(max(created_utc))) AS last_reply_at
FROM c JOIN answered a ON a.name = c.parent_id WHERE c.author IS NOT NULL AND a.author IS NOT NULL GROUP BY 1, 2
"""

TRENDING_WORDS_SQL = f"""
WITH items AS (
  SELECT community, created_utc, concat_ws(' ', title, selftext) AS text FROM (
    SELECT * FROM post_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
  UNION ALL
  SELECT community, created_utc, body FROM ({_LATEST_COMMENTS_SQL})),
weekly AS (SELECT community, CAST(date_trunc('week', to_timestamp(created_utc) AT TIME ZONE 'UTC') AS DATE) AS week, text FROM items),
counts AS (SELECT community, week, word, count(*) AS items FROM (
    SELECT community, week, unnest(list_distinct([lower(x) for x in regexp_extract_all(text, '\\pL+')])) AS word
    FROM weekly) GROUP BY ALL),
grown AS (SELECT c.*, coalesce(p.items, 0) AS previous_items, c.items / (coalesce(p.items, 0) + 1) AS growth
  FROM counts c LEFT JOIN counts p ON p.community = c.community AND p.word = c.word AND p.week = c.week - 7
  WHERE c.items > coalesce(p.items, 0) AND (c.community, c.week) IN (SELECT (community, week + 7) FROM weekly))
SELECT community, week, row_number() OVER (PARTITION BY community, week ORDER BY growth DESC, word) AS rank,
       word, items, previous_items, growth
FROM grown QUALIFY rank <= 10
"""

FIRST_ROWS_SQL = """
SELECT post_id, comment_id, score FROM thread_history
ORDER BY post_id ASC NULLS FIRST, comment_id ASC NULLS FIRST LIMIT 3
"""

LOOKUP_COMMENT_SQL = """
SELECT post_id, comment_id, comment_body, comment_score FROM thread_history
WHERE comment_id = (SELECT min(comment_id) FROM thread_history)
"""
