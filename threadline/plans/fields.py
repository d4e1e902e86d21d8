"""Jobs that apply one field-level function to a whole table.

Each job reads the tables under ``root`` and returns a DataFrame; record
tables are first reduced to one row per distinct (id, fetched_at).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions import sentiment, times
from threadline.functions.normalize import author_to_string, edited_flag
from threadline.operators.enrich import enrich
from threadline.operators.versions import distinct_fetches
from threadline.sources import tables


def _comments(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_comment_dumps(spark, root)


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_post_dumps(spark, root)


def _once(projected: DataFrame) -> DataFrame:
    """One row per (id, fetched_at) of a projection.

    Rows equal in (id, fetched_at) are copies, so they project to equal rows;
    dropping repeats after the projection shuffles only the projected
    columns. Cheap field functions run before this shuffle; text scoring
    runs after it, so the scoring is spread over all shuffle partitions
    however few splits the input has, and copies are scored once.
    """
    return distinct_fetches(projected)


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Comment creation times as instants, fractions dropped."""
    return _once(_comments(spark, root).select(
        "id", "fetched_at", times.epoch_to_timestamp("created_utc").alias("created_ts")))


def to_local_time(spark: SparkSession, root: str, zone: str = "America/Toronto") -> DataFrame:
    """Run-state instants as wall-clock times in ``zone``."""
    s = tables.read_extract_state(spark, root)
    return s.select("community",
                    times.to_local_time("pipeline_run_date", zone).alias("run_local"),
                    times.to_local_time("extraction_start_date", zone).alias("start_local"),
                    times.to_local_time("extraction_end_date", zone).alias("end_local"))


def run_date_key(spark: SparkSession, root: str, zone: str = "America/Toronto") -> DataFrame:
    """Each stored run's local date as an unpadded year/month/day key."""
    s = tables.read_extract_state(spark, root)
    return s.select("community", times.run_date_key("pipeline_run_date", zone).alias("run_date_key"))


def day_start(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Midnight beginning each stored run's day in ``zone``."""
    s = tables.read_extract_state(spark, root)
    return s.select("community", times.day_start("pipeline_run_date", zone).alias("day_start"))


def lookback_start(spark: SparkSession, root: str, lookback_days: float = 2) -> DataFrame:
    """Each stored run time minus the lookback, not truncated."""
    s = tables.read_extract_state(spark, root)
    return s.select("community", times.minus_days("pipeline_run_date", lookback_days).alias("lookback"))


def timestamp_to_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Stored window bounds as epoch seconds with microsecond fractions."""
    s = tables.read_extract_state(spark, root)
    return s.select("community", times.timestamp_to_epoch("extraction_start_date").alias("start_epoch"),
                    times.timestamp_to_epoch("extraction_end_date").alias("end_epoch"))


def edited_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw edited values reduced to booleans, in both modes."""
    return _once(_posts(spark, root).select(
        "id", "fetched_at", edited_flag("edited").alias("edited"),
        edited_flag("edited", "not_null").alias("edited_parity")))


def author_to_string_job(spark: SparkSession, root: str) -> DataFrame:
    """Comment authors as strings, a missing author as 'None'."""
    return _once(_comments(spark, root).select(
        "id", "fetched_at", author_to_string("author").alias("author_str")))


def sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of every comment body."""
    lex = sentiment.Lexicon.from_table(tables.read_lexicon(spark, root))
    rows = _once(_comments(spark, root).select("id", "fetched_at", "body"))
    return sentiment.with_sentiment(rows, "body", "score", lex).select("id", "fetched_at", "score")


def enrich_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts with selftext sentiment, its label and the creation instant."""
    lex = sentiment.Lexicon.from_table(tables.read_lexicon(spark, root))
    rows = _once(_posts(spark, root).select("id", "fetched_at", "selftext", "created_utc"))
    return enrich(rows, "selftext", lex).select("id", "fetched_at", "sentiment_score",
                                                "sentiment_label", "created_ts")


def enrich_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments with body sentiment, its label and the creation instant."""
    lex = sentiment.Lexicon.from_table(tables.read_lexicon(spark, root))
    rows = _once(_comments(spark, root).select("id", "fetched_at", "body", "created_utc"))
    return enrich(rows, "body", lex).select("id", "fetched_at", "sentiment_score",
                                            "sentiment_label", "created_ts")


def custom_scorer(spark: SparkSession, root: str,
                  fn: Callable[[str], float] | None = None) -> DataFrame:
    """A caller's text scorer applied to post selftext as FLOAT.

    The default scorer is the lexicon rule written in plain Python, so the
    result can be checked against the built-in scorer.
    """
    if fn is None:
        fn = sentiment.python_rule_scorer(sentiment.Lexicon.from_table(tables.read_lexicon(spark, root)))
    udf = sentiment.custom_scorer(fn)
    rows = _once(_posts(spark, root).select("id", "fetched_at", "selftext"))
    return rows.select("id", "fetched_at", udf(F.col("selftext")).alias("score"))


def sentiment_label(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the stored comment sentiment scores of the history."""
    h = tables.read_history(spark, root)
    return h.select("post_id", "comment_id",
                    sentiment.sentiment_label("comment_sentiment_score").alias("label"))


# DuckDB statements of what the field jobs return, over views named after
# the tables; tests compare the Spark jobs with them.
EPOCH_TO_TIMESTAMP_SQL = """
SELECT DISTINCT id, fetched_at, to_timestamp(floor(created_utc)) AS created_ts FROM comment_dumps
"""

TO_LOCAL_TIME_SQL = """
SELECT community, timezone('America/Toronto', pipeline_run_date) AS run_local,
       timezone('America/Toronto', extraction_start_date) AS start_local,
       timezone('America/Toronto', extraction_end_date) AS end_local
FROM extract_state
"""

RUN_DATE_KEY_SQL = """
SELECT community, strftime(CAST(timezone('America/Toronto', pipeline_run_date) AS DATE), '%Y/%-m/%-d')
       AS run_date_key FROM extract_state
"""

DAY_START_SQL = """
SELECT community, CAST(CAST(pipeline_run_date AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'
       AS day_start FROM extract_state
"""

LOOKBACK_START_SQL = "SELECT community, pipeline_run_date - INTERVAL 2 DAY AS lookback FROM extract_state"

TIMESTAMP_TO_EPOCH_SQL = """
SELECT community, epoch_us(extraction_start_date) / 1e6 AS start_epoch,
       epoch_us(extraction_end_date) / 1e6 AS end_epoch FROM extract_state
"""

EDITED_FLAG_SQL = """
SELECT DISTINCT id, fetched_at, coalesce(lower(regexp_replace(edited, '^\\s+|\\s+$', '', 'g')) <> 'false', false) AS edited,
       edited IS NOT NULL AS edited_parity FROM post_dumps
"""

AUTHOR_TO_STRING_SQL = """
SELECT DISTINCT id, fetched_at, coalesce(author, 'None') AS author_str FROM comment_dumps
"""

SENTIMENT_LABEL_SQL = """
SELECT post_id, comment_id,
       CASE WHEN comment_sentiment_score > 0 THEN 'positive'
            WHEN comment_sentiment_score < 0 THEN 'negative' ELSE 'neutral' END AS label
FROM thread_history
"""
