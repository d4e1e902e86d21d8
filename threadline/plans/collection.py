"""Jobs over the raw exports: ingest, versions, threads, listings, windows,
landing and run state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import schemas
from threadline.functions.times import epoch_to_timestamp_exact, timestamp_to_epoch, utc_date, utc_date_of_epoch
from threadline.operators import listing, threads, versions
from threadline.operators.enrich import normalize_comments, normalize_posts
from threadline.plans import ingest
from threadline.plans.backfill import RUNS_PER_STEP, RunLog, backfill
from threadline.session import path_exists, work_path
from threadline.sources import dated, landing, tables
from threadline.sources.state import RunStateStore

WINDOW_START = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
WINDOW_END = dt.datetime(2024, 2, 8, tzinfo=dt.timezone.utc)
RUN_TS = dt.datetime(2024, 3, 20, 6, 30, tzinfo=dt.timezone.utc)
CUTOFF = dt.datetime(2024, 3, 30, tzinfo=dt.timezone.utc)
HANDOVER_RUN = dt.datetime(2024, 3, 30, 12, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 2, 15)
COMMUNITY = "kettle_lore"


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Exported post records as a typed table (declared schema, no inference)."""
    return tables.read_post_dumps(spark, root)


def ingest_comments(spark: SparkSession, root: str) -> DataFrame:
    """Exported comment records as a typed flat table."""
    return tables.read_comment_dumps(spark, root)


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw export table, repeats included."""
    p = tables.read_post_dumps(spark, root).agg(F.count("*").alias("rows"))
    c = tables.read_comment_dumps(spark, root).agg(F.count("*").alias("rows"))
    return (p.select(F.lit("post_dumps").alias("name"), "rows")
            .unionByName(c.select(F.lit("comment_dumps").alias("name"), "rows")))


def count_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-null ids of each raw export table."""
    p = tables.read_post_dumps(spark, root).agg(F.count_distinct("id").alias("keys"))
    c = tables.read_comment_dumps(spark, root).agg(F.count_distinct("id").alias("keys"))
    return (p.select(F.lit("post_dumps").alias("name"), "keys")
            .unionByName(c.select(F.lit("comment_dumps").alias("name"), "keys")))


def latest_post_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_post_versions(tables.read_post_dumps(spark, root))


def latest_comment_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_comment_versions(tables.read_comment_dumps(spark, root))


def _latest_links(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_comments(tables.read_comment_dumps(spark, root), ["post_id", "parent_id"])


def count_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies at every depth for every comment (latest parent links)."""
    return threads.reply_counts(threads.comment_links(_latest_links(spark, root)))


def comment_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth, chain top and completeness of every comment."""
    return threads.depth_and_root(threads.comment_nodes(_latest_links(spark, root)))


def project_posts(spark: SparkSession, root: str, edited_mode: str = "edit_time") -> DataFrame:
    """The 13 normalised post fields, one row per export row."""
    return normalize_posts(tables.read_post_dumps(spark, root), edited_mode)


def post_version_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each post with its period, so that any past moment can be looked up."""
    fetches = normalize_posts(versions.distinct_fetches(tables.read_post_dumps(spark, root)), keep=["fetched_at"])
    return versions.version_periods(fetches, "id", schemas.POST_FIELDS).select(
        "id", "version", "valid_from", "valid_to", "fetches", "title", "score", "num_comments", "author", "edited")


def project_comments(spark: SparkSession, root: str, edited_mode: str = "edit_time") -> DataFrame:
    """The 11 normalised comment fields per distinct fetch, with reply counts
    over the whole table."""
    comments = tables.read_comment_dumps(spark, root)
    counts = threads.reply_counts(threads.comment_links(
        versions.latest_comments(comments, ["post_id", "parent_id"])))
    rows = versions.distinct_fetches(comments).join(counts.select("id", "num_replies"), "id", "left")
    return normalize_comments(rows, "num_replies", edited_mode, keep=["fetched_at"])


def top_listing(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The first ``k`` posts of every listing fetch."""
    top = listing.top_listing(tables.read_post_dumps(spark, root), k)
    return top.select("community", "fetched_at", "id", "listing_pos", F.col("rank").cast("long"))


def filter_post_window(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Post rows created strictly inside the window."""
    rows = listing.filter_window(tables.read_post_dumps(spark, root), start, end)
    return rows.select("id", "created_utc", "fetched_at", "community")


def filter_comment_window(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Comment rows created strictly inside the window (own times)."""
    rows = listing.filter_window(tables.read_comment_dumps(spark, root), start, end)
    return rows.select("id", "post_id", "created_utc", "fetched_at")


def comments_of_kept_posts(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END,
                           k: int = 50) -> DataFrame:
    """Comment rows of posts that were in a top-``k`` listing inside the window."""
    kept = listing.kept_post_ids(tables.read_post_dumps(spark, root), start, end, k)
    rows = listing.comments_of_kept_posts(tables.read_comment_dumps(spark, root), kept)
    return rows.select("id", "post_id", "fetched_at")


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return ingest.high_water_mark(tables.read_post_dumps(spark, root))


def resolve_window(spark: SparkSession, root: str, run_ts=RUN_TS, lookback_days: float = 2,
                   zone: str = "UTC") -> DataFrame:
    """Each community's collection window at ``run_ts``."""
    communities = tables.read_post_dumps(spark, root).select("community").distinct()
    w = ingest.resolve_windows(tables.read_extract_state(spark, root), communities, run_ts,
                               lookback_days, zone)
    return w.select("community", "window_start", "window_end", "first_run")


def run_summary(spark: SparkSession, root: str, day=dt.date(2024, 3, 15)) -> DataFrame:
    return ingest.run_summary(tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root),
                              tables.read_extract_state(spark, root), day)


def _store_from_table(spark: SparkSession, root: str) -> RunStateStore:
    store = RunStateStore(spark, work_path(spark, "run-state"))
    store.initialise(tables.read_extract_state(spark, root))
    return store


def incremental_ingest(spark: SparkSession, root: str, run_ts=RUN_TS, k: int = 50,
                       lookback_days: float = 2, zone: str = "UTC") -> DataFrame:
    """One collection run at ``run_ts`` from the stored state; returns the new state."""
    store = _store_from_table(spark, root)
    return ingest.incremental_ingest(
        spark, tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root), store,
        work_path(spark, "landing"), run_ts, k, lookback_days, zone)


def refresh_window_ingest(spark: SparkSession, root: str, run_ts=RUN_TS, k: int = 50,
                          lookback_days: float = 2, zone: str = "UTC",
                          refresh_days: float = 1) -> DataFrame:
    """A collection run whose windows start ``refresh_days`` earlier."""
    store = _store_from_table(spark, root)
    return ingest.incremental_ingest(
        spark, tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root), store,
        work_path(spark, "landing"), run_ts, k, lookback_days, zone, refresh_days)


def ingest_backfill(spark: SparkSession, root: str, k: int = 50, lookback_days: float = 2,
                    zone: str = "UTC", runs_per_step: int = RUNS_PER_STEP) -> DataFrame:
    """Replay the collection run over every later fetch; one row per run."""
    log = RunLog(spark, work_path(spark, "run-log"))
    return backfill(spark, tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root),
                    _store_from_table(spark, root), log, work_path(spark, "landing"), k,
                    lookback_days, zone, runs_per_step)


def backfill_handover(spark: SparkSession, root: str, cutoff=CUTOFF, run_ts=HANDOVER_RUN, k: int = 50,
                      lookback_days: float = 2, zone: str = "UTC") -> DataFrame:
    """Backfill the fetches before ``cutoff``, then let a daily run continue from
    the state that the backfill stored; returns the state after that run."""
    posts, comments = tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root)
    store, target = _store_from_table(spark, root), work_path(spark, "landing")
    backfill(spark, posts.where(F.col("fetched_at") < F.lit(cutoff)), comments, store,
             RunLog(spark, work_path(spark, "run-log")), target, k, lookback_days, zone)
    return ingest.incremental_ingest(spark, posts, comments, store, target, run_ts, k, lookback_days, zone)


def exported_items(spark: SparkSession, root: str, k: int = 50, lookback_days: float = 2, zone: str = "UTC") -> DataFrame:
    """Exported posts and comments created after their community's stored mark.

    Each has its ``kind``, ``id``, and the community and creation time of its latest fetch.
    ``kept`` is true if a daily run keeps it, and null if all runs miss it.
    """
    posts, comments = tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root)
    kept_path = work_path(spark, "kept")
    backfill(spark, posts, comments, _store_from_table(spark, root), RunLog(spark, work_path(spark, "run-log")),
             work_path(spark, "landing"), k, lookback_days, zone, kept_path=kept_path)
    kept = spark.createDataFrame([], "kind string, id string")
    if path_exists(spark, kept_path):
        kept = spark.read.schema(kept.schema).parquet(kept_path).distinct()
    exported = versions.latest_posts(posts, ["community", "created_utc"]).withColumn("kind", F.lit("post")).unionByName(
        versions.latest_comments(comments, ["community", "created_utc"]).withColumn("kind", F.lit("comment")))
    marks = tables.read_extract_state(spark, root).select("community", timestamp_to_epoch("extraction_end_date").alias("mark"))
    return (exported.join(marks, "community", "left").where("mark is null or created_utc > mark")
            .join(kept.withColumn("kept", F.lit(True)), ["kind", "id"], "left"))


def collection_coverage(spark: SparkSession, root: str, k: int = 50, lookback_days: float = 2,
                        zone: str = "UTC") -> DataFrame:
    """How many exported posts and comments of each day the daily runs keep and miss."""
    return (exported_items(spark, root, k, lookback_days, zone)
            .groupBy("kind", "community", utc_date_of_epoch("created_utc").alias("day"))
            .agg(F.count("*").alias("exported"), F.count("kept").alias("collected"))
            .withColumn("missed", F.col("exported") - F.col("collected")))


def import_dated_landing(spark: SparkSession, archive_root: str) -> DataFrame:
    """Take over an archive of dated files; one row per landed record."""
    target = work_path(spark, "landing")
    dated.import_dated(spark, archive_root, target)
    shared = ["author", "created_utc", "score", "edited"]
    posts = landing.read_landing(spark, target, "post").select(
        F.lit("post").alias("kind"), "community", "run_date", "id", F.col("id").alias("post_id"), *shared,
        F.lit(None).cast("long").alias("num_replies"))
    return posts.unionByName(landing.read_landing(spark, target, "comment").select(
        F.lit("comment").alias("kind"), "community", "run_date", "id", "post_id", *shared, "num_replies"))


def land_raw_exports(spark: SparkSession, root: str) -> DataFrame:
    """Land every export row by community and fetch date; rows per partition."""
    target = work_path(spark, "landing")
    ingest.land_exports(spark, tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root),
                        target)
    return ingest.landed_partition_counts(spark, target)


def _land_day_posts(spark: SparkSession, root: str, day) -> str:
    target = work_path(spark, "landing")
    posts = ingest.fetched_on(tables.read_post_dumps(spark, root), day)
    p = versions.distinct_fetches(posts).withColumn("run_date", utc_date("fetched_at"))
    landing.write_landing(normalize_posts(p, keep=["community", "run_date"]), target, "post")
    return target


def scan_daily_parquet(spark: SparkSession, root: str, community: str = COMMUNITY, day=DAY) -> DataFrame:
    """One community's landed posts of one run date, read from its partition."""
    target = _land_day_posts(spark, root, day)
    rows = landing.scan_daily(spark, target, "post", ingest.to_date(day), community)
    return rows.select(*schemas.POST_FIELDS)


def write_daily_landing(spark: SparkSession, root: str, day=DAY) -> DataFrame:
    """Land a day's raw posts twice (a rerun replaces) and read the day back."""
    target = work_path(spark, "landing")
    posts = versions.distinct_fetches(ingest.fetched_on(tables.read_post_dumps(spark, root), day))
    rows = posts.withColumn("run_date", utc_date("fetched_at"))
    landing.write_landing(rows, target, "post")
    landing.write_landing(rows, target, "post")
    back = landing.scan_daily(spark, target, "post", ingest.to_date(day), schema=schemas.RAW_POSTS)
    return back.select("id", "community", "fetched_at", "score")


def load_batch(spark: SparkSession, root: str, community: str = COMMUNITY, day=DAY) -> DataFrame:
    """A community's landed posts of one day with decoded times and its stored mark."""
    target = work_path(spark, "landing")
    posts = versions.distinct_fetches(ingest.fetched_on(tables.read_post_dumps(spark, root), day))
    landing.write_landing(posts.withColumn("run_date", utc_date("fetched_at")), target, "post")
    rows = landing.scan_daily(spark, target, "post", ingest.to_date(day), community, schemas.RAW_POSTS)
    marks = _store_from_table(spark, root).read().select(
        "community", F.col("extraction_end_date").alias("state_mark"))
    return rows.join(marks, "community", "left").select(
        "id", "created_utc", epoch_to_timestamp_exact("created_utc").alias("created_ts"), "score",
        "state_mark")


def read_run_state(spark: SparkSession, root: str) -> DataFrame:
    """The stored run state (a typed empty table when none exists)."""
    return _store_from_table(spark, root).read()


def partition_path(spark: SparkSession, root: str, landing_root: str = "landing") -> DataFrame:
    """Landing locations of each community's posts and comments per fetch date."""
    days = (tables.read_post_dumps(spark, root)
            .select("community", utc_date("fetched_at").alias("run_date")).distinct())
    return days.select("community", "run_date",
                       landing.partition_path(landing_root, F.col("community"), F.col("run_date"), "post")
                       .alias("post_path"),
                       landing.partition_path(landing_root, F.col("community"), F.col("run_date"), "comment")
                       .alias("comment_path"))


# DuckDB statements of what the collection jobs return, over views named
# after the tables; tests compare the Spark jobs with them.
INGEST_POSTS_SQL = "SELECT * FROM post_dumps"
INGEST_COMMENTS_SQL = "SELECT * FROM comment_dumps"

COUNT_ROWS_SQL = """
SELECT 'post_dumps' AS name, count(*) AS rows FROM post_dumps
UNION ALL SELECT 'comment_dumps', count(*) FROM comment_dumps
"""

COUNT_DISTINCT_KEYS_SQL = """
SELECT 'post_dumps' AS name, count(DISTINCT id) AS keys FROM post_dumps
UNION ALL SELECT 'comment_dumps', count(DISTINCT id) FROM comment_dumps
"""

LATEST_POST_VERSIONS_SQL = """
SELECT id, score, num_comments, author, edited, community, fetched_at,
       min(fetched_at) OVER (PARTITION BY id) AS first_seen
FROM post_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

LATEST_COMMENT_VERSIONS_SQL = """
SELECT id, post_id, parent_id, score, edited, author, fetched_at,
       count(DISTINCT fetched_at) OVER (PARTITION BY id) AS fetches
FROM comment_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

_NODES_SQL = """
WITH RECURSIVE latest AS (SELECT * FROM comment_dumps
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
nodes AS (SELECT l.id, l.post_id, starts_with(l.parent_id, 't3_') AS top_level,
                 CASE WHEN starts_with(l.parent_id, 't1_') AND p.id IS NOT NULL
                      THEN substr(l.parent_id, 4) END AS parent
          FROM latest l LEFT JOIN latest p ON p.id = substr(l.parent_id, 4)
                                          AND starts_with(l.parent_id, 't1_'))
"""

COUNT_REPLIES_SQL = _NODES_SQL + """,
anc(id, anc) AS (SELECT id, parent FROM nodes WHERE parent IS NOT NULL
                 UNION ALL
                 SELECT a.id, n.parent FROM anc a JOIN nodes n ON n.id = a.anc
                 WHERE n.parent IS NOT NULL)
SELECT n.id, n.post_id, coalesce(c.k, 0) AS num_replies
FROM nodes n LEFT JOIN (SELECT anc, count(*) AS k FROM anc GROUP BY 1) c ON c.anc = n.id
"""

COMMENT_DEPTH_SQL = _NODES_SQL + """,
walk(id, cur, depth) AS (SELECT id, id, 1 FROM nodes
                         UNION ALL
                         SELECT w.id, n.parent, w.depth + 1 FROM walk w JOIN nodes n ON n.id = w.cur
                         WHERE n.parent IS NOT NULL)
SELECT n.id, n.post_id, w.depth, w.cur AS root_id, t.top_level AS complete
FROM (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC) = 1) w
JOIN nodes n ON n.id = w.id JOIN nodes t ON t.id = w.cur
"""

PROJECT_COMMENTS_SQL = f"""
WITH counts AS ({COUNT_REPLIES_SQL})
SELECT DISTINCT c.id, c.body, coalesce(c.author, 'None') AS author, c.created_utc, c.score,
       coalesce(lower(regexp_replace(c.edited, '^\\s+|\\s+$', '', 'g')) <> 'false', false) AS edited,
       c.stickied, c.parent_id, c.post_id, n.num_replies, c.permalink, c.fetched_at
FROM comment_dumps c JOIN counts n ON n.id = c.id
"""

PROJECT_WIDE_FIELDS_SQL = f"""
WITH counts AS ({COUNT_REPLIES_SQL}),
p AS (SELECT * FROM post_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
c AS (SELECT * FROM comment_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT p.id AS post_id, c.id AS comment_id, coalesce(p.author, 'None') AS post_author,
       to_timestamp(floor(p.created_utc)) AS post_created_utc,
       coalesce(lower(regexp_replace(p.edited, '^\\s+|\\s+$', '', 'g')) <> 'false', false) AS edited,
       CASE WHEN c.id IS NOT NULL THEN coalesce(c.author, 'None') END AS comment_author,
       to_timestamp(floor(c.created_utc)) AS comment_created_utc, n.num_replies AS comment_num_replies,
       c.permalink
FROM p LEFT JOIN c ON c.post_id = p.id LEFT JOIN counts n ON n.id = c.id
"""

PROJECT_POSTS_SQL = """
SELECT id, title, score, num_comments, coalesce(author, 'None') AS author, created_utc, url,
       upvote_ratio, over_18, coalesce(lower(regexp_replace(edited, '^\\s+|\\s+$', '', 'g')) <> 'false', false) AS edited, spoiler,
       stickied, selftext
FROM post_dumps
"""

POST_VERSION_PERIODS_SQL = f"""
WITH p AS ({PROJECT_POSTS_SQL.replace("SELECT id", "SELECT DISTINCT fetched_at, id")}),
f AS (SELECT id, fetched_at, struct_pack({", ".join(f"{c} := {c}" for c in schemas.POST_FIELDS)}) AS s FROM p),
o AS (SELECT *, lag(s) OVER (PARTITION BY id ORDER BY fetched_at) IS DISTINCT FROM s AS opened FROM f),
v AS (SELECT *, count(*) FILTER (WHERE opened) OVER (PARTITION BY id ORDER BY fetched_at) AS version FROM o),
g AS (SELECT id, version, min(fetched_at) AS valid_from, count(*) AS fetches, arg_min(s, fetched_at) AS s FROM v GROUP BY id, version)
SELECT id, version, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, fetches,
       s.title, s.score, s.num_comments, s.author, s.edited FROM g
"""

TOP_LISTING_SQL = """
SELECT DISTINCT community, fetched_at, id, listing_pos, rnk AS rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY community, fetched_at ORDER BY listing_pos, id) AS rnk
  FROM post_dumps) WHERE rnk <= 50
"""

_WINDOW = ("epoch(TIMESTAMPTZ '2024-02-01 00:00:00+00')", "epoch(TIMESTAMPTZ '2024-02-08 00:00:00+00')")

FILTER_POST_WINDOW_SQL = f"""
SELECT id, created_utc, fetched_at, community FROM post_dumps
WHERE created_utc > {_WINDOW[0]} AND created_utc < {_WINDOW[1]}
"""

FILTER_COMMENT_WINDOW_SQL = f"""
SELECT id, post_id, created_utc, fetched_at FROM comment_dumps
WHERE created_utc > {_WINDOW[0]} AND created_utc < {_WINDOW[1]}
"""

COMMENTS_OF_KEPT_POSTS_SQL = f"""
WITH top AS (SELECT DISTINCT id, created_utc FROM (
    SELECT *, dense_rank() OVER (PARTITION BY community, fetched_at ORDER BY listing_pos, id) AS rnk
    FROM post_dumps) WHERE rnk <= 50),
kept AS (SELECT DISTINCT id FROM top WHERE created_utc > {_WINDOW[0]} AND created_utc < {_WINDOW[1]})
SELECT id, post_id, fetched_at FROM comment_dumps WHERE post_id IN (SELECT id FROM kept)
"""

HIGH_WATER_MARK_SQL = """
SELECT community, make_timestamp(CAST(round(max(created_utc) * 1000000) AS BIGINT)) AS mark
FROM post_dumps GROUP BY 1
"""

RESOLVE_WINDOW_SQL = """
WITH c AS (SELECT community FROM extract_state UNION SELECT community FROM post_dumps),
run AS (SELECT TIMESTAMPTZ '2024-03-20 06:30:00+00' AS ts)
SELECT c.community,
       CASE WHEN s.community IS NULL THEN run.ts - INTERVAL 2 DAY
            WHEN CAST(s.pipeline_run_date AT TIME ZONE 'UTC' AS DATE) = CAST(run.ts AT TIME ZONE 'UTC' AS DATE)
            THEN s.extraction_start_date ELSE s.extraction_end_date END AS window_start,
       TIMESTAMPTZ '2024-03-20 00:00:00+00' AS window_end,
       s.community IS NULL AS first_run
FROM c CROSS JOIN run LEFT JOIN extract_state s USING (community)
"""

RUN_SUMMARY_SQL = """
WITH p AS (SELECT * FROM post_dumps WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-15'),
c AS (SELECT community, count(DISTINCT id) AS total_comments FROM comment_dumps
      WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-15' GROUP BY 1),
f AS (SELECT community, max(fetched_at) AS pipeline_run_date,
             make_timestamp(CAST(round(max(created_utc) * 1000000) AS BIGINT)) AS extraction_end_date,
             count(DISTINCT id) AS total_posts FROM p GROUP BY 1)
SELECT f.community, f.pipeline_run_date,
       coalesce(s.extraction_end_date, f.pipeline_run_date - INTERVAL 2 DAY) AS extraction_start_date,
       f.extraction_end_date, f.total_posts, coalesce(c.total_comments, 0) AS total_comments
FROM f LEFT JOIN extract_state s USING (community) LEFT JOIN c USING (community)
"""

LAND_RAW_EXPORTS_SQL = """
SELECT 'post' AS kind, community, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS run_date, count(*) AS rows
FROM (SELECT DISTINCT * FROM post_dumps) GROUP BY 2, 3
UNION ALL
SELECT 'comment', community, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), count(*)
FROM (SELECT DISTINCT * FROM comment_dumps) GROUP BY 2, 3
"""

SCAN_DAILY_PARQUET_SQL = """
SELECT DISTINCT id, title, score, num_comments, coalesce(author, 'None') AS author, created_utc, url,
       upvote_ratio, over_18, coalesce(lower(regexp_replace(edited, '^\\s+|\\s+$', '', 'g')) <> 'false', false) AS edited, spoiler,
       stickied, selftext
FROM post_dumps WHERE community = 'kettle_lore'
  AND CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-02-15'
"""

WRITE_DAILY_LANDING_SQL = """
SELECT DISTINCT id, community, fetched_at, score FROM post_dumps
WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-02-15'
"""

LOAD_BATCH_SQL = """
SELECT DISTINCT p.id, p.created_utc, make_timestamp(CAST(round(p.created_utc * 1000000) AS BIGINT)) AS created_ts,
       p.score, s.extraction_end_date AS state_mark
FROM post_dumps p LEFT JOIN extract_state s USING (community)
WHERE p.community = 'kettle_lore' AND CAST(p.fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-02-15'
"""

READ_RUN_STATE_SQL = "SELECT * FROM extract_state"

PARTITION_PATH_SQL = """
SELECT DISTINCT community, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS run_date,
  'landing/' || community || '/post/' || strftime(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), '%Y/%-m/%-d')
    || '/post.parquet' AS post_path,
  'landing/' || community || '/comment/' || strftime(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), '%Y/%-m/%-d')
    || '/comment.parquet' AS comment_path
FROM post_dumps
"""
