"""Jobs that build, check, publish and merge staging rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import schemas
from threadline.functions.sentiment import Lexicon
from threadline.operators import merge, quality, versions
from threadline.operators.enrich import (left_join_posts_comments, normalize_comments,
                                         normalize_posts, staging_rows)
from threadline.operators.threads import comment_links, reply_counts
from threadline.plans import ingest, transform
from threadline.plans.transform import (HistoryStore, StagingArea, build_staging,
                                        consolidate_batches, daily_transform, gate)
from threadline.session import path_exists, work_path
from threadline.sources import files, tables
from threadline.sources.folders import FolderTable
from threadline.sources.state import RunStateStore

TRANSFORM_DAY = dt.date(2024, 3, 15)
MERGE_DAY = dt.date(2024, 3, 12)
RUN_TS = dt.datetime(2024, 3, 20, 6, 30, tzinfo=dt.timezone.utc)


def _lexicon(spark: SparkSession, root: str) -> Lexicon:
    return Lexicon.from_table(tables.read_lexicon(spark, root))


def _day_inputs(spark: SparkSession, root: str, day, distinct: bool = True):
    posts = ingest.fetched_on(tables.read_post_dumps(spark, root), day)
    comments = ingest.fetched_on(tables.read_comment_dumps(spark, root), day)
    if distinct:
        posts, comments = versions.distinct_fetches(posts), versions.distinct_fetches(comments)
    return posts, comments


def join_checksum(spark: SparkSession, root: str, day=TRANSFORM_DAY) -> DataFrame:
    """The join checksum of one fetch day, on raw rows and on distinct rows."""
    out = []
    for label, distinct in (("raw", False), ("distinct", True)):
        p, c = _day_inputs(spark, root, day, distinct)
        out.append(quality.join_checksum(p, c).select(F.lit(label).alias("inputs"), "*"))
    return out[0].unionByName(out[1])


def join_posts_comments(spark: SparkSession, root: str) -> DataFrame:
    """Latest posts left-joined to latest comments."""
    posts = versions.latest_posts(tables.read_post_dumps(spark, root), ["score"]).select(
        F.col("id").alias("post_id"), F.col("score").alias("post_score"))
    comments = versions.latest_comments(tables.read_comment_dumps(spark, root), ["post_id", "score"]).select(
        "post_id", F.col("id").alias("comment_id"), F.col("score").alias("comment_score"))
    return left_join_posts_comments(posts, comments).select(
        "post_id", "comment_id", "post_score", "comment_score")


def project_wide(spark: SparkSession, root: str) -> DataFrame:
    """Latest posts and comments shaped into the 27 staging columns."""
    raw_comments = versions.latest_comments(tables.read_comment_dumps(spark, root))
    counts = reply_counts(comment_links(raw_comments)).select("id", "num_replies")
    comments = normalize_comments(raw_comments.join(counts, "id", "left"))
    posts = normalize_posts(versions.latest_posts(tables.read_post_dumps(spark, root)))
    rows = staging_rows(posts, comments, _lexicon(spark, root))
    return rows.select("post_id", "comment_id", "post_author", "post_created_utc", "edited",
                       "post_sentiment_label", "comment_author", "comment_created_utc",
                       "comment_num_replies", "permalink", "comment_sentiment_label")


def _land_day(spark: SparkSession, root: str, day) -> str:
    target = work_path(spark, "landing")
    posts, comments = _day_inputs(spark, root, day, distinct=False)
    ingest.land_exports(spark, posts, comments, target)
    return target


def daily_transform_job(spark: SparkSession, root: str, day=TRANSFORM_DAY) -> DataFrame:
    """Land one fetch day, stage it behind the checksum, return the staged rows."""
    landing_root = _land_day(spark, root, day)
    staging = StagingArea(spark, work_path(spark, "staging"))
    return daily_transform(spark, landing_root, _lexicon(spark, root), day, staging)


def gated_publish(spark: SparkSession, root: str, day=TRANSFORM_DAY) -> DataFrame:
    """Publish a day's staging rows only if the checksum passes (else raise)."""
    staged = daily_transform_job(spark, root, day)
    n = staged.count()
    return spark.createDataFrame([(ingest.to_date(day), True, n)],
                                 "run_date date, passed boolean, rows_written bigint")


def _history_store(spark: SparkSession, root: str) -> HistoryStore:
    return HistoryStore(spark, work_path(spark, "history"), initial=tables.read_history(spark, root))


def daily_batch(spark: SparkSession, root: str, day=TRANSFORM_DAY) -> DataFrame:
    """One fetch day from exports through staging into the history."""
    staged = daily_transform_job(spark, root, day)
    return consolidate_batches(_history_store(spark, root), staged)


def daily_run(spark: SparkSession, root: str, run_ts=RUN_TS, k: int = 50, lookback_days: float = 2,
              zone: str = "UTC") -> DataFrame:
    """Collect every community at ``run_ts``, stage what was kept, merge it."""
    store = RunStateStore(spark, work_path(spark, "run-state"))
    store.initialise(tables.read_extract_state(spark, root))
    run = ingest.collect_run(spark, tables.read_post_dumps(spark, root),
                             tables.read_comment_dumps(spark, root), store,
                             work_path(spark, "landing"), run_ts, k, lookback_days, zone)
    run_date = ingest.instant(run_ts).date()
    posts = run.posts.drop("run_date")
    comments = run.comments.drop("community", "run_date")
    gate(posts, comments)
    staged = build_staging(posts, comments, _lexicon(spark, root), run_date)
    staging = StagingArea(spark, work_path(spark, "staging"))
    staging.publish(staged, run_date)
    published = staging.read(run_date)
    consolidate_batches(_history_store(spark, root), published)
    return published.select("post_id", "comment_id", "community", "score", "comment_score",
                            "comment_num_replies", "post_sentiment_label", "comment_sentiment_label")


def _batch(spark: SparkSession, root: str, day) -> DataFrame:
    staged = tables.read_staged(spark, root)
    return staged.where(F.col("run_date") == F.lit(ingest.to_date(day)).cast("date"))


def merge_candidates(spark: SparkSession, root: str, day=MERGE_DAY) -> DataFrame:
    rows = merge.candidates(_batch(spark, root, day).drop("run_date"), tables.read_history(spark, root))
    return rows.select("post_id", "comment_id", "score", "community")


def merge_upsert(spark: SparkSession, root: str, day=MERGE_DAY) -> DataFrame:
    """Plain keyed upsert into a stored table: NULL keys never match, so placeholders may repeat.

    The result becomes the table's next version once it is complete, and is read back.
    """
    source = _batch(spark, root, day).drop("run_date")
    merge.require_unique_keys(source, null_safe=False)
    table = FolderTable(spark, work_path(spark, "upserted"), ["community"])
    out = merge.upsert(tables.read_history(spark, root), source, schemas.HISTORY_KEY, null_safe=False)
    table.write(out, everything=True)
    return table.read(table.schema()).select("post_id", "comment_id", "score", "comment_score", "community")


def sync_schema(spark: SparkSession, root: str) -> DataFrame:
    """The history projected onto the staged table's schema."""
    return merge.sync_schema(tables.read_history(spark, root), tables.read_staged(spark, root).schema)


def consolidate_staging(spark: SparkSession, root: str, day=MERGE_DAY) -> DataFrame:
    """Merge one staged run date into the history and publish the result."""
    return consolidate_batches(_history_store(spark, root), _batch(spark, root, day))


def replay_staging_batches(spark: SparkSession, root: str) -> DataFrame:
    """Apply every staged run date in order (a backlog catch-up)."""
    return consolidate_batches(_history_store(spark, root), tables.read_staged(spark, root))


def rebuild_history(spark: SparkSession, root: str) -> DataFrame:
    """The history made anew from every exported post and comment."""
    return transform.rebuild_history(_history_store(spark, root), tables.read_post_dumps(spark, root),
                                     tables.read_comment_dumps(spark, root), _lexicon(spark, root))


def rescore_history(spark: SparkSession, root: str) -> DataFrame:
    """The history with scores and labels by the current lexicon."""
    rows = transform.rescore_history(_history_store(spark, root), _lexicon(spark, root))
    return rows.select(*schemas.HISTORY_KEY, "post_sentiment_score", "post_sentiment_label",
                       "comment_sentiment_score", "comment_sentiment_label", "community")


def history_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every insert and update that the staged run dates make to the history."""
    feed = merge.changes(tables.read_history(spark, root), tables.read_staged(spark, root))
    return feed.select("*", F.col("old.score").alias("old_score"),
                       F.col("old.comment_score").alias("old_comment_score")).drop("old")


def drop_stale_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """The history without placeholders of posts that gained comments."""
    store = _history_store(spark, root)
    store.publish(merge.drop_stale_placeholders(store.read_runs()))
    return store.read()


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (post_id, comment_id) keys of the history and the staged rows."""
    return (quality.duplicate_keys(tables.read_history(spark, root), dataset="thread_history")
            .unionByName(quality.duplicate_keys(tables.read_staged(spark, root), dataset="staging_rows")))


def check_not_empty(spark: SparkSession, root: str,
                    names=("post_dumps", "comment_dumps", "extract_state", "staging_rows")) -> DataFrame:
    """Whether each table of the folder exists and has rows."""
    paths = {name: f"{root}/{name}.parquet" for name in names}
    return quality.check_not_empty(spark, {
        name: spark.read.parquet(path) if path_exists(spark, path) else None for name, path in paths.items()})


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    h = tables.read_history(spark, root)
    return h.where(F.col("comment_id").isNotNull()).select("post_id", "comment_id", "comment_score")


def write_partitioned_staging(spark: SparkSession, root: str, partition_by=("community", "run_date")) -> DataFrame:
    """Write staged rows partitioned, overwriting, and read them back typed."""
    target = work_path(spark, "staging")
    files.write_partitioned(tables.read_staged(spark, root), target, partition_by)
    back = files.read_partitioned(spark, target, schemas.STAGED)
    return back.select(*[f.name for f in schemas.STAGED.fields])


def overwrite_staging_table(spark: SparkSession, root: str, day=MERGE_DAY, fmt: str = "parquet",
                            database: str = "threadline_staging") -> DataFrame:
    """Replace each community's ``<community>_staging`` catalog table with its
    rows of one run date; returns the rows read back per table.

    The batch is first written once by community, so that each table reads its own rows only.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work_path(spark, 'catalog')}'")
    copy = work_path(spark, "by-community")
    files.write_partitioned(_batch(spark, root, day), copy, ["community"])
    batch = files.read_partitioned(spark, copy, schemas.STAGED).select(*schemas.STAGED.names)
    names = [r["community"] for r in batch.select("community").distinct().collect()]
    out = []
    for name in sorted(names):
        table = f"{database}.`{name}_staging`"
        files.overwrite_table(batch.where(F.col("community") == name), table, fmt)
        out.append(files.scan_table(spark, table).agg(F.count("*").alias("rows"))
                   .select(F.lit(f"{name}_staging").alias("table_name"), "rows"))
    if not out:
        return spark.createDataFrame([], "table_name string, rows bigint")
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def scan_staging_table(spark: SparkSession, root: str, name: str = "staging_rows") -> DataFrame:
    """All rows of a named staging table (the staged rows registered as a view)."""
    tables.read_staged(spark, root).createOrReplaceTempView(name)
    return files.scan_table(spark, name)


# DuckDB statements of what the staging and merge jobs return, over views
# named after the tables; tests compare the Spark jobs with them.
_DAY = "CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-15'"

JOIN_CHECKSUM_SQL = f"""
WITH rp AS (SELECT * FROM post_dumps WHERE {_DAY}), rc AS (SELECT * FROM comment_dumps WHERE {_DAY}),
dp AS (SELECT DISTINCT * FROM rp), dc AS (SELECT DISTINCT * FROM rc),
r AS (SELECT 'raw' AS inputs, (SELECT count(*) FROM rp) AS post_rows, (SELECT count(*) FROM rc) AS comment_rows,
             (SELECT count(DISTINCT p.id) FROM rp p LEFT JOIN rc c ON c.post_id = p.id) AS joined_posts,
             (SELECT count(DISTINCT c.id) FROM rp p LEFT JOIN rc c ON c.post_id = p.id) AS joined_comments),
d AS (SELECT 'distinct', (SELECT count(*) FROM dp), (SELECT count(*) FROM dc),
             (SELECT count(DISTINCT p.id) FROM dp p LEFT JOIN dc c ON c.post_id = p.id),
             (SELECT count(DISTINCT c.id) FROM dp p LEFT JOIN dc c ON c.post_id = p.id))
SELECT *, post_rows = joined_posts AND comment_rows = joined_comments AS passed
FROM (SELECT * FROM r UNION ALL SELECT * FROM d)
"""

JOIN_POSTS_COMMENTS_SQL = """
WITH p AS (SELECT * FROM post_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
c AS (SELECT * FROM comment_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT p.id AS post_id, c.id AS comment_id, p.score AS post_score, c.score AS comment_score
FROM p LEFT JOIN c ON c.post_id = p.id
"""

_BATCH = "(SELECT * EXCLUDE (run_date) FROM staging_rows WHERE run_date = DATE '2024-03-12')"

MERGE_CANDIDATES_SQL = f"""
SELECT post_id, comment_id, score, community FROM {_BATCH} b
WHERE comment_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM thread_history h WHERE h.post_id = b.post_id)
"""

MERGE_UPSERT_SQL = f"""
SELECT post_id, comment_id, score, comment_score, community FROM thread_history t
WHERE NOT EXISTS (SELECT 1 FROM {_BATCH} s WHERE s.post_id = t.post_id AND s.comment_id = t.comment_id)
UNION ALL
SELECT post_id, comment_id, score, comment_score, community FROM {_BATCH}
"""

SYNC_SCHEMA_SQL = "SELECT *, CAST(NULL AS DATE) AS run_date FROM thread_history"

CONSOLIDATE_STAGING_SQL = f"""
WITH cand AS (SELECT * FROM {_BATCH} b WHERE comment_id IS NOT NULL
              OR NOT EXISTS (SELECT 1 FROM thread_history h WHERE h.post_id = b.post_id))
SELECT * FROM thread_history t
WHERE NOT EXISTS (SELECT 1 FROM cand c WHERE c.post_id = t.post_id
                  AND c.comment_id IS NOT DISTINCT FROM t.comment_id)
UNION ALL SELECT * FROM cand
"""

DROP_STALE_PLACEHOLDERS_SQL = """
SELECT * FROM thread_history t
WHERE comment_id IS NOT NULL OR NOT EXISTS (
  SELECT 1 FROM thread_history u WHERE u.post_id = t.post_id AND u.comment_id IS NOT NULL)
"""

CHECK_UNIQUE_KEY_SQL = """
SELECT 'thread_history' AS dataset, post_id, comment_id, count(*) AS n FROM thread_history
GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'staging_rows', post_id, comment_id, count(*) FROM staging_rows GROUP BY 2, 3 HAVING count(*) > 1
"""

FILTER_NOT_NULL_SQL = """
SELECT post_id, comment_id, comment_score FROM thread_history WHERE comment_id IS NOT NULL
"""

WRITE_PARTITIONED_STAGING_SQL = "SELECT * FROM staging_rows"
SCAN_STAGING_TABLE_SQL = "SELECT * FROM staging_rows"

OVERWRITE_STAGING_TABLE_SQL = """
SELECT community || '_staging' AS table_name, count(*) AS rows FROM staging_rows
WHERE run_date = DATE '2024-03-12' GROUP BY community
"""

# The staged rows of 2024-03-15 without their sentiment columns and reply
# counts: keys, plain and normalised fields, decoded times.
_EDITED = "coalesce(lower(regexp_replace({c}, '^\\\\s+|\\\\s+$', '', 'g')) <> 'false', false)"

DAILY_TRANSFORM_FIELDS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM post_dumps WHERE {_DAY}),
c AS (SELECT DISTINCT * FROM comment_dumps WHERE {_DAY})
SELECT p.id AS post_id, p.score, coalesce(p.author, 'None') AS post_author,
       to_timestamp(floor(p.created_utc)) AS post_created_utc, {_EDITED.format(c='p.edited')} AS edited,
       c.id AS comment_id, CASE WHEN c.id IS NOT NULL THEN coalesce(c.author, 'None') END AS comment_author,
       to_timestamp(floor(c.created_utc)) AS comment_created_utc, c.score AS comment_score,
       CASE WHEN c.id IS NOT NULL THEN {_EDITED.format(c='c.edited')} END AS comment_edited,
       c.parent_id AS comment_parent_id, c.permalink, p.community, DATE '2024-03-15' AS run_date
FROM p LEFT JOIN c ON c.post_id = p.id
"""

# The history made from all exports without its sentiment columns and reply counts.
REBUILD_HISTORY_FIELDS_SQL = """
WITH p AS (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS d FROM post_dumps
           QUALIFY row_number() OVER (PARTITION BY id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) ORDER BY fetched_at DESC) = 1),
c AS (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS d FROM comment_dumps),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
silent AS (SELECT id, min(d) AS d FROM p GROUP BY id)
SELECT p.id AS post_id, p.score, p.title, coalesce(p.author, 'None') AS post_author,
       last.id AS comment_id, last.score AS comment_score, last.body AS comment_body,
       to_timestamp(floor(last.created_utc)) AS comment_created_utc, p.community
FROM p JOIN last ON last.post_id = p.id AND last.d = p.d
UNION ALL
SELECT p.id, p.score, p.title, coalesce(p.author, 'None'), NULL, NULL, NULL, NULL, p.community
FROM p JOIN silent s ON s.id = p.id AND s.d = p.d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.post_id = p.id AND c.d = p.d)
"""
