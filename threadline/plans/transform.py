"""Daily transform and consolidation: staging rows, the gate, the merge.

``daily_transform`` turns one landed run date into staging rows (sentiment,
labels, decoded times, posts left-joined to comments) and publishes them only
after the join checksum passes. ``consolidate_batches`` merges staged rows into
the history; a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import schemas
from threadline.functions.sentiment import Lexicon, with_sentiment
from threadline.functions.times import utc_date
from threadline.operators import merge
from threadline.operators.enrich import (comment_side, left_join_posts_comments, normalize_comments,
                                         normalize_posts, post_side, staging_rows)
from threadline.operators.quality import ChecksumError, join_checksum, join_checksums, require_checksum
from threadline.operators.threads import comment_links, reply_counts
from threadline.operators.versions import latest_by
from threadline.plans.ingest import to_date
from threadline.session import remove, settled, work_path
from threadline.sources import landing
from threadline.sources.folders import ConflictError, FolderTable

STAGING_PARTITIONS = ["community", "run_date"]


def build_staging(posts: DataFrame, comments: DataFrame, lexicon: Lexicon, run_date) -> DataFrame:
    """Staging rows (27 columns, community, run_date) from landed posts
    (13 fields + community) and comments (11 fields)."""
    rows = staging_rows(posts, comments, lexicon, keep=["community"])
    return rows.withColumn("run_date", F.lit(to_date(run_date)).cast("date"))


def gate(posts: DataFrame, comments: DataFrame) -> dict:
    """Run the join checksum; raise ChecksumError (with the four counts) on failure."""
    return require_checksum(join_checksum(posts, comments))


class StagingArea:
    """Staged rows in a folder for each community and run date."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = FolderTable(spark, root, STAGING_PARTITIONS)

    def publish(self, rows: DataFrame, run_date=None) -> None:
        """Replace the partitions in ``rows`` and all that was staged for ``run_date``."""
        self.table.write(rows.select(*schemas.STAGED.names), [{"run_date": to_date(run_date)}] if run_date is not None else ())

    def read(self, run_date=None) -> DataFrame:
        return self.table.read(schemas.STAGED, [{"run_date": to_date(run_date)}] if run_date is not None else None)


def daily_transform(spark: SparkSession, landing_root: str, lexicon: Lexicon, run_date,
                    staging: StagingArea) -> DataFrame:
    """Stage one landed run date for every community, behind the checksum.

    The day's landed posts and comments are read with declared schemas and
    pruned to the run date's partitions; on a checksum failure nothing is
    written and ChecksumError carries the four counts.
    """
    posts = landing.scan_daily(spark, landing_root, "post", run_date)
    comments = landing.scan_daily(spark, landing_root, "comment", run_date).drop("community", "run_date")
    gate(posts, comments)
    staging.publish(build_staging(posts.drop("run_date"), comments, lexicon, run_date), run_date)
    return staging.read(run_date)


class HistoryStore:
    """The consolidated history, in folders that are replaced as a whole.

    By default a folder holds the posts of one UTC creation day. That day never changes,
    so a daily batch reads and replaces few folders. ``part`` names another column to
    divide by: writers that never share a value of it never have to repeat a merge. Each
    row also keeps the first and the last run date that supplied its key, which makes
    merges independent of their order. A batch with a different schema rewrites
    everything, so the table keeps one schema. A failed write leaves the history as it
    was, and earlier versions stay readable until they expire.

    ``initial`` is the history to start from when ``root`` holds none yet
    (it is imported on the first merge); without it a missing history is
    empty.
    """

    PART = "post_day"

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame | None = None, part: str | None = None):
        self.spark = spark
        self.table = FolderTable(spark, root, [self.PART])
        self.initial = initial
        self.part = F.col(part) if part else utc_date("post_created_utc")

    def read_runs(self, parts: list | None = None, version: int | None = None) -> DataFrame:
        """Rows with their run dates, of the whole history or the given parts."""
        schema = self.table.schema()
        if schema:
            return self.table.read(schema, None if parts is None else [{self.PART: p} for p in parts], version).drop(self.PART)
        base = self.initial if self.initial is not None else self.spark.createDataFrame([], schemas.HISTORY)
        return merge.with_runs(base, F.lit(merge.ORIGIN))

    def read(self, version: int | None = None) -> DataFrame:
        return self.read_runs(version=version).drop(merge.FIRST_RUN, merge.LAST_RUN)

    def publish(self, rows: DataFrame, parts: list | None = None, since: int | None = None, note: str | None = None) -> int:
        """Replace the given parts, or the whole history, by rows with their run dates.

        Raises ConflictError if one of them has changed after version ``since``.
        """
        return self.table.write(rows.withColumn(self.PART, self.part), [{self.PART: p} for p in parts or ()], parts is None, since, note)

    def import_initial(self, note: str | None = None) -> int:
        """Store the history to start from as the first version, unless there is one."""
        try:
            return self.table.version() or self.publish(self.read_runs(), since=0, note=note)
        except ConflictError:
            return self.table.version()


def consolidate_batches(store: HistoryStore, staged: DataFrame, note: str | None = None) -> DataFrame:
    """Merge staged rows (history columns + run_date) into the history.

    Run dates may come in any order, in parts and repeatedly. Only the parts of the
    history that the batch's posts belong to are read and written. If another writer
    replaces one of them meanwhile, the merge starts again from that writer's result,
    so neither loses rows.
    """
    merge.require_unique_keys(staged, merge.KEY + ["run_date"])
    touched = [r[0] for r in staged.select(store.part).distinct().collect()]  # one value for each folder
    if not touched:
        if note is not None:
            store.publish(store.read_runs([]), [], note=note)
        return store.read()
    rows = merge.with_runs(staged, F.col("run_date")).drop("run_date")
    named = lambda fields: {f.name: f.dataType for f in fields if f.name != HistoryStore.PART}
    while True:
        since, schema, work = store.table.version(), store.table.schema(), []

        def settle(df: DataFrame) -> DataFrame:
            work.append(work_path(store.spark, "merge"))
            df.write.option("compression", "zstd").parquet(work[-1])
            return store.spark.read.schema(df.schema).parquet(work[-1])

        parts = touched if schema and named(schema.fields) == named(rows.schema.fields) else None
        try:
            store.publish(merge.merge_runs(store.read_runs(parts, since or None), rows, settle), parts, since, note)
            return store.read()
        except ConflictError:
            continue
        finally:
            for path in work:
                remove(store.spark, path)


def consolidate_batch(store: HistoryStore, batch: DataFrame, run_date) -> DataFrame:
    """Merge one batch (history columns, no run_date) as run date ``run_date``."""
    staged = batch.withColumn("run_date", F.lit(to_date(run_date)).cast("date"))
    return consolidate_batches(store, staged)


def rebuild_history(store: HistoryStore, posts: DataFrame, comments: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the history by one made from all exports, as if every run date had been merged in order.

    A comment row comes from the last run date that fetched the comment, its post's
    columns too; only these versions are scored and joined. A post keeps a placeholder
    if its first run date brought no comments. Raises ChecksumError with the run date
    and leaves the history alone if comments of a run date lack their post.
    """
    run_date = utc_date("fetched_at")
    posts, comments = posts.withColumn("run_date", run_date), comments.withColumn("run_date", run_date)
    fetched = latest_by(comments, ["run_date", "id"], "fetched_at", ["post_id", "parent_id"])
    fetched = settled(fetched, "fetched")
    listed = posts.select("run_date", "id").distinct()
    failed = join_checksums(listed, fetched, "run_date").where("not passed").orderBy("run_date").first()
    if failed:
        raise ChecksumError({k: v for k, v in failed.asDict().items() if k != "passed"})

    replies = reply_counts(comment_links(fetched, ["run_date"]), ["run_date"]).select("run_date", "id", "num_replies")
    runs = fetched.groupBy("id").agg(F.min("run_date").alias(merge.FIRST_RUN), F.max("run_date").alias("run_date"))
    # a comment's latest fetch is on its last run date, so the id alone links the two and bodies stay where they are
    latest = latest_by(comments, ["id"], "fetched_at").join(replies.join(runs, ["run_date", "id"]).drop("run_date"), "id")

    post_runs = fetched.select("run_date", F.col("post_id").alias("id")).distinct()
    silent = listed.groupBy("id").agg(F.min("run_date").alias("run_date")).join(post_runs, ["run_date", "id"], "left_anti")
    used = latest.select("run_date", F.col("post_id").alias("id")).unionByName(silent.select("run_date", "id")).distinct()
    versions = latest_by(posts.join(used, ["run_date", "id"], "left_semi"), ["run_date", "id"], "fetched_at")

    rows = left_join_posts_comments(
        post_side(normalize_posts(versions, keep=["community", "run_date"]), lexicon, ["community", "run_date"]),
        comment_side(normalize_comments(latest, keep=["run_date", merge.FIRST_RUN]), lexicon, ["run_date", merge.FIRST_RUN]),
        ["post_id", "run_date"])
    store.publish(rows.select(*schemas.HISTORY.names, F.coalesce(merge.FIRST_RUN, "run_date").alias(merge.FIRST_RUN),
                              F.col("run_date").alias(merge.LAST_RUN)))
    return store.read()


def rescore_history(store: HistoryStore, lexicon: Lexicon) -> DataFrame:
    """Score and label all texts of the history anew; placeholders keep a null comment label."""
    stored = store.read_runs()
    rows = with_sentiment(stored, "selftext", "post_sentiment_score", lexicon, "post_sentiment_label")
    rows = with_sentiment(rows, "comment_body", "comment_sentiment_score", lexicon, "comment_sentiment_label")
    label = F.when(F.col("comment_id").isNotNull(), F.col("comment_sentiment_label"))
    score = F.when(F.col("comment_id").isNotNull(), F.col("comment_sentiment_score"))
    store.publish(rows.withColumns({"comment_sentiment_label": label, "comment_sentiment_score": score}).select(*stored.columns))
    return store.read()
