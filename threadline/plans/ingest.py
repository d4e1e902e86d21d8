"""Daily collection: resolve windows, select the listing, land, advance state.

One run at ``run_ts`` does, for every community at once:

1. listing   -- the community's latest fetch not after ``run_ts``;
2. window    -- from the stored high-water mark (or a lookback on a first
   run; a rerun on the stored run date reuses the stored start) up to the
   midnight that begins ``run_ts``'s day, both bounds excluded;
3. posts     -- the top ``k`` of the listing inside the window;
4. comments  -- each kept post's tree as of ``run_ts`` (latest fetch per
   comment); replies are counted on the whole tree before the window is
   applied to the comments' own times;
5. landing   -- posts and comments under community and run date;
6. state     -- written last, only after landing succeeded; an empty batch
   keeps the old mark.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.functions.times import (day_start, epoch_to_timestamp_exact, local_date, minus_days,
                                        same_local_date, timestamp_to_epoch, utc_date)
from threadline.operators.enrich import normalize_comments, normalize_posts
from threadline.operators.listing import in_window, top_listing
from threadline.operators.quality import check_column_count, check_columns, has_rows
from threadline.operators.threads import comment_links, reply_counts
from threadline.operators.versions import distinct_fetches, latest_by
from threadline.session import checkpoint_root
from threadline.sources import landing
from threadline.sources.state import RunStateStore

#: Comments of one run date that a task takes with their texts.
COMMENTS_PER_PART = 250_000


def instant(value) -> dt.datetime:
    """A UTC-aware datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def to_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return instant(value).date()
    return value


def fetched_on(df: DataFrame, day) -> DataFrame:
    """Rows fetched on UTC date ``day``, as a range on the fetch time so the
    filter reaches the Parquet scan."""
    d = to_date(day)
    lo = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=1)
    return df.where((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(hi)))


def listing_at(posts: DataFrame, run_ts) -> DataFrame:
    """Each community's latest fetch not after ``run_ts`` (all its rows)."""
    eligible = posts.where(F.col("fetched_at") <= F.lit(instant(run_ts)))
    latest = eligible.groupBy("community").agg(F.max("fetched_at").alias("fetched_at"))
    return eligible.join(latest, ["community", "fetched_at"], "left_semi")


def resolve_windows(state: DataFrame, communities: DataFrame, run_ts, lookback_days: float = 2,
                    zone: str = "UTC", refresh_days: float = 0) -> DataFrame:
    """One window per community in ``state`` or ``communities``.

    Returns community, window_start, window_end, first_run and the stored
    row's values (old_run, old_start, old_mark, old_posts, old_comments).
    """
    run = F.lit(instant(run_ts))
    stored = state.select(
        "community", F.col("pipeline_run_date").alias("old_run"),
        F.col("extraction_start_date").alias("old_start"),
        F.col("extraction_end_date").alias("old_mark"),
        F.col("total_posts").alias("old_posts"), F.col("total_comments").alias("old_comments"),
        F.lit(True).alias("__stored"))
    names = communities.select("community").unionByName(state.select("community")).distinct()
    j = names.join(stored, "community", "left")
    lookback = minus_days(run, lookback_days)
    rerun = F.coalesce(same_local_date(F.col("old_run"), run, zone), F.lit(False))
    start = (F.when(F.col("__stored").isNull(), lookback)
             .when(rerun, F.coalesce(F.col("old_start"), F.col("old_mark"), lookback))
             .otherwise(F.coalesce(F.col("old_mark"), lookback)))
    if refresh_days:
        start = minus_days(start, refresh_days)
    return j.select("community", start.alias("window_start"),
                    day_start(run, zone).alias("window_end"),
                    F.col("__stored").isNull().alias("first_run"),
                    "old_run", "old_start", "old_mark", "old_posts", "old_comments")


def _within(col: str) -> Column:
    return in_window(F.col(col), timestamp_to_epoch("window_start"), timestamp_to_epoch("window_end"))


@dataclass
class RunBatch:
    """What one collection run selected (lazy DataFrames)."""

    windows: DataFrame   # resolve_windows output for every community
    listed: DataFrame    # communities that have a listing at run_ts
    posts: DataFrame     # kept raw post rows (one per post) with the window, checkpointed
    comments: DataFrame  # kept comments: latest version, num_replies, window


def select_run(posts: DataFrame, comments: DataFrame, state: DataFrame, run_ts, k: int = 50,
               lookback_days: float = 2, zone: str = "UTC", refresh_days: float = 0) -> RunBatch:
    """Select one run's posts and comments for every community.

    A comment is fetched after its post was created, and a kept post was created
    after its window began, so older fetches are not read.
    """
    checkpoint_root(posts.sparkSession)
    run = F.lit(instant(run_ts))
    listing = listing_at(posts, run_ts)
    listed = listing.select("community").distinct()
    windows = resolve_windows(state, listed, run_ts, lookback_days, zone, refresh_days)
    top = top_listing(listing, k)
    kept = (top.join(windows.select("community", "window_start", "window_end"), "community")
            .where(_within("created_utc")).drop("rank")).checkpoint()
    earliest = kept.agg(F.unix_micros(F.min("window_start"))).first()[0]
    fetched = comments.where((F.col("fetched_at") <= run)
                             & (F.col("fetched_at") > F.timestamp_micros(F.lit(earliest).cast("long"))))
    kept_ids = kept.select(F.col("id").alias("post_id"), "window_start", "window_end")
    latest = latest_by(fetched.join(kept_ids, "post_id"), ["id"], "fetched_at").checkpoint()
    counts = reply_counts(comment_links(latest)).select("id", "num_replies")
    kept_comments = latest.join(counts, "id").where(_within("created_utc"))
    return RunBatch(windows, listed, kept, kept_comments)


def next_state(batch: RunBatch, run_ts, monotone_mark: bool = False) -> DataFrame:
    """New state rows: listed communities get the run's row, others keep theirs."""
    run = F.lit(instant(run_ts))
    post_totals = batch.posts.groupBy("community").agg(
        F.count_distinct("id").alias("n_posts"), F.max("created_utc").alias("newest"))
    comment_totals = (batch.comments.drop("community").join(batch.posts.select(F.col("id").alias("post_id"), "community"),
                                          "post_id")
                      .groupBy("community").agg(F.count_distinct("id").alias("n_comments")))
    listed = batch.windows.join(batch.listed, "community", "left_semi")
    rows = listed.join(post_totals, "community", "left").join(comment_totals, "community", "left")
    newest = epoch_to_timestamp_exact("newest")
    mark = (F.greatest(newest, F.col("old_mark")) if monotone_mark
            else F.coalesce(newest, F.col("old_mark")))
    fresh = rows.select(
        "community", run.alias("pipeline_run_date"), F.col("window_start").alias("extraction_start_date"),
        mark.alias("extraction_end_date"),
        F.coalesce("n_posts", F.lit(0).cast("long")).alias("total_posts"),
        F.coalesce("n_comments", F.lit(0).cast("long")).alias("total_comments"))
    unlisted = batch.windows.join(batch.listed, "community", "left_anti").where(
        F.col("old_run").isNotNull()).select(
        "community", F.col("old_run").alias("pipeline_run_date"),
        F.col("old_start").alias("extraction_start_date"), F.col("old_mark").alias("extraction_end_date"),
        F.col("old_posts").alias("total_posts"), F.col("old_comments").alias("total_comments"))
    return fresh.unionByName(unlisted)


def landed_posts(batch: RunBatch, run_date: Column, edited_mode: str = "edit_time") -> DataFrame:
    return normalize_posts(batch.posts, edited_mode, keep=["community"]).withColumn("run_date", run_date)


def landed_comments(batch: RunBatch, run_date: Column, edited_mode: str = "edit_time") -> DataFrame:
    owner = batch.posts.select(F.col("id").alias("post_id"), "community")
    rows = batch.comments.drop("community").join(owner, "post_id")
    return normalize_comments(rows, "num_replies", edited_mode, keep=["community"]).withColumn(
        "run_date", run_date)


class IngestCheckError(RuntimeError):
    """Raised when the landed outputs miss required columns or rows."""


def verify_outputs(spark: SparkSession, posts: DataFrame, comments: DataFrame, state: DataFrame) -> None:
    """Column names and counts (13, 11, 5) of the three outputs, and that the
    state exists; raises IngestCheckError on any failure."""
    tables = {"posts": posts, "comments": comments, "state": state}
    missing = check_columns(spark, tables).collect()
    counts = [r for r in check_column_count(spark, tables).collect() if not r["passed"]]
    if missing or counts:
        raise IngestCheckError(f"missing columns {missing}; wrong column counts {counts}")
    if not has_rows(state):
        raise IngestCheckError("run state is empty")


@dataclass
class CollectedRun:
    """The outcome of one collection run: new state and what was landed."""

    state: DataFrame
    posts: DataFrame      # landed posts: 13 fields, community, run_date
    comments: DataFrame   # landed comments: 11 fields, community, run_date


def incremental_ingest(spark: SparkSession, posts: DataFrame, comments: DataFrame,
                       store: RunStateStore, landing_root: str, run_ts, k: int = 50,
                       lookback_days: float = 2, zone: str = "UTC", refresh_days: float = 0,
                       edited_mode: str = "edit_time") -> DataFrame:
    """One daily collection run for every community; returns the new state."""
    return collect_run(spark, posts, comments, store, landing_root, run_ts, k, lookback_days,
                       zone, refresh_days, edited_mode).state


def collect_run(spark: SparkSession, posts: DataFrame, comments: DataFrame,
                store: RunStateStore, landing_root: str, run_ts, k: int = 50,
                lookback_days: float = 2, zone: str = "UTC", refresh_days: float = 0,
                edited_mode: str = "edit_time") -> CollectedRun:
    """One daily collection run for every community.

    Kept posts and comments are checkpointed once, then landed (replacing
    only this run date's partitions), checked, and only then is the state
    written. ``refresh_days`` moves every window start back so already
    collected posts are collected again; the mark then never moves back.
    """
    checkpoint_root(spark)
    state = store.read()
    batch = select_run(posts, comments, state, run_ts, k, lookback_days, zone, refresh_days)
    batch = RunBatch(batch.windows.checkpoint(), batch.listed.checkpoint(),
                     batch.posts, batch.comments.checkpoint())
    run_date = local_date(F.lit(instant(run_ts)), zone)
    lp = landed_posts(batch, run_date, edited_mode).checkpoint()
    lc = landed_comments(batch, run_date, edited_mode).checkpoint()
    new_state = next_state(batch, run_ts, monotone_mark=bool(refresh_days)).checkpoint()
    verify_outputs(spark, lp.drop("community", "run_date"), lc.drop("community", "run_date"),
                   new_state.drop("community"))
    day = spark.range(1).select(run_date.alias("d")).first().d
    landing.write_landing(lp, landing_root, "post", [day])
    landing.write_landing(lc, landing_root, "comment", [day])
    store.replace(new_state)
    return CollectedRun(store.read(), lp, lc)


def _part_of_day(counts: DataFrame) -> Column:
    """Which part of its run date an id belongs to: a date has a part for every COMMENTS_PER_PART comments."""
    large = counts.groupBy("run_date").count().where(F.col("count") > COMMENTS_PER_PART).collect()
    parts = F.lit(1)
    if large:
        known = F.create_map(*[F.lit(v) for day, n in large for v in (day, n // COMMENTS_PER_PART + 1)])
        parts = F.coalesce(known[F.col("run_date")], parts)
    return F.pmod(F.hash("id"), parts)


def normalized_exports(posts: DataFrame, comments: DataFrame, edited_mode: str = "edit_time",
                       latest_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Raw exports with landed fields, community and run date (the UTC date of the
    fetch): exact repeats once, reply counts over all comments of the same run date.

    With ``latest_only`` each id comes once for a community and run date, at its latest fetch.
    The comments of a run date lie together, or in a few parts if there are very many.
    """
    once = lambda df, *key: (latest_by(df, [*key, "community"], "fetched_at") if latest_only
                             else distinct_fetches(df, [*key, "fetched_at"]))
    p = once(posts.withColumn("run_date", utc_date("fetched_at")), "run_date", "id")
    dated = comments.withColumn("run_date", utc_date("fetched_at"))
    latest = latest_by(dated, ["run_date", "id"], "fetched_at", ["post_id", "parent_id"])
    counts = reply_counts(comment_links(latest, ["run_date"]), ["run_date"]).select(
        "run_date", "id", "num_replies")
    # dealt out once for dropping repeats, for the counts and for a write by run date, since bodies are long;
    # the counts come as rows of their own, as a join would deal the bodies out again
    both = dated.unionByName(counts, allowMissingColumns=True).withColumn("__part", _part_of_day(counts))
    same_id = ["run_date", "__part", "id"]
    rows = (once(both.repartition("run_date", "__part"), *same_id, "num_replies")
            .withColumn("__replies", F.max("num_replies").over(Window.partitionBy(*same_id)))
            .where("num_replies is null").withColumn("num_replies", F.col("__replies")))
    keep = ["community", "run_date"]
    return normalize_posts(p, edited_mode, keep), normalize_comments(rows, "num_replies", edited_mode, keep)


def land_exports(spark: SparkSession, posts: DataFrame, comments: DataFrame, landing_root: str,
                 edited_mode: str = "edit_time") -> None:
    """Land raw exports as they are. Only the partitions present are replaced."""
    for kind, rows in zip(("post", "comment"), normalized_exports(posts, comments, edited_mode)):
        landing.write_landing(rows, landing_root, kind, grouped=kind == "comment")


def landed_partition_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rows per landed partition: kind, community, run_date, rows."""
    parts = []
    for kind in ("post", "comment"):
        rows = landing.read_landing(spark, landing_root, kind)
        parts.append(rows.groupBy("community", "run_date").agg(F.count("*").alias("rows"))
                     .select(F.lit(kind).alias("kind"), "community", "run_date", "rows"))
    return parts[0].unionByName(parts[1])


def high_water_mark(posts: DataFrame) -> DataFrame:
    """Newest post creation time per community (fraction kept)."""
    return posts.groupBy("community").agg(
        epoch_to_timestamp_exact(F.max("created_utc")).alias("mark"))


def run_summary(posts: DataFrame, comments: DataFrame, state: DataFrame, day,
                lookback_days: float = 2) -> DataFrame:
    """State rows for each community's fetch on UTC date ``day``."""
    p = fetched_on(posts, day)
    per_fetch = p.groupBy("community").agg(
        F.max("fetched_at").alias("pipeline_run_date"),
        epoch_to_timestamp_exact(F.max("created_utc")).alias("extraction_end_date"),
        F.count_distinct("id").alias("total_posts"))
    c = fetched_on(comments, day).groupBy("community").agg(
        F.count_distinct("id").alias("total_comments"))
    marks = state.select("community", F.col("extraction_end_date").alias("old_mark"))
    return (per_fetch.join(marks, "community", "left").join(c, "community", "left")
            .select("community", "pipeline_run_date",
                    F.coalesce("old_mark", minus_days("pipeline_run_date", lookback_days))
                    .alias("extraction_start_date"),
                    "extraction_end_date", "total_posts",
                    F.coalesce("total_comments", F.lit(0).cast("long")).alias("total_comments")))


__all__ = ["instant", "to_date", "fetched_on", "listing_at", "resolve_windows", "select_run",
           "next_state", "incremental_ingest", "land_exports", "landed_partition_counts",
           "high_water_mark", "run_summary", "verify_outputs", "CollectedRun", "collect_run"]
