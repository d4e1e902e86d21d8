"""Backfill: replay the daily collection run over every listing fetch.

Each community's runs are its fetch times after its stored run, in order,
and each run starts from the state the previous one left. Run after run is a
fold, but the only thing carried between runs is (run time, window start,
mark), and a run's outcome depends only on the creation times of the top
``k`` posts of its fetch. So the job is split:

1. Spark selects the top ``k`` of every fetch (a per-partition group limit
   before the shuffle keeps this small);
2. a grouped pandas function folds each community's runs in time order over
   those rows alone -- at most ``k`` rows per fetch, so the group grows with
   the number of days, not with the data;
3. Spark then does the heavy, data-sized work for all runs at once: the
   kept posts' comment trees as of each run (reply counts with the run as
   scope), the in-window comments, their totals, and the landing.

Progress is recorded in a versioned run log. Runs are processed in steps of
at most ``runs_per_step`` per community; each step lands its runs, publishes the
log and then moves the stored run state on, from which daily runs continue. A
restart resumes at the first run not in the log, and a resumed backfill ends with
the same landing and state as an uninterrupted one (landing a run date again
replaces it).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.functions.times import (MICROS_PER_DAY, day_start, local_date, timestamp_to_epoch)
from threadline.operators.enrich import normalize_comments, normalize_posts
from threadline.operators.listing import in_window, top_listing
from threadline.operators.threads import comment_links, reply_counts
from threadline.operators.versions import latest_by
from threadline.session import checkpoint_root, settled
from threadline.sources import landing
from threadline.sources.state import RunStateStore
from threadline.sources.versioned import VersionedTable

#: Runs of a community that are landed and recorded together.
RUNS_PER_STEP = 30

RUN_LOG = T.StructType([
    T.StructField("community", T.StringType(), True), T.StructField("run_ts", T.TimestampType(), True),
    T.StructField("extraction_start_date", T.TimestampType(), True),
    T.StructField("extraction_end_date", T.TimestampType(), True),
    T.StructField("total_posts", T.LongType(), True), T.StructField("total_comments", T.LongType(), True),
])

_FOLD_OUT = T.StructType([
    T.StructField("community", T.StringType(), True), T.StructField("seq", T.LongType(), True),
    T.StructField("run_us", T.LongType(), True), T.StructField("start_us", T.LongType(), True),
    T.StructField("mark_us", T.LongType(), True), T.StructField("total_posts", T.LongType(), True),
    T.StructField("kept_ids", T.ArrayType(T.StringType()), True),
])


def _fold_runs(lookback_us: int):
    """The per-community fold over runs, as a grouped pandas function.

    Input rows: one per (run, top-k post) plus one marker row per run (NULL
    id), and the community's starting state repeated on every row.
    """

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["seq", "id"], na_position="first")
        first = pdf.iloc[0]
        prev_run = None if pd.isna(first["s_run_us"]) else int(first["s_run_us"])
        prev_start = None if pd.isna(first["s_start_us"]) else int(first["s_start_us"])
        prev_mark = None if pd.isna(first["s_mark_us"]) else int(first["s_mark_us"])
        prev_day = None if pd.isna(first["s_day"]) else int(first["s_day"])
        out = []
        for seq, run in pdf.groupby("seq", sort=True):
            r = run.iloc[0]
            run_us, end_us, day = int(r["run_us"]), int(r["end_us"]), int(r["run_day"])
            if prev_run is None:
                start = run_us - lookback_us
            elif prev_day == day and prev_start is not None:
                start = prev_start
            else:
                start = prev_mark if prev_mark is not None else run_us - lookback_us
            posts = run[run["id"].notna()]
            lo, hi = start / 1e6, end_us / 1e6
            kept = posts[(posts["created_utc"] > lo) & (posts["created_utc"] < hi)]
            ids = sorted(set(kept["id"]))
            if ids:
                prev_mark = int(round(float(kept["created_utc"].max()) * 1e6))
            out.append((r["community"], int(seq), run_us, start, prev_mark, len(ids), ids))
            prev_run, prev_start, prev_day = run_us, start, day
        return pd.DataFrame(out, columns=[f.name for f in _FOLD_OUT.fields])

    return fold


class RunLog:
    """Versioned log of backfill runs; the last run per community is its state."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, {"data": RUN_LOG})

    def read(self) -> DataFrame:
        return self.table.read_or_empty("data")

    def append(self, rows: DataFrame) -> None:
        self.table.publish({"data": self.read().unionByName(rows).repartition(1)})


def _micros(col) -> F.Column:
    return F.unix_micros(col)


def backfill(spark: SparkSession, posts: DataFrame, comments: DataFrame, store: RunStateStore,
             log: RunLog, landing_root: str, k: int = 50, lookback_days: float = 2,
             zone: str = "UTC", runs_per_step: int = RUNS_PER_STEP,
             edited_mode: str = "edit_time", kept_path: str | None = None) -> DataFrame:
    """Replay collection runs until every fetch is recorded; returns the log.

    ``kept_path`` is a folder that receives kind and id of every item that a run keeps;
    an item comes once for each such run.
    """
    checkpoint_root(spark)
    while True:
        # A stop may have left the store behind the log.
        store.replace(_latest_states(store.read(), log.read()))
        if not _step(spark, posts, comments, store.read(), log, landing_root, k, lookback_days, zone,
                     runs_per_step, edited_mode, kept_path):
            return log.read()


def _latest_states(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Per community the state after its latest run, stored or logged."""
    rows = stored.unionByName(log.withColumnRenamed("run_ts", "pipeline_run_date"))
    latest = F.max_by(F.struct(*rows.columns), F.struct("pipeline_run_date"))
    return rows.groupBy("community").agg(latest.alias("v")).select("v.*")


def _step(spark, posts, comments, state, log, landing_root, k, lookback_days, zone,
          runs_per_step, edited_mode, kept_path) -> bool:
    start_state = state.select(
        "community", F.col("pipeline_run_date").alias("s_run"), F.col("extraction_start_date").alias("s_start"),
        F.col("extraction_end_date").alias("s_mark"),
        F.datediff(local_date(F.col("pipeline_run_date"), zone), F.lit("1970-01-01")).alias("s_day")).checkpoint()
    fetches = posts.select("community", "fetched_at").distinct()
    runs = (fetches.join(start_state.select("community", "s_run"), "community", "left")
            .where(F.col("s_run").isNull() | (F.col("fetched_at") > F.col("s_run")))
            .select("community", F.col("fetched_at").alias("run_ts")))
    w = Window.partitionBy("community").orderBy("run_ts")
    runs = runs.withColumn("seq", F.row_number().over(w).cast("long"))
    runs = settled(runs.where(F.col("seq") <= runs_per_step), "runs")
    if runs.isEmpty():
        return False

    run_info = runs.select(
        "community", "seq", "run_ts", _micros(F.col("run_ts")).alias("run_us"),
        _micros(day_start(F.col("run_ts"), zone)).alias("end_us"),
        F.datediff(local_date(F.col("run_ts"), zone), F.lit("1970-01-01")).alias("run_day"))
    fetch_rows = posts.join(runs.select("community", F.col("run_ts").alias("fetched_at"), "seq"),
                            ["community", "fetched_at"], "left_semi")
    top = top_listing(fetch_rows, k).select("community", F.col("fetched_at").alias("run_ts"), "id",
                                            "created_utc")
    markers = run_info.select("community", "run_ts", F.lit(None).cast("string").alias("id"),
                              F.lit(None).cast("double").alias("created_utc"))
    st = start_state.select("community", _micros(F.col("s_run")).alias("s_run_us"),
                            _micros(F.col("s_start")).alias("s_start_us"),
                            _micros(F.col("s_mark")).alias("s_mark_us"), "s_day")
    fold_in = (top.unionByName(markers).join(run_info, ["community", "run_ts"])
               .join(st, "community", "left").drop("run_ts"))
    lookback_us = int(round(lookback_days * MICROS_PER_DAY))
    folded = settled(fold_in.groupBy("community").applyInPandas(_fold_runs(lookback_us), _FOLD_OUT), "folded-runs")

    runs_out = folded.join(run_info.select("community", "seq", "end_us"), ["community", "seq"]).select(
        "community", "seq", F.timestamp_micros("run_us").alias("run_ts"),
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros("end_us").alias("window_end"),
        F.timestamp_micros("mark_us").alias("extraction_end_date"), "total_posts", "kept_ids")
    kept = settled(runs_out.select("community", "run_ts", "window_start", "window_end", F.explode("kept_ids").alias("post_id")), "kept-posts")
    # Comments are fetched after their post was created, and thus after the window began.
    first, last = kept.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("run_ts"))).first()
    moment = lambda us: F.timestamp_micros(F.lit(us).cast("long"))
    fetched = comments.drop("community").where((F.col("fetched_at") > moment(first)) & (F.col("fetched_at") <= moment(last)))
    tree = fetched.join(kept, "post_id").where(F.col("fetched_at") <= F.col("run_ts"))
    key = ["community", "run_ts", "id"]
    counts = reply_counts(comment_links(latest_by(tree, key, "fetched_at", ["post_id", "parent_id"]), key[:2]), key[:2]).select(*key, "num_replies")
    window = in_window(F.col("created_utc"), timestamp_to_epoch("window_start"),
                       timestamp_to_epoch("window_end"))
    kept_comments = settled(latest_by(tree, key, "fetched_at").join(counts, key).where(window), "kept-comments")

    if kept_path:
        kept_items = kept.select(F.lit("post").alias("kind"), F.col("post_id").alias("id")).unionByName(
            kept_comments.select(F.lit("comment").alias("kind"), "id"))
        kept_items.write.mode("append").parquet(kept_path)

    run_date = local_date(F.col("run_ts"), zone)
    last_of_day = Window.partitionBy("community", "run_date").orderBy(F.col("run_ts").desc())
    landing_runs = (runs_out.select("community", "run_ts", run_date.alias("run_date"))
                    .withColumn("__r", F.row_number().over(last_of_day)).where("__r = 1").drop("__r"))
    landed = [tuple(r) for r in landing_runs.select("community", "run_date").collect()]  # runs_per_step for each community at most
    kept_posts = (fetch_rows.join(kept.select("community", F.col("run_ts").alias("fetched_at"),
                                              F.col("post_id").alias("id")),
                                  ["community", "fetched_at", "id"], "left_semi")
                  .dropDuplicates(["community", "fetched_at", "id"])
                  .withColumnRenamed("fetched_at", "run_ts")
                  .join(landing_runs, ["community", "run_ts"], "left_semi")
                  .withColumn("run_date", run_date))
    landing.write_landing(normalize_posts(kept_posts, edited_mode, keep=["community", "run_date"]),
                          landing_root, "post", runs=landed)
    lc = (kept_comments.join(landing_runs, ["community", "run_ts"], "left_semi")
          .withColumn("run_date", run_date))
    landing.write_landing(normalize_comments(lc, "num_replies", edited_mode, keep=["community", "run_date"]),
                          landing_root, "comment", runs=landed)

    totals = kept_comments.groupBy("community", "run_ts").agg(F.count_distinct("id").alias("n"))
    log_rows = (runs_out.join(totals, ["community", "run_ts"], "left")
                .select("community", "run_ts", F.col("window_start").alias("extraction_start_date"),
                        "extraction_end_date", "total_posts",
                        F.coalesce("n", F.lit(0).cast("long")).alias("total_comments")))
    log.append(log_rows)
    return True
