"""Upserting staged batches into the consolidated history.

The history is keyed on (post_id, comment_id). A post without comments at
its first run has one placeholder row with NULL comment columns. A staged
row is a merge candidate when it has a comment, or when its post is not yet
known to the table; candidates replace rows with the same key (NULL equal to
NULL) and are otherwise inserted; nothing is deleted.

All functions are pure DataFrame transformations. Stored rows are never
aggregated; only a batch's own rows are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline import schemas
from threadline.operators.quality import duplicate_keys

KEY = schemas.HISTORY_KEY
FIRST_RUN, LAST_RUN = "first_run_date", "last_run_date"
#: The run date of rows that the history had before any run.
ORIGIN = dt.date(1900, 1, 1)


class DuplicateKeyError(ValueError):
    """Raised when a batch holds the same key more than once."""


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        cond = c if cond is None else cond & c
    return cond


def require_unique_keys(batch: DataFrame, keys: Sequence[str] = KEY,
                        null_safe: bool = True) -> None:
    """Raise DuplicateKeyError if a key occurs twice in ``batch``.

    With ``null_safe=False`` only keys whose parts are all non-null count.
    """
    rows = batch
    if not null_safe:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    dups = duplicate_keys(rows, keys).limit(5).collect()
    if dups:
        raise DuplicateKeyError(f"batch repeats keys {[tuple(r[k] for k in keys) for r in dups]}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY,
           null_safe: bool = True) -> DataFrame:
    """Replace target rows whose key matches a source row, insert the rest.

    With ``null_safe=False`` a key with a NULL part never matches, so such a
    source row is always inserted next to any equal target row.
    """
    src_keys = source.select(*keys).distinct() if null_safe else source.select(*keys)
    kept = target.join(src_keys, _key_condition(target, src_keys, keys, null_safe), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def sync_schema(target: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``target`` onto ``schema``: shared columns are cast to the new
    type, new columns are NULL and columns absent from ``schema`` are dropped."""
    cols = set(target.columns)
    return target.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def known_posts(target: DataFrame, post_ids: DataFrame) -> DataFrame:
    """The ids among ``post_ids`` that the target already holds.

    The target is semi-joined to the (small) batch ids first, so the history
    is streamed once against them instead of having all of its post ids
    aggregated; the distinct then runs on the few matches only.
    """
    ids = post_ids.select("post_id").distinct()
    return target.select("post_id").join(ids, "post_id", "left_semi").distinct()


def candidates(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows with a comment, and placeholders of posts absent from target."""
    real = batch.where(F.col("comment_id").isNotNull())
    placeholders = batch.where(F.col("comment_id").isNull())
    known = known_posts(target, placeholders)
    return real.unionByName(placeholders.join(known, "post_id", "left_anti"))


def consolidate(target: DataFrame, batch: DataFrame, check_keys: bool = True) -> DataFrame:
    """Merge one batch (without run_date) into the history.

    The target follows the batch's schema, duplicate batch keys raise, and a
    replay of the same batch gives the same table.
    """
    if check_keys:
        require_unique_keys(batch)
    synced = sync_schema(target, batch.schema)
    return upsert(synced, candidates(batch, synced), KEY, null_safe=True)


def with_runs(rows: DataFrame, run) -> DataFrame:
    """Rows with the first and the last run date that supplied their key."""
    return rows.withColumns({FIRST_RUN: run, LAST_RUN: run})


def merge_runs(stored: DataFrame, staged: DataFrame, settle: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Merge staged rows into stored ones; the order in which they come doesn't matter.

    Both have the columns FIRST_RUN and LAST_RUN. A comment row comes from the latest
    run date that has its key, and on equal dates from ``staged``. A post's
    placeholder stays only if it comes from the post's first run date; the original
    history counts as a run before all others. Columns follow ``staged``. Equal keys
    within one run date must not occur.

    Stored rows only meet the batch's rows. If ``settle`` writes a table and reads it
    back, Spark knows the batch's size, and sends a small batch to the stored rows
    instead of shuffling them.
    """
    columns = [c for c in staged.columns if c not in KEY + [FIRST_RUN, LAST_RUN]]
    stored = sync_schema(stored, staged.schema)
    # a comment takes its latest version, a placeholder its earliest
    age = F.datediff(F.col(LAST_RUN), F.lit(ORIGIN))
    newest = settle(staged.groupBy(*KEY).agg(F.min(FIRST_RUN).alias(FIRST_RUN), F.max_by(
        F.struct(*columns, LAST_RUN), F.when(F.col("comment_id").isNull(), -age).otherwise(age)).alias("row"))
        .select(*KEY, FIRST_RUN, "row.*"))

    posts = newest.select("post_id").distinct()
    runs = stored.select(*KEY, FIRST_RUN).join(posts, "post_id", "left_semi").unionByName(newest.select(*KEY, FIRST_RUN))
    stale = settle(runs.groupBy("post_id").agg(F.min(FIRST_RUN).alias("first"), F.min(F.when(F.col("comment_id").isNull(), F.col(FIRST_RUN))).alias("placeholder"))
                   .where("placeholder > first").select(F.col("post_id").alias("stale_post")))
    keys, stored_keys = newest.select(*KEY), stored.select(*KEY)
    known = settle(stored_keys.join(keys, _key_condition(stored_keys, keys, KEY, True), "left_semi"))

    # only rows that replace a stored one have to meet it
    again = newest.join(known, _key_condition(newest, known, KEY, True), "left_semi")
    old, new = stored.alias("old"), again.alias("new")
    same = F.col("old.post_id").eqNullSafe(F.col("new.post_id")) & F.col("old.comment_id").eqNullSafe(F.col("new.comment_id"))
    later = F.when(F.col("new.comment_id").isNull(), F.col(f"new.{LAST_RUN}") <= F.col(f"old.{LAST_RUN}")).otherwise(
        F.col(f"new.{LAST_RUN}") >= F.col(f"old.{LAST_RUN}"))
    wins = F.coalesce(later, F.lit(False))
    kept = old.join(new, same, "left").select(
        F.least(f"old.{FIRST_RUN}", f"new.{FIRST_RUN}").alias(FIRST_RUN),
        *[F.when(wins, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in staged.columns if c != FIRST_RUN])
    merged = kept.unionByName(newest.join(known, _key_condition(newest, known, KEY, True), "left_anti"))
    return merged.join(stale, (F.col("post_id") == F.col("stale_post")) & F.col("comment_id").isNull(), "left_anti").select(*staged.columns)


def apply_batches(target: DataFrame, staged: DataFrame, order_col: str = "run_date",
                  check_keys: bool = True) -> DataFrame:
    """Apply every batch of ``staged`` in ``order_col`` order, in one pass.

    The result equals merging the batches one by one with ``consolidate``, and has
    the batches' columns.
    """
    if check_keys:
        require_unique_keys(staged, KEY + [order_col])
    rows = with_runs(staged, F.col(order_col)).drop(order_col)
    return merge_runs(with_runs(target, F.lit(ORIGIN)), rows).drop(FIRST_RUN, LAST_RUN)


def changes(history: DataFrame, staged: DataFrame) -> DataFrame:
    """What each run date of ``staged`` changes when its batches are merged in order.

    One row for each run date and key that is new (``change`` is 'insert') or has
    another value than before ('update'), with all columns as they are afterwards.
    ``changed_columns`` names what an update changed, and ``old`` holds the row before
    it. Only the stored rows whose keys recur in ``staged`` are shuffled. A key that
    occurs twice in a run date raises DuplicateKeyError.
    """
    require_unique_keys(staged, KEY + ["run_date"])
    columns = [c for c in staged.columns if c != "run_date"]
    history = sync_schema(history, staged.drop("run_date").schema)
    comments = staged.where(F.col("comment_id").isNotNull())
    # a placeholder enters only with the first batch of a post that the history lacks
    first = staged.groupBy("post_id").agg(F.min("run_date").alias("run_date"))
    unseen = first.join(known_posts(history, first), "post_id", "left_anti")
    placeholders = staged.where(F.col("comment_id").isNull()).join(unseen, ["post_id", "run_date"], "left_semi")
    before = history.join(comments.select(*KEY).distinct(), KEY, "left_semi").withColumn("run_date", F.lit(ORIGIN))
    by_run = Window.partitionBy(*KEY).orderBy("run_date")
    versions = (before.unionByName(comments).unionByName(placeholders)
                .withColumn("old", F.lag(F.struct(*columns)).over(by_run)).where(F.col("run_date") > F.lit(ORIGIN)))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c))
                                        for c in columns if c not in KEY]))
    is_new = F.col("old").isNull()
    return (versions.withColumn("changed", changed).where(is_new | (F.size("changed") > 0))
            .select("run_date", F.when(is_new, "insert").otherwise("update").alias("change"),
                    F.when(~is_new, F.array_join("changed", ",")).alias("changed_columns"), *columns, "old"))


def drop_stale_placeholders(history: DataFrame) -> DataFrame:
    """Remove placeholder rows of posts that also have comment rows."""
    commented = history.where(F.col("comment_id").isNotNull()).select("post_id").distinct()
    stale = history.where(F.col("comment_id").isNull()).join(commented, "post_id", "left_anti")
    return history.where(F.col("comment_id").isNotNull()).unionByName(stale)
