"""Merging staged batches: the edge-case table, schema sync, replay order,
idempotence and the streaming variant."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from threadline import schemas
from threadline.operators import merge
from threadline.operators.quality import ChecksumError
from threadline.plans import staging, transform
from threadline.plans.transform import HistoryStore, consolidate_batches
from threadline.sources import tables


def _rows(spark, spec, run_date=None):
    """History rows from (post_id, comment_id, score); other columns NULL."""
    base = {f.name: None for f in schemas.HISTORY.fields}
    out = []
    for post_id, comment_id, score in spec:
        r = dict(base, post_id=post_id, comment_id=comment_id, score=score, community="c",
                 post_sentiment_label="neutral")
        out.append(tuple(r[f.name] for f in schemas.HISTORY.fields))
    df = spark.createDataFrame(out, schemas.HISTORY)
    if run_date is not None:
        df = df.withColumn("run_date", F.lit(run_date).cast("date"))
    return df


def _order(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _sorted(rows):
    return sorted(rows, key=_order)


def _keyed(df):
    return _sorted((r.post_id, r.comment_id, r.score) for r in df.select("post_id", "comment_id", "score").collect())


def test_merge_edge_cases(spark):
    target = _rows(spark, [("p1", "c1", 1), ("p1", "c2", 1), ("p2", None, 1), ("p3", None, 1), ("p9", "c9", 1)])
    batch = _rows(spark, [("p1", "c1", 2), ("p1", "c3", 2), ("p2", None, 2), ("p3", "c4", 2), ("p4", None, 2)])
    got = _keyed(merge.consolidate(target, batch))
    assert got == _sorted([("p1", "c1", 2), ("p1", "c2", 1), ("p1", "c3", 2), ("p2", None, 1),
                          ("p3", None, 1), ("p3", "c4", 2), ("p4", None, 2), ("p9", "c9", 1)])


def test_merge_twice_equals_once(spark):
    target = _rows(spark, [("p1", "c1", 1), ("p2", None, 1)])
    batch = _rows(spark, [("p1", "c1", 2), ("p5", None, 2), ("p2", "c7", 3)])
    once = merge.consolidate(target, batch)
    assert _keyed(merge.consolidate(once, batch)) == _keyed(once)


def test_duplicate_batch_keys_raise(spark):
    target = _rows(spark, [("p1", "c1", 1)])
    batch = _rows(spark, [("p7", None, 1), ("p7", None, 2)])
    with pytest.raises(merge.DuplicateKeyError):
        merge.consolidate(target, batch)


def test_plain_upsert_never_matches_null_keys(spark):
    target = _rows(spark, [("p2", None, 1), ("p1", "c1", 1)])
    source = _rows(spark, [("p2", None, 2), ("p1", "c1", 2)])
    got = _keyed(merge.upsert(target, source, schemas.HISTORY_KEY, null_safe=False))
    assert got == _sorted([("p2", None, 1), ("p2", None, 2), ("p1", "c1", 2)])


def test_sync_schema_adds_drops_and_casts(spark):
    target = spark.createDataFrame([("k1", 1, "x")], "k string, a int, b string")
    source = spark.createDataFrame([], "k string, a bigint, c double")
    got = merge.sync_schema(target, source.schema)
    assert got.dtypes == [("k", "string"), ("a", "bigint"), ("c", "double")]
    assert got.first().asDict() == {"k": "k1", "a": 1, "c": None}


def _fold(spark, target, staged):
    """Apply the batches one by one, oldest first."""
    dates = sorted(r.run_date for r in staged.select("run_date").distinct().collect())
    table = target
    for d in dates:
        batch = staged.where(F.col("run_date") == F.lit(d)).drop("run_date")
        table = merge.consolidate(table, batch).checkpoint()
    return table


def test_replay_order_matters_and_equals_fold(spark):
    target = _rows(spark, [("p1", "c1", 1)])
    staged = (_rows(spark, [("p5", None, 1), ("p6", "c8", 1)], dt.date(2024, 3, 12))
              .unionByName(_rows(spark, [("p5", None, 2), ("p6", None, 2), ("p6", "c8", 3)], dt.date(2024, 3, 13)))
              .unionByName(_rows(spark, [("p7", "c9", 1)], dt.date(2024, 3, 13))))
    got = _keyed(merge.apply_batches(target, staged))
    assert got == _keyed(_fold(spark, target, staged))
    assert ("p5", None, 1) in got and ("p6", None, 2) not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_of_staged_rows_equals_fold(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    history, staged = tables.read_history(spark, folder), tables.read_staged(spark, folder)
    got = staging.replay_staging_batches(spark, folder)
    want = _fold(spark, history, staged)
    cols = [f.name for f in schemas.HISTORY.fields]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_replaying_applied_batch_changes_nothing(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    store = HistoryStore(spark, str(tmp_path / "history"), initial=tables.read_history(spark, folder))
    staged = tables.read_staged(spark, folder)
    first = consolidate_batches(store, staged).checkpoint()
    again = consolidate_batches(store, staged.where(F.col("run_date") == F.lit(dt.date(2024, 3, 12))))
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_partitioned_history_touches_only_batch_days(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    store = HistoryStore(spark, str(tmp_path / "history"), initial=tables.read_history(spark, folder))
    staged = tables.read_staged(spark, folder)
    days = sorted(r.run_date for r in staged.select("run_date").distinct().collect())
    # one batch at a time, as a daily job would run
    for d in days:
        consolidate_batches(store, staged.where(F.col("run_date") == F.lit(d)))
    got = store.read()
    want = staging.replay_staging_batches(spark, folder)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_split_and_reversed_arrivals_equal_replay(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    staged = tables.read_staged(spark, folder)
    want = staging.replay_staging_batches(spark, folder).checkpoint()
    half = F.pmod(F.xxhash64("post_id", "comment_id"), F.lit(2)) == 0
    late = F.col("run_date") > F.lit(dt.date(2024, 3, 20))
    store = HistoryStore(spark, str(tmp_path / "history"), initial=tables.read_history(spark, folder))
    for part in (half & late, half & ~late, ~half & late, ~half & ~late, half & late):
        consolidate_batches(store, staged.where(part))
    got = store.read()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_second_run_on_a_date_reaches_the_history(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history"))
    day = dt.date(2024, 3, 12)
    consolidate_batches(store, _rows(spark, [("p1", "c1", 1), ("p2", None, 1)], day))
    consolidate_batches(store, _rows(spark, [("p1", "c1", 2), ("p1", "c2", 2)], day))
    assert _keyed(store.read()) == _sorted([("p1", "c1", 2), ("p1", "c2", 2), ("p2", None, 1)])


def test_failed_write_leaves_the_history_readable(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history"))
    consolidate_batches(store, _rows(spark, [("p1", "c1", 1)], dt.date(2024, 3, 12)))
    broken = store.read_runs().withColumn("title", F.raise_error(F.lit("write failed")).cast("string"))
    with pytest.raises(Exception):
        store.publish(broken)
    assert _keyed(store.read()) == [("p1", "c1", 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_feed_lists_what_each_run_date_changes(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    names = schemas.HISTORY.names
    table = {(r.post_id, r.comment_id): tuple(r[c] for c in names) for r in tables.read_history(spark, folder).collect()}
    want, batches = {}, {}
    for r in tables.read_staged(spark, folder).collect():
        batches.setdefault(r.run_date, []).append(r)
    for day, rows in sorted(batches.items()):
        posts = {post for post, _ in table}
        for r in rows:
            key, new = (r.post_id, r.comment_id), tuple(r[c] for c in names)
            if r.comment_id is None and r.post_id in posts:
                continue
            old = table.get(key)
            if new != old:
                changed = old and ",".join(c for c, a, b in zip(names, old, new) if a != b)
                want[(day, *key)] = (changed, old and old[names.index("score")], new)
            table[key] = new
    feed = staging.history_change_feed(spark, folder).collect()
    assert {(r.run_date, r.post_id, r.comment_id): (r.changed_columns, r.old_score, tuple(r[c] for c in names)) for r in feed} == want
    assert len(feed) == len(want) and all((r.change == "insert") == (r.changed_columns is None) for r in feed)
