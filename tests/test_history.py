"""Versions of the history: concurrent writers, expiry, revisions of daily figures."""

import contextlib
import datetime as dt
import io
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from threadline.operators import merge
from threadline.plans import reporting
from threadline.plans.transform import HistoryStore, consolidate_batches
from threadline.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merges_that_cross_each_other(spark, folder, tmp_path, monkeypatch):
    """A second writer merges while the first is writing; neither loses rows."""
    staged, initial = tables.read_staged(spark, folder), tables.read_history(spark, folder)
    one, two = (HistoryStore(spark, str(tmp_path / "h"), initial=initial) for _ in range(2))
    halves = [staged.where(F.crc32(F.col("post_id").cast("binary")) % 2 == i) for i in (0, 1)]
    attempts, publish = [], HistoryStore.publish

    def crossed(store, *args, **kwargs):
        if store is one:
            attempts.append(1)
            if len(attempts) == 1:
                consolidate_batches(two, halves[1])
        return publish(store, *args, **kwargs)

    monkeypatch.setattr(HistoryStore, "publish", crossed)
    merged = consolidate_batches(one, halves[0])
    assert len(attempts) == 2
    assert _rows(merged) == _rows(merge.apply_batches(initial, staged))


def test_small_batches_do_not_shuffle_the_history(spark, folder, tmp_path):
    tables.read_history(spark, folder).write.parquet(str(tmp_path / "stored"))
    stored = merge.with_runs(spark.read.parquet(str(tmp_path / "stored")), F.lit(merge.ORIGIN))
    batch = merge.with_runs(tables.read_staged(spark, folder).where("run_date = '2024-03-12'"), F.col("run_date")).drop("run_date")
    written = []

    def settle(df):
        written.append(str(tmp_path / f"s{len(written)}"))
        df.write.parquet(written[-1])
        return spark.read.parquet(written[-1])

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        merge.merge_runs(stored, batch, settle).explain()
    assert "BroadcastHashJoin" in out.getvalue() and "Exchange hashpartitioning" not in out.getvalue()


def test_rolling_authors(spark, folder):
    got = reporting.rolling_active_authors(spark, folder)
    item = "SELECT id, community, author, created_utc FROM '{}' QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"
    exact = duckdb.sql(f"""
        WITH i AS (SELECT DISTINCT community, author, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day
                   FROM ({item.format(folder + '/post_dumps.parquet')} UNION ALL {item.format(folder + '/comment_dumps.parquet')}) WHERE author IS NOT NULL),
        d AS (SELECT community, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM i GROUP BY 1)
        SELECT d.community, d.day, count(DISTINCT CASE WHEN i.day = d.day THEN author END), count(DISTINCT CASE WHEN i.day > d.day - 7 THEN author END), count(DISTINCT author)
        FROM d LEFT JOIN i ON i.community = d.community AND i.day BETWEEN d.day - 27 AND d.day GROUP BY ALL""").fetchall()
    got = {(r.community, r.day): tuple(r)[2:] for r in got.collect()}
    assert got.keys() == {r[:2] for r in exact}
    assert all(abs(a - b) <= 0.05 * b for r in exact for a, b in zip(got[r[:2]], r[2:]))
