"""Collection runs agree with a plain pandas statement of the rules."""

import datetime as dt

import pandas as pd
import pytest

import brute
from threadline.plans import backfill, collection
from threadline.sources import landing, tables
from threadline.sources.state import RunStateStore

UTC = dt.timezone.utc


def _ts(x):
    if x is None or (not isinstance(x, dt.datetime) and pd.isna(x)):
        return None
    t = pd.Timestamp(x)
    return (t.tz_convert("UTC") if t.tzinfo else t.tz_localize("UTC")).isoformat()


def _spark_state(df):
    return {r["community"]: (_ts(r["pipeline_run_date"]), _ts(r["extraction_start_date"]),
                             _ts(r["extraction_end_date"]), r["total_posts"], r["total_comments"])
            for r in df.collect()}


def _brute_state(d):
    return {c: (_ts(a), _ts(b), _ts(m), int(p), int(n)) for c, (a, b, m, p, n) in d.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run_ts", ["2024-03-20 06:30:00", "2024-03-21 05:00:00", "2024-02-14 23:00:00"])
def test_incremental_ingest_matches_rules(spark, data_dir, scale, run_ts):
    folder = f"{data_dir}/{scale}"
    run = pd.Timestamp(run_ts, tz="UTC")
    got = _spark_state(collection.incremental_ingest(spark, folder, run.to_pydatetime()))
    assert got == _brute_state(brute.incremental_state(folder, run))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_window_ingest_matches_rules(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    run = pd.Timestamp("2024-03-20 06:30:00", tz="UTC")
    got = _spark_state(collection.refresh_window_ingest(spark, folder, run.to_pydatetime()))
    assert got == _brute_state(brute.incremental_state(folder, run, refresh_days=1))


def _log(df):
    return {(r["community"], _ts(r["run_ts"])): (_ts(r["extraction_start_date"]), _ts(r["extraction_end_date"]),
                                                 r["total_posts"], r["total_comments"]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_matches_run_by_run(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = {(c, _ts(t)): (_ts(s), _ts(m), int(p), int(n))
            for (c, t), (s, m, p, n) in brute.backfill_runs(folder).items()}
    assert _log(collection.ingest_backfill(spark, folder)) == want


def test_stopped_backfill_resumes_and_hands_its_state_over(spark, data_dir, tmp_path, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    posts, comments = tables.read_post_dumps(spark, folder), tables.read_comment_dumps(spark, folder)

    def run(name):
        store = RunStateStore(spark, f"{tmp_path}/{name}/state")
        if not store.exists():
            store.initialise(tables.read_extract_state(spark, folder))
        log = backfill.RunLog(spark, f"{tmp_path}/{name}/log")
        backfill.backfill(spark, posts, comments, store, log, f"{tmp_path}/{name}/landing", runs_per_step=40)
        return log, store

    def landed(name):
        return [landing.read_landing(spark, f"{tmp_path}/{name}/landing", kind) for kind in ("post", "comment")]

    log, store = run("whole")
    append, steps = backfill.RunLog.append, []

    def stopping(self, rows):
        steps.append(1)
        if len(steps) == 2:
            raise InterruptedError
        append(self, rows)

    monkeypatch.setattr(backfill.RunLog, "append", stopping)
    with pytest.raises(InterruptedError):
        run("stopped")
    resumed_log, resumed_store = run("stopped")
    assert _log(resumed_log.read()) == _log(log.read())
    assert _spark_state(resumed_store.read()) == _spark_state(store.read())
    last = {c: (t, *v) for (c, t), v in sorted(_log(log.read()).items())}
    assert last.items() <= _spark_state(store.read()).items()
    for got, want in zip(landed("stopped"), landed("whole")):
        assert got.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_run_continues_from_the_backfill(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    runs = brute.backfill_runs(folder, before=pd.Timestamp(collection.CUTOFF))
    want = brute.incremental_state(folder, pd.Timestamp(collection.HANDOVER_RUN), after=runs)
    assert _spark_state(collection.backfill_handover(spark, folder)) == _brute_state(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_coverage_counts_kept_and_missed_items(spark, data_dir, scale):
    folder, items, want = f"{data_dir}/{scale}", set(), {}
    brute.backfill_runs(folder, items=items)
    marks = brute.read(folder, "extract_state").set_index("community").extraction_end_date
    for kind in ("post", "comment"):
        rows = brute.read(folder, f"{kind}_dumps").sort_values("fetched_at").drop_duplicates("id", keep="last")
        for r in rows.itertuples():
            if r.community not in marks or r.created_utc > brute.epoch(marks[r.community]):
                counts = want.setdefault((kind, r.community, pd.Timestamp(r.created_utc // 1, unit="s").date()), [0, 0, 0])
                counts[0] += 1
                counts[1 if (kind, r.id) in items else 2] += 1
    got = {(r.kind, r.community, r.day): [r.exported, r.collected, r.missed]
           for r in collection.collection_coverage(spark, folder).collect()}
    assert got == want and sum(c for _, c, _ in want.values()) and sum(m for *_, m in want.values())
