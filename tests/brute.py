"""Plain pandas statements of the collection rules, run on small tables to
check the Spark jobs row by row."""

from __future__ import annotations

import pandas as pd

DAY = pd.Timedelta(days=1)


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def epoch(ts: pd.Timestamp) -> float:
    return (ts.value // 1000) / 1e6


def from_epoch_exact(x: float) -> pd.Timestamp:
    return pd.Timestamp(int(round(x * 1e6)), unit="us", tz="UTC")


def run_once(listing: pd.DataFrame, comments: pd.DataFrame, run: pd.Timestamp, old: dict | None,
             k: int = 50, lookback_days: float = 2, refresh_days: float = 0, items: set | None = None):
    """One community's run: returns (start, mark, total_posts, total_comments).

    The kept (kind, id) pairs are added to ``items``.
    """
    if old is None:
        start = run - lookback_days * DAY
    elif old["pipeline_run_date"].date() == run.date():
        start = old["extraction_start_date"]
    else:
        start = old["extraction_end_date"]
        if pd.isna(start):
            start = run - lookback_days * DAY
    start = start - refresh_days * DAY
    end = run.normalize()
    lo, hi = epoch(start), epoch(end)
    top = listing.drop_duplicates(["fetched_at", "id"]).sort_values(["listing_pos", "id"]).head(k)
    kept = top[(top.created_utc > lo) & (top.created_utc < hi)]
    cm = comments[comments.post_id.isin(set(kept.id)) & (comments.fetched_at <= run)]
    cm = cm.sort_values("fetched_at").drop_duplicates("id", keep="last")
    cm = cm[(cm.created_utc > lo) & (cm.created_utc < hi)]
    if items is not None:
        items |= {("post", i) for i in kept.id} | {("comment", i) for i in cm.id}
    old_mark = None if old is None else old["extraction_end_date"]
    if len(kept):
        mark = from_epoch_exact(kept.created_utc.max())
        if refresh_days and old_mark is not None and not pd.isna(old_mark):
            mark = max(mark, old_mark)
    else:
        mark = old_mark
    return start, mark, kept.id.nunique(), cm.id.nunique()


def incremental_state(folder: str, run: pd.Timestamp, k: int = 50, refresh_days: float = 0,
                      after: dict | None = None) -> dict:
    """community -> (run, start, mark, posts, comments) after one run.

    ``after`` holds backfilled runs, whose last states replace the stored ones.
    """
    posts, comments, state = read(folder, "post_dumps"), read(folder, "comment_dumps"), read(folder, "extract_state")
    p = posts[posts.fetched_at <= run]
    latest = p.groupby("community").fetched_at.max().reset_index()
    listing = p.merge(latest, on=["community", "fetched_at"])
    out = {}
    stored = {r.community: r._asdict() for r in state.itertuples(index=False)}
    for (c, ts), (start, mark, n_p, n_c) in sorted((after or {}).items()):
        stored[c] = {"pipeline_run_date": ts, "extraction_start_date": start, "extraction_end_date": mark,
                     "total_posts": n_p, "total_comments": n_c}
    for c in set(stored) | set(listing.community):
        old = stored.get(c)
        lst = listing[listing.community == c]
        if lst.empty:
            out[c] = (old["pipeline_run_date"], old["extraction_start_date"], old["extraction_end_date"],
                      old["total_posts"], old["total_comments"])
            continue
        start, mark, n_p, n_c = run_once(lst, comments, run, old, k, refresh_days=refresh_days)
        out[c] = (run, start, mark, n_p, n_c)
    return out


def backfill_runs(folder: str, k: int = 50, before: pd.Timestamp | None = None, items: set | None = None) -> dict:
    """(community, run_ts) -> (start, mark, posts, comments) for every replayed run."""
    posts, comments, state = read(folder, "post_dumps"), read(folder, "comment_dumps"), read(folder, "extract_state")
    stored = {r.community: r._asdict() for r in state.itertuples(index=False)}
    out = {}
    if before is not None:
        posts = posts[posts.fetched_at < before]
    for c, rows in posts.groupby("community"):
        old = stored.get(c)
        runs = sorted(rows.fetched_at.unique())
        if old is not None:
            runs = [r for r in runs if r > old["pipeline_run_date"]]
        for run in runs:
            run = pd.Timestamp(run)
            lst = rows[rows.fetched_at == run]
            start, mark, n_p, n_c = run_once(lst, comments, run, old, k, items=items)
            out[(c, run)] = (start, mark, n_p, n_c)
            old = {"pipeline_run_date": run, "extraction_start_date": start, "extraction_end_date": mark}
    return out
