"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["post_dumps", "comment_dumps", "extract_state", "thread_history", "staging_rows",
          "sentiment_lexicon", "passengers"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 5)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 5)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _norm_row(row) -> tuple:
    return tuple(_norm_value(x) for x in row)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None):
    """Assert the Spark result equals the DuckDB result as a multiset of rows."""
    cols = columns or spark_df.columns
    got = [_norm_row(r) for r in spark_df.select(*cols).collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    want = [_norm_row([r[i] for i in idx]) for r in cur.fetchall()]
    got_sorted, want_sorted = sorted(got, key=_key), sorted(want, key=_key)
    if got_sorted != want_sorted:
        extra = [r for r in got_sorted if r not in want_sorted][:5]
        missing = [r for r in want_sorted if r not in got_sorted][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected;\n"
                             f"unexpected {extra}\nmissing {missing}")
