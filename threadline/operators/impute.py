"""Upper medians and median imputation for numeric columns.

The upper median of n values (NULL and NaN excluded, every row counted) is
the element at zero-based position floor(n/2) of the sorted values: 1,2,3,4
gives 3 and 1,2,3 gives 2.

An exact median needs the value at a given rank. Collecting or globally
sorting a column does not scale, and Spark's exact percentile keeps a map of
every distinct value of a column in one task. ``upper_medians`` instead
narrows the rank down with bounded aggregates: approximate quantiles of the
values still in play give bucket boundaries, one grouped count per bucket
finds the bucket that holds the rank, and the search continues inside it.
Each boundary value forms its own bucket, so every round strictly shrinks the
candidates; once at most ``max_candidates`` values remain they are collected
and the answer is read off. All columns are searched together, one scan per
round, and only per-bucket counts or the bounded candidates reach the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_CANDIDATES = 100_000
BUCKETS = 512


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the given numeric columns in order (default: every numeric column)."""
    return df.select(*(list(columns) if columns else numeric_columns(df)))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) pairs of the non-missing values of ``columns``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns]))
    vals = df.select(pairs.alias("p")).select("p.column", "p.value")
    return vals.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _in_range(lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("value") > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("value") < F.lit(hi))
    return cond


def upper_medians(df: DataFrame, columns: Sequence[str], max_candidates: int = MAX_CANDIDATES,
                  buckets: int = BUCKETS) -> dict[str, float | None]:
    """Exact upper median of each column (None for a column without values)."""
    columns = list(columns)
    vals = _long_values(df, columns)
    counts = {r["column"]: int(r["n"]) for r in
              vals.groupBy("column").agg(F.count("*").alias("n")).collect()}
    result: dict[str, float | None] = {c: None for c in columns}
    # Per column: (rank still to find within the range, lo, hi, values in range);
    # the range is the open interval (lo, hi), None meaning unbounded.
    todo = {c: (counts[c] // 2, None, None, counts[c]) for c in columns if counts.get(c, 0) > 0}
    while todo:
        small = {c: s for c, s in todo.items() if s[3] <= max_candidates}
        for c, (rank, lo, hi, _) in small.items():
            picked = (vals.where((F.col("column") == c) & _in_range(lo, hi))
                      .select("value").orderBy("value").offset(rank).limit(1).collect())
            result[c] = picked[0]["value"]
            del todo[c]
        if not todo:
            break
        in_play = None
        for c, (rank, lo, hi, _) in todo.items():
            cond = (F.col("column") == c) & _in_range(lo, hi)
            in_play = cond if in_play is None else in_play | cond
        live = vals.where(in_play)
        probs = [i / buckets for i in range(1, buckets)]
        bounds = {r["column"]: sorted(set(r["q"])) for r in live.groupBy("column").agg(
            F.percentile_approx("value", probs, 10 * buckets).alias("q")).collect()}
        bounds_map = F.create_map(*[x for c in todo for x in
                                    (F.lit(c), F.array(*[F.lit(float(b)) for b in bounds[c]]))])
        b = F.element_at(bounds_map, F.col("column"))
        below = F.size(F.filter(b, lambda x: x < F.col("value")))
        idx = below * 2 + F.when(F.array_contains(b, F.col("value")), 1).otherwise(0)
        stats = live.groupBy("column", idx.alias("bucket")).agg(
            F.count("*").alias("n"), F.min("value").alias("lo_v"), F.max("value").alias("hi_v"))
        per_col: dict[str, list] = {}
        for r in stats.collect():
            per_col.setdefault(r["column"], []).append(r)
        for c in list(todo):
            rank, lo, hi, _ = todo[c]
            seen = 0
            for r in sorted(per_col[c], key=lambda r: r["bucket"]):
                if rank < seen + r["n"]:
                    if r["lo_v"] == r["hi_v"]:
                        result[c] = r["lo_v"]
                        del todo[c]
                    else:
                        j = r["bucket"] // 2
                        new_lo = bounds[c][j - 1] if j >= 1 else lo
                        new_hi = bounds[c][j] if j < len(bounds[c]) else hi
                        todo[c] = (rank - seen, new_lo, new_hi, int(r["n"]))
                    break
                seen += r["n"]
    return result


def impute_with(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace NULL and NaN in each column with its fill value (cast to the
    column's type); columns whose fill is None stay as they are."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        value = fills.get(name)
        if name not in fills or value is None:
            out.append(F.col(name))
            continue
        dt = types[name]
        missing = F.col(name).isNull()
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(name)
        out.append(F.when(missing, F.lit(value).cast(dt)).otherwise(F.col(name)).alias(name))
    return df.select(*out)


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill each numeric column's missing values with its upper median."""
    cols = list(columns) if columns else numeric_columns(df)
    return impute_with(df, upper_medians(df, cols))
