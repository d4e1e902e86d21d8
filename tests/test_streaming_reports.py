"""Streaming jobs equal their batch statements; approximate reports stay
inside their error bounds; the daily run stages what it collected."""

import collections
import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from threadline.plans import collection, reporting, staging


def _day(created):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=math.floor(created))).date()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_authors_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {r.day: r.authors for r in reporting.approx_daily_distinct_authors(spark, folder).collect()}
    pdf = pd.read_parquet(f"{folder}/comment_dumps.parquet").sort_values("fetched_at")
    latest = pdf.drop_duplicates("id", keep="last")
    exact = collections.defaultdict(set)
    for a, c in zip(latest.author, latest.created_utc):
        exact[_day(c)]
        if a is not None:
            exact[_day(c)].add(a)
    assert set(got) == set(exact)
    for d, authors in exact.items():
        assert abs(got[d] - len(authors)) <= 0.05 * len(authors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_score_quantiles_rank_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {r.community: (r.p50, r.p90, r.p99) for r in reporting.approx_score_quantiles(spark, folder).collect()}
    pdf = pd.read_parquet(f"{folder}/comment_dumps.parquet").sort_values("fetched_at")
    latest = pdf.drop_duplicates("id", keep="last")
    latest = latest[latest.score.notna()]
    for c, rows in latest.groupby("community"):
        vals = sorted(int(v) for v in rows.score)
        n = len(vals)
        for q, v in zip((0.5, 0.9, 0.99), got[c]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_daily_run_stages_what_it_collected(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    staged = staging.daily_run(spark, folder)
    state = {r.community: r for r in collection.incremental_ingest(spark, folder).collect()}
    per_community = {r.community: r.n for r in
                     staged.groupBy("community").agg(F.count_distinct("post_id").alias("n")).collect()}
    for c, r in state.items():
        if r.pipeline_run_date == dt.datetime(2024, 3, 20, 6, 30):
            assert per_community.get(c, 0) == r.total_posts
    assert staged.groupBy("post_id", "comment_id").count().where("count > 1").count() == 0
