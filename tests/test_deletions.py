"""Purging deleted items, recovering missed ones, and counting closed days."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from threadline import schemas
from threadline.operators.merge import KEY
from threadline.operators.versions import latest_comments
from threadline.plans import collection, recovery
from threadline.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recovery(spark, data_dir, scale, tmp_path):
    folder = f"{data_dir}/{scale}"
    rows = recovery.recover_missed_items(spark, folder).toPandas()
    assert not rows.duplicated(KEY).any()
    missed = collection.exported_items(spark, folder).where("kept is null").toPandas()
    comments = latest_comments(tables.read_comment_dumps(spark, folder), ["post_id", "score"]).toPandas().set_index("id")
    posts = set(tables.read_post_dumps(spark, folder).toPandas().id)
    found = [c for c in missed[missed.kind == "comment"].id if comments.post_id[c] in posts]
    answered = {comments.post_id[c] for c in found}
    silent = {p for p in missed[missed.kind == "post"].id if p not in answered}
    got = rows[rows.comment_id.notna()]
    assert sorted(got.comment_id) == sorted(found)
    assert set(rows[rows.comment_id.isna()].post_id) == silent
    replies = {r.id: r.num_replies for r in collection.count_replies(spark, folder).collect()}
    assert all(replies[r.comment_id] == r.comment_num_replies for r in got.itertuples())
