"""Sinks and stores: partition replacement, atomic versions, file round trips,
and the publishing gate."""

import contextlib
import datetime as dt
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from threadline import schemas
from threadline.plans import collection, staging
from threadline.plans.ingest import land_exports, landed_partition_counts
from threadline.sources import dated, files, landing, tables
from threadline.sources.versioned import VersionedTable


def test_landing_replaces_only_written_partitions(spark, tmp_path):
    root = str(tmp_path / "landing")
    day1 = spark.createDataFrame([("a", "x", dt.date(2024, 1, 1)), ("b", "x", dt.date(2024, 1, 2))],
                                 "id string, community string, run_date date")
    landing.write_landing(day1, root, "post")
    rerun = spark.createDataFrame([("c", "x", dt.date(2024, 1, 2))], "id string, community string, run_date date")
    landing.write_landing(rerun, root, "post")
    back = landing.read_landing(spark, root, "post", spark.createDataFrame([], "id string").schema)
    assert sorted((r.id, r.run_date) for r in back.collect()) == [("a", dt.date(2024, 1, 1)),
                                                                  ("c", dt.date(2024, 1, 2))]


def test_scan_daily_prunes_to_one_partition(spark, data_dir, tmp_path):
    root = str(tmp_path / "landing")
    land_exports(spark, tables.read_post_dumps(spark, f"{data_dir}/sf0.001"),
                 tables.read_comment_dumps(spark, f"{data_dir}/sf0.001"), root)
    assert landing.scan_daily(spark, root, "post", dt.date(2024, 2, 15), "no such community").isEmpty()
    day = landing.read_landing(spark, root, "post").where("community = 'kettle_lore'").agg({"run_date": "max"}).first()[0]
    df = landing.scan_daily(spark, root, "post", day, "kettle_lore")
    assert df.count() and all(f"/community=kettle_lore/run_date={day}/" in f for f in df.inputFiles())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and "run_date" in filters[0] and "kettle_lore" in filters[0]
    counts = landed_partition_counts(spark, root)
    assert counts.where("kind = 'post'").count() > 0


def test_versioned_table_keeps_old_version_on_failure(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), {"data": spark.createDataFrame([], "x int").schema})
    table.publish({"data": spark.createDataFrame([(1,)], "x int")})
    bad = spark.createDataFrame([(2,)], "x int").select(
        F.when(F.col("x") == 2, F.raise_error("write failed")).otherwise(F.col("x")).cast("int").alias("x"))
    with pytest.raises(Exception):
        table.publish({"data": bad})
    assert [r.x for r in table.read("data").collect()] == [1]
    table.publish({"data": spark.createDataFrame([(3,)], "x int")})
    assert [r.x for r in table.read("data").collect()] == [3]


def test_parquet_round_trip_refuses_existing_path(spark, data_dir, tmp_path):
    df = tables.read_passengers(spark, f"{data_dir}/odd")
    path = str(tmp_path / "p")
    back = files.parquet_round_trip(spark, df, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with pytest.raises(FileExistsError):
        files.parquet_round_trip(spark, df, path)
    assert spark.read.parquet(path).count() == df.count()


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up passenger names with commas, quotes and a line break
    rows = [(1, 'Smith, Mr. "Jack"', 1.5, None), (2, "Line\nbreak, here", float("nan"), ""),
            (3, None, None, "C1")]
    df = spark.createDataFrame(rows, "PassengerId bigint, Name string, Fare double, Cabin string")
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    got = sorted(back.collect(), key=lambda r: r.PassengerId)
    assert got[0].Name == 'Smith, Mr. "Jack"' and got[0].Cabin is None
    assert got[1].Name == "Line\nbreak, here" and got[1].Fare != got[1].Fare
    assert got[2].Name is None and got[2].Fare is None
    inferred = files.read_csv(spark, path)
    assert dict(inferred.dtypes)["PassengerId"] == "bigint"


def test_gated_publish_and_write_daily_landing_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    row = staging.gated_publish(spark, folder).first()
    assert row.passed is True and row.rows_written == staging.daily_transform_job(spark, folder).count()
    assert collection.write_daily_landing(spark, folder).count() > 0


def test_json_exports_and_thread_records(spark, tmp_path):
    # made-up export records, with ids that look numeric
    posts_path, thread_path = tmp_path / "posts.jsonl", tmp_path / "threads.jsonl"
    posts_path.write_text('{"id": "0012", "title": "t", "score": 3, "created_utc": 1.5, "edited": false, '
                          '"community": "x", "listing_pos": 1, "fetched_at": "2024-01-01T06:00:00Z"}\n'
                          '{"id": "1e5", "edited": 1704153600.0, "community": "x", "listing_pos": 2}\n')
    posts = tables.read_exports(spark, str(posts_path), "post", "json")
    got = {r.id: r.edited for r in posts.collect()}
    assert got == {"0012": "false", "1e5": "1704153600.0"}
    assert dict(posts.dtypes)["id"] == "string"
    thread_path.write_text(
        '{"id": "p1", "community": "x", "fetched_at": "2024-01-01T06:00:00Z", "comments": ['
        '{"id": "c1", "parent_id": "t3_p1", "body": "hi"}, {"id": "c2", "parent_id": "t1_c1"}]}\n'
        '{"id": "p2", "community": "x", "fetched_at": "2024-01-01T06:00:00Z", "comments": []}\n')
    p, c = tables.read_thread_records(spark, str(thread_path))
    assert sorted(r.id for r in p.collect()) == ["p1", "p2"]
    assert sorted((r.id, r.post_id, r.community) for r in c.collect()) == [("c1", "p1", "x"), ("c2", "p1", "x")]
    assert c.columns == [f.name for f in schemas.RAW_COMMENTS.fields]


def test_csv_keeps_white_space_and_empty_text(spark, tmp_path):
    rows = spark.createDataFrame([(" lead", 1), ("trail ", 2), (" a, b ", 3), ("two\nlines", 4), (None, 5), ("", 6)], "x string, n int")
    files.write_csv(rows, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), rows.schema)
    assert sorted(back.collect(), key=lambda r: r.n) == rows.collect()


def test_csv_lines_are_read_apart_without_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([("a,b", None), ("", 2), (None, 3)], "x string, n int")
    files.write_csv(rows, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), rows.schema, line_breaks=False)
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()


def test_catalog_tables_are_replaced(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    days = [r.run_date for r in tables.read_staged(spark, folder).groupBy("run_date").count().orderBy(F.desc("count"), "run_date").take(2)]
    for day in days:
        for row in staging.overwrite_staging_table(spark, folder, day).collect():
            table = spark.table(f"threadline_staging.`{row.table_name}`")
            assert [r.run_date for r in table.select("run_date").distinct().collect()] == [day]
            assert table.count() == row.rows and table.columns == schemas.STAGED.names


def test_rerun_replaces_its_whole_run_date(spark, tmp_path):
    root, day, kind = str(tmp_path / "landing"), dt.date(2024, 1, 2), "id string, community string, run_date date"
    landing.write_landing(spark.createDataFrame([("a", "x", day), ("b", "y", day), ("c", "y", dt.date(2024, 1, 1))], kind), root, "post", [day])
    landing.write_landing(spark.createDataFrame([("d", "x", day)], kind), root, "post", [day])
    back = landing.read_landing(spark, root, "post", spark.createDataFrame([], "id string").schema)
    assert sorted(r.id for r in back.collect()) == ["c", "d"]


def test_missing_table_counts_as_empty(spark, data_dir):
    found = staging.check_not_empty(spark, f"{data_dir}/sf0.001", ("post_dumps", "absent"))
    assert {r.name: r.passed for r in found.collect()} == {"post_dumps": True, "absent": False}


def test_dated_archive_takes_community_and_date_from_paths(spark, tmp_path):
    archive, target = str(tmp_path / "archive"), str(tmp_path / "landing")
    post = dict.fromkeys(schemas.POST_FIELDS) | {"id": "0012", "author": "None", "created_utc": 1.25}
    for community in ("tea+milk %41", "plain"):
        folder = tmp_path / "archive" / community / "post" / "2024" / "3" / "5"
        folder.mkdir(parents=True)
        rows = spark.createDataFrame([tuple(post.values())], schemas.LANDED_POSTS)
        pq.write_table(rows.toArrow(), folder / "post.parquet")
    for _ in range(2):
        dated.import_dated(spark, archive, target)
    got = landing.read_landing(spark, target, "post").collect()
    assert sorted((r.community, str(r.run_date), r.id, r.author, r.created_utc) for r in got) == [
        ("plain", "2024-03-05", "0012", "None", 1.25), ("tea+milk %41", "2024-03-05", "0012", "None", 1.25)]
    assert landing.read_landing(spark, target, "comment").isEmpty()
