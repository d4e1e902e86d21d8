"""Exports with damaged lines. All records are made up for the test."""

import datetime as dt

from threadline.plans import exports, ingest

POST = '{"id":"%s","score":%s,"community":"c","title":"t","created_utc":1.7e9,"fetched_at":"2024-03-0%dT06:00:00.123456Z"}'
COMMENT = '{"id":"k","post_id":"%s","parent_id":"t3_a","score":3,"community":"c","body":"line\\nbreak","fetched_at":"2024-03-01T06:00:00Z"}'


def _write(root, kind, day, lines):
    folder = root / kind / "community=c" / f"run_date=2024-03-0{day}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "part.json").write_text("\n".join(lines) + "\n")


def test_a_large_run_date_is_landed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ingest, "COMMENTS_PER_PART", 3)
    at = dt.datetime(2024, 3, 1, 6, tzinfo=dt.timezone.utc)
    made = [(str(i), "b", "t3_p" if i == 0 else f"t1_{i - 1}", "p", "c", at) for i in range(10)]
    made += [made[4], ("0", "b", "t3_p", "p", "c", at + dt.timedelta(days=1))]
    fields = "id string, body string, parent_id string, post_id string, community string, fetched_at timestamp"
    comments = spark.createDataFrame(made, fields).selectExpr(
        "*", "'x' author", "1.7e9D created_utc", "1L score", "'False' edited", "false stickied", "'l' permalink")
    posts = spark.createDataFrame([], exports.RAW["post"])
    rows = ingest.normalized_exports(posts, comments)[1]
    assert sorted((r.run_date.day, int(r.id), r.num_replies) for r in rows.collect()) == [*((1, i, 9 - i) for i in range(10)), (2, 0, 0)]
