"""Time conversions, including independence from the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from threadline.functions import times

UTC = dt.timezone.utc


@pytest.fixture(params=["UTC", "America/Toronto", "Asia/Kolkata"])
def session_zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def _micros(ts):
    return [r for r in ts]


def test_epoch_to_timestamp_drops_fraction(spark, session_zone):
    got = spark.createDataFrame([(1710763200.9,), (None,)], "e double").select(
        F.unix_micros(times.epoch_to_timestamp("e"))).collect()
    assert [r[0] for r in got] == [1710763200 * 1_000_000, None]


def test_toronto_wall_clock_across_daylight_saving(spark, session_zone):
    rows = [(dt.datetime(2024, 3, 10, 6, 59, 59, tzinfo=UTC),), (dt.datetime(2024, 3, 10, 7, 0, tzinfo=UTC),),
            (dt.datetime(2024, 11, 3, 5, 30, tzinfo=UTC),), (dt.datetime(2024, 11, 3, 6, 30, tzinfo=UTC),),
            (dt.datetime(2024, 3, 18, 12, 0, tzinfo=UTC),)]
    got = _one(spark, times.to_local_time("t", "America/Toronto"), rows, "t timestamp")
    assert got == [dt.datetime(2024, 3, 10, 1, 59, 59), dt.datetime(2024, 3, 10, 3, 0),
                   dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 1, 30),
                   dt.datetime(2024, 3, 18, 8, 0)]


def test_run_date_key_is_local_and_unpadded(spark, session_zone):
    rows = [(dt.datetime(2024, 3, 20, 0, 0, tzinfo=UTC),), (dt.datetime(2024, 3, 5, 12, 0, tzinfo=UTC),)]
    got = _one(spark, times.run_date_key("t", "America/Toronto"), rows, "t timestamp")
    assert got == ["2024/3/19", "2024/3/5"]


def test_day_start_and_lookback(spark, session_zone):
    t = dt.datetime(2024, 1, 3, 6, 0, tzinfo=UTC)
    df = spark.createDataFrame([(t,)], "t timestamp")
    r = df.select(F.unix_micros(times.day_start("t", "UTC")),
                  F.unix_micros(times.day_start("t", "America/Toronto")),
                  F.unix_micros(times.minus_days("t", 2)),
                  times.timestamp_to_epoch("t"), times.utc_date("t")).first()
    midnight = dt.datetime(2024, 1, 3, tzinfo=UTC)
    assert r[0] == int(midnight.timestamp()) * 1_000_000
    assert r[1] == int(dt.datetime(2024, 1, 3, 5, 0, tzinfo=UTC).timestamp()) * 1_000_000
    assert r[2] == int(dt.datetime(2024, 1, 1, 6, 0, tzinfo=UTC).timestamp()) * 1_000_000
    assert r[3] == t.timestamp()
    assert r[4] == dt.date(2024, 1, 3)


def test_local_time_in_the_repeated_hour_of_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.range(1).select(F.timestamp_seconds(F.lit(1730615400)).alias("t"))  # 2024-11-03 06:30 UTC
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        got = rows.select(times.to_local_time("t", "UTC").cast("string").alias("utc"),
                          times.to_local_time("t").cast("string").alias("local"),
                          F.unix_seconds(times.day_start("t", "America/Toronto")).alias("start")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (got.utc, got.local, got.start) == ("2024-11-03 06:30:00", "2024-11-03 01:30:00", 1730606400)
