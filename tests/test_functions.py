"""Column functions on hand-made values: creation-time parsing and UTC calendar fields."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.timeparse import parse_created, utc_date, utc_floor, utc_hour, utc_iso_weekday


def test_created_time_parsing(spark):
    rows = [("2026-02-01 00:30:00 +0530",), ("2026-01-31 18:01:24 -0600",), ("2026-02-01 05:29:48",),
            ("n/a",), ("2026-02-30 10:00:00 +0000",), (None,)]
    df = spark.createDataFrame(rows, "tweet_created string").select(parse_created("tweet_created").alias("ts"))
    df = df.select(F.unix_seconds("ts").alias("s"), utc_date("ts").alias("d"), utc_hour("ts").alias("h"),
                   utc_iso_weekday("ts").alias("w"))
    got = df.collect()
    first = dt.datetime(2026, 1, 31, 19, 0, tzinfo=dt.timezone.utc)
    assert got[0].s == int(first.timestamp()) and got[0].d == dt.date(2026, 1, 31)
    assert got[0].h == 19 and got[0].w == 6
    assert got[1].d == dt.date(2026, 2, 1) and got[1].h == 0 and got[1].w == 7
    assert all(r.s is None and r.d is None for r in got[2:])


def test_floor_to_interval(spark):
    df = spark.createDataFrame([("2026-02-01 10:44:59 +0000",)], "t string").select(parse_created("t").alias("ts"))
    r = df.select(F.unix_seconds(utc_floor("ts", 900)).alias("q"), F.unix_seconds(utc_floor("ts", 3600)).alias("h")).first()
    base = int(dt.datetime(2026, 2, 1, 10, 0, tzinfo=dt.timezone.utc).timestamp())
    assert r.q == base + 30 * 60 and r.h == base
