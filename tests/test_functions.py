"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tracklake.functions import (
    first_artist_id,
    link_to_id,
    parse_date_text,
    release_precision,
    snapshot_name,
    utc_date,
)


def test_parse_date_text(spark):
    cases = {
        "1999": dt.date(1999, 1, 1),
        "1999-07": dt.date(1999, 7, 1),
        " 1999-7-5 ": dt.date(1999, 7, 5),
        "\t2001-12-31\n": dt.date(2001, 12, 31),
        "2024-03-01T23:30:00Z": dt.date(2024, 3, 1),
        "2024-03-06T23:30:00-05:00": dt.date(2024, 3, 6),
        "2024-03-06 10:00": dt.date(2024, 3, 6),
        "0001": dt.date(1, 1, 1),
        "": None,
        "unknown": None,
        "2023-02-30": None,
        "19990715": None,
        "0000": None,
        "1999-13": None,
        "1999-07-15x": None,
        "99-07-15": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.d for r in df.select("t", parse_date_text("t").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_parse_date_text_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.createDataFrame([("2024-03-01T23:30:00Z",)], "t string").select(parse_date_text("t")).first()
        assert row[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_link_to_id(spark):
    cases = {
        "https://h/p/A?si=1": "A",
        "A": "A",
        "https://h/p/A/": "",
        "https://h/p/A?x=a/b": "b",
        "https://h/p/A#f": "A#f",
        "s:p:A": "s:p:A",
        "  https://h/p/A\t": "A\t",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "l string")
    assert {r.l: r.i for r in df.select("l", link_to_id("l").alias("i")).collect()} == cases


def test_snapshot_name_and_day_are_utc_under_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT TIMESTAMP '2024-12-31 23:59:59.999999 UTC' AS ts")
        row = df.select(snapshot_name("ts").alias("n"), utc_date("ts").alias("d")).first()
        assert row.n == "playlist_20241231_235959.json"
        assert row.d == dt.date(2024, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_first_artist_does_not_fall_through(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([(None, "x"), ("b", "y")],), ([("a", "z")],)],
        "artists array<struct<id string, name string>>",
    )
    got = [r[0] for r in df.select(first_artist_id(F.struct("artists"))).collect()]
    assert got == [None, None, None, "a"]


def test_release_precision(spark):
    cases = {"1999": "year", "1999-07": "month", "1999-07-15": "day", "unknown": "bad", "2023-02-30": "bad"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.p for r in df.select("t", release_precision("t").alias("p")).collect()}
    assert got.pop(None) == "missing"
    assert got == cases


def test_snapshot_name_prefers_a_given_name(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('custom.json', TIMESTAMP '2024-05-06 07:08:09 UTC'), "
        "('', TIMESTAMP '2024-05-06 07:08:09 UTC'), (CAST(NULL AS STRING), TIMESTAMP '2024-05-06 07:08:09.5 UTC') AS t(n, ts)"
    )
    got = [r[0] for r in df.select(snapshot_name("ts", "n")).collect()]
    assert got == ["custom.json", "playlist_20240506_070809.json", "playlist_20240506_070809.json"]
