"""Column functions on hand-worked examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetcast.functions import business_day, clip, first_token, local_weekday, minutes_between, shift_label

T = dt.datetime


def test_minutes_count_boundaries_crossed(spark):
    df = spark.createDataFrame(
        [(T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 10, 1, 0)), (T(2024, 1, 1, 10, 0, 0), T(2024, 1, 1, 10, 0, 59)),
         (T(2024, 1, 1, 23, 59, 30), T(2024, 1, 2, 0, 2, 1)), (None, T(2024, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    assert got == [1, 0, 3, None]


def test_minutes_do_not_depend_on_the_session_time_zone(spark):
    # the second local time did not exist in Berlin, where clocks went from 2:00 to 3:00
    df = spark.createDataFrame([(T(2024, 3, 31, 1, 30), T(2024, 3, 31, 2, 30))], "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert df.select(minutes_between("a", "b")).first()[0] == 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shift_labels_first_match_wins(spark):
    # (weekday with Sunday = 1, hour): Fri 12, Sat 12, Thu 20, Fri 19, Mon 3
    df = spark.createDataFrame([(6, 12), (7, 12), (5, 20), (6, 19), (2, 3)], "wd int, h int")
    got = [r[0] for r in df.select(shift_label("wd", "h")).collect()]
    assert got == ["Peak Lunch", "Other", "Peak Dinner", "Super Peak Dinner", "Other"]


def test_business_day_moves_small_hours(spark):
    df = spark.createDataFrame([(dt.date(2024, 9, 1), 6), (dt.date(2024, 9, 1), 7)], "d date, h int")
    d, h, wd = business_day("d", "h")
    got = [tuple(r) for r in df.select(d, h, wd).collect()]
    assert got == [(dt.date(2024, 8, 31), 30, 7), (dt.date(2024, 9, 1), 7, 1)]


def test_first_token_and_blank(spark):
    df = spark.createDataFrame([("GKF-West - any",), ("  GKF-North zones",), ("   ",), (None,)], "s string")
    assert [r[0] for r in df.select(first_token("s")).collect()] == ["GKF-West", "GKF-North", None, None]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,)], "x double")
    got = [r[0] for r in df.select(clip("x", F.lit(2.0), F.lit(4.0))).collect()]
    assert got == [2.0, 4.0, None]


def test_local_weekday(spark):
    # Sunday-first numbers 1 (Sunday), 2 (Monday), 7 (Saturday)
    df = spark.createDataFrame([(1, True), (1, False), (2, False), (7, False), (2, True)], "wd int, sun boolean")
    assert [r[0] for r in df.select(local_weekday("wd", "sun")).collect()] == [1, 7, 1, 6, 2]
