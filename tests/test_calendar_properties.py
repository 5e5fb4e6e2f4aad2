"""Calendar column functions against plain-Python definitions on generated timestamps."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetcast.functions import business_day, local_weekday, minutes_between, shift_label

STAMPS = st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2026, 12, 31))


def _minute(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() // 60)


def _sunday_first(d: dt.date) -> int:
    return d.isoweekday() % 7 + 1


def _shift(t: dt.datetime) -> str:
    day = t.strftime("%a")
    if t.hour in (12, 13) and day in ("Mon", "Tue", "Wed", "Thu", "Fri"):
        return "Peak Lunch"
    if t.hour in (19, 20) and day in ("Mon", "Tue", "Wed", "Thu"):
        return "Peak Dinner"
    if t.hour in (19, 20) and day in ("Fri", "Sat", "Sun"):
        return "Super Peak Dinner"
    return "Other"


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(STAMPS, STAMPS, st.booleans()), min_size=1, max_size=40))
def test_calendar_functions(spark, rows):
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, sun boolean")
    wd = F.dayofweek("a")
    bdate, bhour, bweekday = business_day(F.to_date("a"), F.hour("a"))
    got = df.select(
        minutes_between("a", "b").alias("m"),
        shift_label(wd, F.hour("a")).alias("shift"),
        bdate.alias("bdate"), bhour.alias("bhour"), bweekday.alias("bwd"),
        local_weekday(wd, "sun").alias("local"),
    ).collect()
    for (a, b, sun), r in zip(rows, got):
        assert r["m"] == _minute(b) - _minute(a)
        assert r["shift"] == _shift(a)
        early = a.hour <= 6
        d = a.date() - dt.timedelta(days=1) if early else a.date()
        assert (r["bdate"], r["bhour"], r["bwd"]) == (d, a.hour + 24 if early else a.hour, _sunday_first(d))
        assert r["local"] == (_sunday_first(a.date()) if sun else a.isoweekday())
