"""Features from stored day counts equal those from the orders, and old days are not read again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcast.plans.feature_state import extend_state, features_from_state
from fleetcast.plans.features import features_for_runs, scoring_run
from fleetcast.sources import read_table

GRAINS = ("daily", "hourly", "weekday")
_EMPTY = -1e9  # stands for the null of an empty window


def _values(df):
    keys = [name for name in df.columns if "last_" not in name]
    rows = df.fillna(_EMPTY, [name for name in df.columns if name not in keys]).collect()
    return {tuple(row[key] for key in keys): [row[name] for name in df.columns if name not in keys] for row in rows}


def test_a_later_run_reads_new_days_only(spark, small_dir):
    deliveries = read_table(spark, small_dir, "deliveries")
    august, september = ({grain: scoring_run(grain, as_of) for grain in GRAINS} for as_of in (dt.date(2024, 8, 9), dt.date(2024, 9, 16)))
    stored_until = august["hourly"].read_end
    old, new = deliveries.where(F.col("order_date") <= F.lit(stored_until)), deliveries.where(F.col("order_date") > F.lit(stored_until))
    # old orders are gone when the second run reads, but for copies of some that arrive late
    feeds = [(old, august), (new.union(new).union(old.where("order_id % 3 = 0")), september)]
    for feed, runs in feeds:
        wanted = features_for_runs(deliveries, runs)
        for grain, run in runs.items():
            state = extend_state(feed, "test-months", run.read_start, run.read_end)
            got, want = _values(features_from_state(state, run, grain)), _values(wanted[grain])
            assert got.keys() == want.keys() and want
            assert any(value != _EMPTY for row in want.values() for value in row)
            for key, row in want.items():
                assert got[key] == pytest.approx(row, rel=1e-9), (grain, key)


def test_earlier_days_are_added_and_empty_feeds_store_nothing(spark, small_dir):
    deliveries = read_table(spark, small_dir, "deliveries")
    first, middle, last = dt.date(2024, 3, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    assert extend_state(deliveries.limit(0), "test-backfill", middle, last)["day_orders"].count() == 0
    extend_state(deliveries, "test-backfill", middle, last)
    grown = extend_state(deliveries, "test-backfill", first, middle)
    whole = extend_state(deliveries, "test-whole", first, last)
    for table, rows in whole.items():
        assert rows.count() > 0
        assert grown[table].exceptAll(rows).isEmpty() and rows.exceptAll(grown[table]).isEmpty()
