"""Planner reports on small made-up tables, and their laws on the sample tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcast.plans import reviews
from fleetcast.plans.demand import market_demand
from fleetcast.plans.allocation import fleet_capacity
from fleetcast.plans.runs import PORT_SARVEL

SLOTS = (
    "zone_id long, zone_code string, country_name string, city_name string, hour_of_day int, day_of_week int, "
    "shift string, old_target double, new_target double, orders_delivered long"
)


@pytest.fixture(scope="module")
def slots(spark):
    rows = [
        (1, "Z1", "L", "C", 12, 2, "S", 2.0, 3.0, 10), (1, "Z1", "L", "C", 13, 2, "S", 4.0, None, 30),
        (2, "Z2", "L", "C", 20, 2, "T", None, 1.0, 0),
    ]
    return spark.createDataFrame(rows, SLOTS)


def test_review_levels(spark, slots):
    keys = ["zone_id", "zone_code", "country_name", "city_name", "hour_of_day", "day_of_week"]
    orders = slots.where("zone_id = 1").select(*keys, F.lit("K").alias("cluster_name"), (F.col("orders_delivered") / 10).cast("long").alias("orders_delivered"))
    got = {(r.level, r.shift): r for r in reviews.review_targets(slots, orders).collect()}
    assert set(got) == {("city", None), ("shift", "S"), ("shift", "T"), ("cluster", "S")}
    city = got["city", None]
    assert (city.slots, city.missing, city.total_orders, city.old_mean, city.new_mean) == (3, 1, 40, 3.0, 2.0)
    assert (city.old_weighted, city.new_weighted, city.flagged) == (3.5, 0.75, True)
    assert got["shift", "T"].old_weighted is None and got["cluster", "S"].total_orders == 4


def test_backtest_compares_complete_slots_only(spark, slots):
    achieved = spark.createDataFrame([(1, 2, 12, 2.5), (1, 2, 13, 9.0), (2, 2, 20, 1.0)], "zone_id long, day_of_week int, hour_of_day int, achieved double")
    got = {r.shift: r for r in reviews.backtest(slots, achieved).collect()}
    assert tuple(got["S"])[2:] == (1, 2.5, 2.0, 3.0, 0.5, 0.5)
    assert tuple(got["T"])[2:] == (0, None, None, None, None, None)


def test_feature_drift(spark):
    old = spark.createDataFrame([(1.0, None), (2.0, None), (2.0, None), (None, None)], "a double, b double")
    new = spark.createDataFrame([(2.0, 1.0), (5.0, 1.0)], "a double, b double")
    a, b = sorted(reviews.feature_drift(old, new, ("a", "b")).collect(), key=lambda r: r.position)
    assert (a.train_null_pct, a.scoring_null_pct, a.scoring_mean, a.distance) == (25.0, 0.0, 3.5, 0.5)
    assert (b.train_null_pct, b.train_mean, b.distance) == (100.0, None, None)
    same = reviews.feature_drift(old, old, ("a",)).first()
    assert same.distance == 0.0
    assert reviews.feature_drift(old.limit(0), new, ("a",)).first().train_null_pct is None


def test_hourly_gaps(spark):
    demand = spark.createDataFrame([("Z", 1, 25, 3), ("Z", 2, 12, 2)], "zone_code string, day int, hour int, riders_needed long")
    monday = dt.datetime(2024, 9, 9)
    shifts = [(r, PORT_SARVEL.market, "Z", monday.replace(hour=h)) for r, h in ((1, 1), (1, 1), (2, 1), (3, 9))]
    past = spark.createDataFrame(shifts, "rider_id long, city_name string, zone_code string, starts_at timestamp_ntz")
    got = {(r.day, r.hour): (r.riders_needed, r.riders_worked, r.gap) for r in reviews.hourly_gaps(demand, past, PORT_SARVEL).collect()}
    assert got == {(1, 25): (3, 2, 1), (2, 12): (2, 0, 2), (2, 9): (0, 1, -1)}


def test_staffing_reports_add_up(spark, small_dir):
    gaps = reviews.hourly_staffing_gaps(spark, small_dir).agg(F.sum("riders_needed")).first()[0]
    assert gaps == market_demand(spark, small_dir).agg(F.sum("riders_needed")).first()[0]
    report = reviews.allocation_outcome_report(spark, small_dir).collect()
    capacity = fleet_capacity(spark, small_dir).where(F.col("market") == PORT_SARVEL.market).first()
    assert len(report) == 6 and sum(r.riders for r in report) == capacity.riders
    assert sum(r.hours for r in report) == capacity.total_hours
    assert all(r.moved == 0 for r in report if r.outcome == "unplaced")


def test_target_reports_cover_the_refresh(spark, small_dir):
    review = reviews.target_refresh_review(spark, small_dir).where("level = 'city'").collect()
    assert reviews.slots_without_target(spark, small_dir).count() == sum(r.missing for r in review)
    tested = reviews.target_backtest(spark, small_dir).collect()
    assert tested and all(abs(r.new_mean - r.achieved_mean) <= r.new_mae + 1e-9 for r in tested if r.slots)
