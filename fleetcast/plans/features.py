"""Point-in-time trailing-window features at three grains.

* daily:   per city, zone and anchor month;
* hourly:  also per delivered hour, windows hold the same hour only;
* weekday: also per weekday, windows hold the same hour and weekday only.

Every grain is one pass of ``trailing_window_stats`` left-joined to a dense
spine, so an empty window gives a row of NULL features.  Orders dated on or
after an anchor never reach it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators.relational import expand_over_axis
from fleetcast.operators.trailing import WindowStat, trailing_window_stats
from fleetcast.plans.orders import order_base, restrict_dates
from fleetcast.plans.runs import (
    DAILY_LOOKBACK_MONTHS,
    OOT_MONTH,
    SCORING_AS_OF,
    SLOT_LOOKBACK_MONTHS,
    TRAINING_RUN,
    FeatureRun,
    month_start,
    single_anchor_run,
)
from fleetcast.session import cut_lineage
from fleetcast.sources import read_table, stage_table

ZONE_KEYS = ("city", "zone_code")
HOUR = "delivered_hour_of_day"
WEEKDAY = "week_of_day"
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# The feature catalogue: statistic, measure and window length in days.
DAILY_STATS = (
    WindowStat("perc", "late_by_10_mins", 3),
    WindowStat("avg", "erat", 5),
    WindowStat("perc", "late_by_5_mins", 14),
    WindowStat("avg", "fpt", 21),
    WindowStat("p10", "rider_to_restaurant_mins", 30),
    WindowStat("p50", "resto_customer_mins", 90),
    WindowStat("avg", "wait_at_customer", 90),
    WindowStat("avg", "rider_to_restaurant_mins", 90),
    WindowStat("avg", "temperature", 90),
)

HOURLY_STATS = tuple(
    WindowStat(stat, measure, days, "_same_hr")
    for stat, measure, days in (
        ("avg", "wait_at_customer", 3),
        ("avg", "temperature", 5),
        ("p50", "aod", 14),
        ("avg", "erat", 14),
        ("p70", "resto_customer_mins", 14),
        ("avg", "temperature", 14),
        ("avg", "erat", 21),
        ("avg", "erat", 90),
        ("p70", "rider_to_restaurant_mins", 90),
        ("p90", "aod", 180),
    )
)

WEEKDAY_STATS = tuple(
    WindowStat(stat, measure, days, "_same_hr_wod")
    for stat, measure, days in (
        ("p10", "fpt", 5),
        ("p10", "rider_to_restaurant_mins", 14),
        ("p10", "erat", 90),
        ("p70", "resto_customer_mins", 90),
        ("p50", "eod", 180),
        ("p20", "rider_to_restaurant_mins", 180),
    )
)

GRAINS = {
    "daily": ((), DAILY_STATS),
    "hourly": ((HOUR,), HOURLY_STATS),
    "weekday": ((HOUR, WEEKDAY), WEEKDAY_STATS),
}


def zone_month_spine(orders: DataFrame, run: FeatureRun) -> DataFrame:
    """Distinct (city, zone, month) of the orders, limited to the run's anchors."""
    month = F.col("order_month")
    keep = month >= F.lit(run.first_anchor)
    if run.last_anchor is not None:
        keep = keep & (month <= F.lit(run.last_anchor))
    return orders.where(keep).select(*ZONE_KEYS, "order_month").distinct()


def latest_anchor(orders: DataFrame, run: FeatureRun) -> dt.date:
    """The last month of the spine: later anchors have no row to carry their values."""
    latest = orders.agg(F.max("order_month")).first()[0]
    return max(latest or run.first_anchor, run.first_anchor)


def feature_spine(orders: DataFrame, run: FeatureRun, slot_cols: tuple[str, ...]) -> DataFrame:
    """Zone-months crossed with every hour (or hour-weekday pair) seen in the orders.

    Both the zone-months and the slots seen come from one small written table
    of distinct (zone, month, slot) tuples, so the order base is scanned once
    for the spine.
    """
    if not slot_cols:
        return zone_month_spine(orders, run)
    seen = cut_lineage(orders.select(*ZONE_KEYS, "order_month", *slot_cols).distinct())
    spine = zone_month_spine(seen, run)
    if slot_cols == (HOUR,):
        return expand_over_axis(spine, seen, slot_cols, [(h,) for h in range(24)])
    domain = [(h, w) for h in range(24) for w in WEEKDAYS]
    return expand_over_axis(spine, seen, slot_cols, domain)


def build_features(orders: DataFrame, run: FeatureRun, grain: str) -> DataFrame:
    """Features of one grain for the anchors of ``run``, one row per spine row."""
    slot_cols, stats = GRAINS[grain]
    keys = (*ZONE_KEYS, *slot_cols)
    values = trailing_window_stats(
        orders,
        keys,
        "order_dt",
        stats,
        first_anchor=run.first_anchor,
        last_anchor=run.last_anchor or latest_anchor(orders, run),
        gathered=bool(slot_cols),
    )
    spine = feature_spine(orders, run, slot_cols)
    out = spine.join(values, [*keys, "order_month"], "left")
    return out.select(*ZONE_KEYS, "order_month", *slot_cols, *[s.name for s in stats])


def features_for_runs(deliveries: DataFrame, runs: dict[str, FeatureRun]) -> dict[str, DataFrame]:
    """Features of several grains from one order base covering all their runs."""
    start = min(r.read_start for r in runs.values())
    end = max(r.read_end for r in runs.values())
    base = order_base(deliveries, start, end)
    return {
        grain: build_features(restrict_dates(base, run.read_start, run.read_end), run, grain)
        for grain, run in runs.items()
    }


def features_for_run(deliveries: DataFrame, run: FeatureRun, grain: str) -> DataFrame:
    return features_for_runs(deliveries, {grain: run})[grain]


def oot_run(grain: str, month: dt.date = OOT_MONTH) -> FeatureRun:
    if grain == "daily":
        return single_anchor_run(month, DAILY_LOOKBACK_MONTHS)
    return single_anchor_run(month, SLOT_LOOKBACK_MONTHS)


def scoring_run(grain: str, as_of: dt.date = SCORING_AS_OF) -> FeatureRun:
    return oot_run(grain, month_start(as_of))


def _job(spark: SparkSession, data_dir: str, run: FeatureRun, grain: str, table: str, mode: str) -> DataFrame:
    deliveries = read_table(spark, data_dir, "deliveries")
    return stage_table(features_for_run(deliveries, run, grain), table, mode, source=data_dir)


def daily_features_train(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Zone-month features for the training anchors, written as a table."""
    return _job(spark, data_dir, TRAINING_RUN, "daily", "daily_features_train", mode)


def hourly_features_train(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Zone-month-hour features for the training anchors, written as a table."""
    return _job(spark, data_dir, TRAINING_RUN, "hourly", "hourly_features_train", mode)


def weekday_features_train(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Zone-month-hour-weekday features for the training anchors, written as a table."""
    return _job(spark, data_dir, TRAINING_RUN, "weekday", "weekday_features_train", mode)


def daily_features_oot(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Daily features anchored on the held-out month."""
    return _job(spark, data_dir, oot_run("daily"), "daily", "daily_features_oot", mode)


def hourly_features_oot(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Hourly features anchored on the held-out month."""
    return _job(spark, data_dir, oot_run("hourly"), "hourly", "hourly_features_oot", mode)


def weekday_features_oot(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Weekday features anchored on the held-out month."""
    return _job(spark, data_dir, oot_run("weekday"), "weekday", "weekday_features_oot", mode)


def daily_features_scoring(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Daily features anchored on the month of the scoring date."""
    return _job(spark, data_dir, scoring_run("daily"), "daily", "daily_features_scoring", mode)


def hourly_features_scoring(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Hourly features anchored on the month of the scoring date."""
    return _job(spark, data_dir, scoring_run("hourly"), "hourly", "hourly_features_scoring", mode)


def weekday_features_scoring(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Weekday features anchored on the month of the scoring date."""
    return _job(spark, data_dir, scoring_run("weekday"), "weekday", "weekday_features_scoring", mode)
