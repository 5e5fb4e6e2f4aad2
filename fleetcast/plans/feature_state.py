"""Trailing-window features from stored day counts.

The windows of two monthly runs overlap by up to five months.  Instead of reading those
orders again, every run stores what it has read as counts of each value by zone, day and
hour, and a later run adds only the days that are new.  One state serves all grains.

Exact copies of an order carry its date, so copies that arrive later fall on days that
are stored already and are not counted again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions import weekday_abbrev
from fleetcast.operators.trailing import trailing_count_stats, trailing_window_stats
from fleetcast.plans.features import GRAINS, HOUR, WEEKDAY, ZONE_KEYS, feature_spine, scoring_run
from fleetcast.plans.orders import dedupe_rows, delivered_own_fleet, order_measures, restrict_dates
from fleetcast.plans.runs import SCORING_AS_OF, FeatureRun
from fleetcast.session import cut_lineage
from fleetcast.sources import publish, read_all_versions, read_table, stage_table
from fleetcast.sources.tables import run_id

_STATS = [stat for _, stats in GRAINS.values() for stat in stats]
#: Measures whose values are counted, and 0/1 flags that are kept by order.
MEASURES = sorted({stat.measure for stat in _STATS if stat.stat != "perc"})
FLAGS = sorted({stat.measure for stat in _STATS if stat.stat == "perc"})

#: The three dates of an order mostly agree; runs are bounded by the first two.
_DAY = (*ZONE_KEYS, "order_date", "prep_date", "order_dt", HOUR)


def day_counts(orders: DataFrame) -> DataFrame:
    """How often each value of each measure occurs, by zone, day and hour."""
    values = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in MEASURES))
    return orders.select(*_DAY, F.inline(values)).where("value is not null").groupBy(*_DAY, "measure", "value").agg(F.count("*").alias("n"))


def day_orders(orders: DataFrame) -> DataFrame:
    """The orders of each zone, day and hour with their flags, for shares of distinct orders."""
    return orders.groupBy(*_DAY, "order_id").agg(*(F.sum(flag).alias(flag) for flag in FLAGS))


_TABLES = {"day_counts": day_counts, "day_orders": day_orders}


def _missing_days(held: DataFrame | None, start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Ranges to read so that the state covers ``start..end`` without a gap."""
    low, high = held.agg(F.min("order_date"), F.max("order_date")).first() if held is not None else (None, None)
    if low is None:
        return [(start, end)]
    day = dt.timedelta(days=1)
    return [(first, last) for first, last in ((start, low - day), (high + day, end)) if first <= last]


def extend_state(deliveries: DataFrame, state: str, start: dt.date, end: dt.date) -> dict[str, DataFrame]:
    """Add the days of ``start..end`` that ``state`` lacks and return its tables.

    Orders are read by order date, which must be complete up to ``end``: a stored day is
    never read again.  One run at a time may extend a state.  Each table knows its own
    days, so a run that was ended between two tables is completed by the next.
    """
    spark = deliveries.sparkSession
    read: dict[tuple[dt.date, dt.date], DataFrame] = {}
    tables = {}
    for table, count in _TABLES.items():
        name = ("feature_state", state, table)
        held = read_all_versions(spark, *name)
        for days in _missing_days(held, start, end):
            if days not in read:
                new = delivered_own_fleet(deliveries).where(F.col("order_date").between(*map(F.lit, days)))
                read[days] = cut_lineage(order_measures(dedupe_rows(new), keep_dates=True))
            if held is None or not read[days].isEmpty():
                publish(count(read[days]), *name)
        tables[table] = read_all_versions(spark, *name)
    return tables


def features_from_state(state: dict[str, DataFrame], run: FeatureRun, grain: str) -> DataFrame:
    """Features of one grain, equal to those built from the orders themselves."""
    slot_cols, stats = GRAINS[grain]
    keys = (*ZONE_KEYS, *slot_cols)
    counts, orders = (
        restrict_dates(state[table], run.read_start, run.read_end).withColumn(WEEKDAY, weekday_abbrev("order_dt"))
        for table in ("day_counts", "day_orders")
    )
    out = feature_spine(orders.withColumn("order_month", F.trunc("order_dt", "month")), run, slot_cols)
    counted = [stat for stat in stats if stat.stat != "perc"]
    shares = [stat for stat in stats if stat.stat == "perc"]
    for build, facts, some in ((trailing_count_stats, counts, counted), (trailing_window_stats, orders, shares)):
        if some:
            values = build(facts, keys, "order_dt", some, first_anchor=run.first_anchor, last_anchor=run.last_anchor)
            out = out.join(values, [*keys, "order_month"], "left")
    return out.select(*ZONE_KEYS, "order_month", *slot_cols, *[stat.name for stat in stats])


def _job(spark: SparkSession, data_dir: str, as_of: dt.date, grain: str) -> DataFrame:
    run = scoring_run(grain, as_of)
    state = extend_state(read_table(spark, data_dir, "deliveries"), run_id(data_dir), run.read_start, run.read_end)
    return stage_table(features_from_state(state, run, grain), f"{grain}_features_incremental", source=data_dir)


def daily_features_incremental(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Daily scoring features; of the orders only days that no earlier run stored are read."""
    return _job(spark, data_dir, as_of, "daily")


def hourly_features_incremental(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Hourly scoring features; of the orders only days that no earlier run stored are read."""
    return _job(spark, data_dir, as_of, "hourly")


def weekday_features_incremental(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Weekday scoring features; of the orders only days that no earlier run stored are read."""
    return _job(spark, data_dir, as_of, "weekday")
