"""Hourly throughput targets: current baseline, refresh, overrides, drift checks, export.

A throughput target is the number of orders a rider is expected to carry in
an hour of a zone: ``utilisation x 60 / RET``.  The current targets come from
the warehouse aggregate (``sum(v_hat) / sum(r_star)`` over the last 30 days);
the refresh predicts RET and utilisation, aligns the new targets to the
current row set, fills gaps, applies the market's override rules, and is
compared with the current targets before export.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions import local_weekday, norm_upper, on_dates, round_half_up, shift_label
from fleetcast.operators.checks import StageTotals
from fleetcast.operators.overrides import override_from_rows
from fleetcast.operators.stats import impute_group_mean, weighted_average
from fleetcast.plans.ret_model import score_slots
from fleetcast.plans.runs import SCORING_AS_OF
from fleetcast.plans.utilisation import build_zone_utilisation
from fleetcast.sources import publish, read_table
from fleetcast.sources.tables import run_id

BASELINE_DAYS = 30
TARGET_KEYS = ("zone_id", "zone_code", "country_name", "city_name", "hour_of_day", "day_of_week")
DRIFT_THRESHOLD_PCT = 15.0

# Weekday numbers of the exported targets, Sunday = 1 .. Saturday = 7.
WEEKDAY_NUMBER = {"Sun": 1, "Mon": 2, "Tue": 3, "Wed": 4, "Thu": 5, "Fri": 6, "Sat": 7}

# Countries whose markets count the week from Sunday; others start on Monday.
SUNDAY_FIRST_COUNTRIES = ("VELMORA", "SARNESSE")


@dataclass(frozen=True)
class OverrideRules:
    """Override rules of one market's targets.

    Lunch targets follow the mean dinner target of the same zone and day;
    then ``copy_to_day`` lunch copies ``copy_from_day`` lunch (Sunday = 1).
    """

    city_name: str
    lunch: str = "Peak Lunch"
    dinner: str = "Peak Dinner"
    copy_from_day: int = 5
    copy_to_day: int = 6


PORT_SARVEL_OVERRIDES = OverrideRules("Port Sarvel")


def build_baseline_targets(zone_hourly: DataFrame, as_of: dt.date, days: int = BASELINE_DAYS) -> DataFrame:
    """Current targets per zone, weekday (Sunday = 1) and hour, with order weights."""
    rows = zone_hourly.where(
        on_dates("period_start", as_of - dt.timedelta(days=days), as_of)
        & (F.col("is_within_zone_hours") == F.lit(True))
    ).select("zone_id", "zone_code", "country_name", "city_name", "period_start", "v_hat", "r_star", "orders_delivered").distinct()
    rows = rows.withColumns(
        {"hour_of_day": F.hour("period_start"), "day_of_week": F.dayofweek("period_start")}
    )
    target = round_half_up(F.try_divide(F.sum("v_hat"), F.nullif(F.sum("r_star"), F.lit(0.0))), 2)
    return rows.groupBy(*TARGET_KEYS).agg(
        target.alias("throughput_target"), F.sum("orders_delivered").alias("orders_delivered")
    )


def with_shift(df: DataFrame) -> DataFrame:
    return df.withColumn("shift", shift_label("day_of_week", "hour_of_day"))


def apply_overrides(df: DataFrame, rules: OverrideRules, target: str = "throughput_target") -> DataFrame:
    """Lunch follows dinner, then one weekday's lunch copies another's, in one city only."""
    in_city = F.col("city_name") == rules.city_name
    lunch = in_city & (F.col("shift") == rules.lunch)
    df = override_from_rows(
        df,
        target,
        applies=lunch,
        is_source=in_city & (F.col("shift") == rules.dinner),
        keys=["city_name", "zone_id", "day_of_week"],
        combine="avg",
    )
    return override_from_rows(
        df,
        target,
        applies=lunch & (F.col("day_of_week") == rules.copy_to_day),
        is_source=lunch & (F.col("day_of_week") == rules.copy_from_day),
        keys=["city_name", "zone_id", "hour_of_day"],
        combine="max",
    )


def baseline_targets(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Current hourly targets from the last 30 days of the zone-hour aggregate."""
    return build_baseline_targets(read_table(spark, data_dir, "zone_hourly"), as_of)


def targets_with_overrides(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Current targets with the market's lunch override rules applied."""
    base = with_shift(build_baseline_targets(read_table(spark, data_dir, "zone_hourly"), as_of))
    return apply_overrides(base, PORT_SARVEL_OVERRIDES).select(*TARGET_KEYS, "throughput_target", "orders_delivered", "shift")


def aligned_targets(zone_hourly: DataFrame, as_of: dt.date, days: int = BASELINE_DAYS) -> DataFrame:
    """Previous window's targets (row set) with the current window's joined beside them."""
    old = build_baseline_targets(zone_hourly, as_of - dt.timedelta(days=days), days)
    new = build_baseline_targets(zone_hourly, as_of, days).select(
        "zone_id", "day_of_week", "hour_of_day", F.col("throughput_target").alias("new_target")
    )
    aligned = old.withColumnRenamed("throughput_target", "old_target").join(
        new, ["zone_id", "day_of_week", "hour_of_day"], "left"
    )
    return with_shift(aligned)


def drift_report(
    aligned: DataFrame, by: list[str], threshold: float = DRIFT_THRESHOLD_PCT, more: dict[str, Column] | None = None
) -> DataFrame:
    """Mean old and new target per group, percent change and a flag beyond the threshold.

    ``more`` names further aggregates to report beside them.
    """
    more = more or {}
    agg = aligned.groupBy(*by).agg(
        F.avg("old_target").alias("old_mean"),
        F.avg("new_target").alias("new_mean"),
        F.count(F.lit(1)).alias("n_rows"),
        *[value.alias(name) for name, value in more.items()],
    )
    pct = F.when(F.col("old_mean").isNull() | (F.col("old_mean") == 0), F.lit(None)).otherwise(
        100.0 * (F.col("new_mean") - F.col("old_mean")) / F.col("old_mean")
    )
    flagged = F.coalesce((F.col("pct_change") > threshold) | (F.col("pct_change") < -threshold), F.lit(False))
    return agg.withColumn("pct_change", pct).withColumn("flagged", flagged).select(
        *by, "old_mean", "new_mean", "pct_change", "flagged", "n_rows", *more
    )


def target_drift_report(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Target drift between two consecutive 30-day windows per city and shift."""
    return drift_report(aligned_targets(read_table(spark, data_dir, "zone_hourly"), as_of), ["city_name", "shift"])


def target_drift_by_weekday(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Target drift between two consecutive 30-day windows per city and weekday."""
    return drift_report(aligned_targets(read_table(spark, data_dir, "zone_hourly"), as_of), ["city_name", "day_of_week"])


def weighted_summary(aligned: DataFrame, by: list[str], weight: str = "orders_delivered") -> DataFrame:
    return aligned.groupBy(*by).agg(
        weighted_average("old_target", weight).alias("old_weighted"),
        weighted_average("new_target", weight).alias("new_weighted"),
        F.sum(weight).alias("total_orders"),
    )


def weighted_target_summary(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Order-weighted old and new targets per city and shift."""
    return weighted_summary(aligned_targets(read_table(spark, data_dir, "zone_hourly"), as_of), ["city_name", "shift"])


def own_targets(scored: DataFrame, utilisation: DataFrame) -> DataFrame:
    """``ur x 60 / capped_ret`` of every scored slot whose zone and shift have a predicted utilisation."""
    weekday = F.create_map(*[x for k, v in WEEKDAY_NUMBER.items() for x in (F.lit(k), F.lit(v))])
    ur = utilisation.groupBy("zone_code", norm_upper("city").alias("_city"), "shift").agg(F.avg("ur").alias("ur"))
    slots = with_shift(scored.withColumn("day_of_week", weekday[F.col("week_of_day")])).withColumn("_city", norm_upper("city"))
    rows = slots.join(ur.where(F.col("ur").isNotNull()), ["zone_code", "_city", "shift"])
    return rows.withColumn("new_target", F.col("ur") * F.try_divide(F.lit(60.0), F.col("capped_ret")))


def align_and_fill(
    predicted: DataFrame, current: DataFrame, rules: OverrideRules, totals: StageTotals | None = None
) -> DataFrame:
    """New targets on the rows of the current ones, gaps filled, market rules applied.

    ``totals`` gathers the control totals of every stage when the result is written.
    """
    watch = totals.watch if totals else lambda rows, *_: rows
    new = watch(predicted, "predicted", None, "new_target")
    new = new.groupBy("zone_code", "_city", "day_of_week", "hour_of_day").agg(F.avg("new_target").alias("new_target"))
    current = watch(current.withColumnRenamed("throughput_target", "old_target"), "baseline", "old_target", None)
    current = current.withColumn("_city", norm_upper("city_name"))
    rows = watch(current.join(new, ["zone_code", "_city", "day_of_week", "hour_of_day"], "left"), "aligned", "old_target", "new_target")
    # every row, predicted or not, takes the label of its weekday and hour,
    # which is the label its peers of the same city, weekday and hour carry
    rows = impute_group_mean(with_shift(rows), "new_target", ["city_name", "day_of_week", "shift"])
    rows = watch(rows, "filled", "old_target", "new_target").withColumn("throughput_target", F.bround("new_target", 2))
    return apply_overrides(rows, rules).select(*TARGET_KEYS, "shift", "old_target", "throughput_target", "orders_delivered")


def refreshed_targets(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = SCORING_AS_OF,
    legacy_weekday_join: bool = False,
    totals: StageTotals | None = None,
) -> DataFrame:
    """New targets ``UR x 60 / capped RET`` aligned to the current row set.

    Steps: score RET for the slots open before ``as_of`` and cap it per city; predict
    utilisation per zone and shift; divide; number the weekdays; left-join to
    the current targets; fill missing targets with the city-weekday-shift mean
    (rounded half to even, 2 dp); apply the override rules.

    New and current targets meet on the weekday itself.  With
    ``legacy_weekday_join`` the new targets are numbered in each market's own
    week (Monday = 1 outside the Sunday-first countries) before being joined
    to the Sunday-first numbers of the current targets, which reproduces the
    one-day offset of the older planning notebooks for Monday-first markets.
    """
    zone_hourly = read_table(spark, data_dir, "zone_hourly")
    scored = score_slots(spark, data_dir, as_of)
    utilisation = build_zone_utilisation(
        zone_hourly, read_table(spark, data_dir, "zone_clusters"), read_table(spark, data_dir, "blackouts"), as_of
    )
    predicted = own_targets(scored, utilisation)
    if legacy_weekday_join:
        countries = zone_hourly.select("zone_code", norm_upper("country_name").alias("_country")).distinct()
        countries = countries.groupBy("zone_code").agg(F.max("_country").alias("_country"))
        sunday_first = F.coalesce(F.col("_country").isin(*SUNDAY_FIRST_COUNTRIES), F.lit(False))
        predicted = predicted.join(countries, "zone_code", "left").withColumn("day_of_week", local_weekday("day_of_week", sunday_first))
    return align_and_fill(predicted, build_baseline_targets(zone_hourly, as_of), PORT_SARVEL_OVERRIDES, totals)


def throughput_targets(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Monthly refresh of hourly throughput targets per zone, weekday and hour."""
    return refreshed_targets(spark, data_dir, as_of)


def export_targets(spark: SparkSession, data_dir: str, as_of: dt.date, totals: StageTotals | None = None) -> DataFrame:
    rows = refreshed_targets(spark, data_dir, as_of, totals=totals)
    sunday_first = norm_upper("country_name").isin(*SUNDAY_FIRST_COUNTRIES)
    rows = rows.select(
        "zone_id", "zone_code", "city_name", "day_of_week",
        local_weekday("day_of_week", F.coalesce(sunday_first, F.lit(False))).alias("local_weekday"),
        "hour_of_day", "shift", "throughput_target", "old_target", "orders_delivered",
    )
    return publish(rows, "exports", run_id(data_dir), f"throughput_targets_{as_of.strftime('%B_%Y')}", format="csv")


def targets_export(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Write the refreshed targets as one CSV dataset named after the month; return what was written.

    The dataset is a folder of CSV part files written in parallel, so no
    single task carries the whole table.

    Beside the Sunday-first weekday number the file carries the weekday in
    the market's own week (``local_weekday``), since most markets count from
    Monday.
    """
    return export_targets(spark, data_dir, as_of)


def refresh_stage_totals(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Rows and target sums after every stage of a refresh, to catch slots that a join loses or repeats.

    The totals are gathered while the export is written; only the export itself is
    read again.  A stage is flagged if its rows or old targets differ from the baseline's.
    """
    totals = StageTotals()
    totals.add(export_targets(spark, data_dir, as_of, totals), "exported", "old_target", "throughput_target")
    return totals.report("baseline")


def riders_for_targets(targets: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Riders that each slot's mean orders need at its target; ``targets`` covers ``first`` to ``last``."""
    dates = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    days = F.create_map(*[F.lit(x) for day in range(1, 8) for x in (day, sum(date.isoweekday() % 7 + 1 == day for date in dates))])
    target = F.col("throughput_target")
    hours = F.when(F.col("avg_orders") == 0, 0.0).when(target > 0, F.col("avg_orders") / target)
    return targets.withColumn("avg_orders", F.try_divide(F.col("orders_delivered").cast("double"), days[F.col("day_of_week")])).select(
        "zone_id", "zone_code", "country_name", "city_name", "day_of_week", "hour_of_day", "avg_orders", "throughput_target",
        hours.alias("rider_hours"), F.ceil(F.round(hours, 6)).cast("long").alias("riders_needed"),
    )


def staffing_from_targets(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Riders every city needs per zone, weekday and hour for its usual orders, whatever its fleet."""
    return riders_for_targets(refreshed_targets(spark, data_dir, as_of), as_of - dt.timedelta(days=BASELINE_DAYS), as_of)
