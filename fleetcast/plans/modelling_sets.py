"""Labelled and unlabelled modelling sets: zone-hour slots joined to features.

The label is RET, the mean minutes per order of a slot, taken from the
additive sum/count pairs of the zone-hour aggregate.  Features come from the
three grains of ``features``; each is left-joined on its own keys, so a slot
without features keeps NULLs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions import norm_upper, on_dates, ratio_of_sums, round_half_up, weekday_abbrev
from fleetcast.operators.relational import left_join_all
from fleetcast.plans.features import features_for_runs, oot_run, scoring_run
from fleetcast.plans.runs import (
    OOT_MONTH,
    SCORING_AS_OF,
    TRAINING_LABELS,
    TRAINING_RUN,
    LabelWindow,
    month_labels,
    scoring_slots,
)
from fleetcast.sources import read_table, stage_table

# The 25 model inputs, in the order the RET model consumes them.
MODEL_FEATURES = (
    "p50_aod_last_14_dys_same_hr",
    "avg_fpt_last_21_dys",
    "p70_rider_to_restaurant_mins_last_90_dys_same_hr",
    "avg_erat_last_14_dys_same_hr",
    "avg_erat_last_90_dys_same_hr",
    "p50_eod_last_180_dys_same_hr_wod",
    "avg_wait_at_customer_last_3_dys_same_hr",
    "avg_erat_last_5_dys",
    "p50_resto_customer_mins_last_90_dys",
    "p90_aod_last_180_dys_same_hr",
    "avg_wait_at_customer_last_90_dys",
    "avg_erat_last_21_dys_same_hr",
    "p10_rider_to_restaurant_mins_last_30_dys",
    "late_by_5_mins_perc_last_14_dys",
    "p70_resto_customer_mins_last_14_dys_same_hr",
    "p10_rider_to_restaurant_mins_last_14_dys_same_hr_wod",
    "p10_erat_last_90_dys_same_hr_wod",
    "late_by_10_mins_perc_last_3_dys",
    "avg_rider_to_restaurant_mins_last_90_dys",
    "p70_resto_customer_mins_last_90_dys_same_hr_wod",
    "p20_rider_to_restaurant_mins_last_180_dys_same_hr_wod",
    "avg_temperature_last_90_dys",
    "avg_temperature_last_14_dys_same_hr",
    "avg_temperature_last_5_dys_same_hr",
    "p10_fpt_last_5_dys_same_hr_wod",
)

SLOT_KEYS = ("zone_code", "city", "hour_of_day", "week_of_day")
GRAIN_NAMES = ("daily", "hourly", "weekday")


def _within(ts: str, window: LabelWindow):
    return on_dates(ts, window.start, window.end)


def slot_columns(zone_hourly: DataFrame) -> DataFrame:
    return zone_hourly.select(
        "*",
        norm_upper("city_name").alias("city"),
        F.hour("period_start").alias("hour_of_day"),
        weekday_abbrev("period_start").alias("week_of_day"),
        F.trunc(F.to_date("period_start"), "month").alias("order_month"),
    )


def labelled_slots(zone_hourly: DataFrame, window: LabelWindow, with_month: bool) -> DataFrame:
    """Mean RET (2 dp) per zone, [month,] hour and weekday of active open hours."""
    rows = (
        zone_hourly.where(
            _within("period_start", window)
            & (F.col("is_within_zone_hours") == F.lit(True))
            & (F.col("cnt_erat") > 0)
        )
        .select("period_start", "zone_id", "zone_code", "city_name", "ret_mins_sum", "ret_mins_cnt").distinct()
    )
    keys = ["zone_code", "city", *(["order_month"] if with_month else []), "hour_of_day", "week_of_day"]
    ret = ratio_of_sums(F.sum("ret_mins_sum"), F.sum("ret_mins_cnt"))
    return slot_columns(rows).groupBy(*keys).agg(round_half_up(ret, 2).alias("ret_avg"))


def open_slots(zone_hourly: DataFrame, window: LabelWindow) -> DataFrame:
    """Distinct zone-hour-weekday slots open during ``window``; no label."""
    rows = zone_hourly.where(
        _within("period_start", window) & (F.col("is_within_zone_hours") == F.lit(True))
    )
    return slot_columns(rows).select(*SLOT_KEYS).distinct()


def attach_features(
    slots: DataFrame, daily: DataFrame, hourly: DataFrame, weekday: DataFrame, with_month: bool
) -> DataFrame:
    """Left-join the three feature grains to the slots."""
    month = ["order_month"] if with_month else []

    def prep(df: DataFrame) -> DataFrame:
        df = df.withColumnsRenamed({"delivered_hour_of_day": "hour_of_day"})
        return df if with_month else df.drop("order_month")

    zone = ["city", "zone_code", *month]
    joined = left_join_all(
        slots,
        (prep(daily), zone),
        (prep(hourly), [*zone, "hour_of_day"]),
        (prep(weekday), [*zone, "hour_of_day", "week_of_day"]),
    )
    label = ["ret_avg"] if "ret_avg" in slots.columns else []
    return joined.select("zone_code", "city", *month, "hour_of_day", "week_of_day", *label, *MODEL_FEATURES)


def build_training_set(deliveries: DataFrame, zone_hourly: DataFrame) -> DataFrame:
    slots = labelled_slots(zone_hourly, TRAINING_LABELS, with_month=True)
    feats = features_for_runs(deliveries, {g: TRAINING_RUN for g in GRAIN_NAMES})
    return attach_features(slots, *[feats[g] for g in GRAIN_NAMES], with_month=True)


def build_oot_set(deliveries: DataFrame, zone_hourly: DataFrame, month: dt.date = OOT_MONTH) -> DataFrame:
    slots = labelled_slots(zone_hourly, month_labels(month), with_month=False)
    feats = features_for_runs(deliveries, {g: oot_run(g, month) for g in GRAIN_NAMES})
    return attach_features(slots, *[feats[g] for g in GRAIN_NAMES], with_month=False)


def build_scoring_set(
    deliveries: DataFrame, zone_hourly: DataFrame, as_of: dt.date = SCORING_AS_OF
) -> DataFrame:
    slots = open_slots(zone_hourly, scoring_slots(as_of))
    feats = features_for_runs(deliveries, {g: scoring_run(g, as_of) for g in GRAIN_NAMES})
    return attach_features(slots, *[feats[g] for g in GRAIN_NAMES], with_month=False)


def training_set(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Labelled training rows per zone, month, hour and weekday, written as a table."""
    df = build_training_set(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "zone_hourly"))
    return stage_table(df, "training_set", mode, source=data_dir)


def oot_set(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Labelled held-out rows for the held-out month, written as a table."""
    df = build_oot_set(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "zone_hourly"))
    return stage_table(df, "oot_set", mode, source=data_dir)


def scoring_set(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Unlabelled rows to score, written as a table."""
    df = build_scoring_set(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "zone_hourly"))
    return stage_table(df, "scoring_set", mode, source=data_dir)
