"""Quality checks of the inputs and of the created tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators.checks import key_uniqueness, null_profile
from fleetcast.plans.features import features_for_runs
from fleetcast.plans.modelling_sets import build_training_set
from fleetcast.plans.runs import TRAINING_RUN
from fleetcast.plans.utilisation import build_history
from fleetcast.sources import read_table

CONTROL_COUNTS = ("orders_delivered", "ret_mins_cnt", "aod_mins_cnt")
CONTROL_SUMS = ("ret_mins_sum", "v_hat", "r_star")


def deliveries_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of missing values per column of the order feed, highest first."""
    return null_profile(read_table(spark, data_dir, "deliveries"))


def build_control_totals(zone_hourly: DataFrame) -> DataFrame:
    """Monthly row and key counts of the stored rows, and sums over distinct rows."""
    month = F.trunc(F.to_date("period_start"), "month").alias("month")
    counts = zone_hourly.groupBy(month).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("zone_id", "period_start").alias("key_count"),
    )
    sums = zone_hourly.select("zone_id", "period_start", *CONTROL_COUNTS, *CONTROL_SUMS).distinct().groupBy(month).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in CONTROL_COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c) for c in CONTROL_SUMS],
    )
    return counts.join(sums, "month").select(
        "month", F.col("row_count").cast("bigint"), F.col("key_count").cast("bigint"), *CONTROL_COUNTS, *CONTROL_SUMS
    )


def zone_hourly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly control totals of the zone-hour aggregate."""
    return build_control_totals(read_table(spark, data_dir, "zone_hourly"))


FEATURE_KEYS = {
    "daily_features_train": ("city", "zone_code", "order_month"),
    "hourly_features_train": ("city", "zone_code", "order_month", "delivered_hour_of_day"),
    "weekday_features_train": ("city", "zone_code", "order_month", "delivered_hour_of_day", "week_of_day"),
    "training_set": ("zone_code", "city", "order_month", "hour_of_day", "week_of_day"),
    "utilisation_history": ("country_name", "city", "cluster", "dt", "shift"),
}


def feature_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per created table: rows against distinct keys."""
    deliveries = read_table(spark, data_dir, "deliveries")
    zone_hourly = read_table(spark, data_dir, "zone_hourly")
    feats = features_for_runs(deliveries, {g: TRAINING_RUN for g in ("daily", "hourly", "weekday")})
    tables = {
        "daily_features_train": feats["daily"],
        "hourly_features_train": feats["hourly"],
        "weekday_features_train": feats["weekday"],
        "training_set": build_training_set(deliveries, zone_hourly),
        "utilisation_history": build_history(
            zone_hourly, read_table(spark, data_dir, "zone_clusters"), read_table(spark, data_dir, "blackouts")
        ),
    }
    checks = [key_uniqueness(df, FEATURE_KEYS[name], name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, checks)
