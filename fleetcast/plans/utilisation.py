"""Utilisation history, per-cluster utilisation models and their use.

Utilisation (hours on orders over hours worked) is modelled per modelling
cluster as a straight line in AOD (average order duration), fitted on
winsorised daily history.  Models are a table, one row per cluster, with the
equation text that downstream jobs read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.functions import (
    norm_upper,
    on_dates,
    ratio_of_sums,
    round_half_up,
    shift_of_timestamp,
    strict_ratio,
)
from fleetcast.operators.relational import exclude_blackouts, with_cluster
from fleetcast.operators.stats import clip_to_quantiles, fit_group_ols, impute_group_mean, regression_metrics
from fleetcast.plans.runs import SCORING_AS_OF, add_months, month_start
from fleetcast.session import cut_lineage
from fleetcast.sources import read_table, stage_table

HISTORY_START = dt.date(2023, 9, 1)
HISTORY_END = dt.date(2024, 5, 30)

# Countries whose cities form the small-city segment, and the winsorising
# percentiles of each segment.
SMALL_CITY_COUNTRIES = ("DRENHOLT",)
SMALL_CITY_LIMITS = (0.01, 0.9999)
BIG_CITY_LIMITS = (0.05, 0.95)

TARGET = "UR_ZONE_CORRECTED"
REGRESSOR = "AOD_AVG"

# AOD values (minutes) of the what-if grid: 10, 15, ..., 60.
WHAT_IF_AOD = tuple(float(a) for a in range(10, 61, 5))

# lhs = constant + coefficient * variable, with exactly one of '=', '+', '*'.
EQUATION_PATTERN = r"^\s*([^=+*]*?)\s*=\s*([^=+*]*?)\s*\+\s*([^=+*]*?)\s*\*\s*([^=+*]*?)\s*$"


def build_history(
    zone_hourly: DataFrame,
    zone_clusters: DataFrame,
    blackouts: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
) -> DataFrame:
    """Daily utilisation, RET, AOD and throughput per city, cluster and shift."""
    rows = (
        zone_hourly.where(on_dates("period_start", start, end) & (F.col("cnt_erat") > 0))
        .select(
            "zone_id", "zone_code", "country_name", "city_name", "period_start", "orders_delivered", "orders_asap",
            "ret_mins_sum", "ret_mins_cnt", "aod_mins_sum", "aod_mins_cnt", "riders_available", "rider_hours_on_orders",
            "rider_hours_worked", "zone_order_hours", "zone_total_hours",
        )
        .distinct()
        .withColumn("dt", F.to_date("period_start"))
    )
    rows = exclude_blackouts(rows, blackouts, "country_name", "dt")
    rows = with_cluster(rows, zone_clusters).select(
        "*",
        F.lower("city_name").alias("city"),
        shift_of_timestamp("period_start").alias("shift"),
    )
    agg = rows.groupBy("country_name", "city", "cluster", "dt", "shift").agg(
        F.coalesce(F.sum("orders_delivered"), F.lit(0)).alias("orders_delivered"),
        ratio_of_sums(F.sum("ret_mins_sum"), F.sum("ret_mins_cnt")).alias("ret_avg"),
        ratio_of_sums(F.sum("aod_mins_sum"), F.sum("aod_mins_cnt")).alias("aod_avg"),
        strict_ratio(F.sum("orders_asap"), F.sum("riders_available")).alias("tp_1"),
        strict_ratio(F.sum("rider_hours_on_orders"), F.sum("rider_hours_worked")).alias("utilisation_rate_1"),
        ratio_of_sums(F.sum("zone_order_hours"), F.sum("zone_total_hours")).alias("ur_zone_corrected"),
    )
    tp = F.try_divide(F.col("ur_zone_corrected") * 60, F.col("ret_avg"))
    return agg.withColumn("tp_zone_corrected", F.coalesce(tp, F.col("tp_1")))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history, written once: model fitting reads it several times."""
    return cut_lineage(
        build_history(
            read_table(spark, data_dir, "zone_hourly"),
            read_table(spark, data_dir, "zone_clusters"),
            read_table(spark, data_dir, "blackouts"),
        )
    )


def model_rows(history: DataFrame) -> DataFrame:
    """History rows a model learns from, tagged with their segment."""
    small = norm_upper("country_name").isin(*SMALL_CITY_COUNTRIES)
    return history.where(F.col("aod_avg").isNotNull() & F.col("ur_zone_corrected").isNotNull()).withColumn(
        "small_city", small
    )


def _fit_segment(rows: DataFrame, limits: tuple[float, float]) -> tuple[DataFrame, DataFrame]:
    clipped = clip_to_quantiles(rows, ["cluster"], ["aod_avg", "ur_zone_corrected"], *limits)
    x, y = "aod_avg_clipped", "ur_zone_corrected_clipped"
    lines = fit_group_ols(clipped, ["cluster"], x, y)
    scored = clipped.join(lines.drop("n_rows"), "cluster").withColumn(
        "fitted", F.col("intercept") + F.col("slope") * F.col(x)
    )
    metrics = regression_metrics(scored, ["cluster"], y, "fitted").drop("n_rows")
    return lines.join(metrics, "cluster"), scored


def fit_models(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit every cluster; return (models, in-sample scored rows).

    The small-city and big-city segments use their own winsorising limits
    and are fitted separately, then unioned into one table.
    """
    rows = model_rows(history)
    small_models, small_rows = _fit_segment(rows.where(F.col("small_city")), SMALL_CITY_LIMITS)
    big_models, big_rows = _fit_segment(rows.where(~F.col("small_city")), BIG_CITY_LIMITS)
    return small_models.unionByName(big_models), small_rows.unionByName(big_rows)


def format_models(models: DataFrame) -> DataFrame:
    """Round coefficients to 4 dp and write the equation text."""
    a = round_half_up("intercept", 4)
    b = round_half_up("slope", 4)
    eq = F.format_string(f"{TARGET} = %.4f + %.4f * {REGRESSOR}", a, b)
    return models.select(
        "cluster",
        eq.alias("equation"),
        a.alias("constant"),
        b.alias("coefficient"),
        "n_rows",
        "mae",
        "mape",
        "r2",
        "rmse",
        "over_pct",
        "under_pct",
    )


def parse_equations(df: DataFrame, col: str = "equation") -> DataFrame:
    """Split ``lhs = constant + coefficient * variable`` into four columns.

    Text without exactly one '=', '+' and '*' gives four NULLs.
    """
    text = F.col(col)
    ok = text.rlike(EQUATION_PATTERN)

    def part(i: int):
        return F.when(ok, F.regexp_extract(text, EQUATION_PATTERN, i))

    return df.select(
        "*",
        part(1).alias("lhs"),
        part(2).try_cast("double").alias("parsed_constant"),
        part(3).try_cast("double").alias("parsed_coefficient"),
        part(4).alias("variable"),
    )


def build_models(history: DataFrame) -> DataFrame:
    models, _ = fit_models(history)
    return format_models(models)


def utilisation_history(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Daily utilisation history per city, cluster and shift, written as a table."""
    return stage_table(_history(spark, data_dir), "utilisation_history", mode, source=data_dir)


def utilisation_models(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """One winsorised utilisation-on-AOD line per cluster, written as the equations table."""
    return stage_table(build_models(_history(spark, data_dir)), "utilisation_models", mode, source=data_dir)


def utilisation_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's model evaluated on a grid of AOD values."""
    models = build_models(_history(spark, data_dir))
    grid = F.explode(F.array(*[F.lit(a) for a in WHAT_IF_AOD])).alias("aod")
    return models.select("cluster", "constant", "coefficient", grid).select(
        "cluster", "aod", (F.col("constant") + F.col("coefficient") * F.col("aod")).alias("predicted_ur")
    )


def actual_vs_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual against mean fitted utilisation per cluster and shift."""
    _, scored = fit_models(_history(spark, data_dir))
    return scored.groupBy("cluster", "shift").agg(
        F.avg("ur_zone_corrected").alias("mean_actual"),
        F.avg("fitted").alias("mean_fitted"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def build_zone_shift_aod(zone_hourly: DataFrame, zone_clusters: DataFrame, as_of: dt.date) -> DataFrame:
    """Last month's AOD per city, cluster and shift, handed to each zone seen."""
    first = add_months(month_start(as_of), -1)
    last = month_start(as_of) - dt.timedelta(days=1)
    rows = zone_hourly.where(
        on_dates("period_start", first, last) & (F.col("is_within_zone_hours") == F.lit(True))
    ).select("zone_id", "zone_code", "city_name", "period_start", "aod_mins_sum", "aod_mins_cnt").distinct()
    rows = with_cluster(rows, zone_clusters).select(
        "*", F.lower("city_name").alias("city"), shift_of_timestamp("period_start").alias("shift")
    )
    per_zone = rows.groupBy("zone_code", "city", "cluster", "shift").agg(
        F.sum("aod_mins_sum").alias("_s"), F.sum("aod_mins_cnt").alias("_n")
    )
    w = Window.partitionBy("city", "cluster", "shift")
    # sums in another order differ in their last digits, which must not tip a tie
    aod = ratio_of_sums(F.sum("_s").over(w), F.sum("_n").over(w)).cast("decimal(38,12)")
    return per_zone.select("zone_code", "city", "cluster", "shift", round_half_up(aod, 2).cast("double").alias("aod_avg"))


def zone_shift_aod(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Last month's AOD per cluster and shift for every zone and shift seen."""
    return build_zone_shift_aod(
        read_table(spark, data_dir, "zone_hourly"), read_table(spark, data_dir, "zone_clusters"), as_of
    )


def expand_models(models: DataFrame, zone_clusters: DataFrame) -> DataFrame:
    """A named cluster's model becomes one row per member zone; others keep a NULL zone."""
    members = zone_clusters.select(F.col("zone_code").alias("model_zone"), "cluster")
    return models.join(members, "cluster", "left")


def predict_zone_utilisation(zone_aod: DataFrame, models: DataFrame, zone_clusters: DataFrame) -> DataFrame:
    """Utilisation per zone and shift from the parsed equations, gaps filled by city and shift."""
    expanded = parse_equations(expand_models(models, zone_clusters))
    model_key = F.coalesce(F.col("model_zone"), F.col("cluster"))
    eqs = expanded.select(
        model_key.alias("_key"),
        F.col("parsed_constant").alias("constant"),
        F.col("parsed_coefficient").alias("coefficient"),
    )
    listed = zone_clusters.select(F.col("zone_code").alias("_listed")).distinct()
    rows = zone_aod.join(listed, zone_aod["zone_code"] == listed["_listed"], "left")
    rows = rows.withColumn("_key", F.when(F.col("_listed").isNotNull(), F.col("zone_code")).otherwise(F.col("cluster")))
    out = rows.join(eqs, "_key", "inner").withColumn(
        "ur", F.col("constant") + F.col("coefficient") * F.col("aod_avg")
    )
    out = impute_group_mean(out, "ur", ["city", "shift"])
    return out.select("zone_code", "city", "cluster", "shift", "aod_avg", "constant", "coefficient", "ur")


def build_zone_utilisation(
    zone_hourly: DataFrame, zone_clusters: DataFrame, blackouts: DataFrame, as_of: dt.date = SCORING_AS_OF
) -> DataFrame:
    models = build_models(cut_lineage(build_history(zone_hourly, zone_clusters, blackouts)))
    zone_aod = build_zone_shift_aod(zone_hourly, zone_clusters, as_of)
    return predict_zone_utilisation(zone_aod, models, zone_clusters)


def zone_utilisation(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Predicted utilisation per zone and shift for the scoring month."""
    return build_zone_utilisation(
        read_table(spark, data_dir, "zone_hourly"),
        read_table(spark, data_dir, "zone_clusters"),
        read_table(spark, data_dir, "blackouts"),
        as_of,
    )
