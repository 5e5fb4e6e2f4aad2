"""Reports for planners: is a target refresh sound, and where does staffing fall short.

None of them changes the stored targets, model or allocation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.functions import business_day, on_dates, ratio_of_sums, strict_ratio
from fleetcast.operators.stats import weighted_average
from fleetcast.plans.allocation import AllocationInputs, assign_leftovers, greedy_passes, hours_of, repair
from fleetcast.plans.demand import market_demand
from fleetcast.plans.modelling_sets import MODEL_FEATURES, build_scoring_set, build_training_set
from fleetcast.plans.runs import PORT_SARVEL, SCORING_AS_OF, MarketRun
from fleetcast.plans.targets import BASELINE_DAYS, TARGET_KEYS, drift_report, refreshed_targets
from fleetcast.session import cut_lineage
from fleetcast.sources import publish, read_table
from fleetcast.sources.tables import run_id

BACKTEST_DAYS = 14
REVIEW_GROUPS = ("city_name", "shift", "cluster_name")


# --- target refresh ---------------------------------------------------------------


def review_targets(slots: DataFrame, cluster_orders: DataFrame) -> DataFrame:
    """Old and new targets per city, per shift and per delivery cluster.

    ``slots`` has the target keys, ``shift``, ``old_target``, ``new_target`` and
    ``orders_delivered``; ``cluster_orders`` the orders of each slot by cluster.
    """
    by_cluster = slots.drop("orders_delivered").join(cluster_orders, list(TARGET_KEYS))
    more = {
        "missing": F.count_if(F.col("new_target").isNull()),
        "total_orders": F.sum("orders_delivered"),
        "old_weighted": weighted_average("old_target", "orders_delivered"),
        "new_weighted": weighted_average("new_target", "orders_delivered"),
    }

    def level(name: str, rows: DataFrame, by: tuple[str, ...]) -> DataFrame:
        keys = [F.col(k) if k in by else F.lit(None).cast("string").alias(k) for k in REVIEW_GROUPS]
        return drift_report(rows, list(by), more=more).select(
            F.lit(name).alias("level"), *keys, F.col("n_rows").alias("slots"), "missing", "total_orders", "old_mean", "new_mean",
            "pct_change", "flagged", "old_weighted", "new_weighted",
        )

    city, shift = level("city", slots, REVIEW_GROUPS[:1]), level("shift", slots, REVIEW_GROUPS[:2])
    return city.unionByName(shift).unionByName(level("cluster", by_cluster, REVIEW_GROUPS))


def _refreshed(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return cut_lineage(refreshed_targets(spark, data_dir, as_of)).withColumnRenamed("throughput_target", "new_target")


def target_refresh_review(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Refreshed against old targets before export; the cluster level is also written as CSV."""
    rows = read_table(spark, data_dir, "zone_hourly").where(
        on_dates("period_start", as_of - dt.timedelta(days=BASELINE_DAYS), as_of) & F.col("is_within_zone_hours")
    )
    hours = rows.select(*TARGET_KEYS[:4], "period_start", "cluster_name", "orders_delivered").distinct()
    orders = (
        hours.where(F.col("cluster_name").isNotNull())
        .withColumns({"hour_of_day": F.hour("period_start"), "day_of_week": F.dayofweek("period_start")})
        .groupBy(*TARGET_KEYS, "cluster_name").agg(F.sum("orders_delivered").alias("orders_delivered"))
    )
    review = cut_lineage(review_targets(_refreshed(spark, data_dir, as_of), orders))
    clusters = review.where("level = 'cluster'").select(*REVIEW_GROUPS, "total_orders", "old_weighted", "new_weighted")
    publish(clusters, "exports", run_id(data_dir), f"weighted_targets_{as_of.strftime('%B_%Y')}", format="csv")
    return review


def slots_without_target(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Slots that the refresh leaves without a target, to be set by hand."""
    return refreshed_targets(spark, data_dir, as_of).where(F.col("throughput_target").isNull()).select(
        "zone_id", "zone_code", "country_name", "city_name", "day_of_week", "hour_of_day", "shift", "old_target", "orders_delivered"
    )


def backtest(slots: DataFrame, achieved: DataFrame) -> DataFrame:
    """Distance of old and new targets from the throughput achieved, per city and shift."""
    rows = slots.join(achieved, ["zone_id", "day_of_week", "hour_of_day"], "left")
    compared = F.col("old_target").isNotNull() & F.col("new_target").isNotNull() & F.col("achieved").isNotNull()

    def mean(value):
        return F.avg(F.when(compared, value))

    return rows.groupBy("city_name", "shift").agg(
        F.count_if(compared).alias("slots"),
        mean(F.col("achieved")).alias("achieved_mean"),
        mean(F.col("old_target")).alias("old_mean"),
        mean(F.col("new_target")).alias("new_mean"),
        mean(F.abs(F.col("old_target") - F.col("achieved"))).alias("old_mae"),
        mean(F.abs(F.col("new_target") - F.col("achieved"))).alias("new_mae"),
    )


def achieved_throughput(zone_hourly: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders a rider carried in an hour, per zone, weekday and hour."""
    sums = ("zone_order_hours", "zone_total_hours", "ret_mins_sum", "ret_mins_cnt", "orders_asap", "riders_available")
    rows = zone_hourly.where(on_dates("period_start", first, last) & F.col("is_within_zone_hours") & (F.col("cnt_erat") > 0))
    rows = rows.select("zone_id", "period_start", *sums).distinct()
    worked = ratio_of_sums(F.sum("zone_order_hours"), F.sum("zone_total_hours"))
    minutes = ratio_of_sums(F.sum("ret_mins_sum"), F.sum("ret_mins_cnt"))
    carried = F.coalesce(F.try_divide(worked * 60, minutes), strict_ratio(F.sum("orders_asap"), F.sum("riders_available")))
    return rows.groupBy("zone_id", F.dayofweek("period_start").alias("day_of_week"), F.hour("period_start").alias("hour_of_day")).agg(
        carried.alias("achieved")
    )


def target_backtest(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Did the refresh bring targets closer to what zones reached in the two weeks after it?"""
    day = dt.timedelta(days=1)
    achieved = achieved_throughput(read_table(spark, data_dir, "zone_hourly"), as_of + day, as_of + BACKTEST_DAYS * day)
    return backtest(_refreshed(spark, data_dir, as_of), achieved)


def feature_drift(train: DataFrame, scoring: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Missing share, mean and largest gap between the value distributions of two sets.

    Values are counted per feature first, so the running shares are taken over
    distinct values and not over rows.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features, 1)])
    )
    rows = train.select(F.lit(1).alias("old"), pairs.alias("p")).unionByName(scoring.select(F.lit(0).alias("old"), pairs.alias("p")))
    rows = rows.select("old", "p.*").withColumn("rounded", F.round("value", 6) + F.lit(0.0))
    is_old = F.col("old") == 1
    counts = cut_lineage(
        rows.groupBy("position", "feature", "rounded").agg(
            F.count_if(is_old).alias("n_old"), F.count_if(~is_old).alias("n_new"),
            F.sum(F.when(is_old, F.col("value"))).alias("sum_old"), F.sum(F.when(~is_old, F.col("value"))).alias("sum_new"),
        )
    )
    known = F.col("rounded").isNotNull()
    totals = counts.groupBy("position", "feature").agg(
        *[F.sum(f"n_{s}").alias(f"rows_{s}") for s in ("old", "new")],
        *[F.coalesce(F.sum(F.when(known, F.col(f"n_{s}"))), F.lit(0)).alias(f"known_{s}") for s in ("old", "new")],
        *[F.sum(f"sum_{s}").alias(f"total_{s}") for s in ("old", "new")],
    )
    upto = Window.partitionBy("position").orderBy("rounded").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.where(known).select("position", F.sum("n_old").over(upto).alias("c_old"), F.sum("n_new").over(upto).alias("c_new"))
    gap = F.abs(F.try_divide("c_old", "known_old") - F.try_divide("c_new", "known_new"))
    distance = running.join(totals, "position").groupBy("position").agg(F.max(gap).alias("distance"))
    # one row per feature, so that empty sets are reported too
    names = train.sparkSession.createDataFrame(list(enumerate(features, 1)), "position int, feature string")
    out = names.join(totals.drop("feature"), "position", "left").join(distance, "position", "left")

    def null_pct(s):
        return F.try_divide(100.0 * (F.col(f"rows_{s}") - F.col(f"known_{s}")), F.col(f"rows_{s}"))

    return out.select(
        "feature", "position", null_pct("old").alias("train_null_pct"), null_pct("new").alias("scoring_null_pct"),
        F.try_divide("total_old", "known_old").alias("train_mean"), F.try_divide("total_new", "known_new").alias("scoring_mean"), "distance",
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input in the training data against the data to score."""
    deliveries, zone_hourly = read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "zone_hourly")
    return feature_drift(build_training_set(deliveries, zone_hourly), build_scoring_set(deliveries, zone_hourly))


# --- staffing ---------------------------------------------------------------------


def hourly_gaps(demand: DataFrame, past_shifts: DataFrame, run: MarketRun) -> DataFrame:
    """Riders needed less riders at work per zone, business weekday and hour."""
    _, hour, day = business_day(F.to_date("starts_at"), F.hour("starts_at"))
    worked = (
        past_shifts.where(F.col("city_name") == run.market).select("zone_code", day.cast("int").alias("day"), hour.cast("int").alias("hour"), "rider_id")
        .distinct().groupBy("zone_code", "day", "hour").agg(F.count("rider_id").alias("riders_worked"))
    )
    rows = demand.select("zone_code", "day", "hour", "riders_needed").join(worked, ["zone_code", "day", "hour"], "full")
    rows = rows.fillna(0, ["riders_needed", "riders_worked"])
    return rows.withColumn("gap", F.col("riders_needed") - F.col("riders_worked"))


def hourly_staffing_gaps(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Hours of last week that were short of riders or overstaffed."""
    return hourly_gaps(market_demand(spark, data_dir, run), read_table(spark, data_dir, "past_shifts"), run)


def allocation_outcomes(inputs: AllocationInputs, past_shifts: DataFrame) -> DataFrame:
    """Riders by work history and by how the allocation placed them."""
    assignment = cut_lineage(assign_leftovers(inputs, greedy_passes(inputs)))
    moved = repair(inputs, assignment).select("rider_id", (~F.col("zone_code").eqNullSafe(F.col("previous_zone"))).alias("moved"))
    worked = past_shifts.where(F.col("city_name") == inputs.run.market).select("rider_id", F.lit(True).alias("has_history")).distinct()
    outcome = F.when(F.col("stage") == "pass", "pass").when(F.col("zone_code").isNotNull(), "leftover").otherwise("unplaced")
    riders = assignment.select("rider_id", outcome.alias("outcome")).join(moved, "rider_id").join(worked, "rider_id", "left").fillna(False, ["has_history"])
    counts = riders.groupBy("has_history", "outcome").agg(F.count("*").alias("riders"), F.count_if("moved").alias("moved"))
    cells = [(history, name) for history in (True, False) for name in ("pass", "leftover", "unplaced")]
    every = past_shifts.sparkSession.createDataFrame(cells, "has_history boolean, outcome string")
    out = every.join(counts, ["has_history", "outcome"], "left").fillna(0, ["riders", "moved"])
    return out.select("has_history", "outcome", "riders", hours_of(F.col("riders"), inputs.run).alias("hours"), "moved")


def allocation_outcome_report(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Account for every rider of the allocation."""
    return allocation_outcomes(AllocationInputs.read(spark, data_dir, run), read_table(spark, data_dir, "past_shifts"))
