"""Rider demand per zone, business weekday and hour.

Order volume gives each zone its share of the fleet; attendance (worked over
booked minutes) scales that share per hour.  Hours 0-6 belong to the
previous business day as hours 24-30.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.functions import business_day, norm_upper
from fleetcast.operators.relational import expand_over_axis
from fleetcast.plans.runs import PORT_SARVEL, MarketRun
from fleetcast.sources import publish, read_table, stage_table
from fleetcast.sources.tables import run_id

# Business hours run from 07 to 30 (06 of the next calendar day).
BUSINESS_HOURS = tuple(range(7, 31))
WEEKDAY_NUMBERS = tuple(range(1, 8))


def build_attendance_profile(contracts: DataFrame, run: MarketRun) -> DataFrame:
    """Mean worked share, riders and attended riders per zone, business weekday and hour."""
    rows = contracts.where(
        (norm_upper("country_name") == run.country.upper())
        & (F.col("is_cancelled") == F.lit(False))
        & F.col("agency").isin(*run.agencies)
        & F.to_date("starts_at").between(F.lit(run.demand_start), F.lit(run.demand_end))
    ).select("contract_id", "zone_code", "starts_at", "worked_mins", "booked_mins", "rider_id").distinct()
    slots = rows.groupBy(
        "zone_code", F.to_date("starts_at").alias("_date"), F.hour("starts_at").alias("_hour")
    ).agg(
        F.try_divide(F.sum("worked_mins"), F.nullif(F.sum("booked_mins"), F.lit(0.0))).alias("_ratio"),
        F.count_distinct("rider_id").alias("_riders"),
    )
    _, bhour, bweekday = business_day("_date", "_hour")
    slots = slots.select("zone_code", bweekday.alias("weekday"), bhour.alias("hour"), "_ratio", "_riders")
    return slots.groupBy("zone_code", "weekday", "hour").agg(
        F.avg(F.coalesce("_ratio", F.lit(0.0))).alias("avg_worked_pct"),
        F.avg("_riders").cast("double").alias("avg_rider_count"),
        F.avg(F.coalesce(F.col("_ratio") * F.col("_riders"), F.lit(0.0))).alias("attended_riders"),
    )


def build_order_volume_profile(deliveries: DataFrame, run: MarketRun) -> DataFrame:
    """Distinct delivered own-fleet orders per zone, business weekday and hour."""
    rows = deliveries.where(
        (norm_upper("country_name") == run.country.upper())
        & (norm_upper("city_name") == run.market.upper())
        & (F.col("fulfillment_type") == "own_fleet")
        & (F.col("status") == "DELIVERED")
        & F.col("zone_code").isNotNull()
        & F.col("order_date").between(F.lit(run.demand_start), F.lit(run.demand_end))
    )
    hour = F.hour(F.coalesce("target_ready_at", "delivered_at", "created_at"))
    bdate, bhour, bweekday = business_day(F.col("order_date"), hour)
    slots = (
        rows.select("zone_code", "order_id", bdate.alias("_bdate"), bhour.alias("hour"), bweekday.alias("weekday"))
        .groupBy("zone_code", "_bdate", "weekday", "hour")
        .agg(F.count_distinct("order_id").alias("_ov"))
    )
    return slots.groupBy("zone_code", "weekday", "hour").agg(
        F.avg("_ov").alias("avg_ov"), F.sum("_ov").alias("total_ov")
    )


def round_half_up_ratio(num: str, den: str) -> Column:
    """``round(num / den)`` half away from zero, exact for non-negative integers."""
    return F.expr(f"(2 * {num} + {den}) div (2 * {den})")


def build_rider_demand(volume: DataFrame, attendance: DataFrame, run: MarketRun) -> DataFrame:
    """Riders needed per zone, weekday and business hour of the market."""
    zones = volume.select("zone_code").distinct()
    grid = expand_over_axis(zones, volume, ["hour"], [(h,) for h in BUSINESS_HOURS])
    grid = expand_over_axis(grid, volume, ["weekday"], [(d,) for d in WEEKDAY_NUMBERS])
    grid = grid.join(volume.select("zone_code", "weekday", "hour", "total_ov"), ["zone_code", "weekday", "hour"], "left")
    grid = grid.join(
        attendance.select("zone_code", "weekday", "hour", "avg_worked_pct"), ["zone_code", "weekday", "hour"], "left"
    ).fillna({"total_ov": 0, "avg_worked_pct": 0.0})

    # Zone share of the market's volume, apportioned over the fleet.
    zone_ov = volume.groupBy("zone_code").agg(F.sum("total_ov").alias("_zone_ov")).withColumn("_market", F.lit(run.market))
    zone_ov = zone_ov.withColumn("_all_ov", F.sum("_zone_ov").over(Window.partitionBy("_market")))
    zone_ov = zone_ov.withColumn("_num", F.col("_zone_ov") * F.lit(run.fleet_size))
    expected = F.when(F.col("_all_ov") > 0, round_half_up_ratio("_num", "_all_ov")).otherwise(F.lit(0))
    zone_ov = zone_ov.select("zone_code", expected.cast("bigint").alias("expected_rider_count"))

    out = grid.join(zone_ov, "zone_code", "left")
    needed = F.round(F.col("avg_worked_pct") * F.col("expected_rider_count"), 0).cast("bigint")
    return out.select(
        "zone_code",
        F.col("weekday").alias("day"),
        "hour",
        F.col("total_ov").cast("bigint").alias("total_ov"),
        F.col("avg_worked_pct").cast("double").alias("avg_worked_pct"),
        "expected_rider_count",
        needed.alias("riders_needed"),
    )


def market_demand(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    volume = build_order_volume_profile(read_table(spark, data_dir, "deliveries"), run)
    attendance = build_attendance_profile(read_table(spark, data_dir, "rider_contracts"), run)
    return build_rider_demand(volume, attendance, run)


def attendance_profile(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Rider attendance per zone, business weekday and hour over the demand period."""
    return build_attendance_profile(read_table(spark, data_dir, "rider_contracts"), run)


def order_volume_profile(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Distinct orders per zone, business weekday and hour over the demand period."""
    return build_order_volume_profile(read_table(spark, data_dir, "deliveries"), run)


def rider_demand(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Riders needed per zone, weekday and hour, written as the consolidated table."""
    return stage_table(market_demand(spark, data_dir, run), "riders_needed", source=data_dir)


def by_cluster(demand: DataFrame, topology: DataFrame, market: str) -> DataFrame:
    """Demand rows with their allocation cluster and configured positions."""
    topo = topology.where(F.col("market") == market).select("zone_code", "cluster", "cluster_pos", "zone_pos")
    return demand.join(topo, "zone_code", "inner").select(
        "cluster", "cluster_pos", "zone_pos", "zone_code", "day", "hour", "expected_rider_count", "riders_needed"
    )


def riders_needed_by_cluster(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Riders-needed rows per allocation cluster, written as one extract per cluster."""
    rows = by_cluster(market_demand(spark, data_dir, run), read_table(spark, data_dir, "topology"), run.market)
    return write_extracts(rows, run.market, data_dir)


def write_extracts(rows: DataFrame, market: str, source: str) -> DataFrame:
    """One folder of riders-needed rows per cluster of the market, read back."""
    return publish(rows, "extracts", run_id(source), "riders_needed_" + market.replace(" ", "_").lower(), by="cluster")


def top_zone_hours(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL, n: int = 10) -> DataFrame:
    """The ``n`` slots with the most riders needed."""
    order = [
        F.col("riders_needed").desc(),
        F.col("total_ov").desc(),
        F.col("zone_code").asc(),
        F.col("day").asc(),
        F.col("hour").asc(),
    ]
    top = market_demand(spark, data_dir, run).orderBy(*order).limit(n)
    ranked = top.withColumn("slot_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("slot_rank", "zone_code", "day", "hour", "riders_needed", "total_ov")
