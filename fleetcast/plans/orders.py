"""The clean order base shared by every feature job.

The order feed is re-ingested now and then, so exact copies of rows occur;
they are removed by a full-row ``distinct`` (a hash aggregation over all
columns, partial in every task, so a hot zone spreads over reducers by the
other columns).  Row filters are applied before the ``distinct`` so that
only candidate rows are shuffled, and the date bounds reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions import minutes_between, norm_upper, weekday_abbrev
from fleetcast.plans.runs import TRAINING_RUN
from fleetcast.session import cut_lineage
from fleetcast.sources import read_table, stage_table

# Own-fleet delivered orders: the fulfilment labels of orders carried by the
# fleet's own riders.
OWN_FLEET_FULFILMENT = "own_fleet"
OWN_FLEET_RIDER = "fleet_rider"

#: Orders whose copies one task looks for, on average.
_TASK_ORDERS = 100_000
#: Repeated order ids that are sent to all executors, at most.
_MOST_REPEATED = 1_000_000

ORDER_COLUMNS = (
    "order_id",
    "city",
    "zone_code",
    "order_dt",
    "order_month",
    "delivered_hour_of_day",
    "week_of_day",
    "rider_to_restaurant_mins",
    "fpt",
    "resto_customer_mins",
    "aod",
    "eod",
    "wait_at_customer",
    "lateness",
    "late_by_5_mins",
    "late_by_10_mins",
    "temperature",
    "erat",
)


def dedupe_rows(deliveries: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, NULL equal to NULL."""
    return deliveries.distinct()


def delivered_own_fleet(deliveries: DataFrame) -> DataFrame:
    """Delivered own-fleet orders of known zones, not redeliveries.

    NULL order types fail the ``!=`` test, as in SQL.
    """
    return deliveries.where(
        (F.col("status") == "DELIVERED")
        & (F.col("order_type") != "REDELIVERY")
        & (F.col("fulfillment_type") == OWN_FLEET_FULFILMENT)
        & (F.col("order_fulfillment") == OWN_FLEET_RIDER)
        & F.col("zone_code").isNotNull()
        & F.col("city_name").isNotNull()
    )


def eligible_filter(deliveries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Delivered own-fleet orders whose order and preparation dates are both in ``start..end``."""
    return delivered_own_fleet(deliveries).where(
        F.col("order_date").between(F.lit(start), F.lit(end))
        & F.to_date("prep_for").between(F.lit(start), F.lit(end))
    )


def order_measures(orders: DataFrame, keep_dates: bool = False) -> DataFrame:
    """Derived dates, hour, weekday, minute spans and lateness flags.

    ``keep_dates`` also keeps the order and preparation dates, so that a base
    built for a wide date range can be narrowed later (``restrict_dates``).
    """
    late = F.col("lateness")
    dates = [F.col("order_date"), F.to_date("prep_for").alias("prep_date")] if keep_dates else []
    return orders.select(
        "order_id",
        norm_upper("city_name").alias("city"),
        "zone_code",
        F.to_date("created_at").alias("order_dt"),
        F.trunc(F.to_date("created_at"), "month").alias("order_month"),
        F.hour(F.coalesce("target_ready_at", "delivered_at", "created_at")).alias(
            "delivered_hour_of_day"
        ),
        weekday_abbrev("created_at").alias("week_of_day"),
        minutes_between("acknowledged_at", "confirmed_at").alias("rider_to_restaurant_mins"),
        minutes_between("submitted_at", "target_ready_at").alias("fpt"),
        minutes_between("received_at", "delivered_at").alias("resto_customer_mins"),
        "aod",
        "eod",
        "wait_at_customer",
        "lateness",
        F.when(late >= 5, 1).otherwise(0).alias("late_by_5_mins"),
        F.when(late >= 10, 1).otherwise(0).alias("late_by_10_mins"),
        "temperature",
        "erat",
        *dates,
    )


def order_base(deliveries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Eligible orders of ``start..end`` with their dates, written once to the shared folder.

    Every feature grain reads the same base three times (spine, hour axis,
    windows); writing it once replaces three full-row ``distinct`` passes
    over the order feed by one.
    """
    return cut_lineage(order_measures(_without_copies(eligible_filter(deliveries, start, end)), keep_dates=True))


def _without_copies(orders: DataFrame) -> DataFrame:
    """``dedupe_rows`` that moves few whole rows where few order ids occur more than once.

    Copies share their order id.  Ids are counted first; rows whose id occurs once stay
    where they are, and only the others are compared.  Where many ids are repeated, all
    rows meet by id, in tasks that grow in number with the orders and not in size: a hash
    table of whole rows stays within memory.
    """
    seen = Observation()
    ids = orders.select("order_id").observe(seen, F.count(F.lit(1)).alias("rows")).groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = cut_lineage(ids.where((F.col("_n") > 1) & F.col("order_id").isNotNull()).select("order_id", F.lit(True).alias("_repeated")))
    many, rows = repeated.count(), seen.get["rows"]
    if many > min(_MOST_REPEATED, rows // 10):
        return dedupe_rows(orders.repartition(rows // _TASK_ORDERS + 1, "order_id"))
    marked = orders.join(F.broadcast(repeated), "order_id", "left")
    single = F.col("_repeated").isNull() & F.col("order_id").isNotNull()
    return marked.where(single).drop("_repeated").unionByName(dedupe_rows(marked.where(~single).drop("_repeated")))


def restrict_dates(base: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Narrow a wider order base to orders and preparations dated ``start..end``."""
    return base.where(
        F.col("order_date").between(F.lit(start), F.lit(end)) & F.col("prep_date").between(F.lit(start), F.lit(end))
    )


def build_eligible_orders(deliveries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Deduplicated eligible orders with their derived measures."""
    return order_measures(dedupe_rows(eligible_filter(deliveries, start, end)))


def eligible_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order base of the training period."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return build_eligible_orders(deliveries, TRAINING_RUN.read_start, TRAINING_RUN.read_end)


def dedupe_deliveries(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write the order feed without exact copies and return the written table."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return stage_table(dedupe_rows(deliveries), "deliveries_deduplicated", mode, source=data_dir)
