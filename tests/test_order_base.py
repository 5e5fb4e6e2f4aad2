"""Copies of orders are removed in tasks of bounded size; all orders are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetcast.plans import orders
from fleetcast.sources.schemas import TABLES


DAY = dt.date(2024, 3, 4)
KNOWN = {
    "zone_code": "Z", "city_name": "Town", "status": "DELIVERED", "order_type": "ASAP", "fulfillment_type": orders.OWN_FLEET_FULFILMENT,
    "order_fulfillment": orders.OWN_FLEET_RIDER, "order_date": DAY, "prep_for": DAY, "created_at": DAY,
}


def _feed(rows):
    """Eligible orders with the columns of ``rows``."""
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(KNOWN.get(f.name)).cast(f.dataType).alias(f.name) for f in TABLES["deliveries"]])


def test_copies_meet_in_tasks_that_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(orders, "_TASK_ORDERS", 10)
    monkeypatch.setattr(orders, "cut_lineage", lambda rows: rows)
    # every order twice; those of the last ids differ in one column and are no copies
    rows = spark.range(100).select((F.col("id") % 50).alias("order_id"), F.when(F.col("id") >= 95, 1.0).alias("aod"))
    base = orders.order_base(_feed(rows), DAY, DAY)
    assert base.count() == 55
    plan = base._jdf.queryExecution().executedPlan().toString()
    assert ", 11), REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 1


def test_only_orders_with_a_repeated_id_are_moved(spark, monkeypatch):
    monkeypatch.setattr(orders, "cut_lineage", lambda rows: rows.localCheckpoint())
    moved = []
    monkeypatch.setattr(orders, "dedupe_rows", lambda rows: moved.append(rows.count()) or rows.distinct())
    # ids 0 to 99 once; 3 again as a copy, 5 again with another value, and no id three times, twice alike
    rows = spark.range(100).select(F.col("id").alias("order_id"), F.lit(1.0).alias("aod"))
    more = spark.createDataFrame([(3, 1.0), (5, 2.0), (None, 1.0), (None, 1.0), (None, 4.0)], "order_id long, aod double")
    base = orders.order_base(_feed(rows.unionByName(more)), DAY, DAY)
    found = sorted((r.order_id if r.order_id is not None else -1, r.aod) for r in base.collect())
    assert found == sorted([(i, 1.0) for i in range(100)] + [(5, 2.0), (-1, 1.0), (-1, 4.0)])
    assert moved == [7]
