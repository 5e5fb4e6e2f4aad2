"""Properties of the feature jobs: no look-ahead, no dependence on partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetcast.plans.features import features_for_run
from fleetcast.plans.runs import single_anchor_run
from fleetcast.sources import read_table

ANCHOR = dt.date(2024, 3, 1)
MEASURES = ("aod", "eod", "wait_at_customer", "lateness", "temperature", "erat")


def _rows(df, keys):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r[: len(keys)]))


def test_orders_on_or_after_anchor_never_change_features(spark, small_dir):
    deliveries = read_table(spark, small_dir, "deliveries")
    late = F.to_date("created_at") >= F.lit(ANCHOR)
    changed = deliveries.withColumns({m: F.when(late, F.col(m) + 1000.0).otherwise(F.col(m)) for m in MEASURES})
    changed = changed.withColumn(
        "delivered_at", F.when(late, F.col("delivered_at") + F.expr("INTERVAL 3 HOURS")).otherwise(F.col("delivered_at"))
    )
    for grain in ("daily", "hourly", "weekday"):
        run = single_anchor_run(ANCHOR, 6)
        before = features_for_run(deliveries, run, grain)
        after = features_for_run(changed, run, grain)
        keys = before.columns[:5]
        assert _rows(before, keys) == _rows(after, keys), grain


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    deliveries = read_table(spark, small_dir, "deliveries")
    run = single_anchor_run(ANCHOR, 6)
    one = features_for_run(deliveries.coalesce(1), run, "weekday")
    many = features_for_run(deliveries.repartition(13, "order_id"), run, "weekday")
    keys = one.columns[:5]
    assert _rows(one, keys) == _rows(many, keys)


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from fleetcast.plans import orders, targets

    def run():
        eligible = orders.eligible_orders(spark, small_dir)
        base = targets.baseline_targets(spark, small_dir)
        return (sorted(tuple(r) for r in eligible.collect()), sorted(tuple(r) for r in base.collect()))

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        far = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == far


def test_created_tables_hold_one_row_per_key(spark, small_dir):
    from fleetcast.plans import quality

    for r in quality.feature_key_check(spark, small_dir).collect():
        assert r["row_count"] == r["key_count"] and r["repeated_keys"] == 0, r["table_name"]
