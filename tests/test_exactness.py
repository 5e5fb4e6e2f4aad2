"""Exact budgets, constant labels, runs that keep apart, and reproducible training."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetcast.operators.stats import regression_metrics
from fleetcast.plans.allocation import build_cluster_budgets, zone_regions_coverage
from fleetcast.plans.demand import riders_needed_by_cluster
from fleetcast.plans.ret_model import LABEL, fit_ret_model, predict
from fleetcast.plans.runs import PORT_SARVEL
from fleetcast.sources import stage_table


def test_cluster_budget_is_an_integer_division(spark):
    market = PORT_SARVEL.market
    topology = spark.createDataFrame(
        [(market, "a", "Z1", 0, 0), (market, "b", "Z2", 1, 0)],
        "market string, cluster string, zone_code string, cluster_pos int, zone_pos int",
    )
    needed = spark.createDataFrame([("a", 23921), ("b", 76082)], "cluster string, riders_needed bigint")
    capacity = spark.createDataFrame([(market, 119)], "market string, riders bigint")
    got = {r.cluster: r.cluster_budget for r in build_cluster_budgets(needed, capacity, topology, PORT_SARVEL).collect()}
    assert got["a"] == 1338


def test_constant_label_has_no_noise_in_r2(spark):
    rows = spark.createDataFrame([(0.1, 0.2)] * 3, "y double, p double")
    assert regression_metrics(rows, [], "y", "p").first().r2 == 0.0


def test_runs_on_two_folders_keep_their_tables(spark):
    one = stage_table(spark.range(3), "kept_apart", source="/data/one")
    stage_table(spark.range(5), "kept_apart", source="/data/two")
    assert one.count() == 3


def test_training_is_reproducible_on_many_rows(spark):
    rows = spark.range(200_000).select(
        F.col("id").cast("string").alias("zone_code"), (F.xxhash64("id") % 1000 / 10.0).alias("x"), (F.xxhash64("id", F.lit(1)) % 97 * 1.0).alias(LABEL)
    )
    asked = spark.range(200).select((F.col("id") - 100.0).alias("x"), "id")
    first, second = (predict(fit_ret_model(rows, ["x"]), asked, ["id"]).orderBy("id").collect() for _ in range(2))
    assert first == second


def test_zones_without_region(spark, small_dir):
    mapped = {r.zone_code for r in spark.read.parquet(f"{small_dir}/zone_regions.parquet").collect() if (r.region or "").strip()}
    topology = spark.read.parquet(f"{small_dir}/topology.parquet").collect()
    expected = sorted(r.zone_code for r in topology if r.zone_code not in mapped)
    assert sorted(r.zone_code for r in zone_regions_coverage(spark, small_dir).collect()) == expected


def test_market_without_demand_has_empty_extracts(spark, small_dir, tmp_path):
    for name in ("deliveries", "rider_contracts", "topology"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table if name == "topology" else table.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert riders_needed_by_cluster(spark, str(tmp_path)).count() == 0
