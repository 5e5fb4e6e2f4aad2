"""Selections by counting: best-scoring rows, and percentiles of large groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetcast.operators import ranking
from fleetcast.operators.ranking import take_highest
from fleetcast.operators.stats import cap_by_group_quantile, group_quantiles


def test_take_highest_equals_sorting(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_RANGES", 5)
    rng = random.Random(1)
    rows = [(key, rng.choice([-1000, 1, 1, 99, 100])) for key in rng.sample(range(-50, 10**12), 60)]
    table = spark.createDataFrame(rows, "id long, score long").repartition(4).cache()
    best = sorted(rows, key=lambda row: (-row[1], row[0]))
    for k in (-1, 0, 1, 17, 33, 59, 60, 99):
        got = take_highest(table, "score", "id", k)
        assert {tuple(row) for row in got.collect()} == set(best[: max(k, 0)])
        assert "Sort" not in got._jdf.queryExecution().executedPlan().toString()
    assert take_highest(table.limit(0), "score", "id", 3).count() == 0


@pytest.mark.parametrize("most_values", [100_000, 7])
def test_percentiles_equal_the_built_in(spark, most_values):
    # evenly spread, crowded at one end, one value only, two values, huge range
    x = F.col("id").cast("double")
    groups = F.array(x, F.exp(x / 40), F.lit(3.5), F.col("id") % 2 * 1.0, F.when(F.col("id") == 0, -1.7e308).otherwise(1.7e308 - x * 1e300))
    rows = spark.range(3000).select(F.posexplode(groups).alias("g", "v")).union(spark.createDataFrame([(0, None), (9, None)], "g int, v double"))
    levels = [0.0, 0.05, 0.5, 0.999, 1.0]
    want = {row.g: row.q for row in rows.groupBy("g").agg(F.percentile("v", levels).alias("q")).collect() if row.q}
    got = {row.g: list(row)[1:] for row in group_quantiles(rows, ["g"], "v", levels, "q", most_values).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12)


def test_percentiles_with_infinite_values(spark):
    rows = spark.range(300).select(F.lit("g").alias("g"), F.col("id").cast("double").alias("v"))
    odd = spark.createDataFrame([("g", float("inf")), ("g", float("nan")), ("g", float("-inf"))], "g string, v double")
    assert group_quantiles(rows.union(odd), ["g"], "v", [0.5], "q", 20).first().q0 == 150.0


def test_cap_keeps_nulls_and_floor(spark):
    rows = spark.createDataFrame([("a", 3.0), ("a", 20.0), ("a", 30.0), ("a", None), ("b", 7.0)], "city string, v double")
    got = {(r.city, r.v): r.c for r in cap_by_group_quantile(rows, "v", ["city"], 0.5, 5.0, "c").collect()}
    assert got == {("a", 3.0): 5.0, ("a", 20.0): 20.0, ("a", 30.0): 20.0, ("a", None): None, ("b", 7.0): 7.0}
