"""Operators on hand-worked examples and against brute force; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcast.operators.overrides import override_from_rows
from fleetcast.operators.ranking import group_rank
from fleetcast.operators.relational import exclude_blackouts
from fleetcast.operators.stats import (
    clip_to_quantiles,
    fit_group_ols,
    regression_metrics,
    weighted_average,
)
from fleetcast.operators.trailing import WindowStat, trailing_window_stats
from fleetcast.plans.utilisation import parse_equations


def test_trailing_window_bounds_and_stats(spark):
    # anchor 2024-03-01, 3-day window holds Feb 27 and Feb 29 only
    rows = [
        (1, "z", dt.date(2024, 2, 26), 1.0, 1),
        (2, "z", dt.date(2024, 2, 27), 2.0, 1),
        (3, "z", dt.date(2024, 2, 29), 10.0, 0),
        (4, "z", dt.date(2024, 3, 1), 100.0, 1),
    ]
    df = spark.createDataFrame(rows, "order_id long, zone string, order_dt date, v double, flag int")
    stats = [WindowStat("avg", "v", 3), WindowStat("p50", "v", 3), WindowStat("perc", "flag", 3), WindowStat("avg", "v", 5)]
    out = trailing_window_stats(df, ["zone"], "order_dt", stats, dt.date(2024, 3, 1), dt.date(2024, 3, 1)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["avg_v_last_3_dys"] == 6.0
    assert r["p50_v_last_3_dys"] == 6.0
    assert r["flag_perc_last_3_dys"] == 0.5
    assert r["avg_v_last_5_dys"] == pytest.approx(13 / 3)


def test_percentiles_interpolate_and_skip_nulls(spark):
    df = spark.createDataFrame([(1, "z", dt.date(2024, 2, 28), x) for x in (1.0, 2.0, 10.0, None)],
                               "order_id long, zone string, order_dt date, v double")
    stats = [WindowStat("p70", "v", 5), WindowStat("p50", "v", 5), WindowStat("p10", "v", 5)]
    r = trailing_window_stats(df, ["zone"], "order_dt", stats, dt.date(2024, 3, 1)).collect()[0]
    assert r["p70_v_last_5_dys"] == pytest.approx(5.2)
    assert r["p50_v_last_5_dys"] == pytest.approx(2.0)
    assert r["p10_v_last_5_dys"] == pytest.approx(1.2)


def test_rate_counts_distinct_orders(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "order_id long, flag int").select(
        "*", F.lit("z").alias("zone"), F.lit(dt.date(2024, 2, 29)).alias("order_dt"))
    r = trailing_window_stats(df, ["zone"], "order_dt", [WindowStat("perc", "flag", 3)], dt.date(2024, 3, 1)).collect()[0]
    assert r["flag_perc_last_3_dys"] == 1.0


def test_winsorise(spark):
    df = spark.createDataFrame([("c", float(x)) for x in (0, 10, 20, 30, 40)], "g string, x double")
    got = sorted(r[0] for r in clip_to_quantiles(df, ["g"], ["x"], 0.05, 0.95).select("x_clipped").collect())
    assert got == pytest.approx([2.0, 10.0, 20.0, 30.0, 38.0])


def test_line_fit_and_metrics(spark):
    df = spark.createDataFrame([("c", 1.0, 1.0), ("c", 2.0, 3.0), ("c", 3.0, 2.0)], "g string, x double, y double")
    line = fit_group_ols(df, ["g"], "x", "y").collect()[0]
    assert line["slope"] == pytest.approx(0.5) and line["intercept"] == pytest.approx(1.0)
    scored = df.withColumn("p", F.lit(line["intercept"]) + F.lit(line["slope"]) * F.col("x"))
    m = regression_metrics(scored, ["g"], "y", "p").collect()[0]
    assert m["mae"] == pytest.approx(2 / 3)
    assert m["mape"] == pytest.approx(13 / 36)
    assert m["r2"] == pytest.approx(0.25)
    assert m["rmse"] == pytest.approx(math.sqrt(0.5))
    assert m["over_pct"] == pytest.approx(200 / 3)


def test_constant_x_gives_flat_line(spark):
    df = spark.createDataFrame([("c", 2.0, 1.0), ("c", 2.0, 3.0)], "g string, x double, y double")
    line = fit_group_ols(df, ["g"], "x", "y").collect()[0]
    assert line["slope"] == 0.0 and line["intercept"] == 2.0


def test_parse_equations(spark):
    df = spark.createDataFrame([("y = 0.9000 + -0.0100 * x",), ("y = 0.9 - 0.01 * x",)], "equation string")
    got = [tuple(r) for r in parse_equations(df).select("lhs", "parsed_constant", "parsed_coefficient", "variable").collect()]
    assert got == [("y", 0.9, -0.01, "x"), (None, None, None, None)]


def test_weighted_average_counts_weight_of_missing_value(spark):
    df = spark.createDataFrame([(2.0, 1.0), (None, 3.0), (5.0, None)], "v double, w double")
    assert df.agg(weighted_average("v", "w")).collect()[0][0] == pytest.approx(0.5)
    assert df.agg(weighted_average("v", "w", count_missing_weight=False)).collect()[0][0] == pytest.approx(2.0)


def test_overrides_follow_dinner_then_copy_day(spark):
    # Thu dinner 1.01 and 1.02; Thu lunch 2; Fri lunch 3 -> both lunches 1.015
    rows = [(1, 5, 19, "D", 1.01), (1, 5, 20, "D", 1.02), (1, 5, 12, "L", 2.0), (1, 6, 12, "L", 3.0)]
    df = spark.createDataFrame(rows, "zone long, day int, hour int, shift string, t double")
    lunch = F.col("shift") == "L"
    df = override_from_rows(df, "t", lunch, F.col("shift") == "D", ["zone", "day"], "avg")
    df = override_from_rows(df, "t", lunch & (F.col("day") == 6), lunch & (F.col("day") == 5), ["zone", "hour"], "max")
    got = {(r["day"], r["hour"]): r["t"] for r in df.collect()}
    assert got[(5, 12)] == pytest.approx(1.015) and got[(6, 12)] == pytest.approx(1.015)
    assert got[(5, 19)] == 1.01


def test_group_rank_matches_window_rank(spark):
    rng = random.Random(7)
    # one hot group holds most rows; scores repeat so the id breaks ties
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 5)}", rng.randint(-3, 3), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, score int, id long")
    order = [F.col("score").desc(), F.col("id").asc()]
    want = {r["id"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    for parts in (1, 3, 7):
        got = {r["id"]: r["rank"] for r in group_rank(df.repartition(parts), ["g"], order).collect()}
        assert got == want, parts


def test_histogram_percentile_matches_builtin(spark):
    from fleetcast.operators.stats import exact_percentile

    rng = random.Random(11)
    # one hot group with most rows, repeated values and some NULLs
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 4)}",
             None if rng.random() < 0.05 else float(rng.randint(0, 40)) / 2) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(9)
    for p in (0.1, 0.5, 0.7, 0.9):
        got = {r["g"]: r["q"] for r in exact_percentile(df, ["g"], "v", p, "q").collect()}
        want = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.percentile("v", p).alias("q")).collect()}
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k]) for k in want), p


def test_many_blackout_ranges_exclude_the_same_rows_without_a_broadcast(spark):
    rng, start = random.Random(4), dt.date(2023, 1, 1)
    day = lambda: start + dt.timedelta(days=rng.randrange(900))
    countries = [f"Land {i}" for i in range(30)]
    ranges = [(rng.choice(countries), first, first + dt.timedelta(days=rng.choice([0, 1, 5, 70]))) for first in (day() for _ in range(300))]
    ranges += [ranges[0], ("Land 0", dt.date(2024, 5, 2), dt.date(2024, 5, 1)), (None, start, start), ("Land 1", None, start), ("Land 1", start, None)]
    rows = [(i, rng.choice(countries).upper(), day()) for i in range(2000)] + [(2000, None, start), (2001, "Land 1", None)]
    inside = {i for i, country, date in rows for c, a, b in ranges if country and date and c and a and b and c.upper() == country.upper() and a <= date <= b}
    df = spark.createDataFrame(rows, "id int, country string, date date")
    blackouts = spark.createDataFrame(ranges, "country_name string, start_date date, end_date date")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = exclude_blackouts(df, blackouts, "country", "date")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert sorted(r.id for r in kept.collect()) == [i for i, _, _ in rows if i not in inside]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
