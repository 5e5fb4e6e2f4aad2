"""Trailing windows read off gathered keys; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from fleetcast.operators import trailing
from fleetcast.operators.trailing import WindowStat, trailing_window_stats

STATS = (WindowStat("p50", "v", 20), WindowStat("avg", "v", 40), WindowStat("p10", "w", 100), WindowStat("perc", "flag", 9))
FIRST = dt.date(2023, 3, 1)


def _facts(spark, n: int = 1500):
    rng = random.Random(5)

    def value(most: int) -> float | None:
        return None if rng.random() < 0.2 else round(rng.uniform(0, most), 1)

    rows = [
        (rng.randrange(n), rng.choice("abc"), dt.date(2022, 12, 1) + dt.timedelta(days=rng.randrange(600)), value(9), value(99), rng.randrange(2))
        for _ in range(n)
    ]
    return spark.createDataFrame(rows, "order_id long, zone string, order_dt date, v double, w double, flag int")


def _rows_shuffled(df) -> int:
    """Rows that the exchanges of an executed plan without adaptive execution wrote."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


@pytest.mark.parametrize("last", [None, dt.date(2023, 3, 1), dt.date(2023, 9, 1), dt.date(2024, 6, 1)])
@pytest.mark.parametrize("stats", [STATS, (STATS[0], STATS[2])])
def test_gathered_keys_give_the_same_statistics(spark, last, stats):
    facts = _facts(spark)
    found = [
        {(r["zone"], r["order_month"]): [r[s.name] for s in stats] for r in trailing_window_stats(
            facts, ["zone"], "order_dt", stats, FIRST, last, gathered=gathered).collect()}
        for gathered in (False, True)
    ]
    assert found[0].keys() == found[1].keys() and len(found[0]) >= 3
    for key, values in found[0].items():
        assert found[1][key] == pytest.approx(values)


def test_gathered_facts_are_shuffled_once_for_all_anchors_and_statistics(spark):
    facts = _facts(spark)
    stats = [WindowStat(f"p{level}", measure, 180) for level in (10, 50, 90) for measure in "vw"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        moved = _rows_shuffled(trailing_window_stats(facts, ["zone"], "order_dt", stats, FIRST, dt.date(2024, 1, 1), gathered=True))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 0 < moved <= facts.count()


def test_gathered_keys_are_read_one_after_the_other(spark):
    stats = [WindowStat(f"p{level}", "v", 180) for level in (10, 50, 90)]
    found = trailing_window_stats(_facts(spark), ["zone"], "order_dt", stats, FIRST, dt.date(2024, 1, 1), gathered=True)
    # a hashed aggregate keeps the values of many keys, for every anchor and statistic, until it spills
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan


def test_anchors_of_one_year_are_not_worked_out_for_every_fact(spark):
    found = trailing_window_stats(_facts(spark), ["zone"], "order_dt", STATS[:1], FIRST, dt.date(2023, 8, 1), gathered=True)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "datediff(2023-08-01, order_dt" in plan and "months_between" not in plan
    assert plan.count("Exchange") == 1


def test_tasks_grow_in_number_with_the_gathered_facts(spark, monkeypatch):
    monkeypatch.setattr(trailing, "_TASK_FACTS", 100)
    facts = _facts(spark)
    found = trailing_window_stats(facts, ["zone"], "order_dt", STATS[:1], FIRST, dt.date(2024, 9, 1), gathered=True)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert int(re.search(r"hashpartitioning\(zone.*, (\d+)\), REPARTITION_BY_NUM", plan)[1]) >= 10
