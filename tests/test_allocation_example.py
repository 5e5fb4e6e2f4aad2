"""The allocation worked by hand: one cluster A, B, C; five riders of 10 hours each.

Regions: North = {A, B}, South = {C}, West = {D} (outside the cluster).
Riders, zones, regions and the agency are made up for the test.
Riders needed sum to 3, 3 and 4 with expected riders 2, 2 and 3, so the
cluster budget is 50 hours and the zone budgets are 15, 15 and 20.
"""

from __future__ import annotations

import datetime as dt

from fleetcast.plans.allocation import AllocationInputs, assign_leftovers, greedy_passes, repair
from fleetcast.plans.runs import MarketRun

RUN = MarketRun("M", "Land", ("Agency_FL",), dt.date(2024, 9, 1), dt.date(2024, 9, 15), 10, "10")


def _tables(spark):
    roster = spark.createDataFrame(
        [(1, "Agency_FL", "North", "South", "M"), (2, "Agency_FL", "North", "West", "M"),
         (3, "Agency_FL", "South", "North", "M"), (4, "Agency_FL", "North", "West", "M"),
         (5, "Agency_FL", "South", "West", "M"), (0, "Agency_FL", "North", "South", "M")],
        "rider_id long, agency string, first_pref string, second_pref string, market string",
    )
    zone_regions = spark.createDataFrame(
        [(z, r, z, None, None, None, None) for z, r in (("A", "North"), ("B", "North"), ("C", "South"), ("D", "West"))],
        "zone_name string, region string, zone_code string, open_hours string, close_hours string, "
        "open_hours_weekend string, close_hours_weekend string",
    )
    topology = spark.createDataFrame(
        [("M", "K", "A", 0, 0), ("M", "K", "B", 0, 1), ("M", "K", "C", 0, 2)],
        "market string, cluster string, zone_code string, cluster_pos int, zone_pos int",
    )
    ts = dt.datetime(2024, 9, 9, 12)
    shifts = [(i, "M", "Land", 1, "B", ts, 100 + i, 12, 2) for i in range(5)]
    shifts += [(10 + i, "M", "Land", 3, "A", ts, 200 + i, 12, 2) for i in range(3)]
    past_shifts = spark.createDataFrame(
        shifts,
        "row_index long, city_name string, country_name string, rider_id long, zone_code string, "
        "starts_at timestamp_ntz, slot_id long, hod int, dow int",
    )
    demand = spark.createDataFrame(
        [("A", 1, 12, 1, 1.0, 2, 3), ("B", 1, 12, 1, 1.0, 2, 3), ("C", 1, 12, 1, 1.0, 3, 4)],
        "zone_code string, day int, hour int, total_ov long, avg_worked_pct double, "
        "expected_rider_count long, riders_needed long",
    )
    return roster, zone_regions, topology, past_shifts, demand


def _inputs(spark, run=RUN):
    return AllocationInputs(*_tables(spark), run)


def test_worked_example(spark):
    inputs = _inputs(spark)
    budgets = {r["zone_code"]: r["zone_budget"] for r in inputs.zone_budgets.collect()}
    assert budgets == {"A": 15.0, "B": 15.0, "C": 20.0}
    scores = {(r["rider_id"], r["zone_code"]): r["score"] for r in inputs.zone_scores.collect()}
    assert [scores[(1, z)] for z in "ABC"] == [100, 104, 98]
    assert [scores[(3, z)] for z in "ABC"] == [102, 98, 100]
    assert [scores[(5, z)] for z in "ABC"] == [-1000, -1000, 100]

    placed = greedy_passes(inputs)
    assert {r["rider_id"]: r["zone_code"] for r in placed.collect()} == {3: "A", 1: "B", 5: "C", 2: "C"}

    assignment = assign_leftovers(inputs, placed)
    assert {r["rider_id"]: (r["zone_code"], r["stage"]) for r in assignment.collect()}[4] == ("A", "leftover")

    final = {r["rider_id"]: (r["zone_code"], r["flagged"]) for r in repair(inputs, assignment).collect()}
    assert {k: v[0] for k, v in final.items()} == {1: "B", 2: "B", 3: "A", 4: "A", 5: "C"}
    assert [k for k, v in final.items() if v[1]] == [2]


def test_without_preferences_history_decides(spark):
    from dataclasses import replace

    plain = _inputs(spark, replace(RUN, use_preferences=False))
    scores = {(r["rider_id"], r["zone_code"]): r["score"] for r in plain.zone_scores.collect()}
    assert scores[(1, "B")] == 5 and scores[(3, "A")] == 3 and scores[(2, "A")] == 0
