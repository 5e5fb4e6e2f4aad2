"""A target refresh worked by hand, its control totals, and the jobs built on it."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetcast.operators.checks import StageTotals
from fleetcast.plans import allocation, targets
from fleetcast.plans.ret_model import cap_predictions, ret_model_scoring, score_slots
from fleetcast.plans.runs import PORT_SARVEL, SCORING_AS_OF, add_months
from fleetcast.plans.targets import OverrideRules, align_and_fill, own_targets, riders_for_targets

CURRENT = "zone_id long, zone_code string, country_name string, city_name string, hour_of_day int, day_of_week int, throughput_target double, orders_delivered long"


@pytest.fixture(scope="module")
def refresh(spark):
    """Predicted slots and current targets of a made-up city."""
    scored = spark.createDataFrame(
        [("Z1", "TOWN", 9, "Mon", 2.0), ("Z1", "TOWN", 19, "Mon", 20.0), ("Z2", "TOWN", 9, "Mon", 40.0), ("Z9", "TOWN", 9, "Mon", 10.0)],
        "zone_code string, city string, hour_of_day int, week_of_day string, predicted_ret double",
    )
    # the second zone has no model for its evenings, the last none at all
    utilisation = spark.createDataFrame(
        [("Z1", "Town", "Other", 0.5), ("Z1", "Town", "Peak Dinner", 0.8), ("Z2", "Town", "Other", 0.4), ("Z9", "Town", "Other", None)],
        "zone_code string, city string, shift string, ur double",
    )
    rows = [(1, "Z1", 9, 2), (1, "Z1", 19, 2), (1, "Z1", 12, 2), (2, "Z2", 9, 2), (2, "Z2", 10, 2), (2, "Z2", 19, 3)]
    current = spark.createDataFrame([(zone, code, "L", " Town", hour, day, 1.0, 10) for zone, code, hour, day in rows], CURRENT)
    return own_targets(cap_predictions(scored), utilisation), current


def test_refresh_caps_floors_fills_and_overrides(refresh):
    predicted, current = refresh
    got = {(r.zone_id, r.day_of_week, r.hour_of_day): r.throughput_target for r in align_and_fill(predicted, current, OverrideRules(" Town")).collect()}
    assert got == {
        (1, 2, 9): 6.0,  # 2 minutes count as 5: 0.5 x 60 / 5
        (1, 2, 19): 2.4,  # 0.8 x 60 / 20
        (1, 2, 12): 2.4,  # no prediction; lunch follows the zone's dinner
        (2, 2, 9): 0.6,  # the city's 0.999 quantile caps 40 minutes just below 40
        (2, 2, 10): 3.3,  # the mean of Monday's other hours
        (2, 3, 19): None,  # nobody of its group has a target
    }


def test_totals_are_gathered_and_lost_rows_flagged(refresh):
    predicted, current = refresh

    def report(keep: str):
        totals = StageTotals()
        written = align_and_fill(predicted, current, OverrideRules(" Town"), totals)
        written = written.sparkSession.createDataFrame(written.collect(), written.schema)
        totals.add(written.where(keep), "exported", "old_target", "throughput_target")
        return [tuple(row)[1:] for row in totals.report("baseline").collect()]

    sound = report("true")
    assert [row[:3] for row in sound] == [("predicted", 3, 0), ("baseline", 6, None), ("aligned", 6, 3), ("filled", 6, 2), ("exported", 6, 1)]
    assert [row[3] for row in sound] == [None, 6.0, 6.0, 6.0, 6.0]
    assert not any(row[-1] for row in sound)
    assert [row[-1] for row in report("zone_id = 1")] == [False, False, False, False, True]


def test_riders_for_targets(spark):
    rows = [(1, "Z", "L", "C", 9, 7, 2.0, 20), (1, "Z", "L", "C", 9, 3, 1.0, 9), (1, "Z", "L", "C", 9, 4, None, 0), (1, "Z", "L", "C", 9, 5, 0.0, 4)]
    table = spark.createDataFrame(rows, CURRENT)
    got = {r.day_of_week: (r.avg_orders, r.rider_hours, r.riders_needed) for r in riders_for_targets(table, dt.date(2024, 8, 17), dt.date(2024, 9, 16)).collect()}
    # five Saturdays, four of each other day asked for
    assert got == {7: (4.0, 2.0, 2), 3: (2.25, 2.25, 3), 4: (0.0, 0.0, 0), 5: (1.0, None, None)}


def test_flagship_jobs_agree_and_follow_the_date(spark, small_dir):
    current = targets.baseline_targets(spark, small_dir)
    exported = targets.targets_export(spark, small_dir)
    refreshed = targets.throughput_targets(spark, small_dir)
    assert refreshed.count() == current.count() == exported.count()
    key = ["zone_id", "day_of_week", "hour_of_day"]
    assert refreshed.select(*key, "throughput_target").exceptAll(exported.select(*key, "throughput_target")).isEmpty()
    scored = ret_model_scoring(spark, small_dir)
    assert scored.where("capped_ret < 5 OR capped_ret > greatest(predicted_ret, 5.0)").isEmpty()
    earlier = score_slots(spark, small_dir, add_months(SCORING_AS_OF, -2))
    slots = ["zone_code", "city", "hour_of_day", "week_of_day"]
    assert not earlier.select(slots).exceptAll(scored.select(slots)).isEmpty()
    targets.targets_export(spark, small_dir)
    assert exported.count() == current.count()


def test_allocation_summary_adds_up(spark, small_dir):
    rows = allocation.allocation_summary(spark, small_dir).collect()
    riders = {level: sum(r.riders for r in rows if r.level == level) for level in ("zone", "cluster", "market")}
    final = allocation.allocate_riders(spark, small_dir)
    assert riders["market"] == final.where("zone_code IS NOT NULL").count() > 0
    assert riders["zone"] == riders["cluster"] <= riders["market"]
    assert all(float(r.hours) == pytest.approx(r.riders * float(PORT_SARVEL.hours_per_rider)) for r in rows)


def test_roster_issues(spark):
    # made-up roster rows
    roster = spark.createDataFrame(
        [(0, "A", "N one", "s", "M"), (5, " ", "nan", None, "M"), (5, " ", "nan", None, "M"), (6, "A", "  N", "Nowhere else", None), (None, "A", "N", "S", "M")],
        "rider_id long, agency string, first_pref string, second_pref string, market string",
    )
    regions = spark.createDataFrame([("N",), ("S",), ("S",), (None,)], "region string")
    got = sorted((tuple(r) for r in allocation.build_roster_issues(roster, regions).collect()), key=str)
    assert got == sorted(
        [
            ("M", 0, "rider_id", "placeholder", None, None), ("M", 0, "second_pref", "unknown region", "s", "S"),
            ("M", 5, "agency", "missing", None, None), ("M", 5, "first_pref", "missing", "nan", None), ("M", 5, "second_pref", "missing", None, None),
            (None, 6, "second_pref", "unknown region", "Nowhere", None),
        ],
        key=str,
    )
