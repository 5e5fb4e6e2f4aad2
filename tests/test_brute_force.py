"""Jobs without restated SQL, checked against plain-Python versions and laws."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pytest

from fleetcast.plans import allocation, demand, ret_model
from fleetcast.plans.allocation import AllocationInputs, assign_leftovers, greedy_passes, repair
from fleetcast.sources import read_csv, read_published, write_csv
from fleetcast.sources.tables import run_id

HOURS = Fraction(Decimal("47.04"))


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _prefix(candidates, score, budget):
    """Longest prefix of candidates (best score, then id) whose hours stay within budget."""
    ordered = sorted(candidates, key=lambda r: (-score[r], r))
    taken, hours = [], Fraction(0)
    for r in ordered:
        if hours + HOURS > budget:
            break
        taken.append(r)
        hours += HOURS
    return taken


def brute_force_allocation(inputs: AllocationInputs):
    riders = [r["rider_id"] for r in _rows(inputs.preferences)]
    cscore = {(r["rider_id"], r["cluster"]): r["score"] for r in _rows(inputs.cluster_scores)}
    zscore = {(r["rider_id"], r["zone_code"]): r["score"] for r in _rows(inputs.zone_scores)}
    clusters = sorted(_rows(inputs.cluster_budgets), key=lambda r: r["cluster_pos"])
    zones = _rows(inputs.zone_budgets)
    placed = {}
    for c in clusters:
        pool = [r for r in riders if r not in placed]
        admitted = _prefix(pool, {r: cscore[(r, c["cluster"])] for r in pool}, Fraction(c["cluster_budget"]))
        for z in sorted((z for z in zones if z["cluster"] == c["cluster"]), key=lambda z: z["zone_pos"]):
            budget = Fraction(c["cluster_budget"] * z["needed"], c["needed"]) if c["needed"] else Fraction(0)
            free = [r for r in admitted if r not in placed]
            for r in _prefix(free, {r: zscore[(r, z["zone_code"])] for r in free}, budget):
                placed[r] = z["zone_code"]
    expected = {}
    for r in _rows(inputs.demand):
        expected[r["zone_code"]] = max(expected.get(r["zone_code"], 0), r["expected_rider_count"])

    def ranks(assigned):
        gap = {z: e - sum(1 for v in assigned.values() if v == z) for z, e in expected.items()}
        return {z: i + 1 for i, z in enumerate(sorted(gap, key=lambda z: (-gap[z], z)))}

    def best(zones_list, rank):
        if zones_list is None:
            return None
        return min(enumerate(zones_list), key=lambda p: (rank.get(p[1], 2**31 - 1), p[0]))[1]

    prefs = {r["rider_id"]: r for r in _rows(inputs.preferences)}
    rank1 = ranks(placed)
    after_leftovers = dict(placed)
    for r in riders:
        if r not in placed:
            after_leftovers[r] = best(prefs[r]["preference_zones"], rank1)
    rank2 = ranks({k: v for k, v in after_leftovers.items() if v is not None})
    region = {r["zone_code"]: r["region"] for r in _rows(inputs.zone_regions)}
    final = {}
    for r, z in after_leftovers.items():
        reg = region.get(z) if z is not None else None
        p = prefs[r]
        flagged = not (reg is not None and reg in (p["first_region"], p["second_region"]))
        final[r] = best(p["preference_zones"], rank2) if flagged and p["preference_zones"] is not None else z
    return placed, after_leftovers, final


@pytest.fixture(scope="module")
def inputs(spark, medium_dir):
    return AllocationInputs.read(spark, medium_dir)


def test_allocation_matches_sequential_version(inputs):
    placed, after_leftovers, final = brute_force_allocation(inputs)
    spark_placed = greedy_passes(inputs)
    assert {r["rider_id"]: r["zone_code"] for r in _rows(spark_placed)} == placed
    spark_assigned = assign_leftovers(inputs, spark_placed)
    assert {r["rider_id"]: r["zone_code"] for r in _rows(spark_assigned)} == after_leftovers
    assert {r["rider_id"]: r["zone_code"] for r in _rows(repair(inputs, spark_assigned))} == final


def test_allocation_laws(spark, medium_dir, inputs):
    # every active rider exactly once
    final = _rows(allocation.allocate_riders(spark, medium_dir))
    prefs = {r["rider_id"]: r for r in _rows(inputs.preferences)}
    assert sorted(r["rider_id"] for r in final) == sorted(prefs)
    # pass placements stay within every cluster and zone budget
    placed = _rows(greedy_passes(inputs))
    zone_budget = {r["zone_code"]: r["zone_budget"] for r in _rows(inputs.zone_budgets)}
    cluster_budget = {r["cluster"]: r["cluster_budget"] for r in _rows(inputs.cluster_budgets)}
    for zone, budget in zone_budget.items():
        assert sum(1 for r in placed if r["zone_code"] == zone) * HOURS <= Fraction(budget) + Fraction(1, 10**9)
    for cluster, budget in cluster_budget.items():
        assert sum(1 for r in placed if r["cluster"] == cluster) * HOURS <= budget
    # after repair, nobody with a preference list sits outside both regions
    region = {r["zone_code"]: r["region"] for r in _rows(inputs.zone_regions)}
    for r in final:
        p = prefs[r["rider_id"]]
        if p["preference_zones"] is not None:
            assert region.get(r["zone_code"]) in (p["first_region"], p["second_region"])


def test_sample_is_seeded_uniform_subset(spark, small_dir):
    a = sorted((r["market"], r["rider_id"]) for r in _rows(allocation.sample_riders(spark, small_dir, n=3)))
    b = sorted((r["market"], r["rider_id"]) for r in _rows(allocation.sample_riders(spark, small_dir, n=3)))
    assert a == b
    active = {(r["market"], r["rider_id"]) for r in _rows(allocation.active_riders(
        spark.read.parquet(f"{small_dir}/roster.parquet"), allocation.PORT_SARVEL))}
    assert set(a) <= active
    per_market = {}
    for m, _ in active:
        per_market[m] = per_market.get(m, 0) + 1
    got = {}
    for m, _ in a:
        got[m] = got.get(m, 0) + 1
    assert got == {m: min(3, n) for m, n in per_market.items()}


def test_ret_model_is_reproducible_and_beats_mean_on_held_out_month(spark, medium_dir):
    first = sorted(tuple(r) for r in ret_model.ret_model_training(spark, medium_dir).collect())
    second = sorted(tuple(r) for r in ret_model.ret_model_training(spark, medium_dir).collect())
    assert first == second
    assert all(p is not None and math.isfinite(p) for *_, p in first)
    m = _rows(read_published(spark, "tables", run_id(medium_dir), "ret_model_oot_metrics"))[0]
    assert m["n_rows"] > 0 and m["mae"] < m["baseline_mae"]


def test_csv_sink_round_trip(spark, tmp_path):
    df = demand.build_rider_demand(
        spark.createDataFrame([("Z1", 1, 8, 2.0, 4)], "zone_code string, weekday int, hour int, avg_ov double, total_ov long"),
        spark.createDataFrame([("Z1", 1, 8, 0.5, 1.0, 0.5)],
                              "zone_code string, weekday int, hour int, avg_worked_pct double, avg_rider_count double, attended_riders double"),
        allocation.PORT_SARVEL,
    )
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_allocation_gaps_rank_final_allocation(spark, small_dir):
    gaps = _rows(allocation.allocation_zone_gaps(spark, small_dir))
    final = _rows(allocation.allocate_riders(spark, small_dir))
    for g in gaps:
        assert g["assigned"] == sum(1 for r in final if r["zone_code"] == g["zone_code"])
        assert g["gap"] == g["expected"] - g["assigned"]
    ordered = sorted(gaps, key=lambda g: (-g["gap"], g["zone_code"]))
    assert [g["gap_rank"] for g in ordered] == list(range(1, len(gaps) + 1))


def test_feature_importances_cover_all_inputs(spark, medium_dir):
    rows = _rows(ret_model.ret_model_feature_importance(spark, medium_dir))
    assert len(rows) == 25
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert sorted(r["importance_rank"] for r in rows) == list(range(1, 26))


def test_staged_table_is_replaced_or_refused(spark):
    from fleetcast.sources import stage_table

    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    stage_table(rows, "rerun_check")
    again = stage_table(rows, "rerun_check")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(Exception):
        stage_table(rows, "rerun_check", mode="error")
