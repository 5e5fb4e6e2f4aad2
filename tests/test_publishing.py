"""Created tables keep their versions, and results stay readable."""

from __future__ import annotations

from dataclasses import replace

import pytest

from fleetcast.plans.demand import rider_demand, riders_needed_by_cluster
from fleetcast.plans.runs import PORT_SARVEL
from fleetcast.sources import publish, read_published, remove_older_versions
from fleetcast.sources.published import versions


def test_versions_stay_until_removed(spark):
    name = ("tables", "test", "versions")
    first = publish(spark.range(3), *name)
    second = publish(spark.range(5).selectExpr("id", "id % 2 AS odd"), *name, by="odd")
    assert (first.count(), second.count(), read_published(spark, *name).count()) == (3, 5, 5)
    assert second.columns == ["id", "odd"]
    with pytest.raises(FileExistsError):
        publish(spark.range(1), *name, refuse=True)
    kept = versions(spark, *name)
    assert remove_older_versions(spark, *name) == 1 and remove_older_versions(spark, *name) == 0
    assert read_published(spark, *name, version=kept[1]).count() == 5
    with pytest.raises(Exception):
        read_published(spark, *name, version=kept[0]).collect()


def test_csv_versions_keep_types_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b", 0.5), (2, None, None)], "k int, `odd name` string, v double")
    assert sorted(publish(rows, "exports", "test", "typed", format="csv").collect()) == sorted(rows.collect())
    assert publish(rows.limit(0), "exports", "test", "typed", format="csv").dtypes == rows.dtypes
    with pytest.raises(FileNotFoundError):
        read_published(spark, "exports", "test", "never written")


def test_runs_with_other_parameters_leave_results_readable(spark, small_dir):
    first = rider_demand(spark, small_dir)
    extracts = riders_needed_by_cluster(spark, small_dir)
    before = first.agg({"riders_needed": "sum"}).first()[0], extracts.count()
    twice = replace(PORT_SARVEL, fleet_size=2 * PORT_SARVEL.fleet_size)
    second = rider_demand(spark, small_dir, twice)
    riders_needed_by_cluster(spark, small_dir, twice)
    assert (first.agg({"riders_needed": "sum"}).first()[0], extracts.count()) == before
    assert second.agg({"riders_needed": "sum"}).first()[0] > before[0]
