"""Scoring from a table of tree nodes."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetcast.operators.trees import NODES, predict_with_trees
from fleetcast.plans.ret_model import LABEL, PREDICTION, fit_ret_model, model_nodes, predict, ret_model_trees


def test_boosted_model_from_elsewhere(spark):
    # a constant part, a stump, and a deeper tree with nodes in any order
    nodes = [
        (0, 0, None, None, None, None, None, 10.0),
        (1, 0, "a", 2.0, True, 1, 2, None), (1, 1, None, None, None, None, None, -1.0), (1, 2, None, None, None, None, None, 1.0),
        (2, 0, "b", 0.5, False, 4, 3, None), (2, 4, None, None, None, None, None, 0.25), (2, 3, "a", 5.0, False, 1, 2, None),
        (2, 1, None, None, None, None, None, 0.5), (2, 2, None, None, None, None, None, 0.75),
    ]
    rows = spark.createDataFrame([(2, 0.5), (3, 1.0), (6, 1.0), (None, None), (None, 0.0)], "a int, b double")
    got = predict_with_trees(rows, spark.createDataFrame(nodes, NODES), "p")
    assert [r.p for r in got.collect()] == [9.25, 11.5, 11.75, 9.75, 9.25]
    assert "Python" not in got.select("p")._jdf.queryExecution().executedPlan().toString()


def test_nodes_predict_as_the_saved_forest(spark, tmp_path):
    x = F.when(F.col("id") % 7 > 0, F.col("id") % 50).cast("double")
    rows = spark.range(800).select(F.col("id").cast("string").alias("zone_code"), x.alias("x"), (F.col("id") % 11).cast("double").alias("y"), (F.col("id") % 13).cast("double").alias(LABEL))
    model = fit_ret_model(rows, ["x", "y"])
    model.save(str(tmp_path / "model"))
    nodes = model_nodes(spark, str(tmp_path / "model"), ["x", "y"])
    scored = predict_with_trees(predict(model, rows, ["x", "y"]), nodes, "p")
    assert scored.where(F.abs(F.col("p") - F.col(PREDICTION)) > 1e-9).isEmpty()


def test_every_node_has_one_parent(spark, small_dir):
    nodes = ret_model_trees(spark, small_dir).collect()
    children = [(n.tree, child) for n in nodes if n.feature for child in (n.left_node, n.right_node)]
    assert sorted(children) == sorted((n.tree, n.node) for n in nodes if n.node)
    assert all((n.value is None) == (n.feature is not None) for n in nodes)
