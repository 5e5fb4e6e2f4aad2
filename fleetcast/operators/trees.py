"""Tree models as plain tables of nodes, scored with SQL functions.

One row per node: ``tree``, ``node`` (0 is the root), and for inner nodes ``feature``,
``threshold``, ``null_left``, ``left_node`` and ``right_node``.  A value up to the threshold
leads left, a greater one right, a missing one as ``null_left`` says.  Leaves have only a
``value``.  A prediction is the sum of the leaves that a row reaches, one in each tree,
so any forest or boosted model fits, wherever it was trained.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODES = "tree int, node int, feature string, threshold double, null_left boolean, left_node int, right_node int, value double"


def _depth(rows: dict[int, dict], root: int) -> int:
    depth, level = 0, [root]
    while level := [child for at in level if rows[at]["f"] is not None for child in (rows[at]["l"], rows[at]["r"])]:
        depth += 1
    return depth


def predict_with_trees(rows: DataFrame, nodes: DataFrame, out: str) -> DataFrame:
    """Add the prediction of the model that ``nodes`` describes to every row.

    The node table, which a model's size bounds, becomes a constant array that the
    rows walk through; no Python runs on them.
    """
    found = sorted(nodes.collect(), key=lambda row: (row.tree, row.node))
    place = {(row.tree, row.node): at for at, row in enumerate(found)}
    names = sorted({row.feature for row in found if row.feature is not None})
    flat = {
        at: {
            "f": None if row.feature is None else names.index(row.feature), "t": row.threshold, "n": row.null_left,
            "l": place.get((row.tree, row.left_node)), "r": place.get((row.tree, row.right_node)), "v": row.value,
        }
        for at, row in enumerate(found)
    }
    roots = [place[tree, 0] for tree in sorted({row.tree for row in found})]
    model = F.from_json(F.lit(json.dumps(list(flat.values()))), "array<struct<f: int, t: double, n: boolean, l: int, r: int, v: double>>")
    values = F.array(*(F.col(name).cast("double") for name in names)) if names else F.array(F.lit(0.0))

    def below(at: Column, _: Column) -> Column:
        node = F.get(model, at)
        value = F.get(values, node["f"])
        left = F.when(value.isNull(), node["n"]).otherwise(value <= node["t"])
        return F.when(node["f"].isNull(), at).when(left, node["l"]).otherwise(node["r"])

    def leaf(root: Column, depth: Column) -> Column:
        return F.get(model, F.aggregate(F.sequence(F.lit(0), depth), root, below))["v"]

    starts = F.array(*(F.struct(F.lit(root).alias("root"), F.lit(_depth(flat, root)).alias("depth")) for root in roots))
    total = F.aggregate(starts, F.lit(0.0), lambda total, tree: total + leaf(tree["root"], tree["depth"])) if roots else F.lit(0.0)
    return rows.withColumn(out, total)
