"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node.

    ``edges`` has the columns ``a`` and ``b``.  Returns one row (``node``,
    ``root``) for each node that is not itself the smallest of its component.

    Every round links each node's larger neighbours to its smallest one, then
    each node and its smaller neighbours to the smallest of these.  Trees
    shrink to stars in a number of rounds that grows with the logarithm of the
    longest path.  Each round is written to shared storage.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    while True:
        both = links.union(links.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        outer = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = outer.groupBy("node").agg(F.min("root").alias("low"))
        inner = outer.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = cut_lineage(inner.union(lowest.select("node", "low")).distinct())
        # done when all are stars: every node has one root, which has none itself
        ends = links.select(F.col("node").alias("x"), F.lit(2).alias("n")).union(links.select("root", F.lit(1)).distinct())
        if ends.groupBy("x").agg(F.sum("n").alias("n")).where("n > 2").isEmpty():
            return links
