"""Exact per-group ranks without putting a whole group in one task.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task; a market holding a third of all riders would then be ranked by one
core.  ``group_rank`` instead sorts globally (range partitioning splits a
large group over many partitions), numbers rows inside each partition, and
adds the row counts of the group's earlier partitions: a second pass over a
table with one row per (group, partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.session import cut_lineage


def group_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order inside a group (end it with a unique
    key) so that the ranks are deterministic.  Group keys must not be NULL.
    The numbered rows are written to the shared folder, so both uses of the row
    numbers read the same values.
    """
    groups = list(group_cols)
    ordered = df.orderBy(*[F.col(g) for g in groups], *order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    tagged = cut_lineage(tagged)
    runs = tagged.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # one row per (group, partition): bounded by the groups times the shuffle
    # partitions, so it is broadcast and the numbered rows are not shuffled
    offsets = F.broadcast(runs.select(*groups, "_part", "_offset", "_first"))
    ranked = tagged.join(offsets, [*groups, "_part"])
    rank = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return ranked.withColumn(rank_col, rank).drop("_part", "_pos", "_offset", "_first")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: Column,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank in their group is at most ``k`` (a column, may vary by group)."""
    return group_rank(df, group_cols, order, rank_col).where(F.col(rank_col) <= k)


#: Ranges that one counting pass splits a set of keys into.
_RANGES = 4096


def _nth_key(rows: DataFrame, key: str, n: int, low: int, high: int) -> int:
    """The ``n``-th smallest of distinct whole keys between ``low`` and ``high``, found by counting."""
    while low < high:
        width = -(-(high - low + 1) // _RANGES)
        part = F.floor((F.col(key) - low) / width).cast("long")
        counts = rows.where(F.col(key).between(low, high)).groupBy(part.alias("part")).count().collect()
        for part, found in sorted(counts):
            if n <= found:
                break
            n -= found
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return low


def take_highest(rows: DataFrame, score: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows of highest ``score``, ties by smallest ``key``, without sorting them.

    Rows are counted per score, which gives the last score that fits; if only some of
    its rows do, their keys are counted in ever smaller ranges until the last key that
    fits is known.  The result is a filter.  Scores and keys are whole numbers; keys
    are distinct, and different scores so few that their counts fit into the driver.
    Read ``rows`` from a written table, as each pass scans them.
    """
    counts = rows.groupBy(score).agg(F.count(F.lit(1)), F.min(key), F.max(key)).collect()
    left = k
    for last, found, low, high in sorted(counts, reverse=True):
        if left <= 0:
            break
        if found > left:
            tied = rows.where(F.col(score) == last)
            fits = F.col(key) <= _nth_key(tied, key, left, low, high)
            return rows.where((F.col(score) > last) | ((F.col(score) == last) & fits))
        left -= found
    else:
        return rows
    return rows.where(F.col(score) > last)
