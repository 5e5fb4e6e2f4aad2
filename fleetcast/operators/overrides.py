"""Keyed overrides of a target column, expressed as windows over small groups.

Both overrides look up a value from other rows of the same group: a window
partitioned by the group keys computes the source value and whether a source
row exists at all (a missing source leaves the target unchanged, a source row
holding NULL overwrites with NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def override_from_rows(
    df: DataFrame,
    target: str,
    applies: Column,
    is_source: Column,
    keys: Sequence[str],
    combine: str = "avg",
) -> DataFrame:
    """Replace ``target`` where ``applies`` with the source rows' value.

    The source value of a row is the ``combine`` (``avg`` or ``max``) of the
    non-NULL ``target`` values of the rows of its ``keys`` group that satisfy
    ``is_source``.  Without any source row the target is left as it is.
    """
    w = Window.partitionBy(*keys)
    source_val = F.when(is_source, F.col(target))
    agg = F.avg(source_val) if combine == "avg" else F.max(source_val)
    has_source = F.count_if(is_source).over(w) > 0
    return df.withColumn(target, F.when(applies & has_source, agg.over(w)).otherwise(F.col(target)))
