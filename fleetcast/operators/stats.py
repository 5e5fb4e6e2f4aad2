"""Grouped statistics as aggregations joined back to rows.

Every operator is a ``groupBy().agg`` over the groups followed by an equi-join
of the (one row per group) result back to the rows, or a window partitioned
by a small group.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions import clip
from fleetcast.session import cut_lineage

# Machine epsilon of a double: the floor of |y| in the percentage error.
EPSILON = 2.220446049250313e-16


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value: str, p: float | Column, out: str, count: str | None = None
) -> DataFrame:
    """Exact ``p`` percentile of ``value`` per group, with linear interpolation.

    Same result as ``percentile(value, p)``, computed from a value histogram:
    rows are counted per (keys, value), which is pre-reduced in every task and
    hashed on the value as well, so a group holding a large share of the rows
    is spread over many reducers.  The interpolated percentile is then read
    off a running count over the distinct values of each group, a window
    whose size is bounded by the value's resolution.  NULL values are
    skipped; a group without values has no row.  ``p`` may be a column that
    is constant within a group (several percentiles in one pass).  With
    ``count`` a row stands for as many values as that column says.
    """
    keys = list(keys)
    level = p if isinstance(p, Column) else F.lit(p)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg((F.sum(count) if count else F.count(F.lit(1))).alias("_n"), F.max(level).alias("_p"))
    )
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({"_cum": F.sum("_n").over(running), "_total": F.sum("_n").over(by_key)})
    pos = F.col("_p") * (F.col("_total") - 1)
    counts = counts.withColumns({"_pos": pos, "_lo": F.floor(pos), "_hi": F.ceil(pos)})
    picked = counts.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") > F.col("_lo"), F.col(value))).cast("double").alias("_v_lo"),
        F.min(F.when(F.col("_cum") > F.col("_hi"), F.col(value))).cast("double").alias("_v_hi"),
        F.max("_pos").alias("_pos"),
        F.max("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    result = F.when(F.col("_lo") == F.col("_hi"), F.col("_v_lo")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_v_lo") + (F.col("_pos") - F.col("_lo")) * F.col("_v_hi")
    )
    return picked.select(*keys, result.alias(out))


#: Different values that one task puts in order, and ranges that more are split into.
_MOST_VALUES, _RANGES = 100_000, 1024


def _half(value: Column) -> Column:
    """Half a value, so that differences cannot overflow; infinity and NaN become the largest ones."""
    most = F.lit(sys.float_info.max)
    return F.greatest(F.least(F.nanvl(value, most), most), -most) / 2


def group_quantiles(
    df: DataFrame, by: Sequence[str], col: str, levels: Sequence[float], prefix: str, most_values: int = _MOST_VALUES
) -> DataFrame:
    """Exact percentiles (linear interpolation) of ``col`` per group, of any number of values.

    Each percentile lies between two ranks.  Where a group has more than
    ``most_values`` different values, these are counted in ranges, only the range that
    holds the rank is kept and split again, until few enough are left to be put in
    order.  No task ever holds a whole group.
    """
    by, value = list(by), F.col("_v")
    values = cut_lineage(df.where(F.col(col).isNotNull()).groupBy(*by, F.col(col).cast("double").alias("_v")).agg(F.count("*").alias("_n")))
    groups = values.groupBy(*by).agg(F.sum("_n").alias("_all"), F.count("*").alias("_many"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    positions = F.array(*(F.lit(float(level)) * (F.col("_all") - 1) for level in levels))
    ends = F.flatten(F.transform(positions, lambda p: F.array(F.floor(p), F.ceil(p))))
    # ``_rank`` counts from 0 within the range from ``_low`` to ``_high``
    wanted = cut_lineage(
        groups.select(*by, "_many", "_low", "_high", F.explode(F.array_distinct(ends)).alias("_end")).withColumn("_rank", F.col("_end"))
    )
    inside = value.between(F.col("_low"), F.col("_high"))
    keys = [*by, "_end"]
    before = Window.partitionBy(*keys)
    crowded = (F.col("_many") > most_values) & (F.col("_low") < F.col("_high"))
    while not wanted.where(crowded).isEmpty():
        at, low, high = (_half(x) for x in (value, F.col("_low"), F.col("_high")))
        place = (at - low) / (high - low)
        part = F.when(crowded, F.least(F.floor(place * _RANGES), F.lit(_RANGES - 1))).otherwise(0)
        parts = values.join(wanted, by).where(inside).groupBy(*keys, "_rank", part.alias("_part")).agg(
            F.sum("_n").alias("_n"), F.count("*").alias("_many"), F.min("_v").alias("_low"), F.max("_v").alias("_high")
        )
        upto = F.sum("_n").over(before.orderBy("_part"))
        held = parts.withColumn("_upto", upto).where((F.col("_rank") < F.col("_upto")) & (F.col("_rank") >= F.col("_upto") - F.col("_n")))
        wanted = cut_lineage(held.select(*by, "_many", "_low", "_high", "_end", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank")))
    ordered = values.join(wanted, by).where(inside).withColumn("_upto", F.sum("_n").over(before.orderBy("_v")))
    found = ordered.where(F.col("_upto") > F.col("_rank")).groupBy(*keys).agg(F.min("_v").alias("_v"))
    read = found.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_end", "_v"))).alias("_at")).join(groups.select(*by, "_all"), by)

    def percentile(level: float) -> Column:
        p = F.lit(float(level)) * (F.col("_all") - 1)
        low, high = (F.element_at("_at", end) for end in (F.floor(p), F.ceil(p)))
        return F.when(F.floor(p) == F.ceil(p), low).otherwise((F.ceil(p) - p) * low + (p - F.floor(p)) * high)

    return read.select(*by, *(percentile(level).alias(f"{prefix}{i}") for i, level in enumerate(levels)))


def clip_to_quantiles(
    df: DataFrame, by: Sequence[str], cols: Sequence[str], lo: float, hi: float, suffix: str = "_clipped"
) -> DataFrame:
    """Winsorise each of ``cols`` to its group's ``lo`` and ``hi`` percentiles.

    NULL values stay NULL.  Adds ``<col><suffix>`` columns.
    """
    out = df
    for c in cols:
        bounds = group_quantiles(df, by, c, (lo, hi), f"_{c}_q")
        out = out.join(bounds, list(by), "left")
        out = out.withColumn(f"{c}{suffix}", clip(c, F.col(f"_{c}_q0"), F.col(f"_{c}_q1")))
        out = out.drop(f"_{c}_q0", f"_{c}_q1")
    return out


def fit_group_ols(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line ``y = a + b*x`` per group, on rows with both values.

    Constant ``x`` gives ``b = 0`` and ``a = mean(y)``.  Returns the group
    keys, ``intercept``, ``slope`` and ``n_rows``.
    """
    slope = F.regr_slope(F.col(y), F.col(x))
    intercept = F.regr_intercept(F.col(y), F.col(x))
    fitted = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*by).agg(
        slope.alias("_b"), intercept.alias("_a"), F.avg(y).alias("_my"), F.count(F.lit(1)).alias("n_rows")
    )
    return fitted.select(
        *by,
        F.when(F.col("_b").isNull(), F.col("_my")).otherwise(F.col("_a")).alias("intercept"),
        F.coalesce(F.col("_b"), F.lit(0.0)).alias("slope"),
        "n_rows",
    )


def regression_metrics(df: DataFrame, by: Sequence[str], y: str, pred: str) -> DataFrame:
    """MAE, MAPE (fraction), R^2, RMSE and over/under shares per group.

    R^2 is ``1 - SSE/SST``; with constant ``y`` it is 1 for an exact fit and
    0 otherwise.  ``over_pct`` is the percent of rows with ``pred >= y``.
    """
    e = F.col(y) - F.col(pred)
    rows = df.where(F.col(y).isNotNull() & F.col(pred).isNotNull())
    keys = list(by)
    if not keys:
        keys = ["_all"]
        rows = rows.withColumn("_all", F.lit(1))
    # one row per group (clusters, or a single row): broadcast beside the rows
    mean_tbl = rows.groupBy(*keys).agg(F.avg(y).alias("_mean_y"))
    rows = rows.join(F.broadcast(mean_tbl), keys, "inner")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col(y)), F.lit(EPSILON))).alias("mape"),
        F.sum(e * e).alias("_sse"),
        F.sum((F.col(y) - F.col("_mean_y")) ** 2).alias("_sst"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.min(y) == F.max(y)).alias("_flat"),
        (100.0 * F.avg(F.when(F.col(pred) >= F.col(y), 1.0).otherwise(0.0))).alias("over_pct"),
        (100.0 * F.avg(F.when(F.col(pred) < F.col(y), 1.0).otherwise(0.0))).alias("under_pct"),
    )
    r2 = (
        F.when(F.col("_flat"), F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
        .otherwise(1.0 - F.col("_sse") / F.col("_sst"))
    )
    return agg.withColumn("r2", r2).drop("_sse", "_sst", "_flat", "_all")


def weighted_average(value: str, weight: str, count_missing_weight: bool = True) -> Column:
    """Aggregate: ``sum(value * w) / sum(w)``.

    A NULL value adds nothing to the numerator while its weight still counts
    (``count_missing_weight=False`` leaves that weight out too); a NULL
    weight counts nowhere.  NULL when the weight sum is 0 or NULL.
    """
    w = F.col(weight)
    num = F.coalesce(F.sum(F.when(w.isNotNull(), F.col(value) * w)), F.lit(0.0))
    den = F.sum(w) if count_missing_weight else F.sum(F.when(F.col(value).isNotNull(), w))
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def impute_group_mean(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Fill NULLs of ``col`` with the mean of its non-NULL values in the same group."""
    return df.withColumn(col, F.coalesce(F.col(col), F.avg(col).over(Window.partitionBy(*by))))


def cap_by_group_quantile(df: DataFrame, col: str, by: Sequence[str], q: float, floor: float, out: str) -> DataFrame:
    """``least(col, group q-quantile)``, then anything ``<= floor`` becomes ``floor``.

    A NULL value stays NULL.
    """
    bound = group_quantiles(df, by, col, (q,), "_cap")
    capped = F.when(F.col(col) > F.col("_cap0"), F.col("_cap0")).otherwise(F.col(col))
    capped = F.when(F.col(col).isNull(), F.lit(None)).when(capped <= floor, F.lit(float(floor))).otherwise(capped)
    return df.join(bound, list(by), "left").withColumn(out, capped.cast("double")).drop("_cap0")
