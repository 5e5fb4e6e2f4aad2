"""Relational building blocks: spines, membership, dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions import norm_upper


def expand_over_axis(
    rows: DataFrame,
    axis: DataFrame,
    cols: Sequence[str],
    domain: Sequence[tuple],
) -> DataFrame:
    """Pair every row with every value of ``axis`` seen in a bounded domain.

    The dense spine of the feature and demand grids: each row is exploded to
    the whole ``domain`` (at most 24 hours or 168 hour-weekday pairs), then
    kept only where the value occurs in ``axis``.  This is an explode and an
    equi semi-join on a table of at most ``len(domain)`` rows, never a
    Cartesian product with a fact table.
    """
    cols = list(cols)
    values = F.array(
        *[F.struct(*[F.lit(v).alias(c) for v, c in zip(vals, cols)]) for vals in domain]
    )
    seen = F.broadcast(axis.select(*cols).distinct())
    return rows.select("*", F.inline(values)).join(seen, cols, "left_semi")


def with_cluster(df: DataFrame, zone_clusters: DataFrame, fallback: str = "city_name") -> DataFrame:
    """Add ``cluster``: the zone's listed modelling cluster, else ``fallback`` as stored.

    ``zone_clusters`` holds one row per listed zone (a dimension table that
    grows with the number of split cities).
    """
    lookup = zone_clusters.select("zone_code", F.col("cluster").alias("_cluster"))
    return (
        df.join(lookup, "zone_code", "left")
        .withColumn("cluster", F.coalesce(F.col("_cluster"), F.col(fallback)))
        .drop("_cluster")
    )


def exclude_blackouts(df: DataFrame, blackouts: DataFrame, country_col: str, date_col: str) -> DataFrame:
    """Drop rows of a country dated inside one of its blackout ranges.

    Rows whose country or date is NULL are kept, and ranges without a start or an end
    match nothing.  Each range is listed under every month it touches, so that rows meet
    only the ranges of their own country and month: an equi-join, which Spark broadcasts
    or sorts by the size of ``blackouts``.
    """
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    b = blackouts.where("start_date <= end_date").select(
        norm_upper("country_name").alias("_b_country"),
        F.col("start_date").alias("_b_start"),
        F.col("end_date").alias("_b_end"),
        F.explode(months).alias("_b_month"),
    )
    cond = (
        (norm_upper(F.col(country_col)) == F.col("_b_country"))
        & (F.trunc(date_col, "month") == F.col("_b_month"))
        & F.col(date_col).between(F.col("_b_start"), F.col("_b_end"))
    )
    return df.join(b, cond, "left_anti")


def left_join_all(base: DataFrame, *tables: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Chain of left equi-joins, each with its own key list."""
    out = base
    for table, keys in tables:
        out = out.join(table, list(keys), "left")
    return out


def apply_changes(df: DataFrame, changes: DataFrame, key: str, col: str) -> DataFrame:
    """Keyed update: ``col`` takes the value of ``changes`` where a change is given.

    ``changes`` holds at most one row per key with the new value in ``col``;
    a NULL new value leaves the old one.
    """
    new = changes.select(key, F.col(col).alias("_new"))
    return df.join(new, key, "left").withColumn(col, F.coalesce(F.col("_new"), F.col(col))).drop("_new")
