"""Data-quality checks: key uniqueness, missing values, control totals.

Each check is one aggregation pass; results are small tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def key_uniqueness(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Row count, distinct key count and number of repeated keys of a table."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("key_count"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
    ).select(F.lit(name).alias("table_name"), "row_count", "key_count", "repeated_keys")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column, ranked by share (ties by name).

    One aggregation computes every count; the per-column rows are then
    unpivoted, so the ranking window sees one row per column.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count")) for i, c in enumerate(cols)])
        ).alias("_c"),
    ).select("_rows", "_c.column_name", "_c.null_count")
    pct = F.try_divide(100.0 * F.col("null_count"), F.col("_rows").cast("double"))
    rank = F.row_number().over(Window.orderBy(F.col("null_pct").desc(), F.col("column_name").asc()))
    return stacked.withColumn("null_pct", pct).withColumn("null_rank", rank).select(
        "column_name", F.col("null_count").cast("bigint"), "null_pct", "null_rank"
    )


class StageTotals:
    """Rows, missing values and sums of each stage of a job, gathered while it runs.

    ``watch`` marks a stage of a plan, whose totals arrive when the plan's result is
    written; no stage is computed twice for them.
    """

    def __init__(self) -> None:
        self._stages: dict[str, Observation | dict] = {}
        self._last: DataFrame | None = None

    @staticmethod
    def _metrics(old: str | None, new: str | None) -> list[Column]:
        none = F.max(F.lit(None).cast("double"))
        total = [F.coalesce(F.sum(F.col(name)), F.lit(0.0)) if name else none for name in (old, new)]
        missing = F.count_if(F.col(new).isNull()) if new else F.max(F.lit(None).cast("long"))
        return [F.count(F.lit(1)).alias("row_count"), missing.alias("missing"), total[0].alias("old_sum"), total[1].alias("new_sum")]

    def watch(self, rows: DataFrame, stage: str, old: str | None, new: str | None) -> DataFrame:
        """``rows``, whose totals of the columns ``old`` and ``new`` are to be gathered."""
        self._stages[stage] = Observation()
        return rows.observe(self._stages[stage], *self._metrics(old, new))

    def add(self, rows: DataFrame, stage: str, old: str | None, new: str | None) -> None:
        """Count a written table."""
        self._last = rows
        self._stages[stage] = rows.agg(*self._metrics(old, new)).first().asDict()

    def report(self, baseline: str, tolerance: float = 1e-6) -> DataFrame:
        """One row per stage; later ones are flagged if rows or old sum differ from ``baseline``."""
        found = {stage: kept if isinstance(kept, dict) else kept.get for stage, kept in self._stages.items()}
        sound, rows = found[baseline], []
        after = list(found).index(baseline)
        for at, (stage, kept) in enumerate(found.items()):
            moved = abs((kept["old_sum"] or 0.0) - sound["old_sum"]) > tolerance * abs(sound["old_sum"])
            flagged = at > after and (kept["row_count"] != sound["row_count"] or moved)
            rows.append((at + 1, stage, kept["row_count"], kept["missing"], kept["old_sum"], kept["new_sum"], flagged))
        schema = "position int, stage string, row_count long, missing long, old_sum double, new_sum double, flagged boolean"
        return self._last.sparkSession.createDataFrame(rows, schema)
