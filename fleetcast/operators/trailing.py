"""Trailing-window statistics at month anchors in one aggregation pass.

A feature such as "median AOD over the 14 days before the month" is a range
join from each (zone, month) anchor to the orders dated ``anchor - days`` to
``anchor - 1``.  Every window of a grain ends on ``anchor - 1``, so the
windows nest.  Instead of one range join per window, each order is exploded
to the few month anchors it can reach (at most ``ceil(days / 28)``), tagged
with its age in days, and a single ``groupBy(keys, anchor)`` computes every
statistic over ``when(age <= days, value)``.

The plan is a narrow explode followed by one hash aggregation with map-side
partial aggregation, so a hot zone is pre-reduced in every task before the
shuffle.  Exact percentiles come from one value-histogram pass per grain
(``stats.exact_percentile``): counts per (keys, anchor, statistic, value) are
pre-reduced in every task and hashed on the value too, so a hot zone is
spread over reducers; only the distinct values of a group (bounded by the
measure's resolution) ever sit together.

Where keys are so fine that few facts share a value, counting reduces nothing
and every fact would be shuffled once for each anchor and statistic.  Such
grains are ``gathered``: every fact is shuffled once, to the task of its keys,
which reads all anchors and statistics off it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.stats import exact_percentile

#: Month anchors that are aggregated side by side.
_SPAN = 12
#: Gathered facts that one task sorts, on average.
_TASK_FACTS = 50_000


@dataclass(frozen=True)
class WindowStat:
    """One statistic of one measure over the ``days`` before an anchor.

    ``stat`` is ``avg`` (mean of non-NULL values), ``pNN`` (exact percentile
    with linear interpolation) or ``perc`` (sum of a 0/1 flag over the number
    of distinct orders in the window).
    """

    stat: str
    measure: str
    days: int
    suffix: str = ""

    @property
    def name(self) -> str:
        if self.stat == "perc":
            return f"{self.measure}_perc_last_{self.days}_dys{self.suffix}"
        return f"{self.stat}_{self.measure}_last_{self.days}_dys{self.suffix}"

    @property
    def is_percentile(self) -> bool:
        return self.stat.startswith("p") and self.stat[1:].isdigit()

    @property
    def level(self) -> float:
        return int(self.stat[1:]) / 100.0

    def aggregate(self, age: Column) -> Column:
        """The statistic of facts aged ``age``; of ``perc`` the flags' sum, not yet divided."""
        value = F.when(age.between(1, self.days), F.col(self.measure))
        if self.stat == "avg":
            return F.avg(value)
        if self.stat == "perc":
            return F.sum(value).cast("double")
        if self.is_percentile:
            return F.percentile(value, self.level)
        raise ValueError(f"unknown statistic {self.stat!r}")


def _month_start(d: dt.date) -> dt.date:
    if d.day != 1:
        raise ValueError(f"anchors are month starts, got {d}")
    return d


def _anchor_range(
    date_col: str, stats: Sequence[WindowStat], first_anchor: dt.date, last_anchor: dt.date | None
) -> tuple[Column, Column, Column]:
    """First and last anchor whose longest window holds a fact, and which facts can have one."""
    first_anchor = _month_start(first_anchor)
    max_days = max(s.days for s in stats)
    d = F.col(date_col)
    lo = F.greatest(F.add_months(F.trunc(d, "month"), 1), F.lit(first_anchor))
    hi = F.trunc(F.date_add(d, max_days), "month")
    bounds = d >= F.lit(first_anchor - dt.timedelta(days=max_days))
    if last_anchor is not None:
        last_anchor = _month_start(last_anchor)
        hi = F.least(hi, F.lit(last_anchor))
        bounds = bounds & (d < F.lit(last_anchor))
    return lo, hi, bounds


def _reached_anchors(
    facts: DataFrame,
    cols: Sequence[str],
    date_col: str,
    stats: Sequence[WindowStat],
    first_anchor: dt.date,
    last_anchor: dt.date | None,
    anchor_col: str,
) -> DataFrame:
    """``cols`` of every fact once per anchor whose longest window holds it, with its ``_age`` in days."""
    lo, hi, bounds = _anchor_range(date_col, stats, first_anchor, last_anchor)
    anchors = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return (
        facts.where(bounds)
        .select(*cols, date_col, F.explode(anchors).alias(anchor_col))
        .withColumn("_age", F.datediff(F.col(anchor_col), F.col(date_col)))
    )


def trailing_window_stats(
    facts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    stats: Sequence[WindowStat],
    first_anchor: dt.date,
    last_anchor: dt.date | None = None,
    anchor_col: str = "order_month",
    id_col: str = "order_id",
    gathered: bool = False,
) -> DataFrame:
    """Every statistic of ``stats`` per ``keys`` and month anchor.

    Rows are produced only for (keys, anchor) pairs with at least one fact in
    the longest window (with a value, if all statistics are percentiles); join the result to a spine to keep empty windows as
    NULL rows.  Anchors run from ``first_anchor`` to ``last_anchor``
    (inclusive, month starts); facts dated on or after an anchor never reach
    it.  ``gathered`` suits keys with few facts each: percentiles are read where
    all facts of a key meet.
    """
    measures = sorted({s.measure for s in stats})
    reach = _reached_anchors(facts, (*keys, id_col, *measures), date_col, stats, first_anchor, last_anchor, anchor_col)
    age = F.col("_age")
    group = [*keys, anchor_col]
    additive = [s for s in stats if not s.is_percentile]
    percentiles = [s for s in stats if s.is_percentile]
    rates = [s for s in stats if s.stat == "perc"]
    values = None
    if percentiles and gathered:
        values = _gathered_percentiles(facts, keys, date_col, percentiles, first_anchor, last_anchor, anchor_col)
    elif percentiles:
        values = _percentile_pass(reach, group, percentiles)
    if not additive:
        return values.select(*group, *[s.name for s in stats])
    out = reach.groupBy(*group).agg(*[s.aggregate(age).alias(s.name) for s in additive])
    if rates:
        out = out.join(_distinct_ids(reach, group, id_col, {s.days for s in rates}), group, "left")
        out = out.withColumns({s.name: F.try_divide(F.col(s.name), F.col(f"_ids_{s.days}")) for s in rates})
    if values is not None:
        out = out.join(values, group, "left")
    return out.select(*group, *[s.name for s in stats])


def _distinct_ids(reach: DataFrame, group: list[str], id_col: str, windows: set[int]) -> DataFrame:
    """Distinct ids per group in each window.

    Windows nest, so the youngest fact of an id tells all windows that hold the id.
    """
    ids = reach.where((F.col("_age") <= max(windows)) & F.col(id_col).isNotNull())
    youngest = ids.groupBy(*group, id_col).agg(F.min("_age").alias("_age"))
    return youngest.groupBy(*group).agg(
        *[F.count(F.when(F.col("_age") <= days, 1)).cast("double").alias(f"_ids_{days}") for days in sorted(windows)]
    )


def _gathered_percentiles(
    facts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    stats: Sequence[WindowStat],
    first_anchor: dt.date,
    last_anchor: dt.date | None,
    anchor_col: str,
) -> DataFrame:
    """All percentile statistics of a grain, each fact shuffled once to the task of its keys.

    Anchors are taken in spans of up to a year.  A fact belongs to the one or two spans
    with an anchor that it reaches; each anchor of a span is an aggregate of its own, so
    facts are not repeated for anchors or statistics.

    The facts are sorted by key and read as a window, one key after the other.  A grouped
    aggregate would hold the values of many keys at once, again for each anchor and
    statistic, and spill them.  Tasks grow in number with the facts, which are counted
    first, and not in size; ``facts`` should be a written table.
    """
    first, size, one_span = F.lit(first_anchor), _SPAN, False
    if last_anchor is not None:
        months = max(1, (last_anchor.year - first_anchor.year) * 12 + last_anchor.month - first_anchor.month + 1)
        size, one_span = min(size, months), months <= size
    measures = sorted({s.measure for s in stats})
    lo, hi, bounds = _anchor_range(date_col, stats, first_anchor, last_anchor)
    spans = F.sequence(*(F.floor(F.months_between(anchor, first) / size).cast("int") for anchor in (lo, hi)))
    rows = facts.where(bounds & (lo <= hi) & F.coalesce(*(F.col(m).cast("double") for m in measures)).isNotNull())
    tasks = facts.where(bounds).count() // _TASK_FACTS + 1
    # a single span needs no column of its own: its anchors are constants, worked out once and not for every fact
    rows = rows.select(*keys, date_col, *measures, *([] if one_span else [F.explode(spans).alias("_span")]))
    span, by = (F.lit(0), [*keys]) if one_span else (F.col("_span"), [*keys, "_span"])
    rows = rows.repartition(tasks, *by)
    anchors = [F.add_months(first, span * size + i) for i in range(size)]
    rows = rows.withColumns({f"_age{i}": F.datediff(anchor, date_col) for i, anchor in enumerate(anchors)})
    by_key = Window.partitionBy(*by).orderBy(date_col)
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = rows.select(
        *by, F.row_number().over(by_key).alias("_row"),
        *[s.aggregate(F.col(f"_age{i}")).over(whole).alias(f"_{i}_{s.name}") for i in range(size) for s in stats],
    ).where(F.col("_row") == 1)
    by_anchor = F.array(
        *[F.struct(anchor.alias(anchor_col), *[F.col(f"_{i}_{s.name}").alias(s.name) for s in stats]) for i, anchor in enumerate(anchors)]
    )
    known = F.coalesce(*(F.col(s.name) for s in stats)).isNotNull()
    if last_anchor is not None:
        known = known & (F.col(anchor_col) <= F.lit(last_anchor))
    return found.select(*keys, F.inline(by_anchor)).where(known)


def _percentile_pass(reach: DataFrame, group: list[str], stats: Sequence[WindowStat]) -> DataFrame:
    """All percentile statistics of a grain from one scan.

    Every row emits one (statistic, value) record per percentile statistic
    whose window holds it; one value histogram per (group, statistic) gives
    the percentiles, which are then turned back into one column each.
    """
    records = F.array(
        *[
            F.struct(F.lit(i).alias("stat"), F.lit(s.days).alias("days"), F.lit(s.level).alias("level"),
                     F.col(s.measure).cast("double").alias("value"))
            for i, s in enumerate(stats)
        ]
    )
    long = (
        reach.select(*group, "_age", F.explode(records).alias("_r"))
        .where(F.col("_age") <= F.col("_r.days"))
        .select(*group, F.col("_r.stat").alias("_stat"), F.col("_r.level").alias("_level"), F.col("_r.value").alias("_value"))
    )
    values = exact_percentile(long, [*group, "_stat"], "_value", F.col("_level"), "_q")
    return values.groupBy(*group).agg(
        *[F.max(F.when(F.col("_stat") == i, F.col("_q"))).alias(s.name) for i, s in enumerate(stats)]
    )


def trailing_count_stats(
    counts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    stats: Sequence[WindowStat],
    first_anchor: dt.date,
    last_anchor: dt.date | None = None,
    anchor_col: str = "order_month",
) -> DataFrame:
    """Means and percentiles of ``trailing_window_stats`` from values counted by day.

    ``counts`` holds, beside ``keys`` and the date, a ``measure``, a ``value`` of it and
    ``n``, how often the value occurred.  Its rows grow with the different values of a
    day, not with the facts.
    """
    reach = _reached_anchors(counts, (*keys, "measure", "value", "n"), date_col, stats, first_anchor, last_anchor, anchor_col)
    group = [*keys, anchor_col]
    windows = F.array(
        *[
            F.struct(F.lit(i).alias("_stat"), F.lit(s.measure).alias("_of"), F.lit(s.days).alias("_days"),
                     F.lit(s.level if s.is_percentile else None).cast("double").alias("_level"))
            for i, s in enumerate(stats)
        ]
    )
    held = F.filter(windows, lambda w: (w["_of"] == F.col("measure")) & (w["_days"] >= F.col("_age")))
    long = reach.select(*group, "value", "n", F.inline(held))
    means = long.where("_level is null").groupBy(*group, "_stat").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("_q"))
    percentiles = exact_percentile(long.where("_level is not null"), [*group, "_stat"], "value", F.col("_level"), "_q", count="n")
    return means.unionByName(percentiles).groupBy(*group).agg(
        *[F.max(F.when(F.col("_stat") == i, F.col("_q"))).alias(s.name) for i, s in enumerate(stats)]
    )
