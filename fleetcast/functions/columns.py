"""Column expressions shared by the planning jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Timestamps are zone-less local times; nothing here depends on the session
time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- text -------------------------------------------------------------------


def norm_upper(c: ColumnOrName) -> Column:
    """Trimmed, upper-cased text: the key form of hand-typed names."""
    return F.upper(F.trim(_col(c)))


def first_token(c: ColumnOrName) -> Column:
    """First white-space separated word; NULL for NULL or blank text."""
    token = F.regexp_extract(_col(c), r"^\s*(\S+)", 1)
    return F.when(token != "", token)


# --- calendar ---------------------------------------------------------------


def on_dates(ts: ColumnOrName, start: dt.date, end: dt.date) -> Column:
    """``start <= date(ts) <= end`` written as half-open bounds on the raw timestamp.

    Bounds on the stored column (rather than on ``to_date(ts)``) reach the
    Parquet scan as pushed filters.
    """
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return (_col(ts) >= lo) & (_col(ts) < hi)

def epoch_minute(ts: ColumnOrName) -> Column:
    """Whole minutes since 1970-01-01 of a local timestamp (floor)."""
    # of a zone-less timestamp this is one division; timestamp_diff builds calendar objects for every row
    secs = F.unix_timestamp(_col(ts).cast("timestamp_ntz"))
    return F.floor(secs / 60).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the minute before subtracting, so
    10:00:59 -> 10:01:00 is one minute and 10:00:00 -> 10:00:59 is none.
    NULL when either end is NULL.
    """
    return epoch_minute(end) - epoch_minute(start)


def weekday_abbrev(ts: ColumnOrName) -> Column:
    """Weekday name ``Mon`` .. ``Sun``."""
    return F.dayname(_col(ts))


def weekday_sunday_first(d: ColumnOrName) -> Column:
    """Weekday number with Sunday = 1 .. Saturday = 7."""
    return F.dayofweek(_col(d))


def local_weekday(weekday_sun1: ColumnOrName, sunday_first: ColumnOrName) -> Column:
    """Weekday number in the market's own week.

    From a Sunday = 1 number: unchanged where the week starts on Sunday,
    otherwise Monday = 1 .. Sunday = 7.
    """
    wd = _col(weekday_sun1)
    monday_first = F.pmod(wd + 5, F.lit(7)) + 1
    return F.when(_col(sunday_first), wd).otherwise(monday_first)


def business_day(
    d: ColumnOrName, hour: ColumnOrName, last_hour: int = 6
) -> tuple[Column, Column, Column]:
    """Shift the small hours to the previous business day.

    Hours ``0..last_hour`` belong to the previous date and become
    ``24..24+last_hour``.  Returns (business date, business hour, weekday of
    the business date with Sunday = 1).
    """
    h = _col(hour)
    early = h <= last_hour
    bdate = F.when(early, F.date_sub(_col(d), 1)).otherwise(_col(d))
    bhour = F.when(early, h + 24).otherwise(h)
    return bdate, bhour, F.dayofweek(bdate)


# --- shift labels -----------------------------------------------------------


@dataclass(frozen=True)
class ShiftRule:
    """A day-part label for a set of hours on a set of weekdays (Sunday = 1)."""

    label: str
    hours: tuple[int, ...]
    weekdays: tuple[int, ...]


# Day-part labels, first match wins; weekday numbers count Sunday as 1.
SHIFT_RULES: tuple[ShiftRule, ...] = (
    ShiftRule("Peak Lunch", (12, 13), (2, 3, 4, 5, 6)),
    ShiftRule("Peak Dinner", (19, 20), (2, 3, 4, 5)),
    ShiftRule("Super Peak Dinner", (19, 20), (6, 7, 1)),
)
DEFAULT_SHIFT = "Other"


def shift_label(
    weekday_sun1: ColumnOrName,
    hour: ColumnOrName,
    rules: Sequence[ShiftRule] = SHIFT_RULES,
    default: str = DEFAULT_SHIFT,
) -> Column:
    """Label an hour with the first matching rule, else ``default``."""
    wd, h = _col(weekday_sun1), _col(hour)
    expr = None
    for rule in rules:
        cond = h.isin(*rule.hours) & wd.isin(*rule.weekdays)
        expr = F.when(cond, rule.label) if expr is None else expr.when(cond, rule.label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def shift_of_timestamp(ts: ColumnOrName, rules: Sequence[ShiftRule] = SHIFT_RULES) -> Column:
    return shift_label(F.dayofweek(_col(ts)), F.hour(_col(ts)), rules)


# --- arithmetic -------------------------------------------------------------


def ratio_of_sums(num_sum: ColumnOrName, den_sum: ColumnOrName, num_null_as_zero: bool = True) -> Column:
    """``num / den`` with a NULL numerator read as 0 and a zero or NULL denominator giving NULL."""
    num = F.coalesce(_col(num_sum), F.lit(0.0)) if num_null_as_zero else _col(num_sum)
    return F.try_divide(num.cast("double"), F.nullif(_col(den_sum).cast("double"), F.lit(0.0)))


def strict_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, NULL when either side is NULL or 0."""
    return F.try_divide(
        F.nullif(_col(num).cast("double"), F.lit(0.0)),
        F.nullif(_col(den).cast("double"), F.lit(0.0)),
    )


def round_half_up(c: ColumnOrName, digits: int) -> Column:
    """Decimal rounding with ties away from zero."""
    return F.round(_col(c), digits)


def clip(c: ColumnOrName, lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """Clamp to ``[lo, hi]``; a NULL value stays NULL."""
    v, lo_c, hi_c = _col(c), _col(lo), _col(hi)
    return F.when(v.isNull(), F.lit(None)).when(v < lo_c, lo_c).when(v > hi_c, hi_c).otherwise(v)
