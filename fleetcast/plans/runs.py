"""Run parameters of the planning jobs.

One implementation serves three feature modes (training, held-out month,
scoring); they differ only in the dates read and the anchors kept.  The
market-level settings (market, country, agencies, fleet size, demand period)
are parameters too, gathered in ``MarketRun``.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

D = dt.date


def add_months(d: dt.date, n: int) -> dt.date:
    """``d`` moved by ``n`` calendar months, clamped to the month's last day."""
    y, m = divmod(d.month - 1 + n, 12)
    first = dt.date(d.year + y, m + 1, 1)
    return first.replace(day=min(d.day, calendar.monthrange(first.year, first.month)[1]))


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


@dataclass(frozen=True)
class FeatureRun:
    """Dates of one feature build.

    Orders whose order date and preparation date both fall in
    ``read_start..read_end`` are eligible; spine months run from
    ``first_anchor`` to ``last_anchor`` (``None``: no upper bound).
    """

    read_start: dt.date
    read_end: dt.date
    first_anchor: dt.date
    last_anchor: dt.date | None = None


# Training: orders from August 2023 to 1 May 2024, anchors from December 2023.
TRAINING_RUN = FeatureRun(D(2023, 8, 1), D(2024, 5, 1), D(2023, 12, 1))

# Held-out month and scoring date of the published runs.
OOT_MONTH = D(2024, 6, 1)
SCORING_AS_OF = D(2024, 9, 16)

# Months of history read before a single anchor: the daily grain reads three
# months, the hourly and weekday grains six.
DAILY_LOOKBACK_MONTHS = 3
SLOT_LOOKBACK_MONTHS = 6


def single_anchor_run(anchor: dt.date, lookback_months: int) -> FeatureRun:
    """A run that keeps one anchor month and reads ``lookback_months`` before it."""
    anchor = month_start(anchor)
    return FeatureRun(add_months(anchor, -lookback_months), anchor, anchor, anchor)


@dataclass(frozen=True)
class LabelWindow:
    """Dates of the zone-hour rows that label or define a modelling set."""

    start: dt.date
    end: dt.date


TRAINING_LABELS = LabelWindow(D(2023, 12, 1), D(2024, 5, 30))


def month_labels(month: dt.date) -> LabelWindow:
    m = month_start(month)
    return LabelWindow(m, add_months(m, 1) - dt.timedelta(days=1))


def scoring_slots(as_of: dt.date, days: int = 10) -> LabelWindow:
    """Slots open in the ``days`` before the scoring date, inclusive."""
    return LabelWindow(as_of - dt.timedelta(days=days), as_of)


@dataclass(frozen=True)
class MarketRun:
    """Settings of one market's demand and allocation run."""

    market: str
    country: str
    agencies: tuple[str, ...]
    demand_start: dt.date
    demand_end: dt.date
    fleet_size: int
    hours_per_rider: str  # decimal text, kept exact
    use_preferences: bool = True  # False: riders are ranked by worked slots only


# Contracted agencies whose riders are scheduled by the allocation.
CONTRACTED_AGENCIES = ("Tarvo Co_FL", "Zephyrine_FL")

# 24 hours x 7 days x 0.28 utilisation share of a full-time rider.
HOURS_PER_RIDER = "47.04"

PORT_SARVEL = MarketRun(
    market="Port Sarvel",
    country="Velmora",
    agencies=CONTRACTED_AGENCIES,
    demand_start=D(2024, 9, 1),
    demand_end=D(2024, 9, 15),
    fleet_size=378,
    hours_per_rider=HOURS_PER_RIDER,
)
