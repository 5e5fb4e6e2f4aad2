"""Column expressions: calendar, spans, shift labels, ratios, text keys."""

from fleetcast.functions.columns import (
    DEFAULT_SHIFT,
    SHIFT_RULES,
    ShiftRule,
    business_day,
    clip,
    epoch_minute,
    first_token,
    local_weekday,
    minutes_between,
    norm_upper,
    on_dates,
    ratio_of_sums,
    round_half_up,
    shift_label,
    shift_of_timestamp,
    strict_ratio,
    weekday_abbrev,
    weekday_sunday_first,
)

__all__ = [
    "DEFAULT_SHIFT",
    "SHIFT_RULES",
    "ShiftRule",
    "business_day",
    "clip",
    "epoch_minute",
    "first_token",
    "local_weekday",
    "minutes_between",
    "norm_upper",
    "on_dates",
    "ratio_of_sums",
    "round_half_up",
    "shift_label",
    "shift_of_timestamp",
    "strict_ratio",
    "weekday_abbrev",
    "weekday_sunday_first",
]
