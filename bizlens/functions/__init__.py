"""Column-level functions: day-first dates, calendar attributes, numeric guards."""

from bizlens.functions.dates import (
    calendar_features,
    days_between,
    month_end,
    month_start,
    parse_day_first,
    season,
    week_ending,
)
from bizlens.functions.numeric import money, money_sum, nan_to_null, safe_div

__all__ = [
    "calendar_features",
    "days_between",
    "money",
    "money_sum",
    "month_end",
    "month_start",
    "nan_to_null",
    "parse_day_first",
    "safe_div",
    "season",
    "week_ending",
]
