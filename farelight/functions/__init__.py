"""Column expressions shared by the operators: rounding, calendar parts, validity rules, display formats."""

from farelight.functions.calendar import (
    DAY_NAMES, calendar_parts, day_name, day_of_week, hour_of_day, month_of_year,
)
from farelight.functions.formats import (
    count_text, currency_text, distance_text, duration_text, fare_text, hour_text, percentage_text,
)
from farelight.functions.rounding import exact_mean, exact_total, round2, scaled_units
from farelight.functions.rules import (
    TripLimits, has_critical_fields, in_time_order, in_value_ranges, is_valid_trip, reject_reason,
)

__all__ = [
    "DAY_NAMES", "calendar_parts", "day_name", "day_of_week", "hour_of_day", "month_of_year",
    "count_text", "currency_text", "distance_text", "duration_text", "fare_text", "hour_text",
    "percentage_text",
    "exact_mean", "exact_total", "round2", "scaled_units",
    "TripLimits", "has_critical_fields", "in_time_order", "in_value_ranges", "is_valid_trip",
    "reject_reason",
]
