"""Validity rules of a raw trip, defined once for cleaning, rejection and quality counts.

Each rule is a plain predicate so that filters on it reach the Parquet scan; a
null operand makes the predicate null, which ``where`` treats as false.  Use
``strict`` where a definite true/false is needed (counts and labels).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelight.schema import CRITICAL_COLUMNS, DROPOFF, FARE, MILES, PICKUP


@dataclass(frozen=True)
class TripLimits:
    """Accepted ranges: ``min_miles < miles < max_miles`` and ``min_fare <= fare < max_fare``."""

    min_miles: float = 0.0
    max_miles: float = 500.0
    min_fare: float = 0.0
    max_fare: float = 1000.0


DEFAULT_LIMITS = TripLimits()


def strict(rule: Column) -> Column:
    """The rule with null read as false."""
    return F.coalesce(rule, F.lit(False))


def has_critical_fields(columns: tuple[str, ...] = CRITICAL_COLUMNS) -> Column:
    """Both timestamps and both zone ids are present."""
    rule = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        rule = rule & F.col(c).isNotNull()
    return rule


def in_time_order() -> Column:
    """Pickup strictly before dropoff."""
    return F.col(PICKUP) < F.col(DROPOFF)


def in_value_ranges(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Miles and fare inside their ranges; null and NaN fail."""
    miles, fare = F.col(MILES), F.col(FARE)
    return ((miles > F.lit(limits.min_miles)) & (miles < F.lit(limits.max_miles)) & ~F.isnan(miles)
            & (fare >= F.lit(limits.min_fare)) & (fare < F.lit(limits.max_fare)) & ~F.isnan(fare))


def is_valid_trip(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """All three rules together."""
    return has_critical_fields() & in_time_order() & in_value_ranges(limits)


def reject_reason(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """First rule a row breaks: ``critical_null``, ``time_order`` or ``value_range``; null if valid."""
    return (F.when(~strict(has_critical_fields()), F.lit("critical_null"))
            .when(~strict(in_time_order()), F.lit("time_order"))
            .when(~strict(in_value_ranges(limits)), F.lit("value_range")))
