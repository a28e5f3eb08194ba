"""The trip cube: exact partial sums of raw trips at a fine grain, computed in one pass.

Every result of the cleaning and analysis jobs is a sum or a count, so it can
be rolled up exactly from sums over a finer grain.  The cube aggregates the
raw rows once by source year and month and by the pickup's calendar month,
hour and weekday, keeping the raw and per-step counts and the integer sums of
the surviving rows.  It holds at most a few thousand rows per source month,
whatever the number of trips, so every document (year, month, index, quality
report) is then a small aggregation of the cube instead of another pass over
the trips.  A hot key (one busy month or hour) costs one row per task before
the shuffle, because the aggregate is partial on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelight.functions.calendar import calendar_parts
from farelight.functions.rules import (
    DEFAULT_LIMITS, TripLimits, has_critical_fields, in_time_order, in_value_ranges, strict,
)
from farelight.operators.quality import raw_parts
from farelight.schema import PICKUP, SHARED_FLAG, SRC_MONTH, SRC_YEAR

PICKUP_MONTH = "pickup_month"
PICKUP_HOUR = "pickup_hour"
PICKUP_DOW = "pickup_dow"
CUBE_KEYS = (SRC_YEAR, SRC_MONTH, PICKUP_MONTH, PICKUP_HOUR, PICKUP_DOW)
COUNT_PARTS = ("_raw", "_after_null", "_after_time", "_n", "_shared")
SUM_PARTS = ("_fare_u", "_miles_u", "_dur_s", "_tips_u")


def trip_cube(raw: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Raw and surviving counts and exact sums of surviving rows per source month and pickup cell.

    ``raw`` may also be clean trips (the rules hold for them, and a boolean
    shared flag is used as it is).

    ``_n`` counts the rows that pass every rule; ``_fare_u``, ``_miles_u``
    and ``_tips_u`` are their sums in 1/10000 units (tips zero-filled),
    ``_dur_s`` their durations in seconds and ``_shared`` those with the
    shared-request flag ``Y``.  Columns the raw frame lacks give no part.
    """
    parts: list[Column] = raw_parts(raw, limits, tips_always=False)
    valid = strict(has_critical_fields()) & strict(in_time_order()) & strict(in_value_ranges(limits))
    if SHARED_FLAG in raw.columns:
        flag = F.col(SHARED_FLAG)
        shared = (F.coalesce(flag, F.lit(False)) if dict(raw.dtypes)[SHARED_FLAG] == "boolean"
                  else flag.eqNullSafe("Y"))
        parts.append(F.count_if(valid & shared).alias("_shared"))
    month, hour, dow = calendar_parts(PICKUP)
    return raw.groupBy(
        SRC_YEAR, SRC_MONTH, month.alias(PICKUP_MONTH), hour.alias(PICKUP_HOUR), dow.alias(PICKUP_DOW),
    ).agg(*parts)


def roll_up(cube: DataFrame, keys: Sequence[str], clean_only: bool = False) -> DataFrame:
    """The cube summed over ``keys``; with ``clean_only``, only groups with surviving rows."""
    present = [c for c in COUNT_PARTS + SUM_PARTS if c in cube.columns]
    rolled = cube.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in present])
    return rolled.where(F.col("_n") > 0) if clean_only else rolled
