"""Cleaning funnel, quality score and statistics per source period, from one pass over raw rows.

All three come from one conditional aggregate over the raw trips, so a month
whose every row is rejected still has a row (with zero statistics), and the
raw data is scanned once for all of them instead of once per count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelight.functions.rounding import (
    SECONDS_PER_MINUTE, exact_mean, exact_total, round2, scaled_units,
)
from farelight.functions.rules import (
    DEFAULT_LIMITS, TripLimits, has_critical_fields, in_time_order, in_value_ranges, strict,
)
from farelight.schema import DROPOFF, FARE, MILES, PERIOD_COLUMNS, PICKUP, TIPS


def raw_parts(raw: DataFrame, limits: TripLimits = DEFAULT_LIMITS, tips_always: bool = True) -> list[Column]:
    """Aggregate parts over raw rows: the raw and per-step counts, ``_n`` surviving rows, and the
    exact sums of the surviving rows' miles, seconds, fare and zero-filled tips.

    Without a ``tips`` column the tips part is 0, or left out when not ``tips_always``.
    """
    step1 = strict(has_critical_fields())
    step2 = step1 & strict(in_time_order())
    step3 = step2 & strict(in_value_ranges(limits))
    seconds = F.unix_timestamp(F.col(DROPOFF)) - F.unix_timestamp(F.col(PICKUP))
    tips = (F.nanvl(F.coalesce(F.col(TIPS), F.lit(0.0)), F.lit(0.0)) if TIPS in raw.columns
            else F.lit(0.0))
    parts = [
        F.count(F.lit(1)).alias("_raw"),
        F.count_if(step1).alias("_after_null"),
        F.count_if(step2).alias("_after_time"),
        F.count_if(step3).alias("_n"),
        F.sum(F.when(step3, scaled_units(MILES))).alias("_miles_u"),
        F.sum(F.when(step3, seconds)).alias("_dur_s"),
        F.sum(F.when(step3, scaled_units(FARE))).alias("_fare_u"),
    ]
    if tips_always or TIPS in raw.columns:
        parts.append(F.sum(F.when(step3, scaled_units(tips))).alias("_tips_u"))
    return parts


def quality_aggregates(raw: DataFrame, by: Sequence[str] = PERIOD_COLUMNS,
                       limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Raw and surviving row counts and exact sums of the surviving rows, per group of ``by``.

    Columns: the ``by`` columns as named, then ``_raw``, ``_after_null``,
    ``_after_time``, ``_n``, ``_miles_u``, ``_dur_s``, ``_fare_u`` and
    ``_tips_u``.  The other quality operators project from this frame.
    """
    return raw.groupBy(*by).agg(*raw_parts(raw, limits))


def _score() -> Column:
    ratio = F.try_divide(F.col("_n").cast("double"), F.col("_raw").cast("double"))
    return round2(ratio * F.lit(100.0))


def funnel_columns() -> list[Column]:
    return [
        F.col("_raw").alias("original_records"),
        F.col("_after_null").alias("after_null_check"),
        F.col("_after_time").alias("after_time_check"),
        F.col("_n").alias("after_range_check"),
        F.col("_n").alias("clean_records"),
    ]


def score_columns() -> list[Column]:
    return [
        F.col("_raw").alias("original_records"),
        F.col("_n").alias("clean_records"),
        (F.col("_raw") - F.col("_n")).alias("removed_records"),
        _score().alias("quality_score_percent"),
    ]


def statistics_columns() -> list[Column]:
    n = F.col("_n")

    def zero(c: Column) -> Column:
        return F.coalesce(c, F.lit(0.0))

    return [
        n.alias("total_trips"),
        zero(round2(exact_mean("_miles_u", n))).alias("avg_trip_miles"),
        zero(round2(exact_mean("_dur_s", n, SECONDS_PER_MINUTE))).alias("avg_trip_duration_min"),
        zero(round2(exact_mean("_fare_u", n))).alias("avg_fare_usd"),
        zero(round2(exact_mean("_tips_u", n))).alias("avg_tips_usd"),
        zero(round2(exact_total("_fare_u"))).alias("total_revenue_usd"),
    ]


def cleaning_funnel(raw: DataFrame, by: Sequence[str] = PERIOD_COLUMNS,
                    limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Rows at the start and after the null, time-order and range checks; counts never rise."""
    return quality_aggregates(raw, by, limits).select(*by, *funnel_columns())


def quality_score(raw: DataFrame, by: Sequence[str] = PERIOD_COLUMNS,
                  limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Raw, clean and removed counts and the share of rows kept, in percent."""
    return quality_aggregates(raw, by, limits).select(*by, *score_columns())


def quality_statistics(raw: DataFrame, by: Sequence[str] = PERIOD_COLUMNS,
                       limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Statistics of the surviving rows; all 0 when none survives."""
    return quality_aggregates(raw, by, limits).select(*by, *statistics_columns())


def quality_report(raw: DataFrame, timestamp: str, by: Sequence[str] = PERIOD_COLUMNS,
                   limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Quality report per group: ``timestamp``, ``data_quality`` and ``statistics`` structs."""
    return quality_report_from(quality_aggregates(raw, by, limits), timestamp, by)


def quality_report_from(aggregates: DataFrame, timestamp: str,
                        by: Sequence[str] = PERIOD_COLUMNS) -> DataFrame:
    """Quality reports from the frame ``quality_aggregates`` returns (or a roll-up of the trip cube)."""
    if "_tips_u" not in aggregates.columns:
        aggregates = aggregates.withColumn("_tips_u", F.lit(None).cast("bigint"))
    return aggregates.select(
        *by,
        F.lit(timestamp).alias("timestamp"),
        F.struct(*score_columns()).alias("data_quality"),
        F.struct(*statistics_columns()).alias("statistics"),
    )


__all__ = [
    "cleaning_funnel", "quality_aggregates", "quality_report", "quality_report_from",
    "quality_score", "quality_statistics",
]
