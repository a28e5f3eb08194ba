"""Cleaning of raw trips: validation filters, zero-fill, flag normalisation and derived columns.

Every step is a lazy, narrow ``DataFrame -> DataFrame`` transformation: no
shuffle, and the null and range predicates reach the Parquet scan.  Columns the
rules do not mention pass through unchanged, and repeated rows are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelight.functions.rules import (
    DEFAULT_LIMITS, TripLimits, has_critical_fields, in_time_order, in_value_ranges, is_valid_trip,
    reject_reason,
)
from farelight.schema import (
    CRITICAL_COLUMNS, DROPOFF, DURATION, EXTRA_MONEY_COLUMNS, FLAG_COLUMNS, PICKUP, TOTAL_AMOUNT,
    TOTAL_AMOUNT_PARTS,
)


def drop_critical_nulls(df: DataFrame, cols: tuple[str, ...] = CRITICAL_COLUMNS) -> DataFrame:
    """Drop rows missing either timestamp or either zone id."""
    return df.where(has_critical_fields(cols))


def filter_time_order(df: DataFrame) -> DataFrame:
    """Keep rows whose pickup is strictly before the dropoff."""
    return df.where(in_time_order())


def filter_value_ranges(df: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Keep rows with miles and fare inside their ranges."""
    return df.where(in_value_ranges(limits))


def fill_money_nulls(df: DataFrame, cols: Iterable[str] = EXTRA_MONEY_COLUMNS) -> DataFrame:
    """Set null or NaN to 0.0 in whichever of the extra money columns exist; negatives stay."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({
        c: F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in present
    })


def normalize_flags(df: DataFrame, cols: Iterable[str] = FLAG_COLUMNS) -> DataFrame:
    """Flags become true exactly for the text 'Y'; 'y', blank, 'N' and null are false."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.col(c).eqNullSafe("Y") for c in present})


def trip_duration(df: DataFrame) -> DataFrame:
    """Add ``trip_duration_minutes``: whole-second difference of dropoff and pickup, over 60.

    Times are wall-clock values (``timestamp_ntz``), so the difference ignores
    clock changes; each time is cut to whole seconds first.
    """
    seconds = F.unix_timestamp(F.col(DROPOFF)) - F.unix_timestamp(F.col(PICKUP))
    return df.withColumn(DURATION, seconds / F.lit(60.0))


def total_amount(df: DataFrame, parts: tuple[str, ...] = TOTAL_AMOUNT_PARTS) -> DataFrame:
    """Add ``total_amount``: fare plus extra charges, an absent or null charge counting as 0."""
    total = None
    for c in parts:
        term = F.coalesce(F.col(c), F.lit(0.0)) if c in df.columns else F.lit(0.0)
        total = term if total is None else total + term
    return df.withColumn(TOTAL_AMOUNT, total)


def clean_trips(df: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Valid rows only, extra charges zero-filled, flags as booleans, duration and total added."""
    return (df.where(is_valid_trip(limits))
            .transform(fill_money_nulls)
            .transform(normalize_flags)
            .transform(trip_duration)
            .transform(total_amount))


def rejected_trips(df: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Rows that cleaning drops, unchanged, with the first rule each breaks as ``reject_reason``."""
    return (df.withColumn("reject_reason", reject_reason(limits))
            .where(F.col("reject_reason").isNotNull()))
