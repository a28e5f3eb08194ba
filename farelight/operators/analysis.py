"""Analysis documents: year and month documents and the index of analysed years.

A year document holds a summary and the monthly, hourly and weekday sections of
one source year; a month document the same without the monthly section.  All
sections come from the trip cube (``farelight.operators.cube``): one pass over
the trips builds exact partial sums per source month and pickup month, hour and
weekday, and a single ``groupingSets`` over those few rows gives every section
of every period.  The last step regroups the section rows (at most 24 hours,
7 days and 12 months per period) into sorted arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelight.functions.calendar import day_name
from farelight.functions.rules import is_valid_trip
from farelight.operators.cube import (
    COUNT_PARTS, PICKUP_DOW, PICKUP_HOUR, PICKUP_MONTH, SUM_PARTS, trip_cube,
)
from farelight.operators.metrics import PatternMeasures, SummaryMeasures, output_name
from farelight.schema import SRC_MONTH, SRC_YEAR


def _sorted_structs(key: Column, value: Column, when: Column) -> Column:
    """Array of ``value`` for the rows where ``when`` holds, ascending by ``key``."""
    pairs = F.array_sort(F.collect_list(F.when(when, F.struct(key.alias("k"), value.alias("v")))))
    return F.transform(pairs, lambda p: p["v"])


def documents_from_cube(cube: DataFrame, by: Sequence[str], timestamp: str, *,
                        with_monthly: bool, summary_with_year: bool) -> DataFrame:
    """One analysis document per group of ``by`` from a trip cube; see ``year_analysis``."""
    summary = SummaryMeasures("_tips_u" in cube.columns, "_shared" in cube.columns)
    pattern = PatternMeasures()
    keys = list(by)
    sets = [keys, keys + [PICKUP_HOUR], keys + [PICKUP_DOW]] + ([keys + [PICKUP_MONTH]] if with_monthly else [])
    groups = keys + [PICKUP_HOUR, PICKUP_DOW] + ([PICKUP_MONTH] if with_monthly else [])
    present = [c for c in COUNT_PARTS + SUM_PARTS if c in cube.columns]
    agg = cube.groupingSets(sets, *groups).agg(
        *[F.sum(c).alias(c) for c in present],
        F.grouping(PICKUP_HOUR).alias("_g_hour"),
        F.grouping(PICKUP_DOW).alias("_g_dow"),
        *([F.grouping(PICKUP_MONTH).alias("_g_month")] if with_monthly else []),
    ).where(F.col("_n") > 0)
    g_month = F.col("_g_month") if with_monthly else F.lit(1)
    finished = agg.select(
        *groups,
        ((F.col("_g_hour") == 1) & (F.col("_g_dow") == 1) & (g_month == 1)).alias("_is_summary"),
        (F.col("_g_hour") == 0).alias("_is_hour"),
        (F.col("_g_dow") == 0).alias("_is_dow"),
        (g_month == 0).alias("_is_month"),
        *summary.finish(),
    )
    summary_fields = [F.col(n) for n in summary.names]
    if summary_with_year:
        summary_fields.append(F.col(keys[0]).alias("year"))
    hourly = F.struct(F.col(PICKUP_HOUR).alias("hour"), *[F.col(n) for n in pattern.names])
    weekday = F.struct(F.col(PICKUP_DOW).alias("day_of_week"), day_name(PICKUP_DOW).alias("day_name"),
                       *[F.col(n) for n in pattern.names])
    sections = [
        F.first(F.when(F.col("_is_summary"), F.struct(*summary_fields)), ignorenulls=True).alias("summary"),
    ]
    if with_monthly:
        monthly = F.struct(F.col(keys[0]).alias("year"), F.col(PICKUP_MONTH).alias("month"),
                           *[F.col(n) for n in summary.names])
        sections.append(_sorted_structs(F.col(PICKUP_MONTH), monthly, F.col("_is_month")).alias("monthly_metrics"))
    sections.append(_sorted_structs(F.col(PICKUP_HOUR), hourly, F.col("_is_hour")).alias("hourly_patterns"))
    sections.append(_sorted_structs(F.col(PICKUP_DOW), weekday, F.col("_is_dow")).alias("day_of_week_patterns"))
    docs = finished.groupBy(*keys).agg(*sections)
    return docs.select(*[F.col(k).alias(output_name(k)) for k in keys],
                       F.lit(timestamp).alias("timestamp"), *[s for s in docs.columns if s not in keys])


def year_documents_from_cube(cube: DataFrame, timestamp: str) -> DataFrame:
    return documents_from_cube(cube, (SRC_YEAR,), timestamp, with_monthly=True, summary_with_year=True)


def month_documents_from_cube(cube: DataFrame, timestamp: str) -> DataFrame:
    return documents_from_cube(cube, (SRC_YEAR, SRC_MONTH), timestamp, with_monthly=False,
                               summary_with_year=False)


def year_analysis(trips: DataFrame, timestamp: str) -> DataFrame:
    """Year documents: ``year``, ``timestamp``, ``summary`` (with ``year``), ``monthly_metrics``,
    ``hourly_patterns`` and ``day_of_week_patterns``, for every source year at once.

    ``trips`` may be raw or clean: only rows that pass the validity rules count,
    and the rules are applied as a filter first so that they reach the scan.
    """
    return year_documents_from_cube(trip_cube(trips.where(is_valid_trip())), timestamp)


def month_analysis(trips: DataFrame, timestamp: str) -> DataFrame:
    """Month documents: ``year``, ``month``, ``timestamp``, ``summary`` (no ``year``),
    ``hourly_patterns`` and ``day_of_week_patterns``, for every source month at once."""
    return month_documents_from_cube(trip_cube(trips.where(is_valid_trip())), timestamp)


def analysis_index(yearly: DataFrame, timestamp: str) -> DataFrame:
    """Index of analysed years from per-year summaries (one row with a ``year`` column each).

    Always one row: ``total_years``, ``years_analyzed`` ascending and
    ``yearly_summaries`` ascending by year, each summary keeping its fields.
    """
    fields = [F.col(c) for c in yearly.columns]
    entries = F.array_sort(F.collect_list(F.struct(F.col("year").alias("k"), F.struct(*fields).alias("v"))))
    return yearly.agg(
        F.lit(timestamp).alias("timestamp"),
        F.count(F.lit(1)).alias("total_years"),
        F.array_sort(F.collect_list(F.col("year").cast("int"))).alias("years_analyzed"),
        F.transform(entries, lambda p: p["v"]).alias("yearly_summaries"),
    )
