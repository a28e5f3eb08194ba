"""Trip summaries and calendar patterns of clean trips.

``by`` lists grouping columns of the clean trips, usually ``src_year`` or
``src_year, src_month``; it replaces one job per period with one job over all
periods.  Period columns come out as ``year`` and ``month``.  Each operator is
a single ``groupBy``: a partial aggregate before the shuffle and a final one
after it, so only one row per group and task crosses the network.

Optional measures follow the columns present: ``total_tips`` and
``avg_tips`` need ``tips``, ``shared_trips`` and ``shared_trip_rate`` need
``shared_request_flag``.  A frame without them (an older export) simply has
no such output columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelight.functions.calendar import day_name, day_of_week, hour_of_day, month_of_year
from farelight.functions.rounding import (
    SECONDS_PER_MINUTE, exact_mean, exact_total, round2, scaled_units,
)
from farelight.schema import (
    DURATION, FARE, MILES, PICKUP, SHARED_FLAG, SHARED_MEASURES, SRC_MONTH, SRC_YEAR, SUMMARY_NAMES,
    TIPS, TIPS_MEASURES,
)

PERIOD_NAMES = {SRC_YEAR: "year", SRC_MONTH: "month"}


def output_name(column: str) -> str:
    """Name of a grouping column in results (``src_year`` becomes ``year``)."""
    return PERIOD_NAMES.get(column, column)


def renamed_keys(by: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(output_name(c)) for c in by]


@dataclass(frozen=True)
class SummaryMeasures:
    """The summary measures: trips, revenue, average fare, distance and duration, tips, shared rate.

    ``parts()`` are the aggregate expressions (exact integer sums and counts);
    ``finish()`` turns them into the rounded measures.  ``tips_marker`` and
    ``shared_marker`` name boolean columns telling whether a row's source had
    the column at all; a group without any such row gets null measures.
    """

    with_tips: bool = True
    with_shared: bool = True
    tips_marker: str | None = None
    shared_marker: str | None = None

    @classmethod
    def for_frame(cls, df: DataFrame, tips_marker: str | None = None,
                  shared_marker: str | None = None) -> "SummaryMeasures":
        return cls(TIPS in df.columns, SHARED_FLAG in df.columns,
                   tips_marker if tips_marker in df.columns else None,
                   shared_marker if shared_marker in df.columns else None)

    @property
    def names(self) -> tuple[str, ...]:
        skip = (() if self.with_tips else TIPS_MEASURES) + (() if self.with_shared else SHARED_MEASURES)
        return tuple(n for n in SUMMARY_NAMES if n not in skip)

    def parts(self) -> list[Column]:
        out = [
            F.count(F.lit(1)).alias("_n"),
            F.sum(scaled_units(FARE)).alias("_fare_u"),
            F.sum(scaled_units(MILES)).alias("_miles_u"),
            F.sum(scaled_units(DURATION, SECONDS_PER_MINUTE)).alias("_dur_s"),
        ]
        if self.with_tips:
            out.append(F.sum(scaled_units(TIPS)).alias("_tips_u"))
            if self.tips_marker:
                out.append(F.count_if(F.col(self.tips_marker)).alias("_tips_rows"))
        if self.with_shared:
            out.append(F.count_if(F.col(SHARED_FLAG)).alias("_shared"))
            if self.shared_marker:
                out.append(F.count_if(F.col(self.shared_marker)).alias("_shared_rows"))
        return out

    def finish(self) -> list[Column]:
        n = F.col("_n")
        values = {
            "total_trips": n,
            "total_revenue": round2(exact_total("_fare_u")),
            "avg_fare": round2(exact_mean("_fare_u", n)),
            "avg_distance": round2(exact_mean("_miles_u", n)),
            "avg_duration": round2(exact_mean("_dur_s", n, SECONDS_PER_MINUTE)),
        }
        if self.with_tips:
            has = (F.col("_tips_rows") > 0) if self.tips_marker else F.lit(True)
            values["total_tips"] = F.when(has, round2(exact_total("_tips_u")))
            values["avg_tips"] = F.when(has, round2(exact_mean("_tips_u", n)))
        if self.with_shared:
            has = (F.col("_shared_rows") > 0) if self.shared_marker else F.lit(True)
            rate = F.try_divide(F.col("_shared").cast("double"), n.cast("double")) * F.lit(100.0)
            values["shared_trips"] = F.when(has, F.col("_shared"))
            values["shared_trip_rate"] = F.when(has, round2(rate))
        return [values[name].alias(name) for name in self.names]


@dataclass(frozen=True)
class PatternMeasures:
    """Trips, average fare and average distance, as the hourly and weekday patterns report them."""

    names: tuple[str, ...] = ("total_trips", "avg_fare", "avg_distance")

    def parts(self) -> list[Column]:
        return [
            F.count(F.lit(1)).alias("_n"),
            F.sum(scaled_units(FARE)).alias("_fare_u"),
            F.sum(scaled_units(MILES)).alias("_miles_u"),
        ]

    def finish(self) -> list[Column]:
        n = F.col("_n")
        return [
            n.alias("total_trips"),
            round2(exact_mean("_fare_u", n)).alias("avg_fare"),
            round2(exact_mean("_miles_u", n)).alias("avg_distance"),
        ]


def optional_measures(df: DataFrame) -> tuple[str, ...]:
    """The optional summary measures a frame supports: tips measures need ``tips``, shared
    measures need ``shared_request_flag``."""
    m = SummaryMeasures.for_frame(df)
    return tuple(n for n in m.names if n in TIPS_MEASURES + SHARED_MEASURES)


def trip_summary(clean: DataFrame, by: Sequence[str] = (SRC_YEAR,),
                 measures: SummaryMeasures | None = None) -> DataFrame:
    """Summary measures per group of ``by`` (keys last); with no ``by``, one row over everything."""
    m = measures or SummaryMeasures.for_frame(clean)
    grouped = clean.groupBy(*by).agg(*m.parts()) if by else clean.agg(*m.parts())
    return grouped.select(*m.finish(), *renamed_keys(by))


def monthly_metrics(clean: DataFrame, by: Sequence[str] = (SRC_YEAR,)) -> DataFrame:
    """Summary measures per ``by`` and calendar month of pickup (a file's year, the pickup's month)."""
    m = SummaryMeasures.for_frame(clean)
    return (clean.groupBy(*by, month_of_year(PICKUP).alias("month")).agg(*m.parts())
            .select(*renamed_keys(by), "month", *m.finish()))


def hourly_patterns(clean: DataFrame, by: Sequence[str] = (SRC_YEAR,)) -> DataFrame:
    """Trips, average fare and distance per ``by`` and pickup hour 0-23; empty hours have no row."""
    m = PatternMeasures()
    return (clean.groupBy(*by, hour_of_day(PICKUP).alias("hour")).agg(*m.parts())
            .select(*renamed_keys(by), "hour", *m.finish()))


def day_of_week_patterns(clean: DataFrame, by: Sequence[str] = (SRC_YEAR,)) -> DataFrame:
    """Trips, average fare and distance per ``by`` and pickup weekday (1 = Sunday), with its name."""
    m = PatternMeasures()
    return (clean.groupBy(*by, day_of_week(PICKUP).alias("day_of_week")).agg(*m.parts())
            .select(*renamed_keys(by), "day_of_week", day_name("day_of_week").alias("day_name"),
                    *m.finish()))
