"""Jobs over the raw trips of a source folder: cleaning, quality and analysis results.

Each job takes ``(spark, folder)`` plus optional parameters and returns a lazy
DataFrame; nothing is collected.  Quality results come from one conditional
aggregate over the raw rows; analysis results from one aggregate over the
clean rows.  Results are sorted by their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelight.config import now_iso
from farelight.operators import analysis, breaks, cleaning, comparisons, fares, forecast, insights, metrics, occupancy, quality
from farelight.operators.metrics import SummaryMeasures
from farelight.plans import tables
from farelight.schema import PERIOD_COLUMNS, RAW_TRIP_COLUMNS, SRC_YEAR
from farelight.sources.raw import SHARED_MARKER, TIPS_MARKER

BY_YEAR = (SRC_YEAR,)


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips, normalised: zero-filled charges, boolean flags, duration and total amount."""
    return cleaning.clean_trips(tables.trip_records(spark, folder))


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips that fail validation, with the first rule each breaks."""
    return cleaning.rejected_trips(tables.trip_records(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each validation step, per source month."""
    return quality.cleaning_funnel(tables.trip_records(spark, folder)).orderBy(*PERIOD_COLUMNS)


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw rows that survive cleaning, per source month."""
    return quality.quality_score(tables.trip_records(spark, folder)).orderBy(*PERIOD_COLUMNS)


def quality_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each source month's clean rows, zero when none survives."""
    return quality.quality_statistics(tables.trip_records(spark, folder)).orderBy(*PERIOD_COLUMNS)


def scan_raw_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Older export and current feed in one table with the canonical trip types."""
    return tables.full_history(spark, folder).select(*RAW_TRIP_COLUMNS)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_trips(tables.trip_records(spark, folder))


def trip_summary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Summary measures of each source year's clean trips."""
    return metrics.trip_summary(_clean(spark, folder), BY_YEAR).orderBy("year")


def trip_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Summary measures of each source month's clean trips."""
    return metrics.trip_summary(_clean(spark, folder), PERIOD_COLUMNS).orderBy("year", "month")


def trip_summary_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Summary measures over all clean trips at once (not combined from rounded values)."""
    return metrics.trip_summary(_clean(spark, folder), ())


def legacy_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly summary of the older export; measures whose columns it lacks are left out."""
    clean = cleaning.clean_trips(tables.legacy_trips(spark, folder))
    summary = metrics.trip_summary(clean, BY_YEAR)
    return summary.select("year", *[c for c in summary.columns if c != "year"]).orderBy("year")


def conformed_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly summary over the older export and the current feed read together.

    A year whose rows all come from sources without tips or shared flags gets
    null for those measures; in other years such rows count as 0 and not shared.
    """
    clean = cleaning.clean_trips(tables.full_history(spark, folder, mark_sources=True))
    measures = SummaryMeasures(True, True, TIPS_MARKER, SHARED_MARKER)
    return metrics.trip_summary(clean, BY_YEAR, measures).orderBy("year")


def monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Summary measures per source year and pickup month, all years in one job."""
    return metrics.monthly_metrics(_clean(spark, folder), BY_YEAR).orderBy("year", "month")


def hourly_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, average fare and distance per source year and pickup hour."""
    return metrics.hourly_patterns(_clean(spark, folder), BY_YEAR).orderBy("year", "hour")


def day_of_week_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, average fare and distance per source year and pickup weekday."""
    return metrics.day_of_week_patterns(_clean(spark, folder), BY_YEAR).orderBy("year", "day_of_week")


def hourly_patterns_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly patterns per source month."""
    return (metrics.hourly_patterns(_clean(spark, folder), PERIOD_COLUMNS)
            .orderBy("year", "month", "hour"))


def day_of_week_patterns_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday patterns per source month."""
    return (metrics.day_of_week_patterns(_clean(spark, folder), PERIOD_COLUMNS)
            .orderBy("year", "month", "day_of_week"))


def peak_hours_from_trips(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup hours of each source year."""
    hourly = metrics.hourly_patterns(_clean(spark, folder), BY_YEAR)
    return insights.peak_hours(hourly, ("year",), k).orderBy("year", "rank")


def weekday_vs_weekend_from_trips(spark: SparkSession, folder: str,
                                  weekend_days: Sequence[int] = insights.WEEKEND_DAYS) -> DataFrame:
    """Weekday against weekend per source year, from the weekday patterns' rounded fares."""
    dow = metrics.day_of_week_patterns(_clean(spark, folder), BY_YEAR)
    return insights.weekday_vs_weekend(dow, ("year",), weekend_days).orderBy("year", "day_class")


def overall_kpis_from_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All-years headline figures from fresh yearly summaries."""
    return insights.overall_kpis(metrics.trip_summary(_clean(spark, folder), BY_YEAR))


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of the quality score from month to month, to find months whose share of valid rows drops."""
    return comparisons.quality_trend(tables.trip_records(spark, folder)).orderBy(*PERIOD_COLUMNS)


def operator_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The operators compared by source month: market share, revenue, drivers' part and riders' wait."""
    return comparisons.operator_scorecard(_clean(spark, folder)).orderBy(*PERIOD_COLUMNS, "operator")


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Where riders go from each zone, per source year."""
    return comparisons.zone_flows(_clean(spark, folder), tables.zones(spark, folder)).orderBy(*comparisons.FLOW_KEYS)


def zone_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, imbalance and revenue of each named zone, per source year."""
    return comparisons.zone_report(_clean(spark, folder), tables.zones(spark, folder)).orderBy("year", "zone_id")


def resent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Records sent more than once, and the trips and revenue that they wrongly add to each source month."""
    return comparisons.resent_trips(tables.trip_records(spark, folder)).orderBy(*PERIOD_COLUMNS)


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """The most trips under way at the same moment, per pickup zone and day."""
    return occupancy.trips_under_way(_clean(spark, folder)).orderBy("zone_id", "day")


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose fare is far from what their route usually costs."""
    return fares.fare_outliers(tables.trip_records(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected trips per pickup zone and hour in the month after the last one."""
    return forecast.demand_forecast(_clean(spark, folder))


def demand_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a pickup zone's daily trips moved to a lasting new level."""
    return breaks.demand_breaks(_clean(spark, folder)).orderBy("zone_id", "break_day")


def year_analysis(spark: SparkSession, folder: str, generated_at: str | None = None) -> DataFrame:
    """Year analysis documents of every source year in one aggregation."""
    return analysis.year_analysis(tables.trip_records(spark, folder), generated_at or now_iso()).orderBy("year")


def month_analysis(spark: SparkSession, folder: str, generated_at: str | None = None) -> DataFrame:
    """Month analysis documents of every source month in one aggregation."""
    return analysis.month_analysis(tables.trip_records(spark, folder),
                                   generated_at or now_iso()).orderBy("year", "month")

