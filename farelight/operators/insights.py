"""Rollups of already rounded aggregates: headline figures, the flat monthly trend,
weekday revenue estimates, weekday against weekend, peak hours and year choices.

They take the outputs of ``farelight.operators.metrics`` (or the same rows
read back from stored documents) and reproduce the dashboard's arithmetic on
the rounded values, so they agree with what a reader of the documents sees.
All inputs are small (one row per year, hour or weekday); the operators are
still plain grouped aggregates so they run unchanged over any number of years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weekend as day_of_week numbers (1 = Sunday, 7 = Saturday).
WEEKEND_DAYS = (1, 7)
# The dashboard's own split, day_of_week above 5: really Friday and Saturday.
DASHBOARD_WEEKEND_DAYS = (6, 7)


def overall_kpis(yearly: DataFrame, by: Sequence[str] = (), years_column: str | None = None) -> DataFrame:
    """Total trips, total revenue, number of years and revenue per trip (0 with no trips).

    ``years_column`` names a column holding a stored year count to report
    instead of counting the rows.  With ``by`` the result has one row per
    group, so an absent input gives no row; without it, always one row.
    """
    years = F.first(years_column) if years_column else F.count(F.lit(1))
    aggs = [
        F.coalesce(F.sum("total_trips"), F.lit(0)).alias("total_trips"),
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        years.cast("bigint").alias("_years"),
    ]
    grouped = yearly.groupBy(*by).agg(*aggs) if by else yearly.agg(*aggs)
    trips, revenue = F.col("total_trips"), F.col("total_revenue")
    avg_fare = F.when(trips == 0, F.lit(0.0)).otherwise(F.try_divide(revenue, trips.cast("double")))
    return grouped.select(trips.cast("bigint").alias("total_trips"), revenue,
                          F.col("_years").alias("total_years"), avg_fare.alias("avg_fare"))


def flat_monthly_trend(yearly: DataFrame) -> DataFrame:
    """Twelve equal rows per year: trips = total / 12 truncated, revenue = total / 12 unrounded."""
    months = yearly.select("year", "total_trips", "total_revenue",
                           F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    year_month = F.when(F.col("year").isNotNull(),
                        F.format_string("%04d-%02d", F.col("year"), F.col("month")))
    return months.select(
        "year", "month",
        F.expr("total_trips div 12").cast("bigint").alias("trips"),
        (F.col("total_revenue") / F.lit(12.0)).alias("revenue"),
        year_month.alias("year_month"),
    )


def day_of_week_revenue(dow: DataFrame) -> DataFrame:
    """Adds ``total_revenue`` = trips x the rounded average fare (an estimate, not a true sum)."""
    return dow.withColumn("total_revenue", F.col("total_trips") * F.col("avg_fare"))


def weekday_vs_weekend(dow: DataFrame, by: Sequence[str] = ("year",),
                       weekend_days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    """Per group and day class: total trips and mean estimated revenue over the class's day rows."""
    day_class = F.when(F.col("day_of_week").isin(*weekend_days), F.lit("weekend")).otherwise(F.lit("weekday"))
    revenue = F.col("total_trips") * F.col("avg_fare")
    return (dow.groupBy(*by, day_class.alias("day_class"))
            .agg(F.sum("total_trips").cast("bigint").alias("total_trips"),
                 F.avg(revenue).alias("avg_daily_revenue")))


def peak_hours(hourly: DataFrame, by: Sequence[str] = ("year",), k: int = 5) -> DataFrame:
    """The ``k`` busiest hours per group, ranked by trips; the earlier hour wins a tie."""
    order = Window.partitionBy(*by).orderBy(F.col("total_trips").desc_nulls_last(),
                                            F.col("hour").asc_nulls_last())
    return (hourly.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(*by, "rank", "hour", "total_trips", "avg_fare"))


def busiest_hour(hourly: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """The busiest hour per group and its trips (the first row of ``peak_hours``)."""
    best = F.max_by(F.struct("hour", "total_trips"),
                    F.struct(F.col("total_trips"), -F.col("hour")))
    return (hourly.groupBy(*by).agg(best.alias("_best"))
            .select(*by, F.col("_best.hour").alias("hour"), F.col("_best.total_trips").alias("total_trips")))


def highest_fare_hour(hourly: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """The hour with the highest rounded average fare per group; the earlier hour wins a tie."""
    best = F.max_by(F.struct("hour", "avg_fare"), F.struct(F.col("avg_fare"), -F.col("hour")))
    return (hourly.where(F.col("avg_fare").isNotNull()).groupBy(*by).agg(best.alias("_best"))
            .select(*by, F.col("_best.hour").alias("hour"), F.col("_best.avg_fare").alias("avg_fare")))


def available_years(yearly: DataFrame) -> DataFrame:
    """Distinct non-null years ascending, the greatest marked ``is_default``.

    The years (one per analysed year, so bounded by the calendar) are gathered
    into one sorted array and exploded again.
    """
    years = yearly.where(F.col("year").isNotNull()).agg(
        F.array_sort(F.collect_set(F.col("year").cast("int"))).alias("_years"))
    return (years.select(F.posexplode("_years").alias("_pos", "year"), F.size("_years").alias("_n"))
            .select("year", (F.col("_pos") == F.col("_n") - 1).alias("is_default")))
