"""Formatted report tables of the dashboard: yearly, home page, hourly and weekday tables.

Values are formatted as text by JVM-side expressions (see
``farelight.functions.formats``); a null value gives a null cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelight.functions.formats import (
    count_text, currency_text, distance_text, duration_text, fare_text, hour_text,
)


def yearly_report(yearly: DataFrame) -> DataFrame:
    """Year, trips as a count, revenue and average fare as currency, distance in miles."""
    return yearly.select(
        "year",
        count_text("total_trips").alias("total_trips"),
        currency_text("total_revenue").alias("total_revenue"),
        currency_text("avg_fare").alias("avg_fare"),
        distance_text("avg_distance").alias("avg_distance"),
    )


def home_yearly_report(yearly: DataFrame) -> DataFrame:
    """The home page's per-year figures, with the average tip only where it is stored."""
    tips = fare_text("avg_tips") if "avg_tips" in yearly.columns else F.lit(None).cast("string")
    return yearly.select(
        "year",
        count_text("total_trips").alias("trips"),
        currency_text("total_revenue").alias("revenue"),
        fare_text("avg_fare").alias("avg_fare"),
        distance_text("avg_distance").alias("avg_distance"),
        duration_text("avg_duration").alias("avg_duration"),
        tips.alias("avg_tips"),
    )


def hourly_report(hourly: DataFrame) -> DataFrame:
    """Year, hour as ``HH:00``, trips as a count, fare and distance."""
    return hourly.select(
        "year",
        hour_text("hour").alias("hour"),
        count_text("total_trips").alias("total_trips"),
        fare_text("avg_fare").alias("avg_fare"),
        distance_text("avg_distance").alias("avg_distance"),
    )


def weekly_report(dow: DataFrame) -> DataFrame:
    """Weekday rows with the estimated revenue (trips x rounded fare) and the stored day names."""
    return dow.select(
        "year", "day_of_week", "day_name",
        count_text("total_trips").alias("total_trips"),
        currency_text(F.col("total_trips") * F.col("avg_fare")).alias("revenue"),
        currency_text("avg_fare").alias("avg_fare"),
        distance_text("avg_distance").alias("avg_distance"),
    )
