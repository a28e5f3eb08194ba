"""Forecast of trips per pickup zone and hour for the month after the last one.

Each zone has a level, its trips per day, which follows the months by
exponential smoothing.  How fast it follows is fitted for each zone: of several
rates the one that would have foretold its earlier months best.  Months are
compared after taking out the city's season.  The level is spread over the
hours of the week by the zone's own rhythm, which leans on the city's the more
the fewer trips the zone has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelight.schema import PERIOD_COLUMNS, PICKUP, PICKUP_ZONE

#: Weights of the newest month among which each zone's is chosen.
RATES = (0.05, 0.1, 0.2, 0.35, 0.5, 0.75)
#: Trips that the city's weekly rhythm counts for beside a zone's own.
PRIOR_TRIPS = 168


def _days(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def _hour_of_week(ts: Column | str) -> Column:
    return (F.dayofweek(ts) - 1) * 24 + F.hour(ts)


def _smoothed(per_day: Column, rate: float) -> Column:
    """Struct of the squared ``error`` of foretelling each month from those before, and the ``level`` after the last."""
    start = F.struct(F.lit(0.0).alias("error"), F.get(per_day, 0).alias("level"))
    step = lambda state, month: F.struct((state.error + (month - state.level) ** 2).alias("error"),
                                         (state.level + rate * (month - state.level)).alias("level"))
    return F.aggregate(per_day, start, step)


def demand_forecast(clean: DataFrame) -> DataFrame:
    """``expected_trips`` for each ``zone_id`` and ``hour_start`` of the month after the last source month.

    Every zone with a pickup has a row for every hour.  Pickups outside the
    source months (stray clocks) are left out.
    """
    period = F.make_date(*PERIOD_COLUMNS, F.lit(1))
    counts = clean.groupBy(F.col(PICKUP_ZONE).alias("zone_id"), F.trunc(PICKUP, "month").alias("month"), _hour_of_week(PICKUP).alias("hour_of_week"),
                           period.alias("period")).agg(F.count("*").alias("trips"))
    span = counts.agg(F.min("period").alias("first"), F.max("period").alias("last"))
    counts = counts.crossJoin(F.broadcast(span)).where("month between first and last")

    # The city's season: trips per day of each calendar month against the twelve months around it, where there are as many.
    months = counts.groupBy("month").agg((F.sum("trips") / F.first(_days(F.col("month")))).alias("city"))
    around = Window.partitionBy(F.lit(0)).orderBy("month").rowsBetween(-6, 5)
    against = F.when(F.count("*").over(around) == 12, F.col("city") / F.avg("city").over(around))
    season = months.withColumn("against", against).groupBy(F.month("month").alias("calendar_month")).agg(F.avg("against").alias("season"))

    zones = counts.groupBy("zone_id", "first", "last").agg(F.sum("trips").alias("zone_trips"))
    zone_months = counts.groupBy("zone_id", "month").agg(F.sum("trips").alias("trips"))
    every_month = zones.select("zone_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    adjusted = (every_month.join(zone_months, ["zone_id", "month"], "left").join(season, F.month("month") == F.col("calendar_month"), "left")
                .withColumn("per_day", F.coalesce(F.col("trips") / _days(F.col("month")) / F.coalesce("season", F.lit(1.0)), F.lit(0.0))))
    series = adjusted.groupBy("zone_id").agg(F.array_sort(F.collect_list(F.struct("month", "per_day"))).alias("months"))
    fits = F.array(*(_smoothed(F.col("months.per_day"), rate) for rate in RATES))
    levels = series.select("zone_id", F.array_min(fits).level.alias("level"))

    rhythm = counts.groupBy("zone_id", "hour_of_week").agg(F.sum("trips").alias("trips"))
    city = counts.groupBy("hour_of_week").agg(F.sum("trips").alias("trips"))
    city = city.select("hour_of_week", (F.col("trips") / F.sum("trips").over(Window.partitionBy(F.lit(0)))).alias("city_share"))
    after = F.add_months("last", 1)
    hours = zones.select("zone_id", "zone_trips", F.month(after).alias("calendar_month"), F.explode(F.sequence(
        after.cast("timestamp_ntz"), F.date_add(F.last_day(after), 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    hours = hours.withColumn("hour_of_week", _hour_of_week("hour_start"))
    share = (F.coalesce("trips", F.lit(0)) + PRIOR_TRIPS * F.coalesce("city_share", F.lit(0.0))) / (F.col("zone_trips") + PRIOR_TRIPS)
    expected = 7 * F.col("level") * F.coalesce("season", F.lit(1.0)) * share
    return (hours.join(levels, "zone_id").join(season, "calendar_month", "left").join(city, "hour_of_week", "left")
            .join(rhythm, ["zone_id", "hour_of_week"], "left").select("zone_id", "hour_start", expected.alias("expected_trips")))
