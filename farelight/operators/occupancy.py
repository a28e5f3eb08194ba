"""Trips under way at the same moment.

Every trip adds one at its pickup and takes one away at its dropoff.  A zone's
events are cut into clock hours, each summed by a task of its own; what the
hours before leave over comes from a running sum of one row per hour.  So no
task sorts the events of a whole zone, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelight.functions.calendar import hour_start
from farelight.schema import DROPOFF, PICKUP, PICKUP_ZONE


def trips_under_way(clean: DataFrame) -> DataFrame:
    """The most trips under way at one moment, per pickup zone and day, and the day's first such moment.

    A trip counts from its pickup until just before its dropoff, for the zone
    of its pickup, on every day that it touches.  Days on which none is under
    way have no row.
    """
    first_midnight = F.date_add(F.to_date(PICKUP), 1)
    last_midnight = F.to_date(F.col(DROPOFF) - F.expr("INTERVAL '0.000001' SECOND"))
    midnights = F.when(first_midnight <= last_midnight, F.sequence(first_midnight, last_midnight)).otherwise(F.array().cast("array<date>"))
    event = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    # A midnight changes nothing, but is a moment of the new day at which the trip is under way.
    events = F.concat(F.array(event(F.col(PICKUP), 1), event(F.col(DROPOFF), -1)),
                      F.transform(midnights, lambda day: event(day.cast("timestamp_ntz"), 0)))
    changes = clean.select(F.col(PICKUP_ZONE).alias("zone_id"), F.inline(events)).withColumn("hour", hour_start("at"))
    moments = changes.groupBy("zone_id", "hour", "at").agg(F.sum("change").alias("change"))

    earlier = Window.partitionBy("zone_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("zone_id", "hour").agg(F.sum("change").alias("change"))
    carried = hours.select("zone_id", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("zone_id", "hour").orderBy("at"))
    counts = moments.withColumn("so_far", so_far).join(carried, ["zone_id", "hour"]).withColumn("trips", F.col("so_far") + F.col("carried"))
    peak = F.min(F.struct((-F.col("trips")).alias("less"), "at")).alias("peak")
    return counts.where("trips > 0").groupBy("zone_id", F.to_date("hour").alias("day")).agg(peak).select(
        "zone_id", "day", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
