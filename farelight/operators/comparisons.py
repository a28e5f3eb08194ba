"""Comparisons of months, operators and zones, and the trips that were sent more than once.

Trips are aggregated to months, operators or pairs of zones before anything is
joined or ordered, so windows and joins only see calendar- and zone-sized rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelight.functions.rules import is_valid_trip
from farelight.operators.quality import quality_score
from farelight.schema import PERIOD_COLUMNS, RAW_TRIP_COLUMNS, SOURCE_FILE

FLOW_KEYS = ("year", "from_zone_id", "to_zone_id")


def quality_trend(raw: DataFrame) -> DataFrame:
    """Each source month's quality score and its change, in points, from the month before that has rows."""
    months = Window.orderBy(*PERIOD_COLUMNS)
    share = F.col("clean_records") / F.col("original_records")
    scores = quality_score(raw).withColumn("share", share).withColumn("before", F.lag("share").over(months))
    return scores.select(*PERIOD_COLUMNS, "quality_score_percent",
                         F.lag("quality_score_percent").over(months).alias("previous_score_percent"),
                         (100 * (F.col("share") - F.col("before"))).alias("change_points"),
                         F.coalesce(F.col("share") < F.col("before"), F.lit(False)).alias("dropped"))


def operator_scorecard(clean: DataFrame) -> DataFrame:
    """Trips, market share, revenue, the drivers' part and the median wait of each operator and source month.

    The wait runs from request to pickup in whole seconds; trips without a
    request, or picked up before it, have none.  The median is a wait that
    occurs: the smallest that at least half of them don't exceed.
    """
    seconds = F.unix_timestamp("pickup_datetime") - F.unix_timestamp("request_datetime")
    trips = clean.withColumn("wait", F.when(seconds >= 0, seconds))
    figures = trips.groupBy(*PERIOD_COLUMNS, F.col("hvfhs_license_num").alias("operator")).agg(
        F.count("*").alias("trips"), F.sum("base_passenger_fare").alias("revenue"), F.sum("driver_pay").alias("pay"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").alias("wait"))
    month = Window.partitionBy(*PERIOD_COLUMNS)
    return figures.select(*PERIOD_COLUMNS, "operator", "trips", (F.col("trips") / F.sum("trips").over(month)).alias("trip_share"),
                          "revenue", F.try_divide("pay", "revenue").alias("driver_pay_share"),
                          (F.col("wait") / 60).alias("median_wait_minutes"))


def _flows(clean: DataFrame) -> DataFrame:
    """Trips and sums for each year and pair of zones."""
    keys = (F.col(c).alias(name) for c, name in zip(("src_year", "PULocationID", "DOLocationID"), FLOW_KEYS))
    return clean.groupBy(*keys).agg(F.count("*").alias("trips"), F.sum("base_passenger_fare").alias("fares"),
                                    F.sum("trip_miles").alias("miles"), F.sum("trip_duration_minutes").alias("minutes"))


def zone_flows(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from each zone to each other one per year, and their share of those that leave it.

    Zones that ``zones`` lacks keep their trips and have no name.
    """
    names = lambda end: zones.select(F.col("zone_id").alias(f"{end}_zone_id"), F.col("zone_name").alias(f"{end}_zone"))
    leaving = F.sum("trips").over(Window.partitionBy("year", "from_zone_id"))
    flows = _flows(clean).withColumn("departure_share", F.col("trips") / leaving)
    return flows.join(names("from"), "from_zone_id", "left").join(names("to"), "to_zone_id", "left").select(
        *FLOW_KEYS, "from_zone", "to_zone", "trips", "departure_share", (F.col("fares") / F.col("trips")).alias("avg_fare"),
        (F.col("minutes") / F.col("trips")).alias("avg_duration"))


def zone_report(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips that start and end in each zone per year, the difference, and revenue and means of those that start there."""
    nothing = F.lit(0).cast("long")
    end = lambda zone, pickups, dropoffs, fares, miles: F.struct(
        F.col(zone).alias("zone_id"), pickups.alias("pickups"), dropoffs.alias("dropoffs"), fares.alias("fares"), miles.alias("miles"))
    trips, none = F.col("trips"), F.lit(None).cast("double")
    ends = _flows(clean).select("year", F.inline(F.array(end("from_zone_id", trips, nothing, F.col("fares"), F.col("miles")),
                                                         end("to_zone_id", nothing, trips, none, none))))
    totals = ends.groupBy("year", "zone_id").agg(*(F.sum(c).alias(c) for c in ("pickups", "dropoffs", "fares", "miles")))
    return totals.join(zones.select("zone_id", "zone_name", "district"), "zone_id", "left").select(
        "year", "zone_id", "zone_name", "district", "pickups", "dropoffs", (F.col("dropoffs") - F.col("pickups")).alias("net_flow"),
        F.coalesce("fares", F.lit(0.0)).alias("revenue"), F.try_divide("fares", "pickups").alias("avg_fare"),
        F.try_divide("miles", "pickups").alias("avg_distance"))


def resent_trips(raw: DataFrame) -> DataFrame:
    """Valid records of each source month that repeat an earlier one in all but their source, and the revenue they add.

    Of a set of copies, one in the earliest month is the original.  Copies are
    counted by month first, so a set has as many rows as months, however often
    its record was sent.
    """
    content = [c for c in RAW_TRIP_COLUMNS if c not in (*PERIOD_COLUMNS, SOURCE_FILE)]
    copies = raw.where(is_valid_trip()).groupBy(*content, *PERIOD_COLUMNS).agg(F.count("*").alias("n"))
    sets = copies.groupBy(*content).agg(F.sort_array(F.collect_list(F.struct(*PERIOD_COLUMNS, "n"))).alias("months"))
    months = sets.select("base_passenger_fare", F.posexplode("months").alias("place", "month")).select("base_passenger_fare", "place", "month.*")
    resent = F.col("n") - (F.col("place") == 0).cast("long")
    return months.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("n").alias("clean_records"), F.sum(resent).alias("resent_records"),
        F.sum(F.when(F.col("place") > 0, F.col("n")).otherwise(0)).alias("resent_from_earlier"),
        F.sum(resent * F.col("base_passenger_fare")).alias("resent_revenue"))
