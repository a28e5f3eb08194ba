"""Trips whose fare is far from what their route usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelight.functions.rules import is_valid_trip
from farelight.schema import DROPOFF_ZONE, FARE, PERIOD_COLUMNS, PICKUP_ZONE, RAW_TRIP_COLUMNS, SOURCE_FILE

ROUTE = (PICKUP_ZONE, DROPOFF_ZONE)
#: Trips that the zone's level counts for beside those of a route, and the city's beside those of a zone.
PRIOR_TRIPS = 10
#: Distance from the expected level, in usual distances, beyond which a fare stands out.
FAR = 4


def fare_outliers(raw: DataFrame) -> DataFrame:
    """Valid trips with a fare far from the one expected on their route, too high or too low.

    Fares are compared by the logarithm of one more than the fare.  A route's
    expected level leans on that of its pickup zone, and this on the city's,
    the more the fewer trips there are; the trip judged is left out of both.
    Records sent more than once count as one trip.

    An expected level is linear in the trip's own, so the usual distance
    follows from each route's sums, and the trips are read once more only to
    be judged.
    """
    content = [c for c in RAW_TRIP_COLUMNS if c not in (*PERIOD_COLUMNS, SOURCE_FILE)]
    trips = raw.where(is_valid_trip()).select(*content).distinct().withColumn("level", F.log1p(FARE))
    routes = trips.groupBy(*ROUTE).agg(F.count("*").alias("n"), F.sum("level").alias("total"), F.sum(F.col("level") ** 2).alias("squares"))
    zones = routes.groupBy(PICKUP_ZONE).agg(F.sum("n").alias("zone_n"), F.sum("total").alias("zone_total"))
    city = zones.agg((F.sum("zone_total") / F.sum("zone_n")).alias("city"))

    # level - expected = own * level - rest, the same two figures for all trips of a route.
    beside, zone_beside = F.col("n") - 1 + PRIOR_TRIPS, F.col("zone_n") - 1 + PRIOR_TRIPS
    own = 1 + 1 / beside + PRIOR_TRIPS / (beside * zone_beside)
    rest = (F.col("total") + PRIOR_TRIPS * (F.col("zone_total") + PRIOR_TRIPS * F.col("city")) / zone_beside) / beside
    expected = routes.join(zones, PICKUP_ZONE).crossJoin(city).withColumns({"own": own, "rest": rest})
    squared = F.col("own") ** 2 * F.col("squares") - 2 * F.col("own") * F.col("rest") * F.col("total") + F.col("n") * F.col("rest") ** 2
    usual = expected.agg(F.sqrt(F.greatest(F.sum(squared), F.lit(0.0)) / F.sum("n")).alias("usual"))
    distance = F.col("own") * F.col("level") - F.col("rest")
    judged = trips.join(expected.select(*ROUTE, "own", "rest"), list(ROUTE)).crossJoin(usual).withColumn("distance", distance)
    return judged.where(F.abs("distance") > FAR * F.col("usual")).select(
        "pickup_datetime", "dropoff_datetime", *ROUTE, FARE, F.expm1(F.col("level") - F.col("distance")).alias("expected_fare"),
        (F.col("distance") / F.col("usual")).alias("deviation"))
