"""Days on which a zone's daily trips moved to a lasting new level.

Spark counts the trips of every zone and day; a task then cuts one zone's days,
a few thousand numbers at most, where the levels differ.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelight.schema import PERIOD_COLUMNS, PICKUP, PICKUP_ZONE

#: Days that a level must last.
LEAST_DAYS = 28


def level_shifts(daily: np.ndarray) -> list[int]:
    """Places where stretches after the first begin, if ``daily`` is cut into its most likely levels.

    The squared distances from the stretches' means, plus a price for each
    cut, are least.  The price follows from the changes from day to day, so
    noise alone doesn't pay for a cut.  Of equal sums, fewer and earlier cuts win.
    """
    days = len(daily)
    if days < 2 * LEAST_DAYS:
        return []
    noise = max(np.mean(np.diff(daily) ** 2.0) / 2, 1 / LEAST_DAYS)
    price, level = 3 * noise * np.log(days), daily - np.median(daily)  # smaller numbers lose less in sums of squares
    sums, squares = (np.concatenate([[0.0], np.cumsum(level**power)]) for power in (1.0, 2.0))
    lengths, equal_within = np.arange(LEAST_DAYS, days + 1), 1e-13 * (1 + squares[-1])
    # From the last start to the first: the number of cuts in the days from there on, the first cut, and what ending a stretch there adds.
    cuts, following, onward = np.zeros(days, int), np.full(days, days), np.full(days, np.inf)
    for start in range(days - LEAST_DAYS, -1, -1):
        least = squares[days] - squares[start] - (sums[days] - sums[start]) ** 2 / (days - start)
        ends = slice(start + LEAST_DAYS, days - LEAST_DAYS + 1)
        if ends.start < ends.stop:
            away = sums[ends] - sums[start]
            total = onward[ends] - squares[start] - away * away / lengths[:len(away)]
            if total.min() < least - equal_within:
                least = total.min()
                equal = np.flatnonzero(total <= least + equal_within) + ends.start
                following[start] = equal[np.argmin(cuts[equal])]
                cuts[start] = cuts[following[start]] + 1
        onward[start] = least + price + squares[start]
    found, at = [], following[0]
    while at < days:
        found.append(int(at))
        at = following[at]
    return found


def _zone_breaks(counts: pd.DataFrame) -> pd.DataFrame:
    daily = np.zeros(counts["days"].iloc[0])
    daily[counts["day"]] = counts["trips"]
    cuts = level_shifts(daily)
    means = [part.mean() for part in np.split(daily, cuts)]
    return pd.DataFrame({"zone_id": counts["zone_id"].iloc[0], "day": cuts, "trips_before": means[:-1], "trips_after": means[1:]})


def demand_breaks(clean: DataFrame) -> DataFrame:
    """``zone_id``, ``break_day`` and the mean daily trips of the stretches before and after it, ``trips_before`` and ``trips_after``.

    Days run from the first source month to the last; pickups outside (stray
    clocks) are left out, and days without trips count as 0.
    """
    period, pickup_day = F.make_date(*PERIOD_COLUMNS, F.lit(1)), F.to_date(PICKUP)
    counts = clean.groupBy(F.col(PICKUP_ZONE).alias("zone_id"), pickup_day.alias("date"), period.alias("period")).agg(F.count("*").alias("trips"))
    span = counts.agg(F.min("period").alias("first"), F.last_day(F.max("period")).alias("last"))
    days = counts.groupBy("zone_id", "date").agg(F.sum("trips").alias("trips")).crossJoin(F.broadcast(span)).where("date between first and last")
    series = days.select("zone_id", F.date_diff("date", "first").alias("day"), "trips", (F.date_diff("last", "first") + 1).alias("days"))
    # The counts are few, but each zone takes work, so they aren't gathered into one task.
    series = series.repartition(clean.sparkSession.sparkContext.defaultParallelism, "zone_id")
    found = series.groupBy("zone_id").applyInPandas(_zone_breaks, "zone_id long, day int, trips_before double, trips_after double")
    return found.crossJoin(F.broadcast(span)).select("zone_id", F.date_add("first", F.col("day")).alias("break_day"), "trips_before", "trips_after")
