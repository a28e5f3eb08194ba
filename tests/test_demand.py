"""Demand by zone, occupancy, fares and waits over made-up trips, against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelight.config import Workspace
from farelight.operators import cleaning, fares, forecast, occupancy
from farelight.plans import batch, refresh, waits
from farelight.sources import clean_store, document_store
from farelight.streaming import demand
from tests.rows import frame, row

START = dt.datetime(2024, 2, 27, 20)


def some_trips(pick: random.Random, count: int) -> list[dict]:
    """Trips over a few days, some of them long, some from or until midnight exactly."""
    trips = []
    for _ in range(count):
        begin = START + dt.timedelta(seconds=pick.randrange(4 * 86_400), microseconds=pick.choice([0, 0, 5]))
        if pick.random() < 0.2:
            begin = dt.datetime.combine(begin.date(), dt.time())
        end = begin + dt.timedelta(minutes=pick.choice([1, 20, 90, 1_500, 4_500]))
        if pick.random() < 0.2:
            end = dt.datetime.combine(end.date() + dt.timedelta(1), dt.time())
        trips.append(row(pickup_datetime=begin, dropoff_datetime=end, PULocationID=pick.choice([1, 1, 1, 2]), DOLocationID=pick.choice([1, 2, 3]),
                         base_passenger_fare=pick.choice([10.0, 11.5, 12.25, 14.0])))
    return trips


def test_most_trips_at_one_moment(spark):
    trips = some_trips(random.Random(2), 120)
    trips += trips[:10] + [row(PULocationID=7, pickup_datetime=START, dropoff_datetime=START + dt.timedelta(days=3))]
    expected = {}
    for zone in (1, 2, 7):
        own = [(t["pickup_datetime"], t["dropoff_datetime"]) for t in trips if t["PULocationID"] == zone]
        midnights = [dt.datetime.combine(START.date() + dt.timedelta(days), dt.time()) for days in range(12)]
        for at in sorted({begin for begin, _ in own} | set(midnights)):
            under_way = sum(begin <= at < end for begin, end in own)
            if under_way > expected.get((zone, at.date()), (0,))[0]:
                expected[zone, at.date()] = under_way, at
    got = {(r.zone_id, r.day): (r.peak_trips, r.peak_at) for r in occupancy.trips_under_way(cleaning.clean_trips(frame(spark, trips))).collect()}
    assert got == expected


def test_fares_far_from_their_route(spark):
    trips = some_trips(random.Random(4), 150)
    trips += [row(DOLocationID=3, base_passenger_fare=900.0), row(base_passenger_fare=0.0), row(PULocationID=50, DOLocationID=60, base_passenger_fare=13.0)]
    distinct = list({tuple(t.values()): t for t in trips}.values())
    level = [math.log1p(t["base_passenger_fare"]) for t in distinct]
    city = sum(level) / len(level)
    distances = []
    for i, trip in enumerate(distinct):
        others = [(t, x) for j, (t, x) in enumerate(zip(distinct, level)) if j != i and t["PULocationID"] == trip["PULocationID"]]
        zone = (sum(x for _, x in others) + 10 * city) / (len(others) + 10)
        route = [x for t, x in others if t["DOLocationID"] == trip["DOLocationID"]]
        distances.append(level[i] - (sum(route) + 10 * zone) / (len(route) + 10))
    usual = math.sqrt(sum(d * d for d in distances) / len(distances))
    expected = sorted((t["base_passenger_fare"], math.exp(x - d) - 1, d / usual) for t, x, d in zip(distinct, level, distances) if abs(d) > 4 * usual)
    resent = frame(spark, trips + [{**t, "src_month": 2, "source_file": "later"} for t in trips[:40]])
    got = sorted(tuple(r)[-3:] for r in fares.fare_outliers(resent).collect())
    assert [f for f, *_ in got] == [0.0, 900.0] and len(expected) == 2
    assert np.allclose(got, expected)
    assert fares.fare_outliers(frame(spark, [])).count() == 0


def test_waits_of_a_year_come_from_monthly_summaries(spark, workdir):
    pick, ws = random.Random(6), Workspace(workdir)
    pickup = dt.datetime(2024, 1, 7, 10)
    seconds = {month: [int(pick.expovariate(1 / 300)) for _ in range(3_000)] for month in (1, 2)}
    trips = lambda month: [row(src_month=month, request_datetime=pickup - dt.timedelta(seconds=s)) for s in seconds[month]]
    none = [row(request_datetime=None, PULocationID=3), row(request_datetime=pickup + dt.timedelta(seconds=1))]
    waits.store_wait_summaries(cleaning.clean_trips(frame(spark, trips(1)[:50] + trips(2) + none)), ws)
    waits.store_wait_summaries(cleaning.clean_trips(frame(spark, trips(1))), ws)  # the month again, now whole
    found, = waits.read_wait_percentiles(spark, ws).collect()
    every = np.sort(np.array(seconds[1] + seconds[2]) / 60)
    assert tuple(found)[:3] == (2024, 1, 6_000)
    for value, q in zip(tuple(found)[3:], waits.PERCENTILES.values()):
        assert (every < value).mean() <= q + 0.01 and (every <= value).mean() >= q - 0.01


def test_forecast_beats_the_same_hour_of_the_week_before(spark):
    random_numbers = np.random.default_rng(3)
    hours = np.arange(np.datetime64("2024-01-01T00"), np.datetime64("2024-08-01T00"))
    of_week = (hours.astype(int) + 96) % 168
    counts = {zone: random_numbers.poisson(level * (1 + np.sin(of_week / 168 * 2 * np.pi * 7) * 0.8)) for zone, level in ((1, 2.0), (2, 0.3), (3, 0.02))}
    counts[4] = np.where(hours < np.datetime64("2024-04-01T00"), 0, counts[1])  # a zone that opened later
    trips = [(zone, hour.item(), 2024, hour.item().month) for zone, numbers in counts.items() for hour, n in zip(hours, numbers) for _ in range(n)]
    known = [trip for trip in trips if trip[3] < 7] + [(1, dt.datetime(2001, 1, 1), 2024, 3)]
    clean = spark.createDataFrame(known, "PULocationID long, pickup_datetime timestamp_ntz, src_year int, src_month int")
    rows = forecast.demand_forecast(clean).collect()
    assert len(rows) == 4 * 31 * 24
    expected = {(r.zone_id, r.hour_start): r.expected_trips for r in rows}
    july = hours >= np.datetime64("2024-07-01T00")
    for zone, numbers in counts.items():
        actual, week_before = numbers[july], numbers[np.flatnonzero(july) - 168]
        ours = np.array([expected[zone, hour.item()] for hour in hours[july]])
        assert ((ours - actual) ** 2).mean() < 0.8 * ((week_before - actual) ** 2).mean()
        assert abs(ours.sum() - actual.sum()) < 0.25 * actual.sum() + 8


@pytest.mark.parametrize("seed, batch_size", [(1, 1), (2, 3)])
def test_streamed_demand_equals_a_batch_count(spark, workdir, seed, batch_size):
    trips = some_trips(random.Random(9), 60) + [row(trip_miles=0.0), row(base_passenger_fare=0.1)]
    trips += trips[:5]
    random.Random(seed).shuffle(trips)
    landing, ws = os.path.join(workdir, "landing"), Workspace(os.path.join(workdir, "ws"))
    for start in range(0, len(trips), 20):
        frame(spark, trips[start:start + 20]).coalesce(1).write.mode("append").parquet(landing)
        if start != 20:  # each start goes on where the last one ended
            demand.start_hourly_demand(spark, landing, ws, batch_size, every=None).awaitTermination()
    expected: dict = defaultdict(Counter)
    for trip in trips:
        if trip["trip_miles"]:
            hour = trip["pickup_datetime"].replace(minute=0, second=0, microsecond=0)
            expected[trip["PULocationID"], hour].update(trips=1, cents=round(trip["base_passenger_fare"] * 100))
    got = {(r.zone_id, r.hour_start): (r.trips, r.revenue) for r in demand.read_hourly_demand(spark, ws).collect()}
    assert got == {key: (sums["trips"], sums["cents"] / 100) for key, sums in expected.items()}


def test_refresh_reads_its_own_month_and_matches_a_full_rebuild(spark, workdir):
    ws, tables = Workspace(os.path.join(workdir, "ws")), os.path.join(workdir, "tables")
    months = {month: [row(src_month=month, trip_miles=float(i + 1)) for i in range(month)] for month in (1, 2, 3)}
    months[4] = [row(src_month=4, trip_miles=0.0)]
    every = [trip for trips in months.values() for trip in trips] + [row(src_year=2023, src_month=12)]
    frame(spark, every).write.parquet(f"{tables}/trip_records.parquet")
    refresh.refresh_months(frame(spark, [t for t in every if t["src_month"] != 3]), ws, "t")
    for _ in range(2):  # only the rows of the month are given, and a second run changes nothing
        published = sorted(map(tuple, refresh.refresh_months(frame(spark, months[3]), ws, "t").collect()))
        assert published == [("analysis-results/by-year/2024_analysis.json", "year", 6), ("analysis-results/index.json", "index", 7),
                             ("analysis-results/monthly/2024-03_analysis.json", "month", 3), ("quality-reports/fhvhv/2024-03.json", "quality", 3)]
    stored = lambda docs: {(r.doc_key, r.body) for r in docs.collect()}
    assert stored(document_store.published_documents(spark, ws.documents)) == stored(batch.publish_documents(spark, tables, "t", os.path.join(workdir, "full")))
    assert clean_store.scan_clean(spark, ws.clean).groupBy("src_month").count().where(F.col("src_month") == 3).first()[1] == 3
    assert [r.kind for r in refresh.monthly_refresh(spark, tables, 2024, 4, "t", ws.root).collect()] == ["year", "index", "quality"]
    assert refresh.monthly_refresh(spark, tables, 2020, 1, "t", ws.root).count() == 0
