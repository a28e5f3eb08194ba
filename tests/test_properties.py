"""Property tests: cleaning and rounding against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelight.functions import round2
from farelight.operators import cleaning, metrics
from tests.rows import frame, row

BASE_TIME = dt.datetime(2024, 5, 1, 8, 0, 0)

money = st.one_of(st.none(), st.just(math.nan), st.sampled_from([-5.0, 0.0, 0.01, 2.75, 12.5, 499.99, 500.0,
                                                               999.99, 1000.0]))
times = st.one_of(st.none(), st.integers(min_value=-600, max_value=7200))
flags = st.sampled_from(["Y", "N", "y", " ", None])


@st.composite
def raw_rows(draw):
    start = draw(times)
    length = draw(times)
    pickup = None if start is None else BASE_TIME + dt.timedelta(seconds=start, microseconds=draw(
        st.sampled_from([0, 250000, 999999])))
    dropoff = None if pickup is None or length is None else pickup + dt.timedelta(seconds=length)
    return row(pickup_datetime=pickup, dropoff_datetime=dropoff,
               PULocationID=draw(st.sampled_from([1, 132, None])),
               trip_miles=draw(money), base_passenger_fare=draw(money), tips=draw(money),
               tolls=draw(money), shared_request_flag=draw(flags))


def _valid(r: dict) -> bool:
    def ok(x):
        return x is not None and not math.isnan(x)
    return (r["pickup_datetime"] is not None and r["dropoff_datetime"] is not None
            and r["PULocationID"] is not None and r["DOLocationID"] is not None
            and r["pickup_datetime"] < r["dropoff_datetime"]
            and ok(r["trip_miles"]) and 0 < r["trip_miles"] < 500
            and ok(r["base_passenger_fare"]) and 0 <= r["base_passenger_fare"] < 1000)


def _fill(x):
    return 0.0 if x is None or math.isnan(x) else x


def _seconds(t: dt.datetime) -> int:
    return math.floor((t - dt.datetime(1970, 1, 1)).total_seconds())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw_rows(), min_size=1, max_size=25))
def test_cleaning_matches_plain_rules(spark, rows):
    got = cleaning.clean_trips(frame(spark, rows)).collect()
    kept = [r for r in rows if _valid(r)]
    assert len(got) == len(kept)
    expected = sorted(
        (round(r["base_passenger_fare"] + _fill(r["tolls"]) + 1.5 + 2.75 + 2.5 + _fill(r["tips"]), 9),
         (_seconds(r["dropoff_datetime"]) - _seconds(r["pickup_datetime"])) / 60,
         r["shared_request_flag"] == "Y")
        for r in kept)
    actual = sorted((round(g.total_amount, 9), g.trip_duration_minutes, g.shared_request_flag) for g in got)
    assert actual == expected
    if kept:
        s = metrics.trip_summary(cleaning.clean_trips(frame(spark, rows)), ()).first()
        assert s.total_trips == len(kept)
        mean_fare = sum(r["base_passenger_fare"] for r in kept) / len(kept)
        assert abs(s.avg_fare - mean_fare) <= 0.005 + 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=50))
def test_round2_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [round(v, 2) for v in values]
