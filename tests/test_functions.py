"""Rounding, calendar names and display formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelight.functions import (
    count_text, currency_text, day_name, distance_text, duration_text, fare_text, hour_text,
    percentage_text, round2,
)


def test_round2_rounds_the_binary_value_ties_to_even(spark):
    values = [2.675, 0.125, 2.665, 1.005, -2.675, 0.5, 12.345, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    expected = [round(v, 2) if v is not None and v == v else v for v in values]
    assert got[:-1] == expected[:-1]
    assert got[-1] != got[-1]


def test_day_names(spark):
    df = spark.range(0, 9).select(F.col("id").cast("int").alias("d"))
    names = [r[0] for r in df.select(day_name("d")).collect()]
    assert names == [None, "Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", None]


def test_pickup_weekday_is_sunday_first(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 10),)], "t timestamp_ntz")
    assert df.select(F.dayofweek("t")).first()[0] == 1


def test_display_formats(spark):
    df = spark.createDataFrame([(1234567, 1234.5, -1234.5, 3.2, 18.44, 7, 2.675)],
                               "n bigint, a double, b double, d double, m double, h int, t double")
    r = df.select(count_text("n"), currency_text("a"), currency_text("b"), fare_text("a"),
                  distance_text("d"), duration_text("m"), hour_text("h"), fare_text("t")).first()
    assert tuple(r) == ("1,234,567", "$1,234.50", "$-1,234.50", "$1234.50", "3.20 mi", "18.4 min",
                        "07:00", "$2.67")


def test_wall_clock_parts_ignore_the_session_time_zone(spark):
    from farelight.operators import cleaning
    from tests.rows import frame, row

    # 01:50 to 03:10 across a spring clock change is 80 minutes of wall-clock time
    trip = row(pickup_datetime=dt.datetime(2024, 3, 10, 1, 50), dropoff_datetime=dt.datetime(2024, 3, 10, 3, 10))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = cleaning.clean_trips(frame(spark, [trip])).select(
            "trip_duration_minutes", F.hour("pickup_datetime").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.trip_duration_minutes, r.h) == (80.0, 1)


def test_percentage_text(spark):
    df = spark.createDataFrame([(12.34,), (43.478,)], "p double")
    assert [r[0] for r in df.select(percentage_text("p")).collect()] == ["12.3%", "43.5%"]
