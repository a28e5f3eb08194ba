"""Comparisons of months, operators and zones over a few made-up trips, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from farelight.operators import cleaning, comparisons, ingest
from tests.rows import frame, row

ZONES = "zone_id long, zone_name string, district string"


def _at(minute, second=0):
    return dt.datetime(2024, 1, 7, 9, minute, second)


def test_quality_trend_skips_months_without_rows(spark):
    rows = [row(), row(trip_miles=0.0), row(src_month=4), row(src_month=5, tips=None), row(src_month=6, PULocationID=None)]
    got = [tuple(r) for r in comparisons.quality_trend(frame(spark, rows)).orderBy("src_month").collect()]
    assert got == [(2024, 1, 50.0, None, None, False), (2024, 4, 100.0, 50.0, 50.0, False),
                   (2024, 5, 100.0, 100.0, 0.0, False), (2024, 6, 0.0, 100.0, -100.0, True)]


def test_operator_scorecard(spark):
    rows = [row(request_datetime=_at(58)), row(request_datetime=_at(50)), row(request_datetime=_at(57, 30), driver_pay=None),
            row(request_datetime=dt.datetime(2024, 1, 7, 11)), row(hvfhs_license_num=None, base_passenger_fare=0.0)]
    got = [tuple(r)[2:] for r in comparisons.operator_scorecard(cleaning.clean_trips(frame(spark, rows))).orderBy("operator").collect()]
    assert got == [(None, 1, 0.2, 0.0, None, None), ("HV0003", 4, 0.8, 80.0, 45 / 80, 2.5)]


def test_zones_keep_trips_without_a_name(spark):
    clean = cleaning.clean_trips(frame(spark, [row(), row(base_passenger_fare=10.0), row(DOLocationID=1), row(PULocationID=9)]))
    zones = spark.createDataFrame([(1, "Quay", "North"), (2, None, "South")], ZONES)
    flows = [tuple(r) for r in comparisons.zone_flows(clean, zones).orderBy(*comparisons.FLOW_KEYS).collect()]
    assert flows == [(2024, 1, 1, "Quay", "Quay", 1, 1 / 3, 20.0, 30.0), (2024, 1, 2, "Quay", None, 2, 2 / 3, 15.0, 30.0),
                     (2024, 9, 2, None, None, 1, 1.0, 20.0, 30.0)]
    report = [tuple(r) for r in comparisons.zone_report(clean, zones).orderBy("zone_id").collect()]
    assert report == [(2024, 1, "Quay", "North", 3, 1, -2, 50.0, pytest.approx(50 / 3), 5.0),
                      (2024, 2, None, "South", 0, 3, 3, 0.0, None, None), (2024, 9, None, None, 1, 0, -1, 20.0, 20.0, 5.0)]


def test_resent_trips_keep_one_original(spark):
    nan = float("nan")
    rows = [row(), row(), row(src_month=2, source_file="b"), row(src_month=2, tips=nan), row(src_month=2, tips=nan),
            row(src_month=3, hvfhs_license_num="hv0003"), row(src_month=4, trip_miles=0.0)]
    got = [tuple(r)[1:] for r in comparisons.resent_trips(frame(spark, rows)).orderBy("src_month").collect()]
    assert got == [(1, 2, 1, 0, 20.0), (2, 3, 2, 1, 40.0), (3, 1, 0, 0, 0.0)]


def test_reconciliation_matches_both_ways(spark):
    listing = spark.createDataFrame([("raw-data/fhvhv/2024/01.parquet", 0, _at(1)), ("raw-data/fhvhv/2024/1.parquet", 5, _at(2))],
                                    "path string, length long, modified_at timestamp_ntz")
    rows = ingest.landing_reconciliation(ingest.expected_months(spark, ("fhvhv",), 2024, 2024), listing).collect()
    status = {r.path: (r.status, r.source_name, r.length) for r in rows}
    assert len(rows) == 13 and [s for s, _, _ in status.values()].count("missing") == 11
    assert status["raw-data/fhvhv/2024/01.parquet"] == ("landed", "fhvhv_tripdata_2024-01.parquet", 0)
    assert status["raw-data/fhvhv/2024/1.parquet"] == ("unexpected", None, 5)
