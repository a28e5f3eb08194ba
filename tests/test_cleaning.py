"""Cleaning rules on hand-made edge rows."""

from __future__ import annotations

import pytest

from farelight.operators import cleaning, metrics, quality
from farelight.schema import CLEAN_TRIP_SCHEMA
from tests.rows import edge_rows, frame, row


@pytest.fixture()
def raw(spark):
    return frame(spark, edge_rows())


def test_kept_rows_and_derived_values(raw):
    clean = cleaning.clean_trips(raw)
    rows = clean.collect()
    assert len(rows) == 10
    assert [f.name for f in clean.schema.fields] == CLEAN_TRIP_SCHEMA.fieldNames()
    minutes = sorted(r.trip_duration_minutes for r in rows)
    assert minutes == [0.0] + [30.0] * 9
    totals = sorted(round(r.total_amount, 2) for r in rows)
    assert totals == sorted([30.75, 1010.74, 10.75, 20.0, 27.75, 22.75, 30.75, 30.75, 30.75, 30.75])


def test_zero_fill_and_flags(raw):
    clean = cleaning.clean_trips(raw)
    filled = clean.where("bcf = 0.0 and driver_pay = 0.0").collect()
    assert len(filled) == 1 and filled[0].tips == 0.0 and filled[0].airport_fee == 0.0
    assert clean.where("tips = -5.0").count() == 1
    flagged = clean.where("shared_request_flag").collect()
    assert len(flagged) == 1
    f = flagged[0]
    assert (f.shared_match_flag, f.access_a_ride_flag, f.wav_request_flag, f.wav_match_flag) == (
        False, False, False, False)


def test_rejections_name_the_first_broken_rule(raw):
    rejected = cleaning.rejected_trips(raw)
    reasons = [r.reject_reason for r in rejected.collect()]
    assert sorted(reasons) == sorted(["critical_null"] * 4 + ["time_order"] * 2 + ["value_range"] * 7)
    both = frame(raw.sparkSession, [row(pickup_datetime=None, trip_miles=0.0)])
    assert cleaning.rejected_trips(both).first().reject_reason == "critical_null"


def test_funnel_and_quality(raw):
    funnel = quality.cleaning_funnel(raw).first()
    assert (funnel.original_records, funnel.after_null_check, funnel.after_time_check,
            funnel.after_range_check, funnel.clean_records) == (23, 19, 17, 10, 10)
    score = quality.quality_score(raw).first()
    assert (score.clean_records, score.removed_records, score.quality_score_percent) == (10, 13, 43.48)
    stats = quality.quality_statistics(raw).first()
    assert (stats.total_trips, stats.avg_trip_miles, stats.avg_trip_duration_min, stats.avg_fare_usd,
            stats.avg_tips_usd, stats.total_revenue_usd) == (10, 54.5, 27.0, 116.0, 1.6, 1159.99)


def test_summary_of_kept_rows(raw):
    s = metrics.trip_summary(cleaning.clean_trips(raw), ("src_year",)).first()
    assert (s.total_trips, s.total_revenue, s.avg_fare, s.avg_distance, s.avg_duration) == (
        10, 1159.99, 116.0, 54.5, 27.0)
    assert (s.total_tips, s.avg_tips, s.shared_trips, s.shared_trip_rate) == (16.0, 1.6, 1, 10.0)


def test_period_mismatch_keeps_file_year_and_pickup_month(raw):
    months = {(r.year, r.month): r.total_trips
              for r in metrics.monthly_metrics(cleaning.clean_trips(raw)).collect()}
    assert months == {(2024, 1): 9, (2024, 12): 1}


def test_all_rejected_month_reports_zeros(spark):
    raw = frame(spark, [row(trip_miles=0.0), row(base_passenger_fare=None)])
    stats = quality.quality_statistics(raw).first()
    assert tuple(stats)[2:] == (0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert quality.quality_score(raw).first().quality_score_percent == 0.0


def test_missing_optional_columns(spark):
    raw = frame(spark, [row(), row(tips=1.0)]).drop("tips", "shared_request_flag", "airport_fee")
    clean = cleaning.clean_trips(raw)
    assert clean.first().total_amount == pytest.approx(20.0 + 1.0 + 1.5 + 2.75)
    summary = metrics.trip_summary(clean, ("src_year",))
    assert summary.columns == ["total_trips", "total_revenue", "avg_fare", "avg_distance", "avg_duration",
                               "year"]


def test_results_do_not_depend_on_partitioning(spark, raw):
    one = metrics.hourly_patterns(cleaning.clean_trips(raw.coalesce(1))).collect()
    many = metrics.hourly_patterns(cleaning.clean_trips(raw.repartition(7))).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_overall_summary_of_no_rows(spark):
    empty = cleaning.clean_trips(frame(spark, [row(trip_miles=0.0)]))
    s = metrics.trip_summary(empty, ()).first()
    assert (s.total_trips, s.shared_trips) == (0, 0)
    assert all(v is None for v in (s.total_revenue, s.avg_fare, s.avg_distance, s.avg_duration,
                                   s.total_tips, s.avg_tips, s.shared_trip_rate))


def test_optional_measures_follow_columns(spark, raw):
    assert metrics.optional_measures(raw) == ("total_tips", "avg_tips", "shared_trips", "shared_trip_rate")
    assert metrics.optional_measures(raw.drop("tips")) == ("shared_trips", "shared_trip_rate")
    assert metrics.optional_measures(raw.drop("tips", "shared_request_flag")) == ()
