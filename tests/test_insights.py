"""Rollups of rounded aggregates: ties, the flat trend, weekend definitions and year choices."""

from __future__ import annotations

from farelight.operators import ingest, insights, reports


def _hourly(spark, rows):
    return spark.createDataFrame(rows, "year int, hour int, total_trips bigint, avg_fare double, avg_distance double")


def test_peak_hours_ties_rank_the_earlier_hour_first(spark):
    hourly = _hourly(spark, [(2024, 3, 10, 20.0, 1.0), (2024, 1, 10, 20.0, 1.0), (2024, 2, 5, 30.0, 1.0)])
    peaks = [(r.rank, r.hour) for r in insights.peak_hours(hourly, k=5).orderBy("rank").collect()]
    assert peaks == [(1, 1), (2, 3), (3, 2)]
    assert [tuple(r) for r in insights.busiest_hour(hourly).collect()] == [(2024, 1, 10)]
    fares = _hourly(spark, [(2024, 3, 10, 25.0, 1.0), (2024, 1, 9, 25.0, 1.0), (2024, 2, 9, None, 1.0)])
    assert [tuple(r) for r in insights.highest_fare_hour(fares).collect()] == [(2024, 1, 25.0)]


def test_flat_trend_spreads_a_year_evenly(spark):
    yearly = spark.createDataFrame([(2024, 23, 120.0)], "year int, total_trips bigint, total_revenue double")
    rows = insights.flat_monthly_trend(yearly).orderBy("month").collect()
    assert len(rows) == 12
    assert {(r.trips, r.revenue) for r in rows} == {(1, 10.0)}
    assert rows[0].year_month == "2024-01" and rows[11].year_month == "2024-12"


def test_weekend_definitions(spark):
    dow = spark.createDataFrame([(2024, d, 10 * d, 2.0) for d in range(1, 8)],
                                "year int, day_of_week int, total_trips bigint, avg_fare double")
    fixed = {r.day_class: (r.total_trips, r.avg_daily_revenue)
             for r in insights.weekday_vs_weekend(dow).collect()}
    assert fixed == {"weekend": (80, 80.0), "weekday": (200, 80.0)}
    as_dashboard = {r.day_class: (r.total_trips, r.avg_daily_revenue)
                    for r in insights.weekday_vs_weekend(dow, weekend_days=insights.DASHBOARD_WEEKEND_DAYS).collect()}
    assert as_dashboard == {"weekend": (130, 130.0), "weekday": (150, 60.0)}


def test_overall_kpis_ratio_of_totals(spark):
    yearly = spark.createDataFrame([(2023, 1, 10.0), (2024, 3, 10.0)],
                                   "year int, total_trips bigint, total_revenue double")
    r = insights.overall_kpis(yearly).first()
    assert (r.total_trips, r.total_revenue, r.total_years, r.avg_fare) == (4, 20.0, 2, 5.0)
    empty = yearly.where("false")
    assert tuple(insights.overall_kpis(empty).first()) == (0, 0.0, 0, 0.0)
    zero = spark.createDataFrame([(2024, 0, 0.0)], "year int, total_trips bigint, total_revenue double")
    assert insights.overall_kpis(zero).first().avg_fare == 0.0


def test_available_years_marks_the_latest(spark):
    yearly = spark.createDataFrame([(2023,), (2021,), (None,), (2023,)], "year int")
    assert [tuple(r) for r in insights.available_years(yearly).orderBy("year").collect()] == [
        (2021, False), (2023, True)]


def test_weekly_report_uses_rounded_fare(spark):
    dow = spark.createDataFrame([(2024, 1, "Domingo", 1000, 12.345, 3.2)],
                                "year int, day_of_week int, day_name string, total_trips bigint, "
                                "avg_fare double, avg_distance double")
    r = reports.weekly_report(dow).first()
    assert (r.total_trips, r.revenue, r.avg_fare, r.avg_distance) == ("1,000", "$12,345.00", "$12.35", "3.20 mi")


def test_landing_audit_states(spark):
    expected = ingest.expected_months(spark, ["fhvhv"], 2024, 2024).where("month <= 3")
    listing = spark.createDataFrame(
        [("raw-data/fhvhv/2024/01.parquet", 1_000_000), ("raw-data/fhvhv/2024/02.parquet", 999_999),
         ("raw-data/fhvhv/2024/3.parquet", 5_000_000)], "path string, length bigint")
    audit = {r.month: (r.state, r.needs_fetch) for r in ingest.landing_audit(expected, listing).collect()}
    assert audit == {1: ("valid", False), 2: ("too_small", True), 3: ("missing", True)}
    forced = {r.month: r.needs_fetch for r in ingest.landing_audit(expected, listing, force=True).collect()}
    assert forced == {1: True, 2: True, 3: True}
    batches = ingest.fetch_batches(ingest.landing_audit(expected, listing), batch_size=1).collect()
    assert [(r.month, r.position, r.batch) for r in batches] == [(2, 1, 1), (3, 2, 2)]


def test_run_summary(spark):
    status = spark.createDataFrame([(2024, 1, "success"), (2024, 3, "failed"), (2024, 2, "failed")],
                                   "src_year int, src_month int, status string")
    r = ingest.run_summary(status).first()
    assert (r.succeeded, r.failed, r.failed_months, r.total_expected, r.completed) == (
        1, 2, ["2024/02", "2024/03"], 3, False)


def test_landing_listing_from_files(spark, workdir):
    import os

    from farelight.sources.landing import list_landing

    for rel, size in (("raw-data/fhvhv/2024/01.parquet", 2048), ("raw-data/fhvhv/2024/02.parquet", 10)):
        path = os.path.join(workdir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"x" * size)
    listing = list_landing(spark, workdir)
    assert sorted((r.path, r.length) for r in listing.collect()) == [
        ("raw-data/fhvhv/2024/01.parquet", 2048), ("raw-data/fhvhv/2024/02.parquet", 10)]
    expected = ingest.expected_months(spark, ["fhvhv"], 2024, 2024).where("month <= 3")
    audit = {r.month: r.state for r in ingest.landing_audit(expected, listing, min_bytes=1000).collect()}
    assert audit == {1: "valid", 2: "too_small", 3: "missing"}
