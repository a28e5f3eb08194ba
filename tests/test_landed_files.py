"""Damaged, split and truncated monthly files; documents at their keys; strict reading of stored documents.

All files and documents are made up for the tests, the damaged ones on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from farelight.config import Workspace
from farelight.operators import analysis, cleaning, ingest
from farelight.plans import batch, dashboard
from farelight.sources import clean_store, document_store
from farelight.sources.raw import file_schemas, monthly_file_path
from farelight.streaming import incremental
from farelight.streaming.incremental import clean_landed, incremental_clean, with_period
from tests.rows import frame, row


def land(spark, folder: str, month: int, part: str, miles: list[float]) -> None:
    rows = [row(src_month=month, trip_miles=m, pickup_datetime=dt.datetime(2024, month, 3, 8),
                dropoff_datetime=dt.datetime(2024, month, 3, 9)) for m in miles]
    frame(spark, rows).drop("src_year", "src_month").coalesce(1).write.parquet(
        os.path.join(folder, "src_year=2024", f"src_month={month}", part))


def write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_a_damaged_file_leaves_good_months_clean_and_is_named(spark, workdir):
    landing, ws = os.path.join(workdir, "landing"), Workspace(os.path.join(workdir, "ws"))
    for month in (1, 2, 3):
        land(spark, landing, month, "a", [1.0, 2.0])
    write_text(os.path.join(landing, "src_year=2024", "src_month=4", "bad.parquet"), "not a parquet file")
    write_text(os.path.join(landing, "src_year=2024", "src_month=5", "cut.parquet"), "PAR1")
    run = incremental_clean(spark, landing, ws, batch_size=5, min_bytes=10)
    logged = {os.path.basename(r.file) if r.src_month > 3 else r.src_month: r.status for r in run.batches.collect()}
    assert logged == {1: "success", 2: "success", 3: "success", "bad.parquet": "failed", "cut.parquet": "too_small"}
    assert run.rows.count() == 6
    assert incremental_clean(spark, landing, ws, min_bytes=10).batches.count() == 5


def test_a_month_in_two_batches_keeps_every_row(spark, workdir):
    landing, ws = os.path.join(workdir, "landing"), Workspace(os.path.join(workdir, "ws"))
    land(spark, landing, 1, "a", [1.0, 2.0])
    land(spark, landing, 1, "b", [3.0, 4.0, 5.0])
    run = incremental_clean(spark, landing, ws, batch_size=1)
    assert run.batches.select("batch_id").distinct().count() == 2
    assert sorted(r.trip_miles for r in run.rows.collect()) == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_landed_files_are_opened_once_for_their_schema(spark, workdir, monkeypatch):
    landing, ws, opened = os.path.join(workdir, "landing"), Workspace(os.path.join(workdir, "ws")), []

    def noting(session, paths):
        opened.extend(paths)
        return file_schemas(session, paths)

    monkeypatch.setattr(incremental, "file_schemas", noting)
    for part in range(3):
        land(spark, landing, 1, f"part{part}", [part + 1.0])
    assert incremental_clean(spark, landing, ws, batch_size=2).rows.count() == 3
    assert len(opened) == len(set(opened)) == 3


def test_later_files_of_a_month_are_added_without_reading_the_earlier_ones(spark, workdir):
    landing, ws = os.path.join(workdir, "landing"), Workspace(os.path.join(workdir, "ws"))
    for part in range(4):
        land(spark, landing, 1, f"part{part}", [part + 1.0, 600.0])
    incremental_clean(spark, landing, ws, batch_size=2)
    month = os.path.join(landing, "src_year=2024", "src_month=1")
    for folder, _, names in os.walk(month):  # what was cleaned already can no longer be read
        for name in names:
            write_text(os.path.join(folder, name), "damaged on purpose")
    land(spark, landing, 1, "part9", [9.0])
    run = incremental_clean(spark, landing, ws, batch_size=2)
    assert sorted(r.trip_miles for r in run.rows.collect()) == [1.0, 2.0, 3.0, 4.0, 9.0]
    assert run.batches.where("status = 'success'").count() == 5
    report = document_store.quality_documents(document_store.current_documents(document_store.published_documents(spark, ws.documents))).first()
    assert (report.data_quality.original_records, report.data_quality.clean_records) == (9, 5)


def test_a_batch_that_comes_again_adds_nothing(spark, workdir):
    landing, ws = os.path.join(workdir, "landing"), Workspace(os.path.join(workdir, "ws"))
    clean_store.write_clean(cleaning.clean_trips(frame(spark, [row(trip_miles=99.0)])), ws.clean)  # an earlier run's rows
    for part in ("a", "b"):
        land(spark, landing, 1, part, [1.0, 2.0] if part == "a" else [3.0])
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).where(F.col("path").contains(f"/{part}/"))
        for _ in range(3):
            assert [r[3] for r in clean_landed(spark, ws, with_period(files), 0, "t")] == ["success"]
        expected = [1.0, 2.0] if part == "a" else [1.0, 2.0, 3.0]
        assert sorted(r.trip_miles for r in clean_store.scan_clean(spark, ws.clean).collect()) == expected


def test_a_month_is_written_by_as_many_tasks_as_read_it(spark, workdir):
    rows = frame(spark, [row(trip_miles=float(i)) for i in range(1, 10)]).repartition(3)
    clean_store.write_clean(cleaning.clean_trips(rows), workdir)
    month = os.path.join(workdir, "src_year=2024", "src_month=1")
    assert len([name for name in os.listdir(month) if name.endswith(".parquet")]) == 3


def test_backfill_reports_missing_and_damaged_months(spark, workdir):
    raw, ws = os.path.join(workdir, "raw"), os.path.join(workdir, "ws")
    for month in (1, 4):
        frame(spark, [row(src_month=month)]).drop("src_year", "src_month", "source_file").write.parquet(
            monthly_file_path(raw, "fhvhv", 2024, month))
    write_text(monthly_file_path(raw, "fhvhv", 2024, 2), "not a parquet file")
    status = {r.src_month: (r.status, bool(r.error)) for r in batch.backfill(spark, raw, ws, (2024, 1), (2024, 4)).collect()}
    assert status == {1: ("success", False), 2: ("failed", True), 3: ("failed", True), 4: ("success", False)}


def test_scans_clean_only_the_months_they_need(spark, workdir):
    tables, ws = os.path.join(workdir, "tables"), os.path.join(workdir, "ws")
    frame(spark, [row(src_month=m) for m in (1, 2, 3)] + [row(src_year=2023)]).write.parquet(f"{tables}/trip_records.parquet")
    months = lambda: sorted((r.src_year, r.src_month) for r in clean_store.scan_clean(spark, Workspace(ws).clean).collect())
    assert batch.scan_clean_month(spark, tables, 2024, 2, ws).count() == 1 and months() == [(2024, 2)]
    assert batch.scan_clean_year(spark, tables, 2024, ws).count() == 3
    assert months() == [(2024, 1), (2024, 2), (2024, 3)]


def test_documents_are_files_at_their_keys(spark, workdir):
    root = os.path.join(workdir, "with a blank")
    years = analysis.year_analysis(cleaning.clean_trips(frame(spark, [row(), row()])), "t1")
    for stamp in ("t1", "t2"):
        document_store.write_year_documents(years, root)
        document_store.write_index_document(analysis.analysis_index(years.select("summary.*"), stamp), root)
    with open(os.path.join(root, "analysis-results", "index.json"), encoding="utf-8") as file:
        assert json.load(file)["timestamp"] == "t2"
    with open(os.path.join(root, "analysis-results", "by-year", "2024_analysis.json"), encoding="utf-8") as file:
        assert json.load(file)["summary"]["total_trips"] == 2
    keys = sorted(r.doc_key for r in document_store.published_documents(spark, root).collect())
    assert keys == ["analysis-results/by-year/2024_analysis.json", "analysis-results/index.json"]


@pytest.mark.parametrize("body, whole", [
    ('{"a":1}', True), (' {"a":[{}]}\n', True), ('{"a":1}{"b":2}', False), ('{"a":1} x }', False), ('{"a":1},{"b":2}', False),
    ("{'a':1}", False), ('{"a":{"b":[\'x\']}}', False), ('{"a":1,"a":2}', True), ('{"a":"it\'s"}', True), ('{"a":NaN}', False),
    ('{"a":1},0] }', False), ('{"a":1', False), ("[1]", False), ("", False), (None, False),
])
def test_a_body_is_one_object_and_nothing_else(spark, body, whole):
    docs = spark.createDataFrame([(body,)], "body string")
    assert docs.select(document_store.is_json_object("body")).first()[0] is whole


def test_source_names_of_expected_months(spark):
    rows = ingest.expected_months(spark, start_year=2024, end_year=2024).orderBy("month").collect()
    assert rows[0].source_name == "fhvhv_tripdata_2024-01.parquet" and len(rows) == 12


SUMMARY = {"total_trips": 1200, "total_revenue": 24000.5, "avg_fare": 20.0, "avg_distance": 3.25, "avg_duration": 18.44}
YEAR = {"year": 2024, "timestamp": "t", "summary": {**SUMMARY, "year": 2024},
        "monthly_metrics": [{**SUMMARY, "month": 2, "year": 2024, "total_tips": 5.5, "avg_tips": 0.1}],
        "hourly_patterns": [{"hour": 7, "total_trips": 1200, "avg_fare": 20.0, "avg_distance": 3.25}],
        "day_of_week_patterns": [{"day_of_week": 1, "day_name": "Domingo", "total_trips": 700, "avg_fare": 20.0, "avg_distance": 3.0},
                                 {"day_of_week": 2, "day_name": 7, "total_trips": 500, "avg_fare": 20.0, "avg_distance": 3.5}]}
QUALITY = {"timestamp": 5, "data_quality": {"original_records": 10, "clean_records": 9, "removed_records": 1, "quality_score_percent": 90.0},
           "statistics": {"total_trips": 9, "avg_trip_miles": 2.5, "avg_trip_duration_min": 12.0, "avg_fare_usd": 11.0,
                          "avg_tips_usd": 1.5, "total_revenue_usd": 99.0}}


def store(spark, folder: str, documents: dict[str, dict]) -> str:
    rows = [(key, dt.datetime(2024, 1, 1), json.dumps(body)) for key, body in documents.items()]
    spark.createDataFrame(rows, "doc_key string, written_at timestamp_ntz, body string").write.parquet(f"{folder}/analysis_docs.parquet")
    return folder


def test_readers_and_reports_give_the_stored_values(spark, workdir):
    folder = store(spark, workdir, {
        "analysis-results/by-year/2024_analysis.json": YEAR, "quality-reports/fhvhv/2024-02.json": QUALITY,
        "analysis-results/index.json": {"total_years": 3, "years_analyzed": [2024], "yearly_summaries": [YEAR["summary"]]}})
    first = lambda query: query(spark, folder).first().asDict()
    assert SUMMARY.items() <= first(dashboard.read_index).items() and first(dashboard.read_index)["total_years"] == 3
    metrics = first(dashboard.read_year_monthly_metrics)
    assert {**SUMMARY, "year": 2024, "month": 2, "total_tips": 5.5, "avg_tips": 0.1, "shared_trips": None}.items() <= metrics.items()
    assert [r.day_name for r in dashboard.read_year_weekday_patterns(spark, folder).collect()] == ["Domingo", None]
    report = first(dashboard.read_quality_reports)
    assert report == {"dataset": "fhvhv", "year": 2024, "month": 2, "timestamp": None, **QUALITY["data_quality"], **QUALITY["statistics"]}
    assert tuple(dashboard.hourly_report(spark, folder).first())[-4:] == ("07:00", "1,200", "$20.00", "3.25 mi")
    assert {"1,200", "$24,000.50", "$20.00", "3.25 mi"} <= set(map(str, dashboard.yearly_report(spark, folder).first()))
    assert {"1,200", "$24,000.50", "$20.00", "3.25 mi", "18.4 min"} <= set(map(str, dashboard.home_yearly_report(spark, folder).first()))


def test_an_index_without_summaries_has_zero_totals(spark, workdir):
    folder = store(spark, workdir, {"analysis-results/index.json": {"total_years": 0, "years_analyzed": [], "yearly_summaries": []}})
    assert [tuple(r) for r in dashboard.overall_kpis(spark, folder).collect()] == [(0, 0.0, 0, 0.0)]
