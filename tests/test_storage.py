"""File round trips: the clean table, schema drift, documents and incremental resume."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farelight.config import Workspace
from farelight.operators import analysis, cleaning, metrics
from farelight.plans.batch import clean_periods
from farelight.sources import clean_store, document_store
from farelight.sources.raw import scan_raw
from farelight.streaming.incremental import incremental_clean
from tests.rows import frame, row


def _two_months(spark):
    jan = [row(), row(trip_miles=2.0)]
    feb = [row(src_month=2, pickup_datetime=dt.datetime(2024, 2, 3, 8), dropoff_datetime=dt.datetime(2024, 2, 3, 9))]
    return frame(spark, jan + feb)


def test_rerun_replaces_one_month_and_empties_it_when_all_rejected(spark, workdir):
    ws = Workspace(workdir)
    status = {(r.src_year, r.src_month): r.status for r in clean_periods(_two_months(spark), ws).collect()}
    assert status == {(2024, 1): "success", (2024, 2): "success"}
    assert clean_store.scan_clean(spark, ws.clean).count() == 3
    rerun = frame(spark, [row(trip_miles=3.0)])
    clean_periods(rerun, ws)
    months = {(r.src_month, r.trip_miles) for r in clean_store.scan_clean(spark, ws.clean).collect()}
    assert months == {(1, 3.0), (2, 5.0)}
    rejected = frame(spark, [row(trip_miles=0.0)])
    s = clean_periods(rejected, ws).first()
    assert (s.status, s.quality_score) == ("success", 0.0)
    assert clean_store.scan_clean_month(spark, ws.clean, 2024, 1).count() == 0
    assert clean_store.scan_clean_month(spark, ws.clean, 2024, 2).count() == 1


def test_month_without_raw_rows_fails_and_changes_nothing(spark, workdir):
    ws = Workspace(workdir)
    clean_periods(_two_months(spark), ws)
    expected = spark.createDataFrame([(2024, 1), (2024, 3)], "src_year int, src_month int")
    status = {r.src_month: (r.status, r.error is not None)
              for r in clean_periods(_two_months(spark).where("src_month = 1"), ws, expected).collect()}
    assert status == {1: ("success", False), 3: ("failed", True)}
    assert clean_store.scan_clean(spark, ws.clean).count() == 3


def test_drifted_files_read_together(spark, workdir):
    new = frame(spark, [row()])
    old = (frame(spark, [row(src_year=2020)])
           .withColumn("PULocationID", F.col("PULocationID").cast("int"))
           .withColumn("DOLocationID", F.col("DOLocationID").cast("int"))
           .withColumn("airport_fee", F.lit(None).cast("int"))
           .drop("tips", "shared_request_flag", "cbd_congestion_fee"))
    new.write.parquet(os.path.join(workdir, "new"))
    old.write.parquet(os.path.join(workdir, "old"))
    both = scan_raw(spark, [os.path.join(workdir, "old"), os.path.join(workdir, "new")])
    types = dict(both.dtypes)
    assert (types["PULocationID"], types["airport_fee"], types["tips"]) == ("bigint", "double", "double")
    rows = {r.src_year: (r.PULocationID, r.tips) for r in both.collect()}
    assert rows == {2020: (1, None), 2024: (1, 3.0)}


def test_documents_round_trip(spark, workdir):
    clean = cleaning.clean_trips(_two_months(spark))
    years = analysis.year_analysis(clean, "2024-06-01T00:00:00")
    months = analysis.month_analysis(clean, "2024-06-01T00:00:00")
    document_store.write_year_documents(years, workdir)
    document_store.write_month_documents(months, workdir)
    document_store.write_index_document(analysis.analysis_index(years.select("summary.*"), "t"), workdir)
    stored = document_store.published_documents(spark, workdir)
    current = document_store.current_documents(stored)
    kinds = sorted((r.doc_key, r.kind, r.parsed) for r in current.collect())
    assert kinds == [
        ("analysis-results/by-year/2024_analysis.json", "year", True),
        ("analysis-results/index.json", "index", True),
        ("analysis-results/monthly/2024-01_analysis.json", "month", True),
        ("analysis-results/monthly/2024-02_analysis.json", "month", True),
    ]
    doc = document_store.year_documents(current).first()
    flat = metrics.trip_summary(clean).first()
    assert doc.summary.total_trips == flat.total_trips == 3
    assert doc.summary.avg_fare == flat.avg_fare
    hours = [h.hour for h in doc.hourly_patterns]
    assert hours == sorted(hours)
    assert sum(m.total_trips for m in doc.monthly_metrics) == 3


def test_latest_version_wins_and_bad_bodies_are_absent(spark):
    # invented document versions for the test; the second index body is truncated on purpose
    t = dt.datetime
    docs = spark.createDataFrame([
        ("analysis-results/index.json", t(2024, 1, 1), '{"total_years": 1}'),
        ("analysis-results/index.json", t(2024, 2, 1), '{"total_years": 2'),
        ("analysis-results/by-year/2024_analysis.json", t(2024, 1, 1), '{"year": 2024}'),
        ("Analysis-results/by-year/2024_analysis.json", t(2024, 1, 1), '{"year": 2024}'),
    ], "doc_key string, written_at timestamp_ntz, body string")
    current = {r.doc_key: (r.kind, r.parsed, r.written_at.month)
               for r in document_store.current_documents(docs).collect()}
    assert current["analysis-results/index.json"] == ("index", False, 2)
    assert current["Analysis-results/by-year/2024_analysis.json"][0] == "other"
    assert document_store.index_document(document_store.current_documents(docs)).count() == 0


def test_incremental_resumes_without_repeating_files(spark, workdir):
    ws = Workspace(workdir)
    landing = os.path.join(workdir, "landing")

    def land(month: int, n: int):
        rows = [row(src_month=month, pickup_datetime=dt.datetime(2024, month, 3, 8),
                    dropoff_datetime=dt.datetime(2024, month, 3, 9), trip_miles=float(i + 1))
                for i in range(n)]
        (frame(spark, rows).drop("src_year", "src_month").coalesce(1).write
         .parquet(os.path.join(landing, "src_year=2024", f"src_month={month}")))

    for month in (1, 2, 3):
        land(month, month)
    first = incremental_clean(spark, landing, ws, batch_size=2)
    sizes = sorted(r[1] for r in first.batches.groupBy("batch_id").count().collect())
    assert sizes == [1, 2]
    assert first.rows.count() == 6
    land(4, 2)
    second = incremental_clean(spark, landing, ws, batch_size=2)
    new_files = second.batches.join(first.batches, ["batch_id", "file"], "left_anti").collect()
    assert [r.src_month for r in new_files] == [4]
    assert second.rows.count() == 8
    assert second.batches.where("status = 'success'").count() == 4


def test_scan_of_named_months_reads_only_their_files(spark, workdir):
    from farelight.sources.raw import monthly_file_path, scan_raw_months

    for month in (1, 2):
        (frame(spark, [row(src_month=month)]).drop("src_year", "src_month", "source_file")
         .coalesce(1).write.parquet(monthly_file_path(workdir, "fhvhv", 2024, month)))
    rows = scan_raw_months(spark, workdir, [(2024, 2)]).collect()
    assert [(r.src_year, r.src_month, r.source_file.endswith("2024/02.parquet")) for r in rows] == [
        (2024, 2, True)]


def test_backfill_isolates_a_missing_month(spark, workdir):
    from farelight.plans.batch import backfill
    from farelight.sources.raw import monthly_file_path

    raw_root = os.path.join(workdir, "raw")
    for month in (1, 3):
        (frame(spark, [row(src_month=month)]).drop("src_year", "src_month", "source_file")
         .coalesce(1).write.parquet(monthly_file_path(raw_root, "fhvhv", 2024, month)))
    ws_root = os.path.join(workdir, "ws")
    status = {r.src_month: r.status for r in backfill(spark, raw_root, ws_root, (2024, 1), (2024, 3)).collect()}
    assert status == {1: "success", 2: "failed", 3: "success"}
    months = sorted(r.src_month for r in clean_store.scan_clean(spark, Workspace(ws_root).clean).collect())
    assert months == [1, 3]


def test_rewrite_month_twice_gives_the_clean_trips(spark, workdir):
    from farelight.plans import batch, trips
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    direct = trips.clean_trips(spark, folder)
    expected = sorted(map(tuple, direct.collect()), key=repr)
    for _ in range(2):
        table = batch.rewrite_clean_month(spark, folder, 2024, 1, workspace=workdir)
        assert sorted(map(tuple, table.collect()), key=repr) == expected


def test_clean_month_publishes_its_quality_report(spark, workdir):
    from farelight.plans import batch
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    run = batch.run_clean_month(spark, folder, 2024, 3, workspace=workdir, generated_at="2025-01-01T00:00:00")
    status = run.status.first()
    stored = document_store.quality_documents(document_store.current_documents(
        document_store.published_documents(spark, Workspace(workdir).documents))).collect()
    assert [(r.year, r.month) for r in stored] == [(2024, 3)]
    report = batch.monthly_quality_reports(spark, folder, "2025-01-01T00:00:00",
                                           os.path.join(workdir, "all")).where("src_month = 3 and src_year = 2024").first()
    assert stored[0].data_quality == report.data_quality and stored[0].statistics == report.statistics
    assert status.status == "success" and status.quality_score == report.data_quality.quality_score_percent
    assert run.rows.count() == report.data_quality.clean_records


def test_clean_month_without_raw_rows_fails_and_writes_nothing(spark, workdir):
    from farelight.plans import batch
    from tests.conftest import data_dir

    run = batch.run_clean_month(spark, data_dir("sf0.001"), 2019, 1, workspace=workdir)
    s = run.status.first()
    assert (s.status, s.quality_score) == ("failed", None) and s.error
    assert run.rows.count() == 0
    assert clean_store.scan_clean(spark, Workspace(workdir).clean).count() == 0


def test_monthly_files_of_two_schemas_are_read_in_two_scans(spark, workdir):
    from farelight.sources.raw import group_by_schema, monthly_file_path, scan_raw_months

    for month in (1, 2, 3):
        df = frame(spark, [row(src_month=month)]).drop("src_year", "src_month", "source_file")
        if month == 3:
            df = df.withColumn("PULocationID", F.col("PULocationID").cast("int")).drop("tips")
        df.coalesce(1).write.parquet(monthly_file_path(workdir, "fhvhv", 2024, month))
    paths = [monthly_file_path(workdir, "fhvhv", 2024, m) for m in (1, 2, 3)]
    assert [len(g) for g in group_by_schema(spark, paths)] == [2, 1]
    rows = {r.src_month: (r.PULocationID, r.tips) for r in scan_raw_months(spark, workdir, [(2024, m) for m in (1, 2, 3)]).collect()}
    assert rows == {1: (1, 3.0), 2: (1, 3.0), 3: (1, None)}


def test_stream_takes_files_of_an_older_schema(spark, workdir):
    ws = Workspace(workdir)
    landing = os.path.join(workdir, "landing")
    old = (frame(spark, [row(), row(trip_miles=2.0)]).drop("src_year", "src_month", "tips", "shared_request_flag")
           .withColumn("PULocationID", F.col("PULocationID").cast("int"))
           .withColumn("airport_fee", F.lit(None).cast("int")))
    old.coalesce(1).write.parquet(os.path.join(landing, "src_year=2020", "src_month=5"))
    run = incremental_clean(spark, landing, ws, batch_size=5)
    assert [r.status for r in run.batches.collect()] == ["success"]
    rows = run.rows.collect()
    assert len(rows) == 2 and {(r.src_year, r.src_month, r.tips, r.airport_fee) for r in rows} == {(2020, 5, 0.0, 0.0)}


def test_stream_stopped_between_batches_resumes_without_repeats(spark, workdir):
    import time

    from farelight.streaming.incremental import start_incremental_clean

    ws = Workspace(workdir)
    landing = os.path.join(workdir, "landing")
    for month in (1, 2, 3, 4):
        rows = [row(src_month=month, pickup_datetime=dt.datetime(2024, month, 3, 8),
                    dropoff_datetime=dt.datetime(2024, month, 3, 9))]
        (frame(spark, rows).drop("src_year", "src_month").coalesce(1).write
         .parquet(os.path.join(landing, "src_year=2024", f"src_month={month}")))
    query = start_incremental_clean(spark, landing, ws, batch_size=1, every="2 seconds")
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 0):
        time.sleep(0.5)
    query.stop()
    first = {r.file for r in incremental_clean(spark, landing, ws, batch_size=1).batches.collect()}
    run = incremental_clean(spark, landing, ws, batch_size=1)
    logged = [r.file for r in run.batches.collect()]
    assert len(logged) == len(set(logged)) == 4 and set(logged) == first
    assert sorted(r.src_month for r in run.rows.collect()) == [1, 2, 3, 4]
