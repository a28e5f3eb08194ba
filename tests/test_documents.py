"""Analysis documents equal the flat operators they are made of, at sf0.01."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelight.operators import analysis, cleaning, metrics, quality
from farelight.operators.cube import roll_up, trip_cube
from farelight.plans import tables
from farelight.schema import PERIOD_COLUMNS
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _raw(spark):
    return tables.trip_records(spark, data_dir("sf0.01"))


def _inline(docs, section, keys):
    return docs.select(*keys, F.inline(section)).collect()


def test_year_documents_equal_flat_results(spark):
    raw = _raw(spark)
    clean = cleaning.clean_trips(raw)
    docs = analysis.year_analysis(raw, "2025-01-01T00:00:00")
    assert docs.columns == ["year", "timestamp", "summary", "monthly_metrics", "hourly_patterns",
                            "day_of_week_patterns"]
    assert_same_rows(_inline(docs, "hourly_patterns", ["year"]), metrics.hourly_patterns(clean).collect())
    assert_same_rows(_inline(docs, "day_of_week_patterns", ["year"]),
                     metrics.day_of_week_patterns(clean).collect())
    monthly = docs.select(F.inline("monthly_metrics")).collect()
    assert_same_rows(monthly, metrics.monthly_metrics(clean).collect())
    summaries = docs.select("summary.*").collect()
    assert_same_rows(summaries, metrics.trip_summary(clean).collect())
    for row in docs.collect():
        hours = [h.hour for h in row.hourly_patterns]
        assert hours == sorted(hours)


def test_month_documents_equal_flat_results(spark):
    raw = _raw(spark)
    clean = cleaning.clean_trips(raw)
    docs = analysis.month_analysis(raw, "t")
    assert_same_rows(_inline(docs, "hourly_patterns", ["year", "month"]),
                     metrics.hourly_patterns(clean, PERIOD_COLUMNS).collect())
    assert_same_rows(_inline(docs, "day_of_week_patterns", ["year", "month"]),
                     metrics.day_of_week_patterns(clean, PERIOD_COLUMNS).collect())
    flat = metrics.trip_summary(clean, PERIOD_COLUMNS)
    assert_same_rows(docs.select("summary.*", "year", "month").collect(), flat.collect())


def test_quality_from_cube_equals_direct(spark):
    raw = _raw(spark)
    from_cube = quality.quality_report_from(roll_up(trip_cube(raw), PERIOD_COLUMNS), "t")
    direct = quality.quality_report(raw, "t")
    assert from_cube.exceptAll(direct).count() == 0 and direct.exceptAll(from_cube).count() == 0


def test_index_lists_every_year_with_clean_rows(spark):
    clean = cleaning.clean_trips(_raw(spark))
    index = analysis.analysis_index(metrics.trip_summary(clean), "t").first()
    assert index.total_years == len(index.years_analyzed) == len(index.yearly_summaries)
    assert index.years_analyzed == sorted(index.years_analyzed)
    assert [s.year for s in index.yearly_summaries] == index.years_analyzed


def test_dashboard_reads_published_documents(spark, workdir):
    from farelight.config import Workspace
    from farelight.operators import insights
    from farelight.plans import batch, dashboard
    from farelight.sources import document_store

    published = batch.publish_documents(spark, data_dir("sf0.001"), "2025-01-01T00:00:00", workdir)
    kinds = {r.kind for r in document_store.current_documents(published).collect()}
    assert kinds == {"year", "month", "index", "quality"}
    current = document_store.current_documents(
        document_store.published_documents(spark, Workspace(workdir).documents))
    assert current.where("not parsed").count() == 0
    from_docs = insights.overall_kpis(dashboard.index_summaries(current), by=("total_years",),
                                      years_column="total_years").first()
    from_trips = insights.overall_kpis(metrics.trip_summary(cleaning.clean_trips(
        tables.trip_records(spark, data_dir("sf0.001"))))).first()
    assert tuple(from_docs) == tuple(from_trips)
    hours = dashboard.year_section(dashboard.dashboard_year_documents(current), "hourly_patterns")
    flat = metrics.hourly_patterns(cleaning.clean_trips(tables.trip_records(spark, data_dir("sf0.001"))))
    assert_same_rows(hours.collect(), flat.collect())


def test_rebuilt_index_equals_a_plain_python_rebuild(spark):
    import json

    from farelight.plans import dashboard

    folder = data_dir("sf0.01")
    rebuilt = dashboard.rebuild_index(dashboard.current_versions(spark, folder)).first()
    latest = {}
    for r in tables.analysis_docs(spark, folder).collect():
        if r.doc_key not in latest or r.written_at > latest[r.doc_key].written_at:
            latest[r.doc_key] = r
    docs = []
    for key, r in latest.items():
        if not (key.startswith("analysis-results/by-year/") and key.endswith("_analysis.json")):
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        docs.append(body)
    docs.sort(key=lambda d: d["year"])
    assert rebuilt.total_years == len(docs)
    assert rebuilt.years_analyzed == [d["year"] for d in docs]
    for got, doc in zip(rebuilt.yearly_summaries, docs):
        assert got.total_trips == doc["summary"]["total_trips"]
        assert got.avg_tips == doc["summary"].get("avg_tips")


def test_quality_reports_flatten_to_score_and_statistics(spark):
    folder = data_dir("sf0.01")
    raw = tables.trip_records(spark, folder)
    reports = quality.quality_report(raw, "t").select("src_year", "src_month", "data_quality.*",
                                                      "statistics.*")
    score = quality.quality_score(raw)
    stats = quality.quality_statistics(raw)
    joined = score.join(stats, ["src_year", "src_month"])
    assert_same_rows(reports.collect(), joined.select(*reports.columns).collect())


def test_one_year_document_equals_that_year_of_all(spark, workdir):
    from farelight.plans import batch

    one = batch.analyze_year(spark, data_dir("sf0.01"), 2023, "t", workdir).collect()
    everything = analysis.year_analysis(_raw(spark), "t").where("year = 2023").collect()
    assert len(one) == 1 and one == everything
