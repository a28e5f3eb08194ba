"""Dashboard jobs over stored result documents: readers, rollups and formatted tables.

The input is a document store (every stored version of every key).  The
current version of each key is picked by one aggregate, bodies are parsed with
the fixed document schemas, and sections are turned into rows with
``inline``.  "Dashboard years" are the years listed in the current index; each
is paired with the current version of its year document by key.  Stored
(already rounded) values are used as they are, as the dashboard does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.config import Workspace, now_iso
from farelight.operators import insights, reports, revisions
from farelight.plans import tables
from farelight.schema import SUMMARY_NAMES
from farelight.sources import document_store

SUMMARY_COLUMNS = (*SUMMARY_NAMES, "year")


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every stored document of ``folder``'s document store, kind and parse flag."""
    return document_store.current_documents(tables.analysis_docs(spark, folder))


def current_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every stored document, its kind and whether its body parses."""
    return current_versions(spark, folder).orderBy("doc_key")


def index_summaries(current: DataFrame) -> DataFrame:
    """One row per yearly summary of the current index, with the index's own ``total_years``."""
    index = document_store.index_document(current)
    return (index.select("total_years", F.explode("yearly_summaries").alias("s"))
            .select(*[F.col(f"s.{c}").alias(c) for c in SUMMARY_COLUMNS], "total_years"))


def dashboard_year_documents(current: DataFrame) -> DataFrame:
    """Current, parsed year documents of the years the index lists (one row per such year)."""
    listed = index_summaries(current).select(F.col("year").alias("key_year")).where(
        F.col("key_year").isNotNull()).distinct()
    docs = document_store.year_documents(current)
    return listed.join(docs, "key_year", "inner")


def year_section(docs: DataFrame, section: str) -> DataFrame:
    """One row per element of a section of year documents, with the key's ``year``."""
    return docs.select(F.col("key_year").alias("year"), F.explode(section).alias("e")).select("year", "e.*")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The current index as one row per yearly summary, values as stored."""
    return index_summaries(current_versions(spark, folder)).orderBy("year")


def _stored_years(spark: SparkSession, folder: str, year: int | None) -> DataFrame:
    docs = document_store.year_documents(current_versions(spark, folder))
    docs = docs.withColumn("year", F.coalesce(F.col("year"), F.col("key_year")))
    return docs.where(F.col("year") == F.lit(int(year))) if year is not None else docs


def read_year_monthly_metrics(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Monthly-metrics sections of the current year documents as rows."""
    docs = _stored_years(spark, folder, year)
    rows = docs.select(F.col("year").alias("_doc_year"), F.explode("monthly_metrics").alias("e"))
    return (rows.select(F.col("_doc_year").alias("year"), F.col("e.month").alias("month"),
                        *[F.col(f"e.{c}").alias(c) for c in SUMMARY_NAMES])
            .orderBy("year", "month"))


def read_year_hourly_patterns(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Hourly sections of the current year documents as rows."""
    docs = _stored_years(spark, folder, year)
    return (docs.select("year", F.explode("hourly_patterns").alias("e"))
            .select("year", "e.hour", "e.total_trips", "e.avg_fare", "e.avg_distance")
            .orderBy("year", "hour"))


def read_year_weekday_patterns(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Weekday sections of the current year documents as rows; day names exactly as stored."""
    docs = _stored_years(spark, folder, year)
    return (docs.select("year", F.explode("day_of_week_patterns").alias("e"))
            .select("year", "e.day_of_week", "e.day_name", "e.total_trips", "e.avg_fare", "e.avg_distance")
            .orderBy("year", "day_of_week"))


def read_quality_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Published monthly quality reports as one row per month."""
    docs = document_store.quality_documents(current_versions(spark, folder))
    return (docs.select("dataset", "year", "month", "timestamp", "data_quality.*", "statistics.*")
            .orderBy("dataset", "year", "month"))


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures over the indexed years, with the index's own year count."""
    index = document_store.index_document(current_versions(spark, folder))
    yearly = index.select("total_years", F.explode_outer("yearly_summaries").alias("s")).select("total_years", "s.*")
    return insights.overall_kpis(yearly, by=("total_years",), years_column="total_years")


def flat_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each indexed year's totals spread evenly over twelve months."""
    return insights.flat_monthly_trend(index_summaries(current_versions(spark, folder))).orderBy("year", "month")


def _dashboard_dow(spark: SparkSession, folder: str) -> DataFrame:
    return year_section(dashboard_year_documents(current_versions(spark, folder)), "day_of_week_patterns")


def _dashboard_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return year_section(dashboard_year_documents(current_versions(spark, folder)), "hourly_patterns")


def day_of_week_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday revenue estimates (trips x stored rounded fare) of each dashboard year."""
    dow = _dashboard_dow(spark, folder).select("year", "day_of_week", "day_name", "total_trips", "avg_fare")
    return insights.day_of_week_revenue(dow).orderBy("year", "day_of_week")


def weekday_vs_weekend(spark: SparkSession, folder: str,
                       weekend_days: Sequence[int] = insights.WEEKEND_DAYS) -> DataFrame:
    """Weekday against weekend per dashboard year, Saturday and Sunday as weekend."""
    return insights.weekday_vs_weekend(_dashboard_dow(spark, folder), ("year",), weekend_days
                                       ).orderBy("year", "day_class")


def weekday_vs_weekend_as_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday against weekend split as the dashboard does: day numbers 6 and 7 as weekend."""
    return weekday_vs_weekend(spark, folder, insights.DASHBOARD_WEEKEND_DAYS)


def peak_hours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest stored hours of each dashboard year."""
    return insights.peak_hours(_dashboard_hourly(spark, folder), ("year",), k).orderBy("year", "rank")


def busiest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest stored hour of each dashboard year."""
    return insights.busiest_hour(_dashboard_hourly(spark, folder)).orderBy("year")


def highest_fare_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The hour with the highest stored average fare of each dashboard year."""
    return insights.highest_fare_hour(_dashboard_hourly(spark, folder)).orderBy("year")


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    """Years the dashboard offers, ascending, the latest as the default."""
    return insights.available_years(index_summaries(current_versions(spark, folder))).orderBy("year")


def rebuild_index(current: DataFrame, generated_at: str | None = None) -> DataFrame:
    """An index rebuilt from the current, parsed year documents (the stored index is ignored)."""
    docs = document_store.year_documents(current)
    entries = F.array_sort(F.collect_list(F.struct(F.col("year").alias("k"), F.col("summary").alias("v"))))
    out = docs.agg(
        F.count(F.lit(1)).alias("total_years"),
        F.array_sort(F.collect_list("year")).alias("years_analyzed"),
        F.transform(entries, lambda p: p["v"]).alias("yearly_summaries"),
    )
    if generated_at is not None:
        out = out.select(F.lit(generated_at).alias("timestamp"), *out.columns)
    return out


def rebuild_index_from_documents(spark: SparkSession, folder: str, workspace: str | None = None,
                                 generated_at: str | None = None) -> DataFrame:
    """Rebuild the index from the current year documents and publish it in place of the stale one."""
    ws = Workspace.resolve(spark, "rebuild-index", workspace)
    rebuilt = rebuild_index(current_versions(spark, folder))
    path = f"{ws.run_folder('index')}/index"
    rebuilt.write.mode("overwrite").parquet(path)
    rebuilt = spark.read.parquet(path)
    document_store.write_index_document(
        rebuilt.select(F.lit(generated_at or now_iso()).alias("timestamp"), *rebuilt.columns), ws.documents)
    return rebuilt


def yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted yearly table of the indexed years."""
    return reports.yearly_report(index_summaries(current_versions(spark, folder))).orderBy("year")


def home_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted per-year figures of the home page."""
    return reports.home_yearly_report(index_summaries(current_versions(spark, folder))).orderBy("year")


def hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted hourly table of each dashboard year."""
    hourly = _dashboard_hourly(spark, folder)
    return reports.hourly_report(hourly).orderBy("year", "hour")


def weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted weekday table of each dashboard year."""
    return reports.weekly_report(_dashboard_dow(spark, folder)).orderBy("year", "day_of_week")


def document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that differs between a stored document and its version before, to trace corrected figures."""
    return revisions.document_changes(tables.analysis_docs(spark, folder)).orderBy("doc_key", "written_at", "path")
