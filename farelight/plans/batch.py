"""Batch jobs that write: cleaning months into the clean table, quality reports and analysis documents.

Cleaning a set of months takes two passes over their raw rows, however many
months there are: one conditional aggregate for every month's counts and
statistics (kept as a small table in the run folder), and one write of the
clean rows that replaces exactly those months.  A month that has raw rows but
keeps none is emptied explicitly.  If the combined job fails (an unreadable
file, for instance), the months are retried one by one so that a bad month is
reported as failed and never stops the others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelight.config import Workspace, now_iso
from farelight.functions.rounding import round2
from farelight.operators import analysis, cleaning, ingest, metrics, quality
from farelight.operators.cube import roll_up, trip_cube
from farelight.plans import tables
from farelight.schema import PERIOD_COLUMNS, SRC_MONTH, SRC_YEAR
from farelight.sources import clean_store, document_store
from farelight.sources.raw import file_schemas, monthly_file_path, period_filter, period_range_filter, same_schema, scan_raw, scan_raw_months

log = logging.getLogger(__name__)

FIRST_PERIOD = (2021, 1)
LAST_PERIOD = (2025, 12)
DEFAULT_YEAR = 2024
DEFAULT_MONTH = 1

STATUS_SCHEMA = T.StructType([
    T.StructField(SRC_YEAR, T.IntegerType()),
    T.StructField(SRC_MONTH, T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _status_from(expected: DataFrame | None, aggregates: DataFrame) -> DataFrame:
    counts = aggregates.select(*PERIOD_COLUMNS, "_raw", "_n")
    joined = (counts if expected is None
              else expected.select(*PERIOD_COLUMNS).join(counts, list(PERIOD_COLUMNS), "left"))
    ok = F.coalesce(F.col("_raw"), F.lit(0)) > 0
    score = round2(F.try_divide(F.col("_n").cast("double"), F.col("_raw").cast("double")) * F.lit(100.0))
    message = F.format_string("no raw rows in the source file of %04d-%02d", F.col(SRC_YEAR), F.col(SRC_MONTH))
    return joined.select(
        F.col(SRC_YEAR).cast("int"), F.col(SRC_MONTH).cast("int"),
        F.when(ok, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, score).alias("quality_score"),
        F.when(~ok, message).alias("error"),
    )


def _clean_together(raw: DataFrame, ws: Workspace, expected: DataFrame | None,
                    generated_at: str, run: str) -> DataFrame:
    spark = raw.sparkSession
    aggregates = materialize(quality.quality_aggregates(raw), f"{run}/month_counts")
    present = aggregates.where(F.col("_raw") > 0)
    # Reports first: a month whose report can't be stored is reported as failed and keeps its rows.
    document_store.write_quality_reports(
        quality.quality_report_from(present, generated_at), ws.documents)
    clean_store.write_clean(cleaning.clean_trips(raw), ws.clean)
    emptied = [(r[SRC_YEAR], r[SRC_MONTH])
               for r in present.where(F.col("_n") == 0).select(*PERIOD_COLUMNS).collect()]
    clean_store.empty_months(spark, ws.clean, emptied)
    return _status_from(expected, aggregates)


def clean_periods(raw: DataFrame, ws: Workspace, expected: DataFrame | None = None,
                  generated_at: str | None = None,
                  month_reader: Callable[[tuple[int, int]], DataFrame] | None = None) -> DataFrame:
    """Clean the months of ``raw`` into the workspace's clean table and publish their quality reports.

    ``expected`` lists the (``src_year``, ``src_month``) that should exist
    (default: those present in ``raw``).  Returns one status row per expected
    month: ``success`` with its ``quality_score``, or ``failed`` with an
    ``error``; a failed month leaves the clean table unchanged.  When the
    combined job fails, each month is retried alone, read by ``month_reader``
    (default: ``raw`` filtered to that month).
    """
    generated_at = generated_at or now_iso()
    run = ws.run_folder("clean")
    try:
        return _clean_together(raw, ws, expected, generated_at, run)
    except Exception as err:
        log.warning("cleaning all months together failed (%s); retrying month by month", err)
    months = expected if expected is not None else raw.select(*PERIOD_COLUMNS).distinct()
    periods = [(r[SRC_YEAR], r[SRC_MONTH]) for r in months.orderBy(*PERIOD_COLUMNS).collect()]
    reader = month_reader or (lambda p: raw.where(period_filter([p])))
    return clean_month_by_month(raw.sparkSession, reader, ws, periods, generated_at, run)


def clean_month_by_month(spark: SparkSession, reader: Callable[[tuple[int, int]], DataFrame], ws: Workspace,
                         periods: list[tuple[int, int]], generated_at: str, run: str) -> DataFrame:
    """Clean each period on its own; a period whose read or cleaning fails is reported as failed."""
    statuses = []
    for period in periods:
        one = spark.createDataFrame([period], "src_year int, src_month int")
        try:
            statuses.extend(_clean_together(reader(period), ws, one, generated_at,
                                            f"{run}/{period[0]:04d}-{period[1]:02d}").collect())
        except Exception as err:
            statuses.append((period[0], period[1], "failed", None, f"{type(err).__name__}: {err}"))
    return materialize(spark.createDataFrame(statuses, STATUS_SCHEMA), f"{run}/status")


@dataclass(frozen=True)
class MonthRun:
    """Outcome of cleaning one month: its ``status`` row and its ``rows`` in the clean table."""

    status: DataFrame
    rows: DataFrame


def run_clean_month(spark: SparkSession, folder: str, src_year: int = DEFAULT_YEAR,
                    src_month: int = DEFAULT_MONTH, workspace: str | None = None,
                    generated_at: str | None = None) -> MonthRun:
    """Clean one monthly file, replace that month in the clean table and publish its quality report."""
    ws = Workspace.resolve(spark, "clean-month", workspace)
    period = (int(src_year), int(src_month))
    raw = tables.trip_records(spark, folder).where(period_filter([period]))
    expected = ingest.expected_periods(spark, period, period)
    status = clean_periods(raw, ws, expected, generated_at)
    return MonthRun(status, clean_store.scan_clean_month(spark, ws.clean, *period))


def clean_month(spark: SparkSession, folder: str, src_year: int = DEFAULT_YEAR,
                src_month: int = DEFAULT_MONTH, workspace: str | None = None,
                generated_at: str | None = None) -> DataFrame:
    """The month's clean rows after cleaning it into the clean table (see ``run_clean_month``)."""
    run = run_clean_month(spark, folder, src_year, src_month, workspace, generated_at)
    for row in run.status.collect():
        log.info("clean %04d-%02d: %s %s", row[SRC_YEAR], row[SRC_MONTH], row["status"],
                 row["quality_score"] if row["status"] == "success" else row["error"])
    return run.rows


def clean_all_months(spark: SparkSession, folder: str, first: tuple[int, int] = FIRST_PERIOD,
                     last: tuple[int, int] = LAST_PERIOD, workspace: str | None = None,
                     generated_at: str | None = None) -> DataFrame:
    """Clean every expected month from ``first`` to ``last``; one status row per expected month."""
    ws = Workspace.resolve(spark, "clean-all", workspace)
    raw = tables.trip_records(spark, folder).where(period_range_filter(first, last))
    expected = ingest.expected_periods(spark, first, last)
    return clean_periods(raw, ws, expected, generated_at).orderBy(*PERIOD_COLUMNS)


def backfill(spark: SparkSession, root: str, workspace: str, first: tuple[int, int] = FIRST_PERIOD,
             last: tuple[int, int] = LAST_PERIOD, dataset: str = "fhvhv",
             generated_at: str | None = None) -> DataFrame:
    """Clean the monthly raw files ``{root}/raw-data/{dataset}/{YYYY}/{MM}.parquet`` of a range.

    Missing and unreadable files are found by their footers and reported as
    failed; all other months are cleaned together.  Should that fail (damage
    further inside a file), each month is cleaned alone.
    """
    ws = Workspace.resolve(spark, "backfill", workspace)
    periods = [(y, m) for y in range(first[0], last[0] + 1) for m in range(1, 13) if first <= (y, m) <= last]

    def reader(p: tuple[int, int]) -> DataFrame:
        return scan_raw_months(spark, root, [p], dataset)

    files = {monthly_file_path(root, dataset, *p): p for p in periods}
    schemas, errors = file_schemas(spark, list(files))
    failed = spark.createDataFrame([(*files[path], "failed", None, error) for path, error in errors.items()], STATUS_SCHEMA)
    if not schemas:
        return failed
    good = [files[path] for path in schemas]
    expected = spark.createDataFrame(good, "src_year int, src_month int")
    return clean_periods(scan_raw(spark, same_schema(schemas)), ws, expected, generated_at, reader).union(failed)


def run_summary(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Tally of a full cleaning run over the default range of months."""
    return ingest.run_summary(clean_all_months(spark, folder, workspace=workspace))


def _clean_missing(spark: SparkSession, folder: str, ws: Workspace, wanted: Column) -> None:
    """Clean the wanted source months that the clean table has no rows of."""
    raw = tables.trip_records(spark, folder).where(wanted)
    present = clean_store.scan_clean(spark, ws.clean).where(wanted).select(*PERIOD_COLUMNS).distinct()
    missing = raw.select(*PERIOD_COLUMNS).distinct().join(present, list(PERIOD_COLUMNS), "left_anti").collect()
    if missing:
        clean_periods(raw.where(period_filter([tuple(p) for p in missing])), ws)


def rewrite_clean_month(spark: SparkSession, folder: str, src_year: int = DEFAULT_YEAR,
                        src_month: int = DEFAULT_MONTH, workspace: str | None = None) -> DataFrame:
    """Rerun one month into a clean table that already holds every month; return the whole table.

    The rerun replaces only that month (emptying it when nothing survives);
    running it again gives the same table.
    """
    ws = Workspace.resolve(spark, "rewrite-month", workspace)
    _clean_missing(spark, folder, ws, F.lit(True))
    period = (int(src_year), int(src_month))
    raw = tables.trip_records(spark, folder).where(period_filter([period]))
    clean_periods(raw, ws, ingest.expected_periods(spark, period, period))
    return clean_store.scan_clean(spark, ws.clean)


def scan_clean_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                    workspace: str | None = None) -> DataFrame:
    """Clean trips of one source year read from the clean table (months it lacks are cleaned first)."""
    ws = Workspace.resolve(spark, "scan-year", workspace)
    _clean_missing(spark, folder, ws, F.col(SRC_YEAR) == int(year))
    rows = clean_store.scan_clean_year(spark, ws.clean, year)
    log.info("clean rows of %04d: %d", year, rows.count())
    return rows


def scan_clean_month(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                     month: int = DEFAULT_MONTH, workspace: str | None = None) -> DataFrame:
    """Clean trips of one source month read from the clean table (cleaned first if it lacks that month)."""
    ws = Workspace.resolve(spark, "scan-month", workspace)
    _clean_missing(spark, folder, ws, period_filter([(int(year), int(month))]))
    rows = clean_store.scan_clean_month(spark, ws.clean, year, month)
    log.info("clean rows of %04d-%02d: %d", year, month, rows.count())
    return rows


def monthly_quality_reports(spark: SparkSession, folder: str, generated_at: str | None = None,
                            workspace: str | None = None) -> DataFrame:
    """Quality report of every source month, published as one JSON document per month."""
    ws = Workspace.resolve(spark, "quality-reports", workspace)
    reports = materialize(
        quality.quality_report(tables.trip_records(spark, folder), generated_at or now_iso()),
        f"{ws.run_folder('quality')}/reports")
    document_store.write_quality_reports(reports, ws.documents)
    return reports.orderBy(*PERIOD_COLUMNS)


def _month_documents(spark: SparkSession, raw: DataFrame, ws: Workspace, generated_at: str | None) -> DataFrame:
    docs = materialize(analysis.month_analysis(raw, generated_at or now_iso()),
                       f"{ws.run_folder('month-docs')}/documents")
    document_store.write_month_documents(docs, ws.documents)
    return docs.orderBy("year", "month")


def analyze_month(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                  generated_at: str | None = None, workspace: str | None = None) -> DataFrame:
    """Month analysis document of one source month, published under its key."""
    ws = Workspace.resolve(spark, "analyze-month", workspace)
    raw = tables.trip_records(spark, folder).where(period_filter([(int(year), int(month))]))
    return _month_documents(spark, raw, ws, generated_at)


def analyze_all_months(spark: SparkSession, folder: str, generated_at: str | None = None,
                       workspace: str | None = None) -> DataFrame:
    """Month analysis documents of every source month in one job, each published under its key."""
    ws = Workspace.resolve(spark, "analyze-months", workspace)
    return _month_documents(spark, tables.trip_records(spark, folder), ws, generated_at)


def analyze_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, generated_at: str | None = None,
                 workspace: str | None = None) -> DataFrame:
    """Year analysis document of one source year, published under its key (other years untouched)."""
    ws = Workspace.resolve(spark, "analyze-year", workspace)
    raw = tables.trip_records(spark, folder).where(F.col(SRC_YEAR) == F.lit(int(year)))
    docs = materialize(analysis.year_analysis(raw, generated_at or now_iso()),
                       f"{ws.run_folder('year-docs')}/documents")
    document_store.write_year_documents(docs, ws.documents)
    return docs


def analysis_index(spark: SparkSession, folder: str, generated_at: str | None = None,
                   workspace: str | None = None) -> DataFrame:
    """Index of analysed years from the current yearly summaries, published as the index document."""
    ws = Workspace.resolve(spark, "analysis-index", workspace)
    yearly = metrics.trip_summary(cleaning.clean_trips(tables.trip_records(spark, folder)), (SRC_YEAR,))
    index = materialize(analysis.analysis_index(yearly, generated_at or now_iso()),
                        f"{ws.run_folder('index')}/index")
    document_store.write_index_document(index, ws.documents)
    return index


def publish_documents(spark: SparkSession, folder: str, generated_at: str | None = None,
                      workspace: str | None = None) -> DataFrame:
    """Publish every result document (years, months, index, quality reports); list what is stored.

    One pass over the raw trips builds the trip cube, kept in the run folder;
    year documents, month documents, quality reports and the index are all
    small aggregations of it.
    """
    ws = Workspace.resolve(spark, "publish", workspace)
    stamp = generated_at or now_iso()
    run = ws.run_folder("publish")
    cube = materialize(trip_cube(tables.trip_records(spark, folder)), f"{run}/cube")
    years = materialize(analysis.year_documents_from_cube(cube, stamp), f"{run}/years")
    months = analysis.month_documents_from_cube(cube, stamp)
    monthly = roll_up(cube, PERIOD_COLUMNS)
    document_store.write_year_documents(years, ws.documents)
    document_store.write_month_documents(months, ws.documents)
    document_store.write_index_document(analysis.analysis_index(years.select("summary.*"), stamp), ws.documents)
    document_store.write_quality_reports(quality.quality_report_from(monthly, stamp), ws.documents)
    return document_store.published_documents(spark, ws.documents).orderBy("doc_key")
