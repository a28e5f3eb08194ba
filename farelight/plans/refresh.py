"""One newly landed month through the whole chain: clean rows and every document that depends on it.

Each month's partial sums (the trip cube) are stored.  A refresh reads the raw
rows of its own month alone and replaces that month's sums.  The month's
documents come from them, the year's document from the sums of its months, and
the index from those of all years.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.config import Workspace, now_iso
from farelight.operators import analysis, cleaning, quality
from farelight.operators.cube import roll_up, trip_cube
from farelight.plans import tables
from farelight.plans.batch import materialize
from farelight.schema import PERIOD_COLUMNS
from farelight.sources import clean_store, document_store
from farelight.sources.raw import period_filter

DOCUMENTS_SCHEMA = "doc_key string, kind string, total_trips long"


def stored_months(spark: SparkSession, ws: Workspace) -> list[tuple[int, int]]:
    """Source months whose sums are stored."""
    try:
        return sorted(map(tuple, spark.read.parquet(_sums(ws)).select(*PERIOD_COLUMNS).distinct().collect()))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return []


def _sums(ws: Workspace) -> str:
    return f"{ws.state}/month-sums"


def refresh_months(raw: DataFrame, ws: Workspace, generated_at: str) -> DataFrame:
    """Clean the source months of ``raw`` and publish the documents that depend on them: ``doc_key``, ``kind``, ``total_trips``.

    Other months and their documents stay as they are.  A month without valid
    rows gets a quality report and no month document; one published earlier is
    left.  Running it again gives the same result.
    """
    spark = raw.sparkSession
    trip_cube(raw).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD_COLUMNS).parquet(_sums(ws))
    months = sorted(map(tuple, raw.select(*PERIOD_COLUMNS).distinct().collect()))
    if not months:
        return spark.createDataFrame([], DOCUMENTS_SCHEMA)
    sums = spark.read.parquet(_sums(ws))
    own = sums.where(period_filter(months))
    counts = roll_up(own, PERIOD_COLUMNS)
    clean_store.write_clean(cleaning.clean_trips(raw), ws.clean)
    clean_store.empty_months(spark, ws.clean, map(tuple, counts.where("_n = 0").select(*PERIOD_COLUMNS).collect()))

    years = materialize(analysis.year_documents_from_cube(sums, generated_at), f"{ws.run_folder('refresh')}/years")
    touched = years.where(F.col("year").isin(sorted({year for year, _ in months})))
    month_documents = analysis.month_documents_from_cube(own, generated_at)
    document_store.write_quality_reports(quality.quality_report_from(counts, generated_at), ws.documents)
    document_store.write_month_documents(month_documents, ws.documents)
    document_store.write_year_documents(touched, ws.documents)
    document_store.write_index_document(analysis.analysis_index(years.select("summary.*"), generated_at), ws.documents)

    row = lambda key, kind, trips: (key.alias("doc_key"), F.lit(kind).alias("kind"), trips.alias("total_trips"))
    trips = F.col("summary.total_trips")
    return (counts.select(*row(document_store.quality_key(), "quality", F.col("_n")))
            .union(month_documents.select(*row(document_store.month_key(), "month", trips)))
            .union(touched.select(*row(document_store.year_key(), "year", trips)))
            .union(years.agg(F.coalesce(F.sum(trips), F.lit(0)).alias("trips"))
                   .select(*row(F.lit(document_store.INDEX_DOC_KEY), "index", F.col("trips")))))


def monthly_refresh(spark: SparkSession, folder: str, src_year: int | None = None, src_month: int | None = None,
                    generated_at: str | None = None, workspace: str | None = None) -> DataFrame:
    """Take one source month (the latest, unless given) through the chain; the documents published for it.

    Months of which the workspace has no sums yet are taken through it first,
    together.  A month without raw rows changes nothing and gives no rows.
    """
    ws = Workspace.resolve(spark, "monthly-refresh", workspace)
    raw, stamp = tables.trip_records(spark, folder), generated_at or now_iso()
    present = sorted(map(tuple, raw.select(*PERIOD_COLUMNS).distinct().collect()))
    month = (int(src_year), int(src_month)) if src_year and src_month else max(present, default=(0, 0))
    missing = sorted(set(present) - set(stored_months(spark, ws)) - {month})
    if missing:
        refresh_months(raw.where(period_filter(missing)), ws, stamp)
    return refresh_months(raw.where(period_filter([month])), ws, stamp).orderBy("doc_key")
