"""Landing jobs: audit the landed raw files against the expected calendar and plan fetch batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelight.operators import ingest
from farelight.plans import tables


def _audit(spark: SparkSession, folder: str, datasets: Sequence[str], start_year: int, end_year: int,
           min_bytes: int, force: bool) -> DataFrame:
    expected = ingest.expected_months(spark, datasets, start_year, end_year)
    return ingest.landing_audit(expected, tables.landing_files(spark, folder), min_bytes, force)


def landing_audit(spark: SparkSession, folder: str, datasets: Sequence[str] = ingest.DEFAULT_DATASETS,
                  start_year: int = ingest.DEFAULT_START_YEAR, end_year: int = ingest.DEFAULT_END_YEAR,
                  min_bytes: int = ingest.MIN_FILE_BYTES, force: bool = False) -> DataFrame:
    """State of every expected monthly file in the landing listing and whether it must be fetched."""
    audit = _audit(spark, folder, datasets, start_year, end_year, min_bytes, force)
    return (audit.orderBy("dataset_order", "year", "month")
            .select("dataset", "year", "month", "path", "length", "state", "needs_fetch"))


def fetch_batches(spark: SparkSession, folder: str, datasets: Sequence[str] = ingest.DEFAULT_DATASETS,
                  start_year: int = ingest.DEFAULT_START_YEAR, end_year: int = ingest.DEFAULT_END_YEAR,
                  min_bytes: int = ingest.MIN_FILE_BYTES, force: bool = False,
                  batch_size: int = ingest.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Files still to fetch, numbered and cut into batches of ``batch_size``."""
    audit = _audit(spark, folder, datasets, start_year, end_year, min_bytes, force)
    return ingest.fetch_batches(audit, batch_size).orderBy("position")


def landing_reconciliation(spark: SparkSession, folder: str, datasets: Sequence[str] = ingest.DEFAULT_DATASETS,
                           start_year: int = ingest.DEFAULT_START_YEAR, end_year: int = ingest.DEFAULT_END_YEAR) -> DataFrame:
    """Expected monthly files matched with the listing both ways: what is missing, and what shouldn't be there."""
    expected = ingest.expected_months(spark, datasets, start_year, end_year)
    return ingest.landing_reconciliation(expected, tables.landing_files(spark, folder)).orderBy("path")
