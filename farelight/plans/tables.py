"""Input tables of a source folder: ``{folder}/{name}.parquet``.

``trip_records`` holds the raw monthly trip files of the current feed with
their source period; ``legacy_trips`` an older export with the schema of its
time; ``landing_files`` the listing of landed files; ``analysis_docs`` the
stored result documents (every version); ``zones`` the names of zone ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelight.sources.raw import read_trip_files, scan_raw

TRIP_RECORDS = "trip_records"
LEGACY_TRIPS = "legacy_trips"
LANDING_FILES = "landing_files"
ANALYSIS_DOCS = "analysis_docs"
ZONES = "zones"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips of the current feed with canonical types."""
    return read_trip_files(spark, table_path(folder, TRIP_RECORDS))


def legacy_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips of the older export, types widened, its missing columns left absent."""
    return read_trip_files(spark, table_path(folder, LEGACY_TRIPS), add_missing=False)


def full_history(spark: SparkSession, folder: str, mark_sources: bool = False) -> DataFrame:
    """Older export and current feed as one raw frame with canonical types."""
    return scan_raw(spark, [table_path(folder, LEGACY_TRIPS), table_path(folder, TRIP_RECORDS)],
                    mark_sources=mark_sources)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, LANDING_FILES))


def analysis_docs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, ANALYSIS_DOCS))


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, ZONES))
