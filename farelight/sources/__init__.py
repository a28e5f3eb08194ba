"""Readers and writers: raw trips, the clean trip table, result documents and the landing listing."""

from farelight.sources.clean_store import (
    empty_months, scan_clean, scan_clean_month, scan_clean_year, write_clean,
)
from farelight.sources.document_store import (
    current_documents, index_document, latest_versions, month_documents, published_documents,
    quality_documents, write_index_document, write_month_documents, write_quality_reports,
    write_documents, write_year_documents, year_documents,
)
from farelight.sources.landing import list_landing
from farelight.sources.raw import conform_trips, read_trip_files, scan_raw, with_source_period

__all__ = [
    "conform_trips", "current_documents", "empty_months", "index_document", "latest_versions",
    "list_landing", "month_documents", "published_documents", "quality_documents", "read_trip_files",
    "scan_clean", "scan_clean_month", "scan_clean_year", "scan_raw", "with_source_period",
    "write_clean", "write_documents", "write_index_document", "write_month_documents", "write_quality_reports",
    "write_year_documents", "year_documents",
]
