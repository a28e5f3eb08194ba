"""Stored result documents: versions, kinds, parsing, publishing and reading back.

A document store is a frame of ``(doc_key, written_at, body)`` rows, one per
stored version of a key, as a bucket listing or an export of published
documents gives it.  The current version of a key is its latest
``written_at``; a current body that is not one valid JSON object makes the
document absent, with no fallback to an older version.

Bodies are parsed by ``from_json`` with the fixed document schemas; a field
that is absent or holds a value of another type comes out null while the rest
of the document is kept.

Publishing stores each document as one JSON file at its key, such as
``{root}/analysis-results/index.json``, replacing the earlier file.  There is
one document per month or year, so the finished texts pass through the driver.
``published_documents`` lists them back as a document store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelight.schema import (
    INDEX_DOCUMENT_SCHEMA, MONTH_DOCUMENT_SCHEMA, QUALITY_DOCUMENT_SCHEMA, YEAR_DOCUMENT_SCHEMA,
)

YEAR_KEY = r"^analysis-results/by-year/([0-9]{4})_analysis\.json\z"
MONTH_KEY = r"^analysis-results/monthly/([0-9]{4})-([0-9]{2})_analysis\.json\z"
INDEX_KEY = r"^analysis-results/index\.json\z"
QUALITY_KEY = r"^quality-reports/([^/]+)/([0-9]{4})-([0-9]{2})\.json\z"
INDEX_DOC_KEY = "analysis-results/index.json"


def document_kind(key: Column | str) -> Column:
    """``year``, ``month``, ``index``, ``quality`` or ``other``, by exact, case-sensitive key pattern."""
    key = F.col(key) if isinstance(key, str) else key
    return (F.when(key.rlike(YEAR_KEY), F.lit("year"))
            .when(key.rlike(MONTH_KEY), F.lit("month"))
            .when(key.rlike(INDEX_KEY), F.lit("index"))
            .when(key.rlike(QUALITY_KEY), F.lit("quality"))
            .otherwise(F.lit("other")))


def is_json_object(body: Column | str) -> Column:
    """True when the text is one complete, strictly valid JSON object and nothing else; keys may repeat.

    Spark's parsers stop after the first value, so the text is also counted
    as one element among others: text after the object changes a count.
    """
    body = F.col(body) if isinstance(body, str) else body
    elements = lambda before, after: F.json_array_length(F.concat(F.lit(before), body, F.lit(after)))
    alone = (elements("[", ",0]") == 2) & (elements("[0,", ",0,0]") == 4)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.coalesce(F.from_json(body, "map<string,string>", strict).isNotNull() & alone, F.lit(False))


def _as_variants(kind: T.DataType) -> T.DataType:
    """The type with variants in place of strings, which keep the JSON type of a value."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_variants(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_as_variants(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _strings_only(value: Column, kind: T.DataType) -> Column:
    """Back from variants: those that hold a JSON string, the others null."""
    if isinstance(kind, T.StructType):
        fields = F.struct(*(_strings_only(value[f.name], f.dataType).alias(f.name) for f in kind))
        return F.when(value.isNotNull(), fields)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda element: _strings_only(element, kind.elementType))
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")) if isinstance(kind, T.StringType) else value


def parse_document(body: Column | str, schema: T.StructType) -> Column:
    """The document's fields; one that is absent or of another JSON type is null."""
    return _strings_only(F.from_json(body, _as_variants(schema)), schema)


def latest_versions(docs: DataFrame) -> DataFrame:
    """One row per ``doc_key``: its latest version (equal key and time are copies)."""
    latest = F.max_by(F.struct("written_at", "body"), F.col("written_at"))
    return (docs.groupBy("doc_key").agg(latest.alias("_v"))
            .select("doc_key", F.col("_v.written_at").alias("written_at"), F.col("_v.body").alias("body")))


def current_documents(docs: DataFrame) -> DataFrame:
    """Current version of every key with its ``kind`` and whether the body ``parsed``."""
    return latest_versions(docs).select(
        "doc_key", document_kind("doc_key").alias("kind"), "written_at",
        is_json_object("body").alias("parsed"), "body",
    )


def usable(current: DataFrame, kind: str) -> DataFrame:
    """Current documents of one kind whose body parsed."""
    return current.where((F.col("kind") == F.lit(kind)) & F.col("parsed"))


def year_documents(current: DataFrame) -> DataFrame:
    """Parsed current year documents: ``key_year`` (from the key) and the document's fields."""
    docs = usable(current, "year")
    return docs.select(
        F.regexp_extract("doc_key", YEAR_KEY, 1).cast("int").alias("key_year"),
        parse_document("body", YEAR_DOCUMENT_SCHEMA).alias("doc"),
    ).select("key_year", "doc.*")


def month_documents(current: DataFrame) -> DataFrame:
    """Parsed current month documents: ``key_year``, ``key_month`` and the document's fields."""
    docs = usable(current, "month")
    return docs.select(
        F.regexp_extract("doc_key", MONTH_KEY, 1).cast("int").alias("key_year"),
        F.regexp_extract("doc_key", MONTH_KEY, 2).cast("int").alias("key_month"),
        parse_document("body", MONTH_DOCUMENT_SCHEMA).alias("doc"),
    ).select("key_year", "key_month", "doc.*")


def index_document(current: DataFrame) -> DataFrame:
    """The parsed current index document (no row when it is absent or unparseable)."""
    docs = current.where(F.col("doc_key") == F.lit(INDEX_DOC_KEY)).where(F.col("parsed"))
    return docs.select(parse_document("body", INDEX_DOCUMENT_SCHEMA).alias("doc")).select("doc.*")


def quality_documents(current: DataFrame) -> DataFrame:
    """Parsed current quality reports with ``dataset``, ``year`` and ``month`` from the key."""
    docs = usable(current, "quality")
    return docs.select(
        F.regexp_extract("doc_key", QUALITY_KEY, 1).alias("dataset"),
        F.regexp_extract("doc_key", QUALITY_KEY, 2).cast("int").alias("year"),
        F.regexp_extract("doc_key", QUALITY_KEY, 3).cast("int").alias("month"),
        parse_document("body", QUALITY_DOCUMENT_SCHEMA).alias("doc"),
    ).select("dataset", "year", "month", "doc.*")


# ---- publishing ---------------------------------------------------------------

def year_key() -> Column:
    """Key of a year document, from its ``year``."""
    return F.format_string("analysis-results/by-year/%04d_analysis.json", F.col("year"))


def month_key() -> Column:
    """Key of a month document, from its ``year`` and ``month``."""
    return F.format_string("analysis-results/monthly/%04d-%02d_analysis.json", F.col("year"), F.col("month"))


def quality_key(dataset: str = "fhvhv") -> Column:
    """Key of a quality report, from its ``src_year`` and ``src_month``."""
    return F.format_string(f"quality-reports/{dataset}/%04d-%02d.json", F.col("src_year"), F.col("src_month"))


def _store(docs: DataFrame, key: Column, root: str, fields: Sequence[str]) -> None:
    """Write the ``fields`` of each document as a JSON file at its key under ``root``.

    The file is written beside an earlier one and then takes its place at
    once, so readers never meet half a document.
    """
    hadoop = docs.sparkSession._jvm.org.apache.hadoop.fs
    settings = docs.sparkSession._jsc.hadoopConfiguration()
    overwrite = docs.sparkSession.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    for row in docs.select(key.alias("key"), F.to_json(F.struct(*fields)).alias("body")).toLocalIterator():
        path = hadoop.Path(f"{root.rstrip('/')}/{row.key}")
        path = path.getFileSystem(settings).makeQualified(path)
        new = hadoop.Path(path.getParent(), f"_{path.getName()}.{uuid.uuid4().hex}")
        file = path.getFileSystem(settings).create(new, True)
        try:
            file.write(bytearray(row.body.encode()))
        finally:
            file.close()
        hadoop.FileContext.getFileContext(path.toUri(), settings).rename(new, path, overwrite)


def write_year_documents(docs: DataFrame, root: str) -> None:
    """Store year documents, replacing earlier versions of the same years only."""
    _store(docs, year_key(), root, docs.columns)


def write_month_documents(docs: DataFrame, root: str) -> None:
    """Store month documents, replacing earlier versions of the same months only."""
    _store(docs, month_key(), root, docs.columns)


def write_index_document(index: DataFrame, root: str) -> None:
    """Store the index, replacing the earlier one."""
    _store(index, F.lit(INDEX_DOC_KEY), root, index.columns)


def write_quality_reports(reports: DataFrame, root: str, dataset: str = "fhvhv") -> None:
    """Store monthly quality reports (with ``src_year`` and ``src_month``), replacing those months only."""
    _store(reports, quality_key(dataset), root, ("timestamp", "data_quality", "statistics"))


def write_documents(docs: DataFrame, root: str, kind: str) -> None:
    """Store documents of one ``kind`` (``year``, ``month``, ``index`` or ``quality``) under ``root``."""
    writers = {"year": write_year_documents, "month": write_month_documents,
               "index": write_index_document, "quality": write_quality_reports}
    writers[kind](docs, root)


def published_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents published under ``root`` as a document store: ``doc_key``, ``written_at``, ``body``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").load(root))
    prefix = root.rstrip("/").split(":", 1)[-1]
    return files.select(
        F.substring_index("path", prefix + "/", -1).alias("doc_key"),
        F.col("modificationTime").cast(T.TimestampNTZType()).alias("written_at"),
        F.col("content").cast("string").alias("body"),
    )
