"""Incremental cleaning of raw monthly files as they land, with Structured Streaming.

The stream carries the names and sizes of newly landed files, at most
``batch_size`` per micro-batch, never their rows.  Its checkpoint records
which files were taken, by path, so a restart resumes at the first file not
yet committed and never takes a file twice.

Each micro-batch cleans its own files and no others.  The first files of a
month replace what the clean table holds of it, later ones are added, so a
month that lands as many files is never cleaned again from the start.  Before
files are added their names are noted; if a stop in between has a batch come
again, that shows, and the month is written anew from the files noted so far.
Counts are kept for each file and added up for the month's quality report.

A file that can't be read is logged by name with its error; the others go on.
A file smaller than ``min_bytes`` (a truncated download) is logged as
``too_small``.

A file rewritten under the same path is not taken again by the stream; rerun
its month with a backfill.  Empty files aren't listed; the landing audit finds
them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelight.config import Workspace, now_iso
from farelight.operators import cleaning, quality
from farelight.schema import PERIOD_COLUMNS, RAW_TRIP_COLUMNS, SRC_MONTH, SRC_YEAR
from farelight.sources import clean_store, document_store
from farelight.sources.raw import file_schemas, period_filter, period_from_path, same_schema, scan_raw

log = logging.getLogger(__name__)

# The fixed columns of the binaryFile source; the contents are never read.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField(SRC_YEAR, T.IntegerType()),
    T.StructField(SRC_MONTH, T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])
NOTED_SCHEMA = "file string, src_year int, src_month int"
FILE_COLUMN = "landed_file"
Month = tuple[int, int]


@dataclass(frozen=True)
class IncrementalRun:
    """Result of draining the stream: the ``batches`` log and the clean table's ``rows``."""

    batches: DataFrame
    rows: DataFrame


def with_period(files: DataFrame) -> DataFrame:
    """``path`` and ``length`` of listed files with the source year and month that their paths name."""
    year, month, _ = period_from_path(F.col("path"))
    return files.select("path", "length", year.alias(SRC_YEAR), month.alias(SRC_MONTH))


def landed_file_stream(spark: SparkSession, landing: str, batch_size: int = 5) -> DataFrame:
    """``path``, ``length`` and source period of newly landed files, ``batch_size`` files per micro-batch."""
    return with_period(spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
                        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", batch_size).load(landing))


def _workspace(workspace: str | Workspace) -> Workspace:
    return workspace if isinstance(workspace, Workspace) else Workspace(workspace.rstrip("/"))


def _batch_log(ws: Workspace) -> str:
    return f"{ws.state}/incremental/batches"


def _noted_files(spark: SparkSession, ws: Workspace, months: list[Month]) -> dict[Month, set[str]]:
    """Files of the months that earlier batches added, or were about to."""
    noted = _stored(spark, f"{ws.state}/incremental/noted", NOTED_SCHEMA).where(period_filter(months))
    failed = _stored(spark, _batch_log(ws), BATCH_LOG_SCHEMA).where("status = 'failed'").select("file")
    found: dict[Month, set[str]] = {month: set() for month in months}
    for file, year, month in noted.join(failed, "file", "left_anti").distinct().collect():
        found[year, month].add(file)
    return found


def _together(spark: SparkSession, *jobs: Callable[[], None]) -> None:
    """Run jobs at the same time, since one alone has no more tasks than there are files; the first error is raised when all have ended."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for job in running:
        job.result()


def _add_files(spark: SparkSession, ws: Workspace, files: dict[str, Month], schemas: dict[str, str],
               noted: dict[Month, set[str]], generated_at: str) -> None:
    """Put the clean rows of ``files``, whose schemas are given, in the clean table and bring their months' quality reports up to date."""
    repeated = {month for file, month in files.items() if file in noted[month]}
    added = {file: month for file, month in files.items() if noted[month] and month not in repeated}
    replacing = {file: month for file, month in files.items() if file not in added}
    replacing |= {file: month for month in repeated for file in noted[month]}
    counts = f"{ws.state}/incremental/counts"
    for part, write in ((replacing, clean_store.write_clean), (added, clean_store.add_clean)):
        if part:
            earlier, errors = file_schemas(spark, [file for file in part if file not in schemas])
            if errors:
                raise OSError(f"files noted earlier can't be read: {errors}")
            raw = scan_raw(spark, same_schema({file: (schemas | earlier)[file] for file in part}), file_column=FILE_COLUMN)
            of_files = quality.quality_aggregates(raw, (*PERIOD_COLUMNS, FILE_COLUMN))
            clean = cleaning.clean_trips(raw.select(*RAW_TRIP_COLUMNS))
            _together(spark, partial(of_files.write.mode("append").parquet, counts), partial(write, clean, ws.clean))
    months = sorted(set(files.values()))
    of_files = spark.read.parquet(counts).where(period_filter(months)).dropDuplicates([*PERIOD_COLUMNS, FILE_COLUMN])
    totals = of_files.groupBy(*PERIOD_COLUMNS).agg(*(F.sum(c).alias(c) for c in of_files.columns if c.startswith("_")))
    document_store.write_quality_reports(quality.quality_report_from(totals, generated_at), ws.documents)
    emptied = totals.where("_n = 0").select(*PERIOD_COLUMNS).collect()
    clean_store.empty_months(spark, ws.clean, map(tuple, emptied))


def _unreadable(spark: SparkSession, files: dict[str, Month]) -> dict[str, str]:
    """The errors of the files whose rows can't all be read."""
    errors = {}
    for file in files:
        try:
            spark.read.parquet(file).write.format("noop").mode("overwrite").save()
        except Exception as err:  # whatever is wrong with one file must not stop the others
            errors[file] = f"{type(err).__name__}: {err}"
    return errors


def clean_landed(spark: SparkSession, ws: Workspace, taken: DataFrame, min_bytes: int, generated_at: str) -> list[tuple]:
    """Clean the ``taken`` files, a few at a time, and add them to their months.

    Returns (file, year, month, status, error) of each.
    """
    new = taken.collect()
    files = {f.path: (f[SRC_YEAR], f[SRC_MONTH]) for f in new if f.length >= min_bytes and f[SRC_YEAR] is not None}
    schemas, errors = file_schemas(spark, list(files))
    files = {file: month for file, month in files.items() if file not in errors}
    if files:
        noted = _noted_files(spark, ws, sorted(set(files.values())))
        rows = [(file, *month) for file, month in files.items()]
        spark.createDataFrame(rows, NOTED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{ws.state}/incremental/noted")
        try:
            _add_files(spark, ws, files, schemas, noted, generated_at)
        except Exception as err:
            log.warning("adding %d files failed (%s); looking for those that can't be read", len(files), err)
            errors |= _unreadable(spark, files) or dict.fromkeys(files, f"{type(err).__name__}: {err}")
            files = {file: month for file, month in files.items() if file not in errors}
            for file, month in files.items():  # parts of them may be stored, so their months are written anew
                noted[month].add(file)
            if files:
                _add_files(spark, ws, files, schemas, noted, generated_at)

    def result(f) -> tuple:
        if f.length < min_bytes:
            return "too_small", f"{f.length} bytes"
        if f.path in files:
            return "success", None
        return "failed", errors.get(f.path, "the path names no source month")

    return [(f.path, f[SRC_YEAR], f[SRC_MONTH], *result(f)) for f in new]


def start_incremental_clean(spark: SparkSession, landing: str, workspace: str | Workspace,
                            batch_size: int = 5, min_bytes: int = 0, generated_at: str | None = None,
                            checkpoint: str | None = None, every: str | None = "1 minute") -> StreamingQuery:
    """Start the cleaning stream over ``landing``: a new micro-batch every ``every`` (a processing-time
    interval), or, with ``every=None``, until the files present now are drained.

    The returned query can be stopped at any point; starting again with the same workspace
    resumes after the last committed micro-batch.
    """
    ws = _workspace(workspace)

    def process(batch: DataFrame, batch_id: int) -> None:
        results = clean_landed(batch.sparkSession, ws, batch, min_bytes, generated_at or now_iso())
        log = spark.createDataFrame([(int(batch_id), *result) for result in results], BATCH_LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(_batch_log(ws))

    writer = (landed_file_stream(spark, landing, batch_size).writeStream
              .foreachBatch(process)
              .option("checkpointLocation", checkpoint or f"{ws.state}/incremental/checkpoint"))
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def incremental_clean(spark: SparkSession, landing: str, workspace: str | Workspace,
                      batch_size: int = 5, min_bytes: int = 0, generated_at: str | None = None,
                      checkpoint: str | None = None) -> IncrementalRun:
    """Clean every file landed under ``landing`` that earlier runs did not take; return when drained."""
    ws = _workspace(workspace)
    query = start_incremental_clean(spark, landing, ws, batch_size, min_bytes, generated_at, checkpoint, None)
    query.awaitTermination()
    return IncrementalRun(read_batch_log(spark, _batch_log(ws)), clean_store.scan_clean(spark, ws.clean))


def _stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table of the stream's own notes; empty before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_batch_log(spark: SparkSession, batch_log: str) -> DataFrame:
    """The batch log without repeats (a replayed micro-batch logs its files again)."""
    return _stored(spark, batch_log, BATCH_LOG_SCHEMA).dropDuplicates(["batch_id", "file"])
