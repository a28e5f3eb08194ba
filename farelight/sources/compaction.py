"""Merging the small files of clean months into few large ones.

The months' rows are first copied whole to a folder beside the table, and only
then replace the month's files.  A run that stops before the copy is complete
has changed nothing; after one that stops later, the next run puts the
complete copy in place again.  No other job may write to these months between.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.schema import CLEAN_TRIP_SCHEMA, PERIOD_COLUMNS
from farelight.sources.clean_store import scan_clean
from farelight.sources.raw import period_filter

TARGET_BYTES = 128 * 1024 * 1024
FILES_SCHEMA = "src_year int, src_month int, files long, bytes long"


def month_files(spark: SparkSession, root: str) -> DataFrame:
    """Number (``files``) and total size (``bytes``) of the data files of each month under ``root``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(root)
    if not set(PERIOD_COLUMNS) <= set(files.columns):  # a table without any month
        return spark.createDataFrame([], FILES_SCHEMA)
    return files.groupBy(*PERIOD_COLUMNS).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def _write_months(rows: DataFrame, root: str, parts: dict[tuple[int, int], int], overwrite: str = "dynamic") -> None:
    """Replace months under ``root`` by ``rows``, each in at most its number of files.

    Every file has a task of its own, so no task sorts more rows than one file holds.
    """
    files, total = [], 0
    for (year, month), count in parts.items():
        files += [F.lit(year * 100 + month), F.struct(F.lit(total).alias("first"), F.lit(count).alias("count"))]
        total += count
    of_month = F.create_map(*files)[F.col("src_year") * 100 + F.col("src_month")]
    number = of_month["first"] + F.pmod(F.xxhash64(*CLEAN_TRIP_SCHEMA.fieldNames()), of_month["count"])
    (rows.repartitionById(total, number.cast("int")).write.mode("overwrite")
     .option("partitionOverwriteMode", overwrite).option("maxRecordsPerFile", 0).partitionBy(*PERIOD_COLUMNS).parquet(root))


def _put_in_place(spark: SparkSession, copy: str, root: str, target_bytes: int) -> None:
    """Replace the months of a complete copy, then mark it as used."""
    sizes = {(r.src_year, r.src_month): math.ceil(r.bytes / target_bytes) for r in month_files(spark, f"{copy}/rows").collect()}
    _write_months(scan_clean(spark, f"{copy}/rows"), root, sizes)
    spark.range(1).write.parquet(f"{copy}/used")


def finish_interrupted(spark: SparkSession, root: str, copies: str, target_bytes: int = TARGET_BYTES) -> None:
    """Put complete copies in place that an interrupted run left unused."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(copies).getFileSystem(spark._jsc.hadoopConfiguration())
    left = [str(entry.getPath()) for entry in files.listStatus(path(copies))] if files.exists(path(copies)) else []
    for copy in left:
        if files.exists(path(f"{copy}/rows/_SUCCESS")) and not files.exists(path(f"{copy}/used/_SUCCESS")):
            _put_in_place(spark, copy, root, target_bytes)


def compact_months(spark: SparkSession, root: str, copies: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of months that have more than their size calls for.

    ``copies`` is a folder of this job alone, the same in every run.  Returns
    the ``trips``, ``files_before``, ``bytes_before`` and ``files_after`` of
    every month.  Compact months aren't touched.
    """
    finish_interrupted(spark, root, copies, target_bytes)
    before = month_files(spark, root).collect()
    scattered = {(r.src_year, r.src_month): min(r.files, math.ceil(r.bytes / target_bytes))
                 for r in before if r.files > 1 + 2 * r.bytes / target_bytes}
    if scattered:
        copy = f"{copies}/{uuid.uuid4().hex[:12]}"
        # A static write leaves a _SUCCESS file, which tells that the copy is complete; a dynamic one doesn't.
        _write_months(scan_clean(spark, root).where(period_filter(sorted(scattered))), f"{copy}/rows", scattered, "static")
        _put_in_place(spark, copy, root, target_bytes)
        made = spark._jvm.org.apache.hadoop.fs.Path(copy)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
    earlier = spark.createDataFrame([tuple(r) for r in before], "src_year int, src_month int, files_before long, bytes_before long")
    trips = scan_clean(spark, root).groupBy(*PERIOD_COLUMNS).agg(F.count("*").alias("trips"))
    after = month_files(spark, root).select(*PERIOD_COLUMNS, F.col("files").alias("files_after"))
    return (trips.join(earlier, list(PERIOD_COLUMNS)).join(after, list(PERIOD_COLUMNS))
            .select(*PERIOD_COLUMNS, "trips", "files_before", "bytes_before", "files_after"))
