"""Expected monthly files, the landing audit, fetch batches and run tallies.

The calendar of expected files is derived by Spark from the parameters
(``sequence`` and ``explode``); the landing listing is joined to it by exact
path.  Both sides hold one row per file (months x datasets), so the join is
small; Catalyst broadcasts it when the statistics say so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_DATASETS = ("fhvhv",)
DEFAULT_START_YEAR = 2021
DEFAULT_END_YEAR = 2025
MIN_FILE_BYTES = 1_000_000
DEFAULT_BATCH_SIZE = 5


def landing_path(dataset: Column, year: Column, month: Column) -> Column:
    """``raw-data/{dataset}/{YYYY}/{MM}.parquet`` with a four-digit year and two-digit month."""
    return F.format_string("raw-data/%s/%04d/%02d.parquet", dataset, year, month)


def expected_months(spark: SparkSession, datasets: Sequence[str] = DEFAULT_DATASETS,
                    start_year: int = DEFAULT_START_YEAR, end_year: int = DEFAULT_END_YEAR) -> DataFrame:
    """One row per dataset, year and month 1-12: ``dataset_order``, ``dataset``, ``year``,
    ``month``, the landing ``path`` and the ``source_name`` of the file as it is published."""
    names = F.array(*[F.lit(d) for d in datasets]) if datasets else F.array().cast("array<string>")
    base = spark.range(1).select(F.posexplode(names).alias("dataset_order", "dataset"))
    months = (base
              .withColumn("year", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))))
              .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    return months.select("dataset_order", "dataset", F.col("year").cast("int"), F.col("month").cast("int"),
                         landing_path(F.col("dataset"), F.col("year"), F.col("month")).alias("path"),
                         F.format_string("%s_tripdata_%04d-%02d.parquet", "dataset", "year", "month").alias("source_name"))


def expected_periods(spark: SparkSession, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """One row per (``src_year``, ``src_month``) from ``first`` to ``last`` inclusive."""
    lo, hi = first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1
    idx = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("_i"))
    return idx.select(F.expr("cast(_i div 12 as int)").alias("src_year"),
                      (F.col("_i") % 12 + 1).cast("int").alias("src_month"))


def landing_audit(expected: DataFrame, listing: DataFrame, min_bytes: int = MIN_FILE_BYTES,
                  force: bool = False) -> DataFrame:
    """Each expected file's state against the listing: ``valid``, ``too_small`` or ``missing``.

    Paths match exactly (case, blanks, padding and suffixes matter).  A file
    needs fetching unless it is valid, and every file does when ``force``.
    """
    files = listing.select(F.col("path").alias("_listed"), F.col("length").cast("bigint").alias("length"))
    joined = expected.join(files, expected["path"] == files["_listed"], "left")
    state = (F.when(F.col("_listed").isNull(), F.lit("missing"))
             .when(F.col("length") >= F.lit(min_bytes), F.lit("valid"))
             .otherwise(F.lit("too_small")))
    needs = F.lit(True) if force else (state != F.lit("valid"))
    out = joined.select(*[c for c in expected.columns if c not in ("path", "source_name")], "path", "length",
                        state.alias("state"), needs.alias("needs_fetch"))
    return out


def landing_reconciliation(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Every path that is expected, listed or both, as ``landed``, ``missing`` or ``unexpected``; paths match exactly."""
    files = listing.select("path", "length", "modified_at", F.lit(True).alias("listed"))
    status = (F.when(F.col("listed").isNull(), "missing").when(F.col("source_name").isNull(), "unexpected").otherwise("landed"))
    return expected.select("path", "source_name").join(files, "path", "full").select(
        "path", "source_name", status.alias("status"), "length", "modified_at")


def fetch_batches(audit: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Files still needing a fetch, numbered in dataset, year and month order and cut into batches.

    A rerun after some files landed starts at the first file still missing and
    never repeats a landed one.  The numbering is one ordered window over the
    expected calendar, which is bounded by datasets x months.
    """
    order = Window.orderBy("dataset_order", "year", "month")
    todo = audit.where(F.col("needs_fetch"))
    numbered = todo.withColumn("position", F.row_number().over(order).cast("bigint"))
    batch = (F.col("position") - 1).cast("bigint") / F.lit(batch_size)
    return numbered.select("dataset", "year", "month", "path", "position",
                           (F.floor(batch) + 1).cast("bigint").alias("batch"))


def run_summary(status: DataFrame) -> DataFrame:
    """One row: months succeeded and failed, failed months as ``YYYY/MM``, months expected, completion."""
    failed = F.col("status") == F.lit("failed")
    label = F.format_string("%04d/%02d", F.col("src_year"), F.col("src_month"))
    out = status.agg(
        F.count_if(F.col("status") == F.lit("success")).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.array_sort(F.collect_list(F.when(failed, label))).alias("failed_months"),
        F.count(F.lit(1)).alias("total_expected"),
    )
    return out.withColumn("completed", F.col("failed") == 0)
