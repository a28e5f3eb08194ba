"""The clean trip table: Parquet partitioned by source year and month.

Writes replace whole months and leave the others alone (dynamic partition
overwrite).  A month whose rerun keeps no row must end up empty, but dynamic
overwrite only replaces partitions that receive rows, so such months are
replaced by an ``INSERT OVERWRITE ... PARTITION`` of no rows, which Spark
carries out as an ordinary static partition overwrite.

Reads filter on the partition columns, so only the requested months' files
are listed and scanned (``PartitionFilters`` in the plan).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelight.schema import CLEAN_TRIP_SCHEMA, PERIOD_COLUMNS, SRC_MONTH, SRC_YEAR

# Upper bound of rows per written file, so files stay a manageable size at any scale.
MAX_RECORDS_PER_FILE = 5_000_000


def write_clean(clean: DataFrame, root: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Replace the months present in ``clean`` under ``root``; other months are untouched.

    There is no shuffle: each task writes the rows of its own input split, so
    a month is written by as many tasks as it is read by.
    """
    (clean.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*PERIOD_COLUMNS)
     .parquet(root))


def add_clean(clean: DataFrame, root: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Add rows to the months under ``root``, keeping those that are there."""
    (clean.write.mode("append")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*PERIOD_COLUMNS)
     .parquet(root))


def empty_months(spark: SparkSession, root: str, months: Iterable[tuple[int, int]]) -> None:
    """Leave each (year, month) of ``root`` with no rows, as a rerun that kept nothing must."""
    months = list(months)
    if not months:
        return
    table = f"farelight_clean_{uuid.uuid4().hex[:12]}"
    empty_view = f"{table}_empty"
    data_fields = [f for f in CLEAN_TRIP_SCHEMA.fields if f.name not in PERIOD_COLUMNS]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLEAN_TRIP_SCHEMA.fields)
    location = root.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet "
              f"PARTITIONED BY ({SRC_YEAR}, {SRC_MONTH}) LOCATION '{location}'")
    try:
        spark.createDataFrame([], T.StructType(data_fields)).createOrReplaceTempView(empty_view)
        cols = ", ".join(f"`{f.name}`" for f in data_fields)
        for year, month in months:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({SRC_YEAR}={int(year)}, "
                      f"{SRC_MONTH}={int(month)}) SELECT {cols} FROM {empty_view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(empty_view)


def scan_clean(spark: SparkSession, root: str, year: int | None = None,
               month: int | None = None) -> DataFrame:
    """Clean trips under ``root``, optionally only one source year or month (partition-pruned)."""
    try:
        df = spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.createDataFrame([], CLEAN_TRIP_SCHEMA)
    df = df.select(*CLEAN_TRIP_SCHEMA.fieldNames())
    if year is not None:
        df = df.where(F.col(SRC_YEAR) == F.lit(int(year)))
    if month is not None:
        df = df.where(F.col(SRC_MONTH) == F.lit(int(month)))
    return df


def scan_clean_year(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Clean trips of one source year; a pickup in another calendar year stays with its file's year."""
    return scan_clean(spark, root, year=year)


def scan_clean_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Clean trips of one source month, chosen by the file period, never by pickup time."""
    return scan_clean(spark, root, year=year, month=month)
