"""Percentiles of the riders' waits, from stored monthly summaries.

A summary is a quantile sketch of the waits of one source month and pickup
zone, a few kilobytes whatever the number of trips.  Sketches merge, so a
year's percentiles need no trip to be read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.config import Workspace
from farelight.operators.cleaning import clean_trips
from farelight.plans import tables
from farelight.schema import PERIOD_COLUMNS, PICKUP, PICKUP_ZONE, SRC_YEAR
from farelight.sources.raw import period_filter

#: Size of the sketches; their ranks are off by less than 0.4 %.
SKETCH_SIZE = 1000
PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p95_minutes": 0.95}


def _summaries(ws: Workspace) -> str:
    return f"{ws.state}/wait-summaries"


def store_wait_summaries(clean: DataFrame, ws: Workspace) -> None:
    """Store a summary of the waits of each source month and pickup zone, in place of those months' earlier ones.

    A wait runs from request to pickup, in whole seconds; a trip without a
    request, or picked up before it, has none.
    """
    seconds = F.unix_timestamp(PICKUP) - F.unix_timestamp("request_datetime")
    waits = clean.select(*PERIOD_COLUMNS, F.col(PICKUP_ZONE).alias("zone_id"), (seconds / 60).alias("wait")).where("wait >= 0")
    summaries = waits.groupBy(*PERIOD_COLUMNS, "zone_id").agg(
        F.count("*").alias("waits"), F.kll_sketch_agg_double("wait", F.lit(SKETCH_SIZE)).alias("sketch"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD_COLUMNS).parquet(_summaries(ws))


def read_wait_percentiles(spark: SparkSession, ws: Workspace) -> DataFrame:
    """``waits`` and their percentiles by ``year`` and ``zone_id``, from the stored summaries alone."""
    years = spark.read.parquet(_summaries(ws)).groupBy(F.col(SRC_YEAR).alias("year"), "zone_id").agg(
        F.sum("waits").alias("waits"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return years.select("year", "zone_id", "waits", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()))


def _summarised(spark: SparkSession, ws: Workspace) -> set[tuple[int, int]]:
    try:
        return set(map(tuple, spark.read.parquet(_summaries(ws)).select(*PERIOD_COLUMNS).distinct().collect()))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return set()


def wait_percentiles(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """How long riders wait per year and pickup zone; source months without a summary in the workspace are summarised first."""
    ws = Workspace.resolve(spark, "waits", workspace)
    raw = tables.trip_records(spark, folder)
    missing = sorted(set(map(tuple, raw.select(*PERIOD_COLUMNS).distinct().collect())) - _summarised(spark, ws))
    if missing:
        store_wait_summaries(clean_trips(raw.where(period_filter(missing))), ws)
    return read_wait_percentiles(spark, ws).orderBy("year", "zone_id")
