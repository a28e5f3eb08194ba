"""Trips and revenue per pickup zone and clock hour, kept up to date while trip records arrive.

The stream keeps the running totals of every zone and hour as its state, in
exact whole numbers and without a watermark: a record counts for its own hour
however late it comes, and in whatever order.  The state has one row for each
zone and hour with trips, however many trips there are.  Each micro-batch
stores the totals that it changed under its own number, so one that comes
again after a stop replaces what it stored and counts nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelight.config import Workspace
from farelight.functions.calendar import hour_start
from farelight.functions.rounding import exact_total, scaled_units
from farelight.functions.rules import is_valid_trip
from farelight.plans.tables import TRIP_RECORDS, table_path
from farelight.schema import FARE, PICKUP, PICKUP_ZONE, RAW_TRIP_SCHEMA

TOTALS_SCHEMA = "zone_id long, hour_start timestamp_ntz, trips long, fare_units long, batch long"


def hourly_totals(raw: DataFrame) -> DataFrame:
    """``trips`` and ``fare_units`` (fares in 1/10000) of valid trips by ``zone_id`` and ``hour_start``; also of a stream."""
    keys = F.col(PICKUP_ZONE).alias("zone_id"), hour_start(PICKUP).alias("hour_start")
    return raw.where(is_valid_trip()).groupBy(*keys).agg(F.count("*").alias("trips"), F.sum(scaled_units(FARE)).alias("fare_units"))


def start_hourly_demand(spark: SparkSession, landing: str, ws: Workspace, batch_size: int = 5, every: str | None = "1 minute") -> StreamingQuery:
    """Start counting the trips of Parquet files under ``landing``, ``batch_size`` new files per micro-batch.

    With ``every=None`` the stream ends when the files present are counted.  A
    later start with the same workspace goes on after the last batch counted.
    """
    folder = f"{ws.state}/hourly-demand"

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/totals/batch={batch_id}")

    raw = spark.readStream.schema(RAW_TRIP_SCHEMA).option("maxFilesPerTrigger", batch_size).parquet(landing)
    writer = hourly_totals(raw).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)).start()


def read_hourly_demand(spark: SparkSession, ws: Workspace) -> DataFrame:
    """``zone_id``, ``hour_start``, ``trips`` and ``revenue`` as of the last micro-batch."""
    try:
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{ws.state}/hourly-demand/totals")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        totals = spark.createDataFrame([], TOTALS_SCHEMA)
    last = F.max(F.struct("batch", "trips", "fare_units")).alias("last")
    return totals.groupBy("zone_id", "hour_start").agg(last).select(
        "zone_id", "hour_start", "last.trips", exact_total("last.fare_units").alias("revenue"))


def hourly_zone_demand(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Demand per pickup zone and hour after all trip records of the folder have streamed in."""
    ws = Workspace.resolve(spark, "hourly-demand", workspace)
    # A stream takes a table that is a single file only by a pattern.
    start_hourly_demand(spark, table_path(folder, TRIP_RECORDS) + "*", ws, every=None).awaitTermination()
    return read_hourly_demand(spark, ws)
