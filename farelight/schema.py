"""Canonical column names and types of trips and of the result documents.

Raw monthly trip files drift over time (integer zone ids, an all-null integer
``airport_fee``, columns added or removed).  Every reader conforms them to
``RAW_TRIP_SCHEMA`` so the rest of the library sees one shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"
MILES = "trip_miles"
FARE = "base_passenger_fare"
TIPS = "tips"
SHARED_FLAG = "shared_request_flag"
DURATION = "trip_duration_minutes"
TOTAL_AMOUNT = "total_amount"
SRC_YEAR = "src_year"
SRC_MONTH = "src_month"
SOURCE_FILE = "source_file"

PERIOD_COLUMNS = (SRC_YEAR, SRC_MONTH)

# Columns a row cannot lack: both timestamps and both zone ids.
CRITICAL_COLUMNS = (PICKUP, DROPOFF, PICKUP_ZONE, DROPOFF_ZONE)

# Extra money columns that are zero-filled when null or NaN.
EXTRA_MONEY_COLUMNS = (
    "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay",
)

# Parts of total_amount, in the order they are added (bcf and driver_pay are not part of it).
TOTAL_AMOUNT_PARTS = (
    FARE, "tolls", "sales_tax", "congestion_surcharge", "airport_fee", "tips",
)

# Yes/no flags; only the exact text 'Y' means true.
FLAG_COLUMNS = (
    "shared_request_flag", "shared_match_flag", "access_a_ride_flag",
    "wav_request_flag", "wav_match_flag",
)

RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("originating_base_num", T.StringType()),
    T.StructField("request_datetime", T.TimestampNTZType()),
    T.StructField("on_scene_datetime", T.TimestampNTZType()),
    T.StructField(PICKUP, T.TimestampNTZType()),
    T.StructField(DROPOFF, T.TimestampNTZType()),
    T.StructField(PICKUP_ZONE, T.LongType()),
    T.StructField(DROPOFF_ZONE, T.LongType()),
    T.StructField(MILES, T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField(FARE, T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("bcf", T.DoubleType()),
    T.StructField("sales_tax", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("shared_match_flag", T.StringType()),
    T.StructField("access_a_ride_flag", T.StringType()),
    T.StructField("wav_request_flag", T.StringType()),
    T.StructField("wav_match_flag", T.StringType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
    T.StructField(SRC_YEAR, T.IntegerType()),
    T.StructField(SRC_MONTH, T.IntegerType()),
    T.StructField(SOURCE_FILE, T.StringType()),
])

RAW_TRIP_COLUMNS = tuple(f.name for f in RAW_TRIP_SCHEMA.fields)


def clean_trip_schema(raw: T.StructType = RAW_TRIP_SCHEMA) -> T.StructType:
    """Schema of cleaned trips: flags become booleans, duration and total amount are added."""
    fields = [
        T.StructField(f.name, T.BooleanType(), False) if f.name in FLAG_COLUMNS else f
        for f in raw.fields
    ]
    fields.append(T.StructField(DURATION, T.DoubleType()))
    fields.append(T.StructField(TOTAL_AMOUNT, T.DoubleType()))
    return T.StructType(fields)


CLEAN_TRIP_SCHEMA = clean_trip_schema()

# ---- result documents -------------------------------------------------------

SUMMARY_FIELDS = (
    ("total_trips", T.LongType()),
    ("total_revenue", T.DoubleType()),
    ("avg_fare", T.DoubleType()),
    ("avg_distance", T.DoubleType()),
    ("avg_duration", T.DoubleType()),
    ("total_tips", T.DoubleType()),
    ("avg_tips", T.DoubleType()),
    ("shared_trips", T.LongType()),
    ("shared_trip_rate", T.DoubleType()),
)
SUMMARY_NAMES = tuple(n for n, _ in SUMMARY_FIELDS)
TIPS_MEASURES = ("total_tips", "avg_tips")
SHARED_MEASURES = ("shared_trips", "shared_trip_rate")


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SUMMARY_STRUCT = _struct(SUMMARY_FIELDS)
YEAR_SUMMARY_STRUCT = _struct(SUMMARY_FIELDS + (("year", T.IntegerType()),))
MONTHLY_METRIC_STRUCT = _struct((("year", T.IntegerType()), ("month", T.IntegerType())) + SUMMARY_FIELDS)
HOURLY_STRUCT = _struct((
    ("hour", T.IntegerType()), ("total_trips", T.LongType()),
    ("avg_fare", T.DoubleType()), ("avg_distance", T.DoubleType()),
))
WEEKDAY_STRUCT = _struct((
    ("day_of_week", T.IntegerType()), ("day_name", T.StringType()), ("total_trips", T.LongType()),
    ("avg_fare", T.DoubleType()), ("avg_distance", T.DoubleType()),
))
DATA_QUALITY_STRUCT = _struct((
    ("original_records", T.LongType()), ("clean_records", T.LongType()),
    ("removed_records", T.LongType()), ("quality_score_percent", T.DoubleType()),
))
STATISTICS_STRUCT = _struct((
    ("total_trips", T.LongType()), ("avg_trip_miles", T.DoubleType()),
    ("avg_trip_duration_min", T.DoubleType()), ("avg_fare_usd", T.DoubleType()),
    ("avg_tips_usd", T.DoubleType()), ("total_revenue_usd", T.DoubleType()),
))

YEAR_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("summary", YEAR_SUMMARY_STRUCT),
    T.StructField("monthly_metrics", T.ArrayType(MONTHLY_METRIC_STRUCT)),
    T.StructField("hourly_patterns", T.ArrayType(HOURLY_STRUCT)),
    T.StructField("day_of_week_patterns", T.ArrayType(WEEKDAY_STRUCT)),
])

MONTH_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("summary", SUMMARY_STRUCT),
    T.StructField("hourly_patterns", T.ArrayType(HOURLY_STRUCT)),
    T.StructField("day_of_week_patterns", T.ArrayType(WEEKDAY_STRUCT)),
])

INDEX_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("total_years", T.LongType()),
    T.StructField("years_analyzed", T.ArrayType(T.IntegerType())),
    T.StructField("yearly_summaries", T.ArrayType(YEAR_SUMMARY_STRUCT)),
])

QUALITY_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("data_quality", DATA_QUALITY_STRUCT),
    T.StructField("statistics", STATISTICS_STRUCT),
])

# Stored documents: one row per stored version of a key.
DOCUMENT_STORE_SCHEMA = T.StructType([
    T.StructField("doc_key", T.StringType(), False),
    T.StructField("written_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType(), False),
])

# Listing of landed raw files.
LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("modified_at", T.TimestampNTZType(), False),
])
