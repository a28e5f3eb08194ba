"""Small hand-made trip rows for tests (invented values, not real trips)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from farelight.schema import RAW_TRIP_SCHEMA

BASE = {
    "hvfhs_license_num": "HV0003", "dispatching_base_num": "B00001", "originating_base_num": None,
    "request_datetime": None, "on_scene_datetime": None,
    "pickup_datetime": dt.datetime(2024, 1, 7, 10, 0, 0),
    "dropoff_datetime": dt.datetime(2024, 1, 7, 10, 30, 0),
    "PULocationID": 1, "DOLocationID": 2, "trip_miles": 5.0, "trip_time": 1800,
    "base_passenger_fare": 20.0, "tolls": 1.0, "bcf": 0.5, "sales_tax": 1.5,
    "congestion_surcharge": 2.75, "airport_fee": 2.5, "tips": 3.0, "driver_pay": 15.0,
    "shared_request_flag": "N", "shared_match_flag": "N", "access_a_ride_flag": "N",
    "wav_request_flag": "N", "wav_match_flag": "N", "cbd_congestion_fee": None,
    "src_year": 2024, "src_month": 1, "source_file": "raw-data/fhvhv/2024/01.parquet",
}

MONEY = ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay")


def row(**changes) -> dict:
    out = dict(BASE)
    out.update(changes)
    return out


def edge_rows() -> list[dict]:
    """The 23 edge rows: bounds, nulls, NaN, flags, fractional seconds and period mismatch."""
    t = dt.datetime
    return [
        row(),                                                     # 1 kept
        row(pickup_datetime=None),                                 # 2 critical null
        row(dropoff_datetime=None),                                # 3
        row(PULocationID=None),                                    # 4
        row(DOLocationID=None),                                    # 5
        row(dropoff_datetime=t(2024, 1, 7, 10, 0, 0)),             # 6 time order
        row(dropoff_datetime=t(2024, 1, 7, 9, 0, 0)),              # 7
        row(trip_miles=0.0),                                       # 8 ranges
        row(trip_miles=500.0),                                     # 9
        row(trip_miles=None),                                      # 10
        row(trip_miles=math.nan),                                  # 11
        row(base_passenger_fare=-0.01),                            # 12
        row(base_passenger_fare=1000.0),                           # 13
        row(base_passenger_fare=None),                             # 14
        row(trip_miles=499.99, base_passenger_fare=999.99),        # 15 kept
        row(base_passenger_fare=0.0),                              # 16 kept
        row(**{c: None for c in MONEY}),                           # 17 kept, zero-filled
        row(tips=math.nan),                                        # 18 kept, tips 0
        row(tips=-5.0),                                            # 19 kept, negative stays
        row(shared_request_flag="Y", shared_match_flag="y", access_a_ride_flag=" ",
            wav_request_flag=None, wav_match_flag="N"),            # 20 kept
        row(pickup_datetime=t(2024, 1, 7, 10, 0, 0, 100000),
            dropoff_datetime=t(2024, 1, 7, 10, 0, 0, 900000)),     # 21 kept, 0 minutes
        row(pickup_datetime=t(2023, 12, 31, 23, 50),
            dropoff_datetime=t(2024, 1, 1, 0, 20)),                # 22 kept, month 12
        row(),                                                     # 23 duplicate of row 1
    ]


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_TRIP_SCHEMA.fields) for r in rows],
                                 RAW_TRIP_SCHEMA)
