"""Small made-up trips for boundary tests: one valid Monday-morning trip and overrides of it."""

from __future__ import annotations

import datetime as dt

from metermart.schema import RAW_COLUMNS, RAW_SCHEMA

# A made-up valid trip (raw 2016 header), the base of every case.
BASE = {
    "VendorID": 1, "RatecodeID": 1, "store_and_fwd_flag": "N",
    "tpep_pickup_datetime": dt.datetime(2016, 1, 4, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2016, 1, 4, 8, 10, 0),
    "passenger_count": 1, "trip_distance": 2.0,
    "pickup_longitude": -73.98, "pickup_latitude": 40.75,
    "dropoff_longitude": -73.95, "dropoff_latitude": 40.78,
    "payment_type": 1, "total_amount": 13.30, "fare_amount": 10.0, "extra": 0.5,
    "tip_amount": 2.0, "tolls_amount": 0.0, "mta_tax": 0.5, "improvement_surcharge": 0.3,
}

STAGED_NAME = {
    "vendor_id": "VendorID", "rate_code_id": "RatecodeID", "pickup_time": "tpep_pickup_datetime",
    "dropoff_time": "tpep_dropoff_datetime", "pickup_lon": "pickup_longitude",
    "pickup_lat": "pickup_latitude", "dropoff_lon": "dropoff_longitude", "dropoff_lat": "dropoff_latitude",
}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def trip(**overrides) -> tuple:
    row = dict(BASE)
    for k, v in overrides.items():
        row[STAGED_NAME.get(k, k)] = v
    return tuple(row[c] for c in RAW_COLUMNS)


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_SCHEMA)
