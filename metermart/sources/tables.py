"""Reading the trip source tables from a folder of ``<name>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METER_TABLES = ["meter_trips", "meter_trips_2015"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"
