"""Feed jobs: final results equal one batch over all messages, whatever the batching and restarts."""

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from metermart import jobs
from metermart.operators.staging import stage_trips
from metermart.plans.batch import mart_from_staged
from metermart.schema import MART_COLUMNS, RAW_COLUMNS
from tests.conftest import data_dir

def same_rows(got, expected) -> None:
    assert got.columns == expected.columns
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def expected_mart(messages):
    """The mart of all messages in one batch."""
    return mart_from_staged(stage_trips(messages.select(*RAW_COLUMNS)))


def test_feed_jobs_equal_one_batch(spark):
    folder = data_dir("sf0.01")
    messages = spark.read.parquet(os.path.join(folder, "trip_feed.parquet"))
    assert jobs.feed_to_bronze(spark, folder).count() == messages.count()
    same_rows(jobs.streaming_hourly_mart(spark, folder).select(*MART_COLUMNS),
              expected_mart(messages).select(*MART_COLUMNS))
    distinct = messages.select(*RAW_COLUMNS).distinct().count()
    assert jobs.streaming_feed_dedup(spark, folder).select(*RAW_COLUMNS).distinct().count() == distinct
    rows = messages.select("received_at", "tpep_pickup_datetime", "tpep_dropoff_datetime").toPandas()
    ended = rows.tpep_dropoff_datetime.fillna(rows.tpep_pickup_datetime)
    lag = (rows.received_at - ended).dt.total_seconds()
    assert jobs.late_arrival_report(spark, folder).count() == (lag > 3600).sum()
    by_date = jobs.feed_arrival_lag(spark, folder).toPandas()
    assert by_date.messages.sum() == len(rows)
    assert jobs.streaming_quality_monitor(spark, folder).agg(F.sum("messages")).first()[0] == len(rows)
