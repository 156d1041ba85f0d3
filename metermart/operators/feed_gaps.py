"""Feed outages: pickup hours with far fewer messages than is usual for their hour of the week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metermart.functions.timefn import epoch_micros

_HOUR_MICROS = 3_600_000_000


def _first_hour(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 24


def feed_volume_gaps(messages: DataFrame, start: date = date(2016, 1, 29), end: date = date(2016, 4, 7),
                     share: float = 0.5) -> DataFrame:
    """Hours from ``start`` to ``end`` (inclusive dates) with fewer messages than ``share`` of the mean.

    The mean is over all hours of the period with the same weekday and hour of day, empty ones
    included. Messages count by ``tpep_pickup_datetime``, re-sent copies too.
    """
    low, high = _first_hour(start), _first_hour(end) + 24
    # Only one count per hour leaves the scan's tasks; everything after is as small as the calendar.
    counts = (messages.select(F.floor(epoch_micros("tpep_pickup_datetime") / _HOUR_MICROS).cast("long").alias("hour"))
              .where(F.col("hour").between(low, high - 1)).groupBy("hour").agg(F.count("*").alias("messages")))
    hours = messages.sparkSession.range(low, high).withColumnRenamed("id", "hour").join(counts, "hour", "left").select(
        "hour", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))
    means = hours.groupBy((F.col("hour") % 168).alias("hour_of_week")).agg(F.avg("messages").alias("mean_messages"))
    return (hours.join(means, F.col("hour") % 168 == F.col("hour_of_week"))
            .where(F.col("messages") < share * F.col("mean_messages"))
            .select(F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, cast(hour AS int))")
                    .alias("pickup_hour"), "messages", "mean_messages"))
