"""Trips as open data: means of groups so large that none describes a single ride."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.operators.geo import with_cells

_PLACES = ["from_x", "from_y", "to_x", "to_y"]


def open_data_release(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Groups of at least ``k`` trips: by date and cells, then by month, then by month and wider cells.

    Each level groups only the trips that the finer levels couldn't publish, so a trip counts once.
    Those left at the end are withheld. Coarser levels add up the sums of the finer one.
    """
    def grouped(rows: DataFrame, period: Column, width: int) -> DataFrame:
        places = [F.floor(F.col(c) / width).cast("int").alias(c) for c in _PLACES]
        return rows.groupBy(period.alias("period_start"), *places).agg(
            *[F.sum(c).alias(c) for c in ("trips", "minutes", "total")])

    trips = with_cells(enriched).select(
        F.col("pickup_time").cast("date").alias("period_start"), F.col("cell_x").alias("from_x"), F.col("cell_y").alias("from_y"),
        "to_x", "to_y", F.lit(1).alias("trips"), F.col("duracao_minutos").alias("minutes"), F.col("total_amount").alias("total"))
    period, month = F.col("period_start"), F.trunc("period_start", "month")
    by_date = grouped(trips, period, 1)
    by_month = grouped(by_date.where(F.col("trips") < k), month, 1)
    wider = grouped(by_month.where(F.col("trips") < k), period, 10)
    mean = lambda c: (F.col(c).cast("double") / F.col("trips")).alias(f"avg_{c}")
    return reduce(DataFrame.unionByName, [
        groups.where(F.col("trips") >= k).select(F.lit(level).alias("level"), "period_start", *_PLACES, "trips", mean("minutes"), mean("total"))
        for level, groups in enumerate((by_date, by_month, wider), 1)])
