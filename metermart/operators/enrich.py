"""Trip features: duration, day shift, distance band, weekend flag, revenue rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.functions.labels import day_shift, distance_band
from metermart.functions.numeric import round2
from metermart.functions.timefn import minute_boundaries


def trip_duration(trips: DataFrame) -> DataFrame:
    """+duracao_minutos: minute boundaries crossed from pickup to drop-off (wall clock)."""
    return trips.withColumn("duracao_minutos", minute_boundaries("pickup_time", "dropoff_time"))


def day_shift_column(trips: DataFrame) -> DataFrame:
    """+turno_dia from the pickup hour."""
    return trips.withColumn("turno_dia", day_shift(F.hour("pickup_time")))


def distance_band_column(trips: DataFrame) -> DataFrame:
    """+faixa_distancia from the distance."""
    return trips.withColumn("faixa_distancia", distance_band(F.col("trip_distance")))


def weekend_flag(trips: DataFrame) -> DataFrame:
    """+is_weekend: 1 for a Saturday or Sunday pickup, else 0."""
    weekend = F.dayofweek("pickup_time").isin(1, 7)
    return trips.withColumn("is_weekend", F.when(weekend, F.lit(1)).otherwise(F.lit(0)))


def _rate(divisor: Column) -> Column:
    total = F.col("total_amount").cast("double")
    return F.when(divisor > 0, round2(total / divisor.cast("double"))).otherwise(F.lit(0.0))


def revenue_per_minute(trips: DataFrame) -> DataFrame:
    """+receita_por_minuto: total / duration to cents, 0.0 unless the duration is positive."""
    return trips.withColumn("receita_por_minuto", _rate(F.col("duracao_minutos")))


def revenue_per_mile(trips: DataFrame) -> DataFrame:
    """+receita_por_milha: total / distance to cents, 0.0 unless the distance is positive."""
    return trips.withColumn("receita_por_milha", _rate(F.col("trip_distance")))


def enrich_trips(valid: DataFrame) -> DataFrame:
    """Add duracao_minutos, turno_dia, faixa_distancia, is_weekend and two revenue rates.

    Duration counts minute boundaries crossed on the wall clock; revenue per minute and per
    mile are the total over duration or distance rounded to cents, 0.0 when the divisor is
    not positive. The steps are column additions that Catalyst collapses into one
    projection.
    """
    out = valid
    for step in (trip_duration, day_shift_column, distance_band_column, weekend_flag,
                 revenue_per_minute, revenue_per_mile):
        out = step(out)
    return out
