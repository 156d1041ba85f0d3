"""The hourly metrics mart: one row per date, hour, weekday, vendor, payment type and shift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metermart.functions.numeric import cents_mean, mean2, round2
from metermart.functions.timefn import weekday_sunday0
from metermart.schema import MART_KEYS


def calendar_keys(enriched: DataFrame) -> DataFrame:
    """Pickup date, hour 0-23 and weekday with Sunday = 0."""
    return enriched.select(
        "*",
        F.col("pickup_time").cast("date").alias("data_corrida"),
        F.hour("pickup_time").cast("long").alias("hora_dia"),
        weekday_sunday0("pickup_time").alias("dia_semana_num"),
    )


def mart_measures():
    """The nine mart measures, in mart column order."""
    return [
        F.count(F.lit(1)).alias("total_corridas"),
        F.sum("passenger_count").cast("long").alias("total_passageiros"),
        mean2("trip_distance").alias("distancia_media_milhas"),
        F.sum("trip_distance").cast("decimal(38,2)").alias("distancia_total_milhas"),
        F.sum("duracao_minutos").cast("long").alias("tempo_total_minutos"),
        F.sum("total_amount").cast("decimal(38,2)").alias("receita_total"),
        mean2("total_amount").alias("ticket_medio"),
        mean2("tip_amount").alias("gorjeta_media"),
        round2(cents_mean("receita_por_minuto")).alias("rentabilidade_media_minuto"),
    ]


def trip_mart(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched trips into the hourly mart; empty cells have no row.

    A partial aggregate runs before the shuffle, so the exchange carries at most one row
    per cell and map task whatever the trip volume.
    """
    return calendar_keys(enriched).groupBy(*MART_KEYS).agg(*mart_measures())


def write_mart(mart: DataFrame, table_dir: str, files: int = 1) -> str:
    """Publish the mart as a new version of ``table_dir`` (sorted by its keys) and return it.

    The mart is small (calendar x codes), so it is written as ``files`` files; readers of
    the table never see a partial version.
    """
    from metermart.sources.store import publish

    return publish(mart, table_dir, files=files, sort_by=MART_KEYS)


def read_mart(spark, table_dir: str) -> DataFrame:
    """The current mart version of ``table_dir``, queried by path without a catalog."""
    from metermart.sources.store import read_current

    return read_current(spark, table_dir)
