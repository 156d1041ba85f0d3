"""Which features of trips come together, and how much more often than by chance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metermart.operators.geo import with_cells

#: Payment, tariff, time of day, length, weekend and pickup cell.
FEATURES = ("payment_type", "rate_code_id", "turno_dia", "faixa_distancia", "is_weekend", "area")


def frequent_trip_patterns(enriched: DataFrame, one_in: int = 1000, features: Sequence[str] = FEATURES) -> DataFrame:
    """Every combination of two or more features that at least one in ``one_in`` trips has.

    A feature that a pattern leaves open is null; a trip's own nulls are no feature. ``lift`` is the number
    of trips over the number expected if the features were independent, so 1 means that they have nothing
    to do with each other.

    Trips are counted by all features first, so the combinations are made from a table that codes and map
    cells bound. At most ``one_in`` patterns of the same features are frequent, which bounds the rest.
    """
    trips = with_cells(enriched).withColumn("area", F.when(F.col("cell_x").isNotNull(), F.struct("cell_x", "cell_y")))
    every = trips.count()
    known = reduce(lambda a, b: a & b, [F.col(f"open.{c}").cast("boolean") | F.col(c).isNotNull() for c in features])
    patterns = (trips.groupBy(*features).agg(F.count("*").alias("n")).cube(*features)
                .agg(F.sum("n").alias("trips"), F.struct(*[F.grouping(c).alias(c) for c in features]).alias("open"))
                .where(known & (F.col("trips") * one_in >= every))
                .withColumn("features", len(features) - sum(F.col(f"open.{c}") for c in features)))
    expected = F.lit(float(every))
    for c in features:
        alone = F.max(F.when(F.col("features") == 1, F.col("trips"))).over(Window.partitionBy(c))
        patterns = patterns.withColumn(f"{c}_share", F.when(F.col(c).isNull(), 1.0).otherwise(alone / every))
        expected = expected * F.col(f"{c}_share")
    return patterns.where("features > 1").select(*features, F.col("features").cast("int").alias("features"), "trips",
                                                 (F.col("trips") / every).alias("share"), (F.col("trips") / expected).alias("lift"))
