"""Anomaly scores for deduplicated trips: how unusual the fare, distance, duration and route are.

Fare per mile, distance and duration are scored by robust z-scores, |x - median| / (1.4826 *
MAD), within the trip's rate code, since airport flat rates and negotiated fares follow
other scales than the standard meter. Medians and MADs come from ``percentile_approx``
(fixed-size sketches merged across partitions) in two grouped passes and are joined back
on the rate code, broadcast while the codes are few; the route score is the surprise, log10(N / trips on the same pickup and
drop-off cells), from an aggregate per cell pair joined back on the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.functions.grid import cell
from metermart.functions.timefn import minute_boundaries
from metermart.schema import DEDUP_KEYS

_MAD_SCALE = 1.4826
_ACCURACY = 10000
#: Rate codes whose statistics may be broadcast; beyond that the join shuffles.
MAX_BROADCAST_CODES = 100_000
# Floors of the MAD per feature, so a group with constant values still gives finite scores.
_MIN_SPREAD = {"fare_per_mile": 0.05, "distance": 0.05, "minutes": 0.5}


def _features(trips: DataFrame) -> DataFrame:
    d = F.col("trip_distance").cast("double")
    px, py = cell(F.col("pickup_lon"), F.col("pickup_lat"))
    dx, dy = cell(F.col("dropoff_lon"), F.col("dropoff_lat"))
    return trips.select(
        *DEDUP_KEYS, "rate_code_id",
        F.when(d > 0, F.col("total_amount").cast("double") / d).alias("fare_per_mile"),
        d.alias("distance"),
        minute_boundaries("pickup_time", "dropoff_time").cast("double").alias("minutes"),
        px.alias("px"), py.alias("py"), dx.alias("dx"), dy.alias("dy"),
    )


def _robust_z(x: Column, med: Column, mad: Column, floor: float) -> Column:
    return F.abs(x - med) / (F.greatest(mad, F.lit(floor)) * _MAD_SCALE)


def trip_anomaly_scores(trips: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per trip: robust z-scores of fare per mile, distance and minutes, route surprise,
    the largest of them as ``anomaly_score`` and ``is_anomaly`` above ``threshold``."""
    feats = _features(trips)
    names = list(_MIN_SPREAD)
    medians = feats.groupBy(F.col("rate_code_id").alias("_rc")).agg(
        *[F.percentile_approx(n, 0.5, _ACCURACY).alias(f"med_{n}") for n in names])
    # Statistics per rate code are a handful of rows; junk codes could make them many.
    few = medians.select("_rc").limit(MAX_BROADCAST_CODES + 1).count() <= MAX_BROADCAST_CODES
    small = F.broadcast if few else (lambda table: table)
    medians = small(medians)
    with_med = feats.join(medians, feats.rate_code_id.eqNullSafe(medians._rc), "left").drop("_rc")
    mads = with_med.groupBy(F.col("rate_code_id").alias("_rc")).agg(
        *[F.percentile_approx(F.abs(F.col(n) - F.col(f"med_{n}")), 0.5, _ACCURACY).alias(f"mad_{n}")
          for n in names])
    mads = small(mads)
    scored = with_med.join(mads, with_med.rate_code_id.eqNullSafe(mads._rc), "left").drop("_rc")
    z = {n: _robust_z(F.col(n), F.col(f"med_{n}"), F.col(f"mad_{n}"), _MIN_SPREAD[n]) for n in names}
    # Trips without a route get cells that don't exist, each its own, so that they don't meet in one task.
    nowhere = (-1_000_000_000 - F.pmod(F.xxhash64(*DEDUP_KEYS), F.lit(1_000_000))).cast("int")
    px = F.when(F.col("px").isNotNull() & F.col("dx").isNotNull(), F.col("px")).otherwise(nowhere).alias("px")
    scored = scored.select(*DEDUP_KEYS, px, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("py", "dx", "dy")],
                           z["fare_per_mile"].alias("fare_z"), z["distance"].alias("distance_z"),
                           z["minutes"].alias("duration_z"))
    routes = (feats.filter(F.col("px").isNotNull() & F.col("dx").isNotNull())
              .groupBy("px", "py", "dx", "dy").agg(F.count(F.lit(1)).alias("route_trips")))
    n_routed = routes.agg(F.sum("route_trips")).first()[0] or 0
    with_route = scored.join(routes, ["px", "py", "dx", "dy"], "left")
    route_z = F.when(F.col("route_trips").isNotNull(),
                     F.log10(F.lit(float(max(n_routed, 1))) / F.col("route_trips")))
    out = with_route.select(*DEDUP_KEYS, "fare_z", "distance_z", "duration_z",
                            F.coalesce(F.col("route_trips"), F.lit(0)).cast("long").alias("route_trips"),
                            route_z.alias("route_z"))
    score = F.greatest(*[F.coalesce(F.col(c), F.lit(0.0)) for c in ["fare_z", "distance_z", "duration_z", "route_z"]])
    return out.withColumn("anomaly_score", score).withColumn("is_anomaly", F.col("anomaly_score") > threshold)
