"""Approximate aggregates with bounded error: quantile sketches, HyperLogLog, sampling.

Each is a mergeable sketch evaluated as a partial aggregate, so its state per group is
fixed-size whatever the group's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metermart.functions.timefn import month_start
from metermart.operators.geo import pickup_cell_counts, with_cells

# Relative rank error 1 / accuracy of percentile_approx's Greenwald-Khanna sketch.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct-count estimate.
DISTINCT_RSD = 0.01


def approx_fare_quantiles_by_hour(enriched: DataFrame) -> DataFrame:
    """50th, 90th and 99th percentile of the total per pickup hour, with the exact count."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (enriched.filter(F.col("total_amount").isNotNull())
           .groupBy(F.hour("pickup_time").alias("hour"))
           .agg(F.count(F.lit(1)).alias("trips"), q.alias("q")))
    return agg.select("hour", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_median_duration(enriched: DataFrame) -> DataFrame:
    """Approximate median and exact mean duration per day shift and distance band."""
    return enriched.groupBy("turno_dia", "faixa_distancia").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duracao_minutos", 0.5, QUANTILE_ACCURACY).cast("long").alias("median_minutes"),
        (F.sum("duracao_minutos").cast("double") / F.count("duracao_minutos")).alias("mean_minutes"),
    )


def approx_distinct_pickup_cells(enriched: DataFrame) -> DataFrame:
    """Estimated distinct pickup cells per pickup date and vendor (HyperLogLog++)."""
    c = with_cells(enriched)
    cell_key = F.when(F.col("cell_x").isNotNull(),
                      (F.col("cell_x").cast("long") + 1048576) * 2097152 + (F.col("cell_y").cast("long") + 1048576))
    return c.groupBy(F.col("pickup_time").cast("date").alias("pickup_date"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(cell_key, DISTINCT_RSD).alias("distinct_cells"),
    )


def approx_top_pickup_cells(enriched: DataFrame, support: float = 0.01) -> DataFrame:
    """Pickup cells holding at least ``support`` of the trips that have a pickup cell.

    Per-cell counts come from a partial aggregate whose output is one row per grid cell
    (bounded by the validity box), so the counts reported are exact, well inside the
    allowed error, and the threshold is a window sum over those few rows.
    """
    counts = pickup_cell_counts(enriched)
    total = F.sum("trips").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .filter(F.col("trips") >= F.col("_n") * support)
            .select("cell_x", "cell_y", F.col("trips").alias("est_trips")))


def stratified_trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of deduplicated trips.

    Each row is kept when a 53-bit uniform drawn from a hash of the seed and its dedup key
    is below ``fraction``: rows are chosen independently, every stratum (vendor, pickup
    month) gets its expected share, and the same seed and input give the same sample
    whatever the partitioning.
    """
    h = F.xxhash64(F.lit(seed), "pickup_time", "vendor_id", "trip_distance", "total_amount")
    u = F.abs(h % F.lit(9007199254740992)).cast("double") / 9007199254740992.0
    return trips.filter(u < fraction)


def strata_sizes(trips: DataFrame) -> DataFrame:
    """Rows per stratum (vendor, pickup month), for checking a sample's proportions."""
    return trips.groupBy("vendor_id", month_start("pickup_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
