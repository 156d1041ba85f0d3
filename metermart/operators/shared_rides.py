"""How many trips could have shared a cab: same route on the grid, pickups a short wait apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metermart.functions.timefn import epoch_micros
from metermart.operators.geo import with_cells
from metermart.operators.mart import calendar_keys
from metermart.operators.near_duplicates import near_duplicate_trips

_ROUTE = ["cell_x", "cell_y", "to_x", "to_y"]
_KEY = ["vendor_id", "pickup_time", "trip_distance", "total_amount"]
_HOUR_MICROS = 3_600_000_000


def _recorded_twice(trips: DataFrame, wait: int) -> DataFrame:
    """Per trip the number of trips on its route and within ``wait`` that are the same ride again."""
    pairs = near_duplicate_trips(trips, same=_ROUTE).where(
        F.abs(epoch_micros("a_pickup_time") - epoch_micros("b_pickup_time")) <= wait)
    side = lambda s: F.struct(*[F.col(c if c == "vendor_id" else f"{s}_{c}").alias(c) for c in _KEY])
    return (pairs.select(F.explode(F.array(side("a"), side("b"))).alias("trip")).select("trip.*")
            .groupBy(*_KEY).agg(F.count("*").alias("copies")))


def shared_ride_potential(enriched: DataFrame, max_wait: int = 300) -> DataFrame:
    """Trips per pickup date and hour, and how many of them had another trip to share a cab with.

    A partner has the same pickup and drop-off cell and a pickup at most ``max_wait`` seconds away,
    and isn't the same ride recorded twice. Partners are counted by a sliding window, never paired:
    a route's trips are dealt by hour, those near an hour's edge to both hours, so a busy route is
    spread over many tasks. Trips without a position count as trips but have no partner.
    """
    wait = max_wait * 1_000_000
    width = max(_HOUR_MICROS, wait)
    trips = calendar_keys(with_cells(enriched)).select(
        *_ROUTE, *_KEY, "dropoff_time", "data_corrida", "hora_dia", epoch_micros("pickup_time").alias("at"))
    located = trips.where("cell_x is not null and to_x is not null")
    slot = lambda at: F.floor(at / width)
    near = (Window.partitionBy(*_ROUTE, "slot").orderBy("at").rangeBetween(-wait, wait))
    counted = (located.withColumn("slot", F.explode(F.array_distinct(F.array(
                   slot(F.col("at") - wait), slot(F.col("at")), slot(F.col("at") + wait)))))
               .withColumn("others", F.count("*").over(near) - 1)
               .where(F.col("slot") == slot(F.col("at"))))
    shareable = F.col("others") > F.coalesce("copies", F.lit(0))
    per_hour = (counted.join(_recorded_twice(located, wait), _KEY, "left")
                .groupBy("data_corrida", "hora_dia").agg(F.count_if(shareable).alias("shareable")))
    return (trips.groupBy("data_corrida", "hora_dia").agg(F.count("*").alias("trips"))
            .join(per_hour, ["data_corrida", "hora_dia"], "left")
            .select("data_corrida", "hora_dia", "trips", F.coalesce("shareable", F.lit(0)).cast("long").alias("shareable"))
            .withColumn("shareable_pct", 100 * F.col("shareable").cast("double") / F.col("trips")))
