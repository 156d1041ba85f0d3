"""Near-duplicate trips: distinct dedup keys that are probably one ride recorded twice.

A pair needs the same vendor, pickups and drop-offs at most ``max_seconds`` apart, distances
within ``max_miles`` and totals within ``max_amount``. Rather than comparing all trips of a
vendor, pickup time, drop-off time and distance are cut into slots eight times as wide as their
limit, and trips are joined by vendor and slots. A trip less than a limit below the end of a slot
is copied to the next one too, which makes 1.4 rows of a trip on average. Both sides of the join
are the same rows, so they are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.functions.timefn import epoch_micros, from_epoch_micros

_SLOT_WIDTH = 8
_NEEDED = ["vendor_id", "pickup_time", "dropoff_time", "trip_distance", "total_amount"]
_KEY = ["pickup", "trip_distance", "total_amount"]


def near_duplicate_trips(trips: DataFrame, max_seconds: int = 60, max_miles: Decimal = Decimal("0.1"),
                         max_amount: Decimal = Decimal("1.00"), same: Sequence[str] = ()) -> DataFrame:
    """Pairs (a, b) of near-identical deduplicated trips, a's key sorting first.

    Both trips of a pair also agree in the columns ``same``, none of them null.
    """
    limits = {"pickup": max_seconds * 1_000_000, "dropoff": max_seconds * 1_000_000, "trip_distance": max_miles}

    def slot(value: Column, limit: int | Decimal) -> Column:
        return F.floor(value.cast("double") / F.lit(float(_SLOT_WIDTH * limit)))

    # Times are compared as numbers, which costs far less per candidate pair than adding intervals.
    copies = trips.where(" and ".join(f"{c} is not null" for c in _NEEDED)).select(
        "vendor_id", *same, epoch_micros("pickup_time").alias("pickup"), epoch_micros("dropoff_time").alias("dropoff"),
        "trip_distance", "total_amount")
    for c, limit in limits.items():
        copies = copies.withColumn(f"{c}_slot", F.explode(F.array_distinct(F.array(
            slot(F.col(c), limit), slot(F.col(c) + F.lit(limit), limit)))))

    def gap(value: str) -> Column:
        return F.abs(F.col(f"a.{value}") - F.col(f"b.{value}"))

    pairs = copies.alias("a").join(copies.alias("b"), [
        *[F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("vendor_id", *same, *[f"{c}_slot" for c in limits])],
        F.col("a.pickup") <= F.col("b.pickup"),
        *[gap(c) <= F.lit(limit) for c, limit in limits.items()], gap("total_amount") <= F.lit(max_amount),
        F.struct(*[f"a.{c}" for c in _KEY]) < F.struct(*[f"b.{c}" for c in _KEY]),
        # Two trips may meet in several slots; the one that the larger value lies in counts.
        *[F.col(f"a.{c}_slot") == slot(F.greatest(f"a.{c}", f"b.{c}"), limit) for c, limit in limits.items()]])
    return pairs.select("a.vendor_id", *[c for side in "ab" for c in (
        from_epoch_micros(f"{side}.pickup").alias(f"{side}_pickup_time"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in _KEY[1:]])])
