"""Near-duplicate trips against comparing all pairs."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np

from metermart.operators.near_duplicates import near_duplicate_trips


def test_pairs_by_comparing_all_trips(spark):
    draw = np.random.default_rng(5)
    start = datetime(2016, 1, 1, 12)
    rows = set()
    while len(rows) < 600:  # made-up trips, many of them exactly at a limit from each other
        pickup = start + timedelta(seconds=int(draw.integers(0, 60)) * 15)
        rows.add((int(draw.integers(1, 3)), pickup, pickup + timedelta(seconds=int(draw.integers(0, 12)) * 30),
                  Decimal(int(draw.integers(-2, 12))) / 20, Decimal(int(draw.integers(0, 6))) / 2))
    rows = [*rows, (None, start, start, Decimal(0), Decimal(0)), (1, None, start, Decimal(0), Decimal(0)),
            (1, start, None, Decimal(0), Decimal(0)), (1, start, start, None, Decimal(0)), (1, start, start, Decimal(0), None)]
    trips = spark.createDataFrame(rows, """vendor_id int, pickup_time timestamp_ntz, dropoff_time timestamp_ntz,
        trip_distance decimal(10,2), total_amount decimal(10,2)""")
    # The time of a drop-off is no part of a trip's key.
    trips = trips.groupBy("vendor_id", "pickup_time", "trip_distance", "total_amount").agg({"dropoff_time": "min"}).withColumnRenamed(
        "min(dropoff_time)", "dropoff_time")
    key = lambda r: (r.pickup_time, r.trip_distance, r.total_amount)
    for seconds in (60, 30):
        wanted = Counter()
        for a, b in combinations([r for r in trips.collect() if None not in tuple(r)], 2):
            a, b = sorted((a, b), key=key)
            if (a.vendor_id == b.vendor_id and (b.pickup_time - a.pickup_time).total_seconds() <= seconds
                    and abs((b.dropoff_time - a.dropoff_time).total_seconds()) <= seconds
                    and abs(a.trip_distance - b.trip_distance) <= Decimal("0.1") and abs(a.total_amount - b.total_amount) <= 1):
                wanted[(a.vendor_id, *key(a), *key(b))] += 1
        assert len(wanted) > 100
        assert Counter(map(tuple, near_duplicate_trips(trips, max_seconds=seconds).collect())) == wanted


def test_edges_of_slots_repeated_trips_and_times_outside_the_epoch(spark):
    # Made-up trips in pairs exactly a limit apart, stepping over the edges of all slots; the first trip comes twice.
    rows = []
    for k in range(40):
        at = datetime(1969, 12, 31, 20) + timedelta(minutes=k * 13, microseconds=1)
        miles = Decimal(k - 20) / 20
        rows += [(1, at, at + timedelta(minutes=5), miles, Decimal(k)),
                 (1, at + timedelta(seconds=60), at + timedelta(minutes=4), miles + Decimal("0.1"), Decimal(k + 1))]
    trips = spark.createDataFrame([rows[0], *rows], """vendor_id int, pickup_time timestamp_ntz, dropoff_time timestamp_ntz,
        trip_distance decimal(10,2), total_amount decimal(10,2)""")
    pair = lambda a, b: (1, a[1], *a[3:], b[1], *b[3:])
    wanted = Counter(map(pair, [rows[0], *rows[::2]], [rows[1], *rows[1::2]]))
    assert Counter(map(tuple, near_duplicate_trips(trips).collect())) == wanted


def test_both_sides_of_the_join_share_one_shuffle(spark):
    trips = spark.range(1000).selectExpr("1 as vendor_id", "timestamp_ntz'2016-01-01' as pickup_time", "timestamp_ntz'2016-01-02' as dropoff_time",
                                         "cast(id as decimal(10,2)) as trip_distance", "cast(id as decimal(10,2)) as total_amount")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = near_duplicate_trips(trips)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "ReusedExchange" in plan
