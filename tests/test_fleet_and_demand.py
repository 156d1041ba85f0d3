"""Concurrent trips, free cabs, open data, stored sketches and live demand, each against plain loops."""

import math
import os
import random
import shutil
import tempfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from metermart import jobs
from metermart.operators import fleet
from metermart.operators.open_data import open_data_release
from metermart.operators.staging import stage_trips
from metermart.plans.batch import enriched_layer
from metermart.schema import RAW_COLUMNS
from tests.conftest import data_dir
from tests.fixtures import frame, trip, ts

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def enriched(spark):
    return jobs.enriched(spark, data_dir("sf0.001")).persist()


@pytest.fixture(scope="module")
def trips(enriched):
    return enriched.collect()


def cell_of(lon, lat, width=100):
    return math.floor(lon * width), math.floor(lat * width)


def peaks(spans):
    """Per hour the peak, its first moment and the mean, by looking at every moment at which something changes."""
    found = {}
    hours = set()
    for start, end in spans:
        hour = start.replace(minute=0, second=0, microsecond=0)
        while hour < end:
            hours.add(hour)
            hour += HOUR
    for hour in hours:
        near = [(s, e) for s, e in spans if s < hour + HOUR and e > hour]
        moments = sorted({hour} | {s for s, _ in near if s >= hour})
        count = lambda at: sum(s <= at < e for s, e in near)
        peak = max(map(count, moments))
        busy = sum((min(e, hour + HOUR) - max(s, hour)).total_seconds() for s, e in near)
        found[hour] = (peak, next(at for at in moments if count(at) == peak), pytest.approx(busy / 3600))
    return found


def test_concurrent_trips(spark, enriched, trips):
    got = {r.hour_start: tuple(r[1:]) for r in fleet.concurrent_trips(enriched).collect()}
    assert got == peaks([(r.pickup_time, r.dropoff_time) for r in trips])


def test_concurrent_trips_at_the_edges_of_hours(spark):
    # Made-up trips: one ends as another starts, one lasts two days, two are alike, one ends on the hour.
    spans = [("2016-01-04 08:10", "2016-01-04 08:20"), ("2016-01-04 08:20", "2016-01-04 09:00"),
             ("2016-01-10 23:59", "2016-01-12 23:00"), ("2016-01-11 05:00", "2016-01-11 05:30"), ("2016-01-11 05:00", "2016-01-11 05:30")]
    rows = [(datetime.fromisoformat(a), datetime.fromisoformat(b)) for a, b in spans]
    table = spark.createDataFrame(rows, "pickup_time timestamp_ntz, dropoff_time timestamp_ntz")
    assert {r.hour_start: tuple(r[1:]) for r in fleet.concurrent_trips(table).collect()} == peaks(rows)
    assert fleet.concurrent_trips(table.where("false")).count() == 0


def test_concurrent_trips_of_random_spans(spark):
    # Made-up trips in few hours, many changes at one moment, some hours without any, some that only lose trips.
    draw = random.Random(3)
    for _ in range(6):
        starts = [datetime(2016, 1, 4) + timedelta(minutes=10 * draw.randrange(60)) for _ in range(12)]
        rows = [(s, s + timedelta(minutes=10 * draw.choice([1, 2, 3, 6, 12, 40]))) for s in starts]
        table = spark.createDataFrame(rows, "pickup_time timestamp_ntz, dropoff_time timestamp_ntz")
        assert {r.hour_start: tuple(r[1:]) for r in fleet.concurrent_trips(table).collect()} == peaks(rows)


def test_concurrent_trips_without_a_time(spark):
    # Made-up trips that lack one of their times: such pickups and drop-offs count before all others.
    at = datetime(2016, 1, 4, 8)
    rows = [(at, at + HOUR), (at, None), (at + 3 * HOUR, None), (None, at + 2 * HOUR)]
    table = spark.createDataFrame(rows, "pickup_time timestamp_ntz, dropoff_time timestamp_ntz")
    got = {r.hour_start: tuple(r[1:]) for r in fleet.concurrent_trips(table).collect()}
    assert got == {at: (1, at, 1.0)}


def test_concurrent_trips_shuffles_the_moments_twice(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = fleet.concurrent_trips(spark.range(9).selectExpr(
            "timestamp_ntz'2016-01-01' + id * interval 1 hour as pickup_time", "timestamp_ntz'2016-01-03' as dropoff_time")
        )._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("Exchange SinglePartition") == 1


def test_last_dropoff_before_pickup(spark, enriched, trips):
    ends = defaultdict(list)
    for r in trips:
        ends[cell_of(r.dropoff_lon, r.dropoff_lat)].append(r.dropoff_time)
    want = Counter()
    for r in trips:
        place = cell_of(r.pickup_lon, r.pickup_lat)
        last = max((end for end in ends[place] if end <= r.pickup_time), default=None)
        want[(r.pickup_time, r.vendor_id, r.trip_distance, r.total_amount, *place, last,
              last and (r.pickup_time - last) // timedelta(seconds=1))] += 1
    got = Counter(map(tuple, fleet.last_dropoff_before_pickup(enriched).collect()))
    assert got == want and sum(key[-1] is not None for key in want) > 100


def test_a_dropoff_at_the_pickup_counts_and_one_in_the_next_cell_does_not(spark):
    # Made-up trips whose drop-offs lie in the cell of the last pickup, or beside it.
    home, beside = {"dropoff_lon": -73.981, "dropoff_lat": 40.755}, {"dropoff_lon": -73.971, "dropoff_lat": 40.755}
    rows = [trip(dropoff_time=ts("2016-01-03 08:00:00"), pickup_time=ts("2016-01-03 07:00:00"), **home),
            trip(dropoff_time=ts("2016-01-04 08:00:00"), pickup_time=ts("2016-01-04 07:00:00"), vendor_id=2, **home),
            trip(dropoff_time=ts("2016-01-04 07:59:59"), pickup_time=ts("2016-01-04 07:10:00"), **beside)]
    last = trip(pickup_lon=-73.985, pickup_lat=40.751)
    table = enriched_layer(stage_trips(frame(spark, [*rows, last])))
    gap = lambda df: {r.pickup_time: r.gap_seconds for r in fleet.last_dropoff_before_pickup(df).collect()}[ts("2016-01-04 08:00:00")]
    assert gap(table) == 0
    assert gap(table.where("vendor_id = 1")) == 86_400


def released(trips, k):
    left, found = list(trips), {}
    keys = [lambda r: (r.pickup_time.date(), *cell_of(r.pickup_lon, r.pickup_lat), *cell_of(r.dropoff_lon, r.dropoff_lat)),
            lambda r: (r.pickup_time.date().replace(day=1), *cell_of(r.pickup_lon, r.pickup_lat), *cell_of(r.dropoff_lon, r.dropoff_lat)),
            lambda r: (r.pickup_time.date().replace(day=1), *cell_of(r.pickup_lon, r.pickup_lat, 10), *cell_of(r.dropoff_lon, r.dropoff_lat, 10))]
    for level, key in enumerate(keys, 1):
        groups = defaultdict(list)
        for r in left:
            groups[key(r)].append(r)
        found |= {(level, *place): (len(g), pytest.approx(sum(r.duracao_minutos for r in g) / len(g)),
                                    pytest.approx(float(sum(r.total_amount for r in g)) / len(g)))
                  for place, g in groups.items() if len(g) >= k}
        left = [r for g in groups.values() if len(g) < k for r in g]
    return found


@pytest.mark.parametrize("k", [1, 2, 5])
def test_open_data_groups(enriched, trips, k):
    got = {tuple(r[:6]): tuple(r[6:]) for r in open_data_release(enriched, k).collect()}
    assert got == released(trips, k)


def test_open_data_replaces_the_previous_release(spark):
    first = jobs.open_data_release(spark, data_dir("sf0.001"), 1)
    second = jobs.open_data_release(spark, data_dir("sf0.001"))
    assert first.agg(F.min("trips")).first()[0] == 1 and second.agg(F.min("trips")).first()[0] >= 5


def test_further_periods_read_only_the_sketches(spark):
    folder = data_dir("sf0.001")
    jobs.period_sketches(spark, folder)
    files = jobs.period_sketches(spark, folder, date(2016, 2, 1), date(2016, 2, 3)).inputFiles()
    assert files and all("daily_sketches" in f for f in files)


def expected_windows(messages, delay=timedelta(minutes=60)):
    counted = set()
    for r in messages:
        pickup = r.tpep_pickup_datetime
        lon, lat = r.pickup_longitude, r.pickup_latitude
        if pickup is None or lon is None or lat is None or (lon == 0 and lat == 0) or r.received_at < pickup:
            continue
        first = pickup.replace(minute=pickup.minute // 5 * 5, second=0, microsecond=0)
        for start in (first, first - timedelta(minutes=5), first - timedelta(minutes=10)):
            if r.received_at <= start + timedelta(minutes=15) + delay:
                # Coordinates are staged with six decimals.
                counted.add((start, *cell_of(round(lon, 6), round(lat, 6)), tuple(r[c] for c in RAW_COLUMNS)))
    return Counter(key[:3] for key in counted)
