"""Pickup hotspots against all pairwise distances."""

import tempfile
import time
from decimal import Decimal

import numpy as np
import pytest

from metermart import jobs
from metermart.operators import hotspots
from tests.conftest import data_dir


def plain_hotspots(points, reach, one_in):
    x, y = np.array(points, np.int64).reshape(-1, 2).T
    near = (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= reach
    dense = near.sum(1) * one_in >= len(points)
    left, found = set(np.flatnonzero(dense).tolist()), []
    while left:
        group, fresh = set(), {left.pop()}
        while fresh:
            group |= fresh
            fresh = {j for i in fresh for j in np.flatnonzero(near[i] & dense).tolist()} - group
        left -= group
        gx, gy = x[list(group)], y[list(group)]
        found.append((-len(group), gx.min(), gy.min(), gx.max(), gy.max(), gx.mean() / 1e6, gy.mean() / 1e6))
    return [(i, -n, pytest.approx(lon), pytest.approx(lat), *[Decimal(int(v)) / 1_000_000 for v in (west, east, south, north)])
            for i, (n, west, south, east, north, lon, lat) in enumerate(sorted(found), 1)]


def found_hotspots(df, **options):
    return sorted(map(tuple, hotspots.pickup_hotspots(df, tempfile.mkdtemp(prefix="run-", dir="/tmp"), **options).collect()))


@pytest.mark.parametrize("few", [20_000, 0])
def test_hotspots_of_made_up_positions(spark, monkeypatch, few):
    monkeypatch.setattr(hotspots, "FEW", few)
    draw = np.random.default_rng(3)
    ring = [(int(-73_980_000 + 300 * np.cos(a)), int(40_750_000 + 300 * np.sin(a))) for a in np.arange(0, 6.28, 0.05)]
    heap = [(-73_980_000, 40_750_000)] * 30 + [(-73_979_900, 40_750_000)] * 3
    line = [(-73_970_000 + 100 * i, 40_760_000) for i in range(30)]  # each exactly at the radius of the next
    noise = draw.integers([-73_990_000, 40_740_000], [-73_960_000, 40_770_000], (150, 2)).tolist()
    points = [*ring, *heap, *line, *map(tuple, noise)]
    rows = [(Decimal(x) / 1_000_000, Decimal(y) / 1_000_000) for x, y in points]
    df = spark.createDataFrame(rows, "pickup_lon decimal(10,6), pickup_lat decimal(10,6)")
    for one_in in (120, 30):
        wanted = plain_hotspots(points, 100 ** 2, one_in)
        assert wanted and found_hotspots(df, radius=Decimal("0.0001"), one_in=one_in) == wanted
    assert found_hotspots(df.where("false")) == []


def test_trips_near_many_positions_take_a_bounded_time(monkeypatch):
    draw = np.random.default_rng(5)
    x, y = draw.integers(0, 4000, (2, 400_000))
    trips = draw.integers(1, 4, len(x))
    asked = np.flatnonzero((x >= 1000) & (x < 3000) & (y >= 1000) & (y < 3000))[:60_000]
    began = time.process_time()
    monkeypatch.setattr(hotspots, "FEW", 0)
    found = hotspots.near_trips(x[asked], y[asked], x, y, trips, 1000 ** 2)
    assert time.process_time() - began < 20  # searching sorted rows takes far longer
    for i in range(0, len(asked), 6000):
        near = (x - x[asked[i]]) ** 2 + (y - y[asked[i]]) ** 2 <= 1000 ** 2
        assert found[i] == trips[near].sum()
    monkeypatch.setattr(hotspots, "MAP_PLACES", 0)
    assert (found[:500] == hotspots.near_trips(x[asked[:500]], y[asked[:500]], x, y, trips, 1000 ** 2)).all()


def test_hotspots_of_the_trips(spark):
    trips = jobs.enriched(spark, data_dir("sf0.01"))
    points = [(int(r.pickup_lon * 1_000_000), int(r.pickup_lat * 1_000_000)) for r in trips.select("pickup_lon", "pickup_lat").collect()]
    assert sorted(map(tuple, jobs.pickup_hotspots(spark, data_dir("sf0.01")).collect())) == plain_hotspots(points, 1000 ** 2, 2000)
