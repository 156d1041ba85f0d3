"""Lasting changes of an area's demand, against trying every way to cut a series."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations
from math import log

import numpy as np
import pytest

from metermart import jobs
from metermart.operators.demand_shifts import demand_change_points, level_starts
from metermart.operators.geo import with_cells
from tests.conftest import data_dir


def cost(trips, city, starts, price):
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(trips)]):
        n = sum(trips[a:b])
        total += price - (2 * n * log(n / sum(city[a:b])) if n else 0)
    return total


@pytest.mark.parametrize("least", [1, 2, 3])
def test_levels_by_trying_every_cut(least):
    draw = np.random.default_rng(least)
    for _ in range(40):
        size = int(draw.integers(least, 11))
        city = draw.integers(20, 60, size)
        trips = draw.binomial(city, np.repeat(draw.random(4), 3)[:size])
        price = float(draw.uniform(0, 8))
        ways = [(0, *cut) for k in range(size) for cut in combinations(range(1, size), k)
                if min(np.diff([0, *cut, size])) >= least]
        found = level_starts(trips, city, price, least)
        assert tuple(found) in ways
        assert cost(trips, city, found, price) == pytest.approx(min(cost(trips, city, way, price) for way in ways))


def test_series_shorter_than_a_level_is_one_level():
    assert level_starts(np.array([5, 0, 9]), np.array([10, 10, 10]), 1.0, 4) == [0]


def made_up_trips(spark, busy_until, days=60):
    """Four areas with 20 trips a day, 40 on Saturdays; the first has 4 from ``busy_until`` on. No trips in one month between."""
    rows = []
    for i in range(days):
        day = datetime(2016, 1, 1) + timedelta(days=i if i < 30 else i + 31)
        for area in range(4):
            usual = 40 if day.weekday() == 5 else 20
            trips = usual // 5 if area == 0 and day.date() >= busy_until else usual
            rows += [(day + timedelta(minutes=j), Decimal("-73.985") + Decimal(area) / 100, Decimal("40.755")) for j in range(trips)]
    rows.append((datetime(2016, 1, 5), None, None))
    return spark.createDataFrame(rows, "pickup_time timestamp_ntz, pickup_lon decimal(10,6), pickup_lat decimal(10,6)").selectExpr(
        "*", "pickup_lon as dropoff_lon", "pickup_lat as dropoff_lat")


def test_finds_the_area_that_lost_its_trips(spark):
    changed = date(2016, 1, 20)
    found = {(r.cell_x, r.changed_on): r for r in demand_change_points(made_up_trips(spark, changed)).collect()}
    row = found[(-7399, changed)]
    assert row.share_before == pytest.approx(1 / 4) and row.share_after == pytest.approx(1 / 16)
    assert [key for key in found if key[0] == -7399] == [(-7399, changed)]
    assert all(day == changed and r.share_after > r.share_before for (cell, day), r in found.items() if cell != -7399)


def test_no_change_without_a_reason(spark):
    steady = made_up_trips(spark, date(2099, 1, 1))
    assert demand_change_points(steady).collect() == []
    assert demand_change_points(steady.where("false")).collect() == []
    assert demand_change_points(steady.where("pickup_time < '2016-01-04'")).collect() == []


def test_trips_and_shares_of_the_trip_tables(spark):
    found = demand_change_points(jobs.enriched(spark, data_dir("sf0.01")), least_days=7, strictness=1.0).collect()
    trips = [(r.cell_x, r.cell_y, r.pickup_time.date()) for r in with_cells(jobs.enriched(spark, data_dir("sf0.01"))).collect()]
    cells = {}
    for r in sorted(found, key=lambda r: r.changed_on):
        cells.setdefault((r.cell_x, r.cell_y), []).append(r)
    assert cells
    for cell, rows in cells.items():
        edges = [date.min, *[r.changed_on for r in rows], date.max]
        for i, r in enumerate(rows):
            for lo, hi, n, share in ((*edges[i:i + 2], r.trips_before, r.share_before), (*edges[i + 1:i + 3], r.trips_after, r.share_after)):
                during = [t[:2] == cell for t in trips if lo <= t[2] < hi and t[0] is not None]
                assert sum(during) == n and share == pytest.approx(n / len(during))
