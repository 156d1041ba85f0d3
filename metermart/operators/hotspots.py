"""Dense pickup areas of any shape, by exact distances between positions.

A trip is dense when a given share of all trips were picked up within a radius of it; dense trips
near each other form a hotspot. Trips are first counted by position. The area is then cut into
tiles that also see the positions just outside them, and each tile is worked out by itself. A tile
has a bounded number of positions, since coordinates have six decimals, and only tiles with enough
trips are looked at, which the share bounds. Counts by small squares settle most positions; only those near the
limit are counted one by one. So a busy street is no more work than its map.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metermart.sources import store

#: Up to this many distances are all computed; for more, the sums around every place of the area are worked out at once.
FEW = 200_000_000
#: An area with more places than this has no map of such sums; its sorted rows are searched instead.
MAP_PLACES = 20_000_000
#: Sums of fewer trips than this are off by far less than one half, so rounding makes them exact.
MOST_TRIPS = 10_000_000_000
#: With more positions than this in a tile, squares are counted first, this many to a radius.
FEW_FOR_SQUARES = 1000
SQUARES = 100
_MILLION = 1_000_000


@lru_cache(1)
def _circle(reach: int, side: int) -> np.ndarray:
    """The Fourier transform of a circle around the first place of a map; real, since the circle is symmetric."""
    apart = np.minimum(np.arange(side), side - np.arange(side)) ** 2
    return np.fft.rfft2((apart[:, None] + apart <= reach).astype(float)).real.copy()


def near_trips(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, trips: np.ndarray, reach: int) -> np.ndarray:
    """For each position (x, y) the ``trips`` at the positions (px, py) whose squared distance is at most ``reach``."""
    found = np.zeros(len(x), np.int64)
    if not len(x):
        return found
    if len(x) * len(px) <= FEW:
        step = max(1, 5_000_000 // max(1, len(px)))
        for i in range(0, len(x), step):
            near = (x[i:i + step, None] - px) ** 2 + (y[i:i + step, None] - py) ** 2 <= reach
            found[i:i + step] = near @ trips
        return found
    far = isqrt(reach)
    side, left, low = 4 * far, x.min() - far, y.min() - far
    if side ** 2 <= MAP_PLACES and max(x.max() - left, y.max() - low) + far < side and trips.sum() < MOST_TRIPS:
        # A product of Fourier transforms adds up the trips in the circle around each place. Circles that
        # go over the map's edge come out wrong, but all those asked for lie inside.
        area = np.zeros((side, side))
        inside = (px >= left) & (px < left + side) & (py >= low) & (py < low + side)
        np.add.at(area, (py[inside] - low, px[inside] - left), trips[inside])
        waves = np.fft.rfft2(area)
        waves *= _circle(reach, side)
        return np.rint(np.fft.irfft2(waves, area.shape)[y - low, x - left]).astype(np.int64)
    # One row of latitude after the other, the positions between two longitudes are neighbours in sorted order.
    order = np.lexsort((px, py))
    keys, before = py[order] * (1 << 30) + px[order], np.concatenate([[0], np.cumsum(trips[order])])
    for up in range(-isqrt(reach), isqrt(reach) + 1):
        wide, row = isqrt(reach - up * up), (y + up) * (1 << 30)
        found += before[np.searchsorted(keys, row + x + wide, "right")] - before[np.searchsorted(keys, row + x - wide)]
    return found


def dense_positions(x: np.ndarray, y: np.ndarray, own: np.ndarray, trips: np.ndarray, reach: int, least: int) -> np.ndarray:
    """Which of the ``own`` positions have at least ``least`` trips near them, among the trips at all positions.

    The trips of squares that lie wholly within reach of a position's square, and of those that
    touch its reach, are a lower and an upper bound. Exact distances decide between the two.
    """
    mine = np.flatnonzero(own)
    if len(x) <= FEW_FOR_SQUARES or not len(mine):
        return mine[near_trips(x[mine], y[mine], x, y, trips, reach) >= least]
    side = max(1, isqrt(reach) // SQUARES)
    edge = isqrt(reach) // side + 2  # empty squares around all others
    column, row = x // side, y // side
    column, row = column - column.min() + edge, row - row.min() + edge
    shape = int(row.max()) + edge + 1, int(column.max()) + edge + 1
    squares = np.bincount(row * shape[1] + column, trips, shape[0] * shape[1]).reshape(shape)
    before = np.pad(np.cumsum(squares, axis=1), ((0, 0), (1, 0)))
    top, left = row[mine].min(), column[mine].min()
    height, width = row[mine].max() - top + 1, column[mine].max() - left + 1
    inside, touched = np.zeros((height, width)), np.zeros((height, width))
    for up in range(-edge, edge + 1):
        rows = before[top + up:top + up + height]
        # Positions of squares n apart differ by (n - 1) * side + 1 at least and (n + 1) * side - 1 at most.
        for total, apart, most in ((inside, (abs(up) + 1) * side - 1, lambda wide: (wide + 1) // side - 1),
                                   (touched, max(0, (abs(up) - 1) * side + 1), lambda wide: (wide - 1) // side + 1)):
            if apart ** 2 <= reach and (n := most(isqrt(reach - apart ** 2))) >= 0:
                total += rows[:, left + n + 1:left + n + 1 + width] - rows[:, left - n:left - n + width]
    place = row[mine] - top, column[mine] - left
    dense, open_ones = inside[place] >= least, np.flatnonzero((inside[place] < least) & (touched[place] >= least))
    dense[open_ones] = near_trips(x[mine[open_ones]], y[mine[open_ones]], x, y, trips, reach) >= least
    return mine[dense]


def _in_tiles(positions: DataFrame, radius: int) -> DataFrame:
    """Each position in its own tile (``own``) and in those that it is at most ``radius`` away from."""
    tile = lambda c, by: F.floor((F.col(c) + by) / (2 * radius))
    sides = lambda c: F.array_distinct(F.array(*[tile(c, by) for by in (-radius, 0, radius)]))
    return (positions.withColumn("tile_x", F.explode(sides("x"))).withColumn("tile_y", F.explode(sides("y")))
            .withColumn("own", (F.col("tile_x") == tile("x", 0)) & (F.col("tile_y") == tile("y", 0))))


def _columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in names]


def _rim(dense: DataFrame, width: int) -> DataFrame:
    """The first and last dense position of each row and column of positions in a cell: a bounded number."""
    def ends(line: str, c: str) -> DataFrame:
        found = dense.groupBy(F.floor(F.col("x") / width), F.floor(F.col("y") / width), line).agg(
            F.array_distinct(F.array(F.min(c), F.max(c))).alias("ends"))
        return found.select(line, F.explode("ends").alias(c)).select("x", "y")

    return ends("y", "x").union(ends("x", "y")).distinct()


def _foremost(along: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of ``along`` the largest value of ``ahead``."""
    order = np.lexsort((ahead, along))
    last = order[np.append(along[order][1:] != along[order][:-1], True)]
    return along[last], ahead[last]


def _cell_links(rows: pa.Table, reach: int, width: int) -> pa.Table:
    """Each cell with itself and with those to its right or above it that have dense positions near its own."""
    x, y, own = _columns(rows, "x", "y", "own")
    cells = defaultdict(list)
    for i, cell in enumerate(zip((x // width).tolist(), (y // width).tolist())):
        cells[cell].append(i)
    cells = {cell: np.array(members) for cell, members in cells.items()}
    links = []
    for (cx, cy), members in cells.items():
        mine = members[own[members]]
        if not len(mine):
            continue
        links.append((cx, cy, cx, cy))
        for i, j in ((i, j) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)):
            theirs = cells.get((cx + i, cy + j))
            if theirs is None:
                continue
            # Of positions in one line towards the other cell, only the foremost can be the nearest.
            along, ahead = (y, x) if i else (x, y)
            a, b = _foremost(along[mine], ahead[mine])
            c, d = _foremost(along[theirs], -ahead[theirs])
            if ((a[:, None] - c) ** 2 + (b[:, None] + d) ** 2 <= reach).any():
                links.append((cx, cy, cx + i, cy + j))
    return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in range(4)], ["cx", "cy", "to_x", "to_y"])


def _joined(links: list[tuple]) -> dict[tuple, tuple]:
    """Each cell's representative, the same for all cells that links connect."""
    parent: dict[tuple, tuple] = {}

    def root(cell: tuple) -> tuple:
        while parent.setdefault(cell, cell) != cell:
            parent[cell] = cell = parent[parent[cell]]
        return cell

    for a, b in links:
        parent[root(a)] = root(b)
    return {cell: root(cell) for cell in list(parent)}


def pickup_hotspots(enriched: DataFrame, work_dir: str, radius: Decimal = Decimal("0.001"), one_in: int = 2000) -> DataFrame:
    """One row per hotspot: its dense trips, their mean position and its edges, the largest first.

    ``radius`` is in degrees, with six decimals at most. A trip is dense if the trips within it,
    itself included, are at least one in ``one_in`` of all trips. Working tables go to ``work_dir``.
    """
    spark, reach_by = enriched.sparkSession, int(radius * _MILLION)
    reach, width = reach_by ** 2, isqrt(reach_by ** 2 // 2)  # positions of a cell this wide are all near each other
    degrees = lambda c: (F.col(c) * _MILLION).cast("long")
    positions = spark.read.parquet(store.publish(enriched.groupBy(degrees("pickup_lon").alias("x"), degrees("pickup_lat").alias("y"))
                                                 .agg(F.count("*").alias("trips")), f"{work_dir}/positions", files=None))
    every = positions.agg(F.sum("trips")).first()[0] or 0

    tiled = _in_tiles(positions.where("x is not null and y is not null"), reach_by)
    busy = tiled.groupBy("tile_x", "tile_y").agg(F.sum("trips").alias("all")).where(F.col("all") * one_in >= every).drop("all")  # few, by the share

    def dense_ones(rows: pa.Table) -> pa.Table:
        x, y, trips, own = _columns(rows, "x", "y", "trips", "own")
        found = dense_positions(x, y, own, trips, reach, -(-every // one_in))
        return pa.table([pa.array(c[found]) for c in (x, y, trips)], ["x", "y", "trips"])

    dense = spark.read.parquet(store.publish(tiled.join(F.broadcast(busy), ["tile_x", "tile_y"]).groupBy("tile_x", "tile_y").applyInArrow(
        dense_ones, "x long, y long, trips long"), f"{work_dir}/dense", files=None))
    links = _in_tiles(_rim(dense, width), reach_by).groupBy("tile_x", "tile_y").applyInArrow(
        lambda rows: _cell_links(rows, reach, width), "cx long, cy long, to_x long, to_y long")
    # A cell counts only with one_in-th of all trips around it, and a trip is around 25 cells at most.
    roots = _joined([((r.cx, r.cy), (r.to_x, r.to_y)) for r in links.distinct().collect()])
    areas = spark.createDataFrame([(*cell, *root) for cell, root in roots.items()], "cx long, cy long, root_x long, root_y long")

    weighted = lambda c: (F.sum(F.col(c) * F.col("trips")).cast("double") / F.sum("trips") / _MILLION)
    edge = lambda found: (found.cast("decimal(12,0)") / _MILLION).cast("decimal(10,6)")
    cell = lambda c: F.floor(F.col(c) / width)
    spots = (dense.withColumns({"cx": cell("x"), "cy": cell("y")}).join(areas, ["cx", "cy"]).groupBy("root_x", "root_y").agg(
        F.sum("trips").alias("trips"), weighted("x").alias("center_lon"), weighted("y").alias("center_lat"),
        edge(F.min("x")).alias("west"), edge(F.max("x")).alias("east"), edge(F.min("y")).alias("south"), edge(F.max("y")).alias("north")))
    order = Window.orderBy(F.desc("trips"), "west", "south", "east", "north")
    return spots.select(F.row_number().over(order).alias("hotspot"), "trips", "center_lon", "center_lat", "west", "east", "south", "north")
