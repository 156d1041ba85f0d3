"""A 0.01-degree grid over positions, for heat maps, flows and clustering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_position(lon: Column, lat: Column) -> Column:
    """True when both coordinates are present and not both zero (a missing GPS fix)."""
    return lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0))


def cell(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Grid cell (floor(lon * 100), floor(lat * 100)) as ints, null without a position."""
    ok = has_position(lon, lat)
    x = F.when(ok, F.floor(lon * 100).cast("int"))
    y = F.when(ok, F.floor(lat * 100).cast("int"))
    return x, y
