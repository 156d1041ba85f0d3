"""Dates on which an area's share of all trips changed for good, say by a new station or a closed road."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metermart.operators.geo import with_cells

#: The median of a squared standard normal value.
_CHI_MEDIAN = 0.455


def level_starts(trips: np.ndarray, city: np.ndarray, price: float, least: int) -> list[int]:
    """The days on which the levels start that explain ``trips`` best as constant shares of ``city``.

    Best means the highest likelihood, with counts that vary by chance (Poisson), less ``price`` per level,
    over all ways to cut the days into levels of ``least`` days or more; equal ones go to the longer last
    level. The best cut of the first n days follows from those of fewer days.
    """
    some, every = (np.concatenate([[0.0], np.cumsum(v)]) for v in (trips, city))
    cost, start = np.full(len(some), np.inf), np.zeros(len(some), np.int64)
    cost[0] = 0.0
    for end in range(least, len(some)):
        n, of = some[end] - some[:end - least + 1], every[end] - every[:end - least + 1]
        costs = cost[:end - least + 1] - 2 * n * np.log(np.maximum(n, 1) / of) + price
        start[end] = costs.argmin()
        cost[end] = costs[start[end]]
    starts = [int(start[-1])]
    while starts[-1]:
        starts.append(int(start[starts[-1]]))
    return starts[::-1]


def _unrest(trips: np.ndarray, city: np.ndarray) -> float:
    """How much more the share varies from one day to the next than by chance, 1 at least."""
    both = (trips[1:] + trips[:-1]) * city[1:] * city[:-1]
    apart = (trips[1:] * city[:-1] - trips[:-1] * city[1:]) ** 2
    return max(1.0, float(np.median(apart[both > 0] / both[both > 0])) / _CHI_MEDIAN) if both.any() else 1.0


def demand_change_points(enriched: DataFrame, least_days: int = 14, strictness: float = 4.0) -> DataFrame:
    """One row per pickup cell and date on which its share of the city's trips moved to another lasting level.

    Measuring against the city leaves out what all areas have in common: weekdays, seasons, weather and days
    without records. A level lasts ``least_days`` or longer, in dates with any trip. A higher ``strictness``
    asks for clearer changes. Trips and shares are those between one change and the next.

    Trips are counted by cell and date first, so a cell has at most a row a date, however busy it is.
    """
    counts = (with_cells(enriched).where("cell_x is not null").groupBy("cell_x", "cell_y", F.to_date("pickup_time").alias("day"))
              .agg(F.count("*").alias("trips")))
    # The calendar bounds the dates.
    dates = sorted(tuple(r) for r in counts.groupBy("day").agg(F.sum("trips")).collect())
    days, city = np.array([d for d, _ in dates], "datetime64[D]"), np.array([n for _, n in dates], float)
    schema = pa.schema([("cell_x", pa.int32()), ("cell_y", pa.int32()), ("changed_on", pa.date32()),
                        ("trips_before", pa.int64()), ("trips_after", pa.int64()),
                        ("share_before", pa.float64()), ("share_after", pa.float64())])

    def changes(cell: pa.Table) -> pa.Table:
        trips = np.zeros(len(days))
        trips[np.searchsorted(days, cell["day"].to_numpy())] = cell["trips"].to_numpy()
        starts = level_starts(trips, city, strictness * _unrest(trips, city) * np.log(len(days) + 1), least_days)
        some, every = np.add.reduceat(trips, starts), np.add.reduceat(city, starts)
        share, changed = some / every, len(starts) - 1
        return pa.table([pa.array(cell["cell_x"].to_pylist()[:1] * changed, pa.int32()),
                         pa.array(cell["cell_y"].to_pylist()[:1] * changed, pa.int32()), pa.array(days[starts[1:]], pa.date32()),
                         some[:-1].astype(np.int64), some[1:].astype(np.int64), share[:-1], share[1:]], schema=schema)

    return counts.groupBy("cell_x", "cell_y").applyInArrow(changes, """cell_x int, cell_y int, changed_on date,
        trips_before long, trips_after long, share_before double, share_after double""")
