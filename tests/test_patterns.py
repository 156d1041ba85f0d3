"""Frequent patterns against counting every combination of every trip's features."""

from collections import Counter
from itertools import combinations
from math import prod

import pytest

from metermart import jobs
from metermart.operators.geo import with_cells
from metermart.operators.patterns import FEATURES, frequent_trip_patterns
from tests.conftest import data_dir


def plain_patterns(trips, one_in):
    counts = Counter()
    for trip in trips:
        known = [(c, v) for c, v in zip(FEATURES, trip) if v is not None]
        counts.update(p for k in range(1, len(known) + 1) for p in combinations(known, k))
    every = len(trips)
    return {tuple(dict(p).get(c) for c in FEATURES): (len(p), n, pytest.approx(n / every),
                                                      pytest.approx(n / every / prod(counts[(f,)] / every for f in p)))
            for p, n in counts.items() if len(p) > 1 and n * one_in >= every}


@pytest.mark.parametrize("one_in", [200, 7])
def test_patterns_by_counting_all_combinations(spark, one_in):
    enriched = jobs.enriched(spark, data_dir("sf0.001"))
    # Some trips without a tariff or a position.
    enriched = enriched.selectExpr("* except (rate_code_id, pickup_lon)", "if(minute(pickup_time) % 9 = 0, null, rate_code_id) as rate_code_id",
                                   "if(minute(pickup_time) % 7 = 0, null, pickup_lon) as pickup_lon")
    trips = [(*[r[c] for c in FEATURES[:-1]], None if r.cell_x is None else (r.cell_x, r.cell_y)) for r in with_cells(enriched).collect()]
    found = {tuple(r)[:6]: tuple(r)[6:] for r in frequent_trip_patterns(enriched, one_in).collect()}
    assert len(found) > 10 and found == plain_patterns(trips, one_in)


def test_no_trips_no_patterns(spark):
    assert frequent_trip_patterns(jobs.enriched(spark, data_dir("sf0.001")).where("false")).collect() == []
