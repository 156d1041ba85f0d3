"""Rule parameters of the trip pipeline, with the values the trip model has always used."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Thresholds for validation, quality checks and dedup.

    The defaults are the production rules: a total reconciles with its parts to under five
    cents, distances stay under 200 miles, at most six passengers, pickups in 2015 or 2016,
    and both trip ends inside the New York City bounding box.
    """

    financial_tolerance: Decimal = Decimal("0.05")
    max_distance: Decimal = Decimal("200")
    max_passengers: int = 6
    valid_years: tuple[int, ...] = (2015, 2016)
    min_lat: Decimal = Decimal("40.5")
    max_lat: Decimal = Decimal("41.0")
    min_lon: Decimal = Decimal("-74.3")
    max_lon: Decimal = Decimal("-73.7")
    vendor_domain: tuple[int, ...] = (1, 2)
    payment_domain: tuple[int, ...] = (1, 2, 3, 4, 5, 6)


DEFAULT_RULES = Rules()
