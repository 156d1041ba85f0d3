"""Deduplication of staged trips by the trip key (pickup time, vendor, distance, total)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metermart.schema import DEDUP_KEYS, STAGED_COLUMNS


def nulls_last_struct(cols: list[str]):
    """A struct whose natural order is the columns ascending with nulls last."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def dedup_trips(staged: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep one staged trip per dedup key; null key values match each other.

    The survivor is the key's smallest row by the other fifteen columns in staged order,
    ascending with nulls last, so the result is independent of row order and partitioning
    and the operator is idempotent. It is an aggregate (``min`` of an ordered struct), so
    Spark combines rows map-side before the shuffle: a key holding a large share of all
    rows, such as a meter-reset record, reaches the exchange as one row per map task.
    """
    keys = keys or DEDUP_KEYS
    rest = [c for c in STAGED_COLUMNS if c not in keys]
    best = F.min(nulls_last_struct(rest)).alias("_best")
    out = staged.groupBy(*keys).agg(best)
    picked = {c: F.col(f"_best.v{i}").alias(c) for i, c in enumerate(rest)}
    return out.select(*[picked[c] if c in picked else F.col(c) for c in STAGED_COLUMNS])

