"""Bronze landing: raw trip records unchanged, columns aligned by name ignoring case."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metermart.schema import RAW_COLUMNS
from metermart.sources import store


def _canonical_names(df: DataFrame) -> DataFrame:
    """Rename columns that match a canonical raw column ignoring case to its spelling."""
    canon = {c.lower(): c for c in RAW_COLUMNS}
    return df.select(*[F.col(f"`{c}`").alias(canon.get(c.lower(), c)) for c in df.columns])


def union_by_name(frames: dict[str, DataFrame]) -> DataFrame:
    """Bag union of sources aligned by column name, tagged with ``source_table``.

    Canonical trip columns come first in their header order, then columns found in only
    some sources (null elsewhere), then ``source_table``. No row is dropped or changed.
    """
    named = {k: _canonical_names(v) for k, v in frames.items()}
    extra: list[str] = []
    for df in named.values():
        for c in df.columns:
            if c not in RAW_COLUMNS and c not in extra:
                extra.append(c)
    parts = []
    for name, df in named.items():
        parts.append(df.withColumn("source_table", F.lit(name)))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    present = [c for c in RAW_COLUMNS if c in merged.columns]
    return merged.select(*present, *extra, "source_table")


def land_bronze(frames: dict[str, DataFrame], bronze_dir: str) -> str:
    """Write the union of the sources as the new version of the bronze table.

    Sources are only read. The landing replaces any earlier one atomically; a rerun after
    a stop writes the same rows again. Each task sorts its rows by pickup time (no
    shuffle), so Parquet row-group statistics let date-range reads skip most of a file.
    """
    return store.publish(union_by_name(frames), bronze_dir, files=None, sort_by=["tpep_pickup_datetime"])


def scan_csv(spark: SparkSession, paths: list[str] | str, sep: str = ",") -> DataFrame:
    """Read CSV files (paths or glob patterns) of possibly different headers, by column name.

    Files are grouped by their header line (read from each file's first line), one scan
    per distinct header, so the plan grows with the number of headers, not of files. All
    values are read as text; staging casts them. A row with fewer or more fields than its
    file's header fails the job that reads it.
    """
    groups: dict[str, list[str]] = {}
    for p in store.expand_files(spark, paths):
        groups.setdefault(store.first_line(spark, p), []).append(p)
    frames = {}
    for i, (_, files) in enumerate(sorted(groups.items())):
        # Without column pruning the parser sees every field, so it can count them.
        frames[f"header_{i}"] = spark.read.option("columnPruning", False).csv(
            files, header=True, sep=sep, mode="FAILFAST", enforceSchema=False)
    return union_by_name(frames).drop("source_table")
