"""Incremental mart maintenance: merge a batch of new trips by recomputing touched dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metermart.operators.staging import stage_trips
from metermart.plans.batch import Layout, mart_from_staged
from metermart.rules import DEFAULT_RULES, Rules
from metermart.schema import MART_COLUMNS, MART_KEYS, RAW_COLUMNS
from metermart.sources import store
from metermart.streaming.feed import date_filter, merge_mart_dates


def upsert_mart_days(spark: SparkSession, layout: Layout, base: Layout, batch: DataFrame,
                     batch_name: str, rules: Rules = DEFAULT_RULES) -> str:
    """Merge a batch of raw trips into the mart at ``layout.mart``; return the new version.

    1. The batch lands once under ``bronze/increments/<name>`` (a rerun finds it landed),
       so later batches see these trips as history.
    2. The touched dates are the batch's distinct pickup dates (bounded by the calendar).
    3. Those dates are recomputed from all history (the landed bronze trips of
       ``base.bronze`` plus every landed increment), filtered by pushable time ranges,
       through dedup, validation, enrichment and grouping, so a trip already present or
       sent twice counts once.
    4. A new mart version keeps every other date's rows unchanged.

    Running the same batch twice gives the same mart; a stop at any step is repaired by
    running it again. The mart starts as a copy of ``base.mart`` when it has none yet.
    """
    increments = f"{layout.root}/bronze/increments"
    rows = batch.select(*RAW_COLUMNS)
    store.publish_once(rows, f"{increments}/{batch_name}")
    dates = [r[0] for r in rows.select(F.col("tpep_pickup_datetime").cast("date")).distinct().collect()]
    if store.current_version(spark, layout.mart) is None:
        store.publish(store.read_current(spark, base.mart).select(*MART_COLUMNS), layout.mart, files=1)
    if not dates:
        return store.current_version(spark, layout.mart)
    history = _raw_columns(store.read_current(spark, base.bronze))
    landed = store.read_current_tables(spark, increments).select(*RAW_COLUMNS)
    both = history.unionByName(landed).filter(date_filter(F.col("tpep_pickup_datetime"), dates))
    fresh = mart_from_staged(stage_trips(both), rules).select(*MART_COLUMNS)
    return merge_mart_dates(spark, layout.mart, fresh, dates)


def replace_mart_period(spark: SparkSession, mart: str, first: DataFrame, corrected: DataFrame,
                        start: date, end: date) -> str:
    """Put the ``corrected`` mart's rows from ``start`` to ``end`` (inclusive) in place of the stored ones.

    The mart at ``mart`` starts as ``first`` when it has no version yet. All other dates stay as
    they are. The new version appears at once, so readers never see half a replacement; running
    it again gives the same mart.
    """
    stored = first if store.current_version(spark, mart) is None else store.read_current(spark, mart)
    inside = F.coalesce(F.col("data_corrida").between(F.lit(start), F.lit(end)), F.lit(False))
    merged = stored.where(~inside).select(*MART_COLUMNS).unionByName(corrected.where(inside).select(*MART_COLUMNS))
    return store.publish(merged, mart, files=1, sort_by=MART_KEYS)


def _raw_columns(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in RAW_COLUMNS if c in df.columns])
