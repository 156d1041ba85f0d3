"""Runnable jobs: each takes a SparkSession and a folder of trip tables.

The folder holds ``meter_trips``, ``meter_trips_2015``, ``trip_feed`` and ``trip_text`` as
``<name>.parquet`` datasets. Jobs that write tables put them under the shared warehouse
(see ``metermart.sources.store.storage_root``), in a subfolder named after the input folder. The batch job publishes bronze, silver (deduplicated, flagged trips),
anomalies and the mart there; analyses read silver and reports read the mart published for
the same input, running the batch job first when nothing is published yet.
"""

from __future__ import annotations

import hashlib
import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metermart.operators import analytics, approx, geo, quality, reports
from metermart.operators.enrich import enrich_trips as _enrich
from metermart.operators.staging import stage_trips as _stage
from metermart.operators.validity import rejected_trips as _rejected
from metermart.operators.validity import valid_trips as _valid
from metermart.plans import batch
from metermart.schema import STAGED_COLUMNS
from metermart.sources import store
from metermart.sources.bronze import union_by_name
from metermart.sources.tables import METER_TABLES, read_table, table_path


#: Raised whenever written tables change their meaning, so that older ones are rebuilt.
TABLES_VERSION = "2"


# ---------------------------------------------------------------- inputs and layers

def meter_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in METER_TABLES}


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    return union_by_name(meter_sources(spark, folder))


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(raw_trips(spark, folder))


def flagged(spark: SparkSession, folder: str) -> DataFrame:
    """The silver layer (deduplicated, flagged trips) the batch job published for this input.

    Analyses read it instead of repeating staging and the dedup shuffle per query; the
    batch job runs first (gate in warn mode) when nothing is published yet.
    """
    return spark.read.parquet(store.current_version(spark, published(spark, folder).silver))


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return flagged(spark, folder).select(*STAGED_COLUMNS)


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _enrich(_valid(flagged(spark, folder)))


def _input_files(spark: SparkSession, folder: str, tables: list[str]) -> list[str]:
    """The tables' files with size and modification time, after the version of written tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(table_path(folder, t))
        it = p.getFileSystem(conf).listFiles(p, True)
        while it.hasNext():
            s = it.next()
            entries.append(f"{s.getPath().toString()}|{s.getLen()}|{s.getModificationTime()}")
    return [TABLES_VERSION, *sorted(entries)]


def layout_for(spark: SparkSession, folder: str, tables: list[str] | None = None) -> batch.Layout:
    """Where the tables made from ``folder`` live: one place, whatever files it holds later."""
    name = os.path.basename(folder.rstrip("/")) or "trips"
    place = f"{name}-{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:8]}"
    return batch.Layout(f"{store.storage_root(spark)}/{place}/{'-'.join(tables or ['meter'])}")


def _build(spark: SparkSession, folder: str, mode: str = "warn") -> batch.Layout:
    """Run the batch job, replacing the stored tables, and note which files it read."""
    layout, files = layout_for(spark, folder), _input_files(spark, folder, METER_TABLES)
    batch.build_trip_mart(meter_sources(spark, folder), layout, mode=mode)
    store.write_text(spark, f"{layout.root}/inputs.txt", "\n".join(files))
    return layout


def published(spark: SparkSession, folder: str) -> batch.Layout:
    """The stored tables of this folder, rebuilt in place when its meter files have changed."""
    layout = layout_for(spark, folder)
    files = "\n".join(_input_files(spark, folder, METER_TABLES))
    return layout if store.read_text(spark, f"{layout.root}/inputs.txt") == files else _build(spark, folder)


def stored_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart published for this input, building it (gate in warn mode) when absent."""
    return spark.read.parquet(store.current_version(spark, published(spark, folder).mart))


def period_mart(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                end=reports.DEFAULT_END) -> DataFrame:
    return reports.filter_period(stored_mart(spark, folder), start, end)


# ---------------------------------------------------------------- bronze, staging, quality

def land_bronze(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.sources.bronze import land_bronze as _land

    path = _land(meter_sources(spark, folder), layout_for(spark, folder).bronze)
    return spark.read.parquet(path)


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_gate(staged(spark, folder))


def null_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_key_violations(staged(spark, folder))


def accepted_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_value_violations(staged(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_report(staged(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    cols = {t: read_table(spark, folder, t).columns for t in ["meter_trips", "meter_trips_2015", "trip_feed"]}
    return quality.schema_drift_report(spark, cols)


# ---------------------------------------------------------------- silver layers

def dedup_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One staged trip per dedup key, as the batch job's dedup step published it in silver."""
    return deduplicated(spark, folder)


def flag_trips(spark: SparkSession, folder: str) -> DataFrame:
    return flagged(spark, folder)


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(flagged(spark, folder))


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder)


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _rejected(flagged(spark, folder))


# ---------------------------------------------------------------- gold

def build_trip_mart(spark: SparkSession, folder: str, mode: str = "warn") -> DataFrame:
    """The batch job; the gate only warns by default, as the meter exports carry known bad codes."""
    return store.read_current(spark, _build(spark, folder, mode).mart)


def query_layers(spark: SparkSession, folder: str, statement: str = batch.TRIPS_BY_LAYER) -> DataFrame:
    """The result of a SQL statement over the batch job's layers.

    They are named stg_taxi, int_taxi_flagged, int_taxi_validate, int_taxi_transforms and
    mart_taxi_metrics, and stay registered in the session.
    """
    batch.register_layers(spark, published(spark, folder), staged(spark, folder))
    return spark.sql(statement)


def mart_for_period(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                    end=reports.DEFAULT_END) -> DataFrame:
    return period_mart(spark, folder, start, end)


def kpi_summary(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                end=reports.DEFAULT_END) -> DataFrame:
    return reports.kpi_summary(period_mart(spark, folder, start, end))


def hourly_profile(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                   end=reports.DEFAULT_END) -> DataFrame:
    return reports.hourly_profile(period_mart(spark, folder, start, end))


def vendor_summary(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                   end=reports.DEFAULT_END) -> DataFrame:
    return reports.vendor_summary(period_mart(spark, folder, start, end))


def payment_summary(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                    end=reports.DEFAULT_END) -> DataFrame:
    return reports.payment_summary(period_mart(spark, folder, start, end))


def weekday_profile(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                    end=reports.DEFAULT_END) -> DataFrame:
    return reports.weekday_profile(period_mart(spark, folder, start, end))


def period_is_empty(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                    end=reports.DEFAULT_END) -> DataFrame:
    return reports.period_is_empty(period_mart(spark, folder, start, end))


def vendor_share(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                 end=reports.DEFAULT_END) -> DataFrame:
    return reports.vendor_share(period_mart(spark, folder, start, end))


def payment_share(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                  end=reports.DEFAULT_END) -> DataFrame:
    return reports.payment_share(period_mart(spark, folder, start, end))


def demand_peak(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                end=reports.DEFAULT_END) -> DataFrame:
    return reports.demand_peak(period_mart(spark, folder, start, end))


def payment_mix_by_hour(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                        end=reports.DEFAULT_END) -> DataFrame:
    return reports.payment_mix_by_hour(period_mart(spark, folder, start, end))


def hour_of_week_profile(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                         end=reports.DEFAULT_END) -> DataFrame:
    return reports.hour_of_week_profile(period_mart(spark, folder, start, end))


def revenue_rollup_vendor_payment(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                                  end=reports.DEFAULT_END) -> DataFrame:
    return reports.revenue_rollup_vendor_payment(period_mart(spark, folder, start, end))


def hourly_vendor_pivot(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                        end=reports.DEFAULT_END) -> DataFrame:
    return reports.hourly_vendor_pivot(period_mart(spark, folder, start, end))


def shift_summary(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                  end=reports.DEFAULT_END) -> DataFrame:
    return reports.shift_summary(period_mart(spark, folder, start, end))


def vendor_shift_productivity(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                              end=reports.DEFAULT_END) -> DataFrame:
    return reports.vendor_shift_productivity(period_mart(spark, folder, start, end))


def hourly_speed_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_speed_by_date(stored_mart(spark, folder))


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_kpis(stored_mart(spark, folder))


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.day_over_day_change(stored_mart(spark, folder))


def vendor_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vendor_daily_rank(stored_mart(spark, folder))


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_revenue(stored_mart(spark, folder))


def busiest_hour_per_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_hour_per_date(stored_mart(spark, folder))


def rolling_7day_trips(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_7day_trips(stored_mart(spark, folder))


# ---------------------------------------------------------------- trip analyses

def rate_code_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rate_code_summary(flagged(spark, folder))


def store_and_forward_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_and_forward_share(deduplicated(spark, folder))


def passenger_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.passenger_count_distribution(flagged(spark, folder))


def zero_distance_paid_trips(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zero_distance_paid_trips(enriched(spark, folder))


def missing_gps_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.missing_gps_rate(deduplicated(spark, folder))


def exact_median_ticket_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.exact_median_ticket_by_payment(enriched(spark, folder))


def monthly_vendor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_vendor_revenue(enriched(spark, folder))


def distance_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.distance_band_summary(enriched(spark, folder))


def weekend_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekend_profile(enriched(spark, folder))


def trip_weighted_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trip_weighted_kpis(enriched(spark, folder))


def tip_rate_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tip_rate_by_payment(enriched(spark, folder))


def fare_reconciliation_gap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fare_reconciliation_gap(deduplicated(spark, folder))


def clock_error_trips(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.clock_error_trips(deduplicated(spark, folder))


def long_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.long_trip_report(enriched(spark, folder))


def implausible_speed_trips(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.implausible_speed_trips(enriched(spark, folder))


def payment_method_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_method_trend(enriched(spark, folder))


def airport_flat_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.airport_flat_fare_summary(enriched(spark, folder))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rejection_summary(flagged(spark, folder))


def vendor_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vendor_quality_scorecard(staged(spark, folder), flagged(spark, folder))


def dedup_order_impact(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dedup_order_impact(staged(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.mart_reconciliation(enriched(spark, folder), stored_mart(spark, folder))


# ---------------------------------------------------------------- grid, graph, clusters

def pickup_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    return geo.pickup_grid_counts(enriched(spark, folder))


def top_pickup_cells(spark: SparkSession, folder: str) -> DataFrame:
    return geo.top_pickup_cells(enriched(spark, folder))


def od_cell_flows(spark: SparkSession, folder: str) -> DataFrame:
    return geo.od_cell_flows(enriched(spark, folder))


def od_cell_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return geo.od_cell_pagerank(geo.od_cell_flows(enriched(spark, folder)))


def pickup_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    model_path = f"{layout_for(spark, folder).root}/models/pickup_kmeans"
    return geo.pickup_kmeans(enriched(spark, folder), model_path=model_path)


def pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Dense pickup areas of any shape, as places for taxi stands."""
    from metermart.operators.hotspots import pickup_hotspots as _hotspots

    return _hotspots(enriched(spark, folder), f"{layout_for(spark, folder).root}/hotspots")


# ---------------------------------------------------------------- approximate aggregates

def approx_fare_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_fare_quantiles_by_hour(enriched(spark, folder))


def approx_distinct_pickup_cells(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_pickup_cells(enriched(spark, folder))


def approx_top_pickup_cells(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_pickup_cells(enriched(spark, folder))


def approx_median_duration(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_median_duration(enriched(spark, folder))


def stratified_trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_trip_sample(deduplicated(spark, folder))


# ---------------------------------------------------------------- CSV text lines

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_text")


def stage_trip_text(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.sources.text import stage_trip_text as _stage_text

    return _stage_text(_lines(spark, folder))


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.sources.text import cast_failure_report as _report

    return _report(_lines(spark, folder))


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail to parse: line_id, file_name, line_no and the first failing column."""
    from metermart.sources.text import quarantine

    return quarantine(_lines(spark, folder))


def build_trip_mart_from_text(spark: SparkSession, folder: str, mode: str = "warn") -> DataFrame:
    """The batch job over text lines; the gate only warns by default, as the lines carry bad codes."""
    layout = layout_for(spark, folder, ["trip_text"])
    return spark.read.parquet(batch.build_trip_mart_from_text(_lines(spark, folder), layout, mode))


def build_trip_mart_from_csv(spark: SparkSession, folder: str, mode: str = "warn",
                             start=reports.DEFAULT_START, end=reports.DEFAULT_END) -> DataFrame:
    """The batch job over the lines of CSV files with differing headers, then the dashboard's reports."""
    from metermart.plans.dashboard import refresh_dashboard

    layout = layout_for(spark, folder, ["csv_lines"])
    mart = spark.read.parquet(batch.build_trip_mart_from_csv(read_table(spark, folder, "csv_lines"), layout, mode))
    refresh_dashboard(spark, mart, f"{layout.root}/dashboard/{start.isoformat()}_{end.isoformat()}", start, end)
    return mart


def load_csv_folder(spark: SparkSession, folder: str, mode: str = "strict") -> DataFrame:
    """Load the CSV files in ``folder`` that weren't loaded before; one row per file on what became of its lines."""
    from metermart.plans.csv_folder import load_csv_folder as _load

    return _load(spark, folder, layout_for(spark, folder, ["csv_files"]), mode)


# ---------------------------------------------------------------- live feed

def _feed_job(spark: SparkSession, folder: str, job: str) -> tuple[str, DataFrame]:
    from metermart.streaming.feed import feed_stream

    root = f"{layout_for(spark, folder, ['trip_feed']).root}/streams/{job}"
    # A stream goes on from its checkpoint when files are added. Only when files that it has
    # read are changed or gone does it start afresh, in a new subfolder.
    files = _input_files(spark, folder, ["trip_feed"])
    start, *known = (store.read_text(spark, f"{root}/inputs.txt") or "0").split("\n")
    start = int(start) + (not set(known) <= set(files))
    store.write_text(spark, f"{root}/inputs.txt", "\n".join([str(start), *files]))
    return f"{root}/start-{start}", feed_stream(spark, table_path(folder, "trip_feed"))


def feed_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.streaming import feed

    root, stream = _feed_job(spark, folder, "feed_to_bronze")
    return spark.read.parquet(feed.feed_to_bronze(stream, f"{root}/bronze", f"{root}/checkpoint"))


def streaming_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.streaming import feed

    root, stream = _feed_job(spark, folder, "feed_dedup")
    out = feed.feed_dedup(stream, f"{root}/bronze", f"{root}/distinct", f"{root}/checkpoint")
    return feed.read_feed_dedup(spark, out)


def streaming_hourly_mart(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.streaming import feed

    root, stream = _feed_job(spark, folder, "hourly_mart")
    mart_dir = feed.hourly_mart_stream(stream, f"{root}/bronze", f"{root}/mart", f"{root}/checkpoint")
    return store.read_current(spark, mart_dir)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.streaming import feed

    root, stream = _feed_job(spark, folder, "late_arrivals")
    return spark.read.parquet(feed.late_arrivals(stream, f"{root}/out", f"{root}/checkpoint"))


def streaming_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.streaming import feed

    root, stream = _feed_job(spark, folder, "quality_monitor")
    return feed.read_quality_monitor(spark, feed.quality_monitor(stream, f"{root}/out", f"{root}/checkpoint"))


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.streaming import feed

    root, stream = _feed_job(spark, folder, "arrival_lag")
    return feed.read_arrival_lag(spark, feed.arrival_lag(stream, f"{root}/out", f"{root}/checkpoint"))


def live_demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per grid cell in overlapping 15-minute windows, from the feed as it has arrived so far."""
    from metermart.streaming import demand

    root, stream = _feed_job(spark, folder, "demand_windows")
    return demand.read_demand_windows(spark, demand.demand_windows(stream, f"{root}/out", f"{root}/checkpoint"))


def feed_volume_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup hours in which the feed, archived and live, brought far fewer messages than usual."""
    from metermart.operators.feed_gaps import feed_volume_gaps as _gaps

    pickups = [read_table(spark, folder, t).select("tpep_pickup_datetime") for t in ("feed_archive", "trip_feed")]
    return _gaps(pickups[0].unionByName(pickups[1]))


def upsert_mart_days(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new feed files into the stored live mart, recomputing only the dates they touch.

    The live mart starts as the batch job's mart and keeps what earlier files brought; it
    starts again from there when the batch job's input has changed. History is read from the
    batch job's bronze table, which is not copied. Files merged before are not read again.
    """
    from metermart.plans.incremental import upsert_mart_days as _upsert

    base = published(spark, folder)
    meter = _input_files(spark, folder, METER_TABLES)
    name = lambda files: hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]
    live = batch.Layout(f"{base.root}/live/{name(meter)}")
    merged = f"{live.root}/merged_files.txt"
    known = (store.read_text(spark, merged) or "").split("\n")
    new = sorted(set(_input_files(spark, folder, ["trip_feed"])[1:]) - set(known))
    if new:
        feed = read_table(spark, folder, "trip_feed")
        arrived = spark.read.schema(feed.schema).parquet(*[file.rsplit("|", 2)[0] for file in new])  # hidden ones are skipped
        _upsert(spark, live, base, arrived, name(new))
        store.write_text(spark, merged, "\n".join([*known, *new]))
    return store.read_current(spark, live.mart)


def corrected_mart(spark: SparkSession, folder: str) -> str:
    """Where the mart with replaced periods is stored, one for each state of the batch job's input."""
    version = hashlib.sha1("\n".join(_input_files(spark, folder, METER_TABLES)).encode()).hexdigest()[:16]
    return batch.Layout(f"{layout_for(spark, folder).root}/corrected/{version}").mart


def replace_mart_period(spark: SparkSession, folder: str, start: date = date(2016, 2, 1),
                        end: date = date(2016, 2, 29), mode: str = "warn") -> DataFrame:
    """Replace a period of the stored corrected mart by the trips of a re-issued text export.

    The corrected mart starts as the batch job's mart, and starts again from there when that job's
    input has changed. In strict mode a failed gate raises and leaves it as it was.
    """
    from metermart.plans.incremental import replace_mart_period as _replace

    first = stored_mart(spark, folder)
    corrected = build_trip_mart_from_text(spark, folder, mode)
    return spark.read.parquet(_replace(spark, corrected_mart(spark, folder), first, corrected, start, end))


def shared_ride_potential(spark: SparkSession, folder: str, max_wait: int = 300) -> DataFrame:
    """Per pickup date and hour, how many trips could have shared a cab with another."""
    from metermart.operators.shared_rides import shared_ride_potential as _shared

    return _shared(enriched(spark, folder), max_wait)


def concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock hour, the most cabs that carried passengers at the same moment."""
    from metermart.operators.fleet import concurrent_trips as _concurrent

    return _concurrent(enriched(spark, folder))


def last_dropoff_before_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """For every valid trip, when a cab last became free in its pickup cell."""
    from metermart.operators.fleet import last_dropoff_before_pickup as _last

    return _last(enriched(spark, folder))


def demand_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a pickup cell's share of all trips changed for good."""
    from metermart.operators.demand_shifts import demand_change_points as _changes

    return _changes(enriched(spark, folder))


def frequent_trip_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of payment, tariff, time, length and area that many trips share."""
    from metermart.operators.patterns import frequent_trip_patterns as _patterns

    return _patterns(enriched(spark, folder))


def open_data_release(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Publish valid trips in groups of at least ``k``, replacing the previous release."""
    from metermart.operators.open_data import open_data_release as _release

    return spark.read.parquet(store.publish(_release(enriched(spark, folder), k),
                                            f"{layout_for(spark, folder).root}/gold/open_data", files=None))


def period_sketches(spark: SparkSession, folder: str, start=reports.DEFAULT_START, end=reports.DEFAULT_END) -> DataFrame:
    """Ticket percentiles and distinct pickup areas of a period, from stored summaries of each day.

    Trips are read only when there are no summaries yet or the meter files have changed.
    """
    from metermart.operators import sketches

    table = f"{layout_for(spark, folder).root}/gold/daily_sketches"
    files = "\n".join(_input_files(spark, folder, METER_TABLES))
    if store.read_text(spark, f"{table}-inputs.txt") != files:
        store.publish(sketches.daily_sketches(enriched(spark, folder)), table, sort_by=["pickup_date"])
        store.write_text(spark, f"{table}-inputs.txt", files)
    return sketches.period_answers(store.read_current(spark, table), start, end)


def near_duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.operators.near_duplicates import near_duplicate_trips as _near

    return _near(deduplicated(spark, folder))


# ---------------------------------------------------------------- models

def _model_path(spark: SparkSession, folder: str, name: str) -> str:
    return f"{layout_for(spark, folder).root}/models/{name}"


def fare_regression(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.operators import models

    return models.fare_regression(enriched(spark, folder), _model_path(spark, folder, "fare_regression"))


def tip_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.operators import models

    return models.tip_classifier(enriched(spark, folder), _model_path(spark, folder, "tip_classifier"))


def duration_regression(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.operators import models

    return models.duration_regression(enriched(spark, folder), _model_path(spark, folder, "duration_regression"))


def hourly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.operators import models

    return models.hourly_demand_forecast(reports.hourly_speed_by_date(stored_mart(spark, folder)))


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    from metermart.operators.anomalies import trip_anomaly_scores as _scores

    return _scores(deduplicated(spark, folder))


def dashboard_report_bundle(spark: SparkSession, folder: str, start=reports.DEFAULT_START,
                            end=reports.DEFAULT_END) -> DataFrame:
    """Refresh the dashboard for a period, by default January to March 2016."""
    from metermart.plans.dashboard import refresh_dashboard

    out = f"{layout_for(spark, folder).root}/dashboard/{start.isoformat()}_{end.isoformat()}"
    return refresh_dashboard(spark, stored_mart(spark, folder), out, start, end)
