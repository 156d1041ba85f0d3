"""The batch job: raw trips -> bronze -> staged + gate -> silver (flagged) -> mart + anomalies.

Each layer is a lazy DataFrame; the job triggers four actions: the bronze landing, the gate
(a four-count aggregate), the silver write and the two gold writes. Writing silver once
means the dedup shuffle, the expensive step, runs once for both gold outputs and a lost
executor costs at most the stage it was running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from metermart.operators.dedup import dedup_trips
from metermart.operators.enrich import enrich_trips
from metermart.operators.mart import trip_mart, write_mart
from metermart.operators.quality import QualityGateError, enforce_gate, quality_gate
from metermart.operators.staging import stage_trips
from metermart.operators.validity import flag_trips, rejected_trips, valid_trips
from metermart.rules import DEFAULT_RULES, Rules
from metermart.schema import STAGED_COLUMNS
from metermart.sources import store
from metermart.sources.bronze import land_bronze
from metermart.sources.csv_lines import align_csv_lines


def flagged_layer(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate, then flag: validation must not run before deduplication."""
    return flag_trips(dedup_trips(staged), rules)


def enriched_layer(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return enrich_trips(valid_trips(flagged_layer(staged, rules)))


def mart_from_staged(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trip_mart(enriched_layer(staged, rules))


@dataclass(frozen=True)
class Layout:
    """Where one job's tables live under a warehouse folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/trips"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/flagged_trips"

    @property
    def mart(self) -> str:
        return f"{self.root}/gold/trip_mart"

    @property
    def anomalies(self) -> str:
        return f"{self.root}/gold/anomalies"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/bronze/quarantine"


def publish_gold(staged: DataFrame, layout: Layout, mode: str = "strict",
                 rules: Rules = DEFAULT_RULES, mart_files: int = 1) -> str:
    """Gate the staged rows, write silver, then the mart and the anomalies; return mart path."""
    spark = staged.sparkSession
    enforce_gate(quality_gate(staged, rules), mode)
    silver_path = store.publish(flagged_layer(staged, rules), layout.silver, files=None, sort_by=["pickup_time"])
    flagged = spark.read.parquet(silver_path)
    store.publish(rejected_trips(flagged), layout.anomalies, files=None)
    mart = trip_mart(enrich_trips(valid_trips(flagged)))
    return write_mart(mart, layout.mart, files=mart_files)


def build_trip_mart(sources: dict[str, DataFrame], layout: Layout, mode: str = "strict",
                    rules: Rules = DEFAULT_RULES, mart_files: int = 1) -> str:
    """Run the whole batch job over raw trip exports and return the published mart's path.

    Land bronze (sources untouched; each file sorted by pickup time so that date-range
    reads skip row groups), evaluate the gate before anything is written past bronze (strict
    mode raises and writes no mart), then write silver, anomalies and the mart. Every write
    publishes a new version atomically, so readers never see a partial table and a rerun
    after a stop yields an identical mart.
    """
    spark = next(iter(sources.values())).sparkSession
    bronze_path = land_bronze(sources, layout.bronze)
    staged = stage_trips(spark.read.parquet(bronze_path))
    return publish_gold(staged, layout, mode, rules, mart_files)


def build_trip_mart_from_text(lines: DataFrame, layout: Layout, mode: str = "strict",
                              rules: Rules = DEFAULT_RULES, mart_files: int = 1, complete_only: bool = False) -> str:
    """The batch job over raw CSV text lines; return the published mart's path.

    Lines are parsed once, into a bronze table; unparseable ones are listed in the quarantine
    table and contribute nothing; the others go through the gate, silver and gold exactly as
    exported meter records do. With ``complete_only`` strict mode also fails on any quarantined line.
    """
    from metermart.sources.text import checked_lines

    spark = lines.sparkSession
    checked = spark.read.parquet(store.publish(checked_lines(lines), layout.bronze, files=None))
    place = [c for c in checked.columns if c not in STAGED_COLUMNS]
    failed = spark.read.parquet(store.publish(checked.where("failed_column is not null").select(*place),
                                              layout.quarantine, files=None))
    if complete_only and mode == "strict" and (count := failed.count()):
        raise QualityGateError(f"{count} lines do not parse; see {layout.quarantine}")
    return publish_gold(checked.where("failed_column is null").drop(*place), layout, mode, rules, mart_files)


def build_trip_mart_from_csv(lines: DataFrame, layout: Layout, mode: str = "strict",
                             rules: Rules = DEFAULT_RULES, mart_files: int = 1) -> str:
    """The batch job over the lines of CSV files whose headers differ; return the published mart's path.

    Strict mode fails, and writes no mart, when a line is quarantined or a check fails.
    """
    return build_trip_mart_from_text(align_csv_lines(lines), layout, mode, rules, mart_files, complete_only=True)


def register_layers(spark, layout: Layout, staged: DataFrame) -> dict[str, DataFrame]:
    """Make each layer queryable by name in Spark SQL (temporary views).

    ``stg_taxi`` is the given staged frame; the others read the published silver and mart of
    ``layout``, so SQL over them costs what the equivalent DataFrame code does.
    """
    flagged = spark.read.parquet(store.current_version(spark, layout.silver))
    valid = valid_trips(flagged)
    layers = {
        "stg_taxi": staged,
        "int_taxi_flagged": flagged,
        "int_taxi_validate": valid,
        "int_taxi_transforms": enrich_trips(valid),
        "mart_taxi_metrics": spark.read.parquet(store.current_version(spark, layout.mart)),
    }
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
    return layers


#: How many trips of each pickup month reach each layer.
TRIPS_BY_LAYER = """
    select month as pickup_month, count_if(layer = 1) as staged, count_if(layer = 2) as flagged,
           count_if(layer = 3) as valid, count_if(layer = 4) as enriched, sum(trips) as in_mart
    from (select trunc(pickup_time, 'month') as month, 1 as layer, 0 as trips from stg_taxi
          union all select trunc(pickup_time, 'month'), 2, 0 from int_taxi_flagged
          union all select trunc(pickup_time, 'month'), 3, 0 from int_taxi_validate
          union all select trunc(pickup_time, 'month'), 4, 0 from int_taxi_transforms
          union all select trunc(data_corrida, 'month'), 5, total_corridas from mart_taxi_metrics)
    group by month"""
