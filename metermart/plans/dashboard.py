"""Dashboard refresh: all reports for one period, skipped when the period is empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metermart.operators import reports
from metermart.sources import store

REPORTS = {
    "hourly_profile": reports.hourly_profile,
    "vendor_summary": reports.vendor_summary,
    "payment_summary": reports.payment_summary,
    "weekday_profile": reports.weekday_profile,
}


def refresh_dashboard(spark: SparkSession, mart: DataFrame, out_dir: str, start=reports.DEFAULT_START,
                      end=reports.DEFAULT_END) -> DataFrame:
    """Publish the KPI row and, unless the period is empty, the four breakdowns.

    The period's mart rows are cached once (they are at most dates x hours x codes) and
    every report reads them. Returns one row per report: whether it was produced, its row
    count and its table folder (read the current version with ``store.read_current``).
    """
    period = reports.filter_period(mart, start, end).cache()
    empty = reports.period_is_empty(period).first()["is_empty"]
    results = []
    kpi_path = store.publish(reports.kpi_summary(period), f"{out_dir}/kpi_summary", files=1)
    results.append(("kpi_summary", True, spark.read.parquet(kpi_path).count(), f"{out_dir}/kpi_summary"))
    for name, fn in REPORTS.items():
        if empty:
            results.append((name, False, 0, None))
            continue
        path = store.publish(fn(period), f"{out_dir}/{name}", files=1)
        results.append((name, True, spark.read.parquet(path).count(), f"{out_dir}/{name}"))
    period.unpersist()
    return spark.createDataFrame(results, "report string, produced boolean, rows bigint, path string")
