"""Physical plans: JVM-only expressions, pushed-down filters, partial aggregation before shuffles."""

import pytest

from metermart import jobs
from metermart.operators.dedup import dedup_trips
from tests.conftest import data_dir

PLAN_QUERIES = ["stage_trips", "dedup_trips", "enrich_trips", "kpi_summary", "hourly_profile",
                "duplicate_report", "near_duplicate_trips", "od_cell_flows", "trip_anomaly_scores",
                "approx_fare_quantiles_by_hour", "exact_median_ticket_by_payment", "stage_trip_text",
                "cast_failure_report", "rolling_7day_trips", "vendor_quality_scorecard", "dedup_order_impact"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)


def test_period_filter_reaches_the_mart_scan(spark):
    df = jobs.kpi_summary(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(data_corrida), GreaterThanOrEqual(data_corrida,2016-01-01)" in plan


def test_dedup_combines_before_the_shuffle(spark):
    df = dedup_trips(jobs.staged(spark, data_dir("sf0.01")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchange = plan.find("Exchange hashpartitioning(pickup_time")
    assert exchange >= 0
    below = plan[exchange:]
    assert "SortAggregate" in below or "HashAggregate" in below or "ObjectHashAggregate" in below
