"""Column functions checked against brute-force Python on small made-up rows."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from metermart.functions.numeric import exact_decimal
from metermart.functions.timefn import minute_boundaries


def _exact(x: float, scale: int) -> Decimal:
    return Decimal(x).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_exact_decimal_rounds_binary_value(spark):
    rnd = random.Random(7)
    values = [1.115, 0.285, 2.675, -1.115, 1.005, -2.675, 0.0, -0.0, 1e-30, 12.5, 0.125,
              40.4999996, 40.499999, -73.9999995, 99999999.99, 1.0000000000000002]
    values += [round(rnd.uniform(-500, 500), rnd.randint(2, 4)) for _ in range(3000)]
    values += [rnd.uniform(-180, 180) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    small = F.when(F.abs("x") < 9999, F.col("x"))
    rows = df.select("x", exact_decimal("x", 2).alias("d2"), exact_decimal(small, 6).alias("d6")).collect()
    for r in rows:
        if r.x is None:
            assert r.d2 is None and r.d6 is None
            continue
        assert r.d2 == _exact(r.x, 2), r
        if abs(r.x) < 9999:
            assert r.d6 == _exact(r.x, 6), r


def test_exact_decimal_overflow_fails(spark):
    import pytest

    df = spark.createDataFrame([(1e12,)], "x double")
    with pytest.raises(Exception):
        df.select(exact_decimal("x", 2)).collect()


def test_minute_boundaries_ignore_seconds_and_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2016-01-04 08:00:59", "2016-01-04 08:01:01", 1),
             ("2016-01-04 06:00:01", "2016-01-04 06:00:59", 0),
             ("2016-01-01 23:55:00", "2016-01-02 00:05:00", 10),
             ("2016-03-13 01:55:30", "2016-03-13 02:05:10", 10)],
            "a string, b string, want int",
        ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "want")
        for r in df.select(minute_boundaries("a", "b").alias("m"), "want").collect():
            assert r.m == r.want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_command_line_runs_a_job(spark, capsys):
    import os

    from metermart.__main__ import job_names, main

    names = job_names()
    assert {"build_trip_mart", "kpi_summary", "streaming_hourly_mart", "pickup_kmeans"} <= set(names)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert main(["period_is_empty", folder]) == 0
    assert "period_is_empty: 1 rows" in capsys.readouterr().out
