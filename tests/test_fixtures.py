"""Boundary cases of validation, enrichment, the mart, reports and the gate, on made-up trips."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from metermart.operators.dedup import dedup_trips
from metermart.operators.enrich import enrich_trips
from metermart.operators.quality import (QualityGateError, accepted_value_violations, null_key_violations,
                                         quality_gate)
from metermart.operators.staging import stage_trips
from metermart.operators.validity import flag_trips
from metermart.plans.batch import Layout, build_trip_mart, mart_from_staged
from metermart.schema import FLAG_COLUMNS
from metermart.sources import store
from tests.fixtures import frame, trip, ts

VALIDITY = {
    "V01": ({}, "1111"),
    "V02": ({"total_amount": 13.34}, "1111"),
    "V03": ({"total_amount": 13.35}, "0111"),
    "V04": ({"total_amount": 13.25}, "0111"),
    "V05": ({"improvement_surcharge": None}, "0111"),
    "V06": ({"trip_distance": 0.0, "passenger_count": 0}, "1111"),
    "V07": ({"trip_distance": 199.99, "passenger_count": 6}, "1111"),
    "V08": ({"trip_distance": 200.0}, "1011"),
    "V09": ({"trip_distance": -0.01}, "1011"),
    "V10": ({"passenger_count": 7}, "1011"),
    "V11": ({"passenger_count": None}, "1011"),
    "V12": ({"fare_amount": -10.0, "total_amount": -6.70}, "1011"),
    "V13": ({"tip_amount": -20.0, "total_amount": -8.70}, "1111"),
    "V14": ({"dropoff_time": ts("2016-01-04 08:00:00")}, "1101"),
    "V15": ({"pickup_time": ts("2014-12-31 23:59:59")}, "1101"),
    "V16": ({"pickup_time": ts("2016-12-31 23:59:59"), "dropoff_time": ts("2017-06-01 00:00:00")}, "1111"),
    "V17": ({"pickup_time": ts("2017-01-01 00:00:00"), "dropoff_time": ts("2017-01-01 00:10:00")}, "1101"),
    "V18": ({"pickup_lat": 40.5, "pickup_lon": -74.3, "dropoff_lat": 41.0, "dropoff_lon": -73.7}, "1111"),
    "V19": ({"pickup_lat": 40.499999}, "1110"),
    "V20": ({"pickup_lat": 40.4999996}, "1111"),
    "V21": ({"dropoff_lon": 0.0, "dropoff_lat": 0.0}, "1110"),
    "V22": ({"dropoff_lat": None}, "1110"),
    "V23": ({"vendor_id": 3, "payment_type": None}, "1111"),
}


def test_validity_flags(spark):
    rows = [trip(**o) for o, _ in VALIDITY.values()]
    flagged = flag_trips(stage_trips(frame(spark, rows)))
    digits = F.concat(*[F.col(f).cast("string") for f in FLAG_COLUMNS])
    got = [r[0] for r in flagged.select(digits).collect()]
    assert got == [want for _, want in VALIDITY.values()]


ENRICH = {
    "E01": ({}, 10, "Manhã", "Curta", 0, 1.33, 6.65),
    "E02": ({"pickup_time": ts("2016-01-04 08:00:59"), "dropoff_time": ts("2016-01-04 08:01:01")},
            1, "Manhã", "Curta", 0, 13.3, 6.65),
    "E03": ({"pickup_time": ts("2016-01-04 06:00:01"), "dropoff_time": ts("2016-01-04 06:00:59")},
            0, "Manhã", "Curta", 0, 0.0, 6.65),
    "E04": ({"pickup_time": ts("2016-01-04 05:59:59"), "dropoff_time": ts("2016-01-04 06:09:00")},
            10, "Madrugada", "Curta", 0, 1.33, 6.65),
    "E05": ({"pickup_time": ts("2016-01-02 12:00:00"), "dropoff_time": ts("2016-01-02 12:10:00")},
            10, "Tarde", "Curta", 1, 1.33, 6.65),
    "E06": ({"pickup_time": ts("2016-01-03 18:00:00"), "dropoff_time": ts("2016-01-03 18:10:00")},
            10, "Noite", "Curta", 1, 1.33, 6.65),
    "E07": ({"pickup_time": ts("2016-01-01 23:55:00"), "dropoff_time": ts("2016-01-02 00:05:00")},
            10, "Noite", "Curta", 0, 1.33, 6.65),
    "E08": ({"trip_distance": 0.0}, 10, "Manhã", "Curta", 0, 1.33, 0.0),
    "E09": ({"trip_distance": 2.01}, 10, "Manhã", "Média", 0, 1.33, 6.62),
    "E10": ({"trip_distance": 5.0}, 10, "Manhã", "Média", 0, 1.33, 2.66),
    "E11": ({"trip_distance": 5.01}, 10, "Manhã", "Longa", 0, 1.33, 2.65),
    "E12": ({"total_amount": 2.01, "dropoff_time": ts("2016-01-04 08:02:00")}, 2, "Manhã", "Curta", 0, 1.0, 1.0),
    "E13": ({"pickup_time": ts("2016-03-13 01:55:30"), "dropoff_time": ts("2016-03-13 02:05:10")},
            10, "Madrugada", "Curta", 1, 1.33, 6.65),
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_enrichment_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [trip(**o) for o, *_ in ENRICH.values()]
        e = enrich_trips(stage_trips(frame(spark, rows)))
        got = [tuple(r) for r in e.select("duracao_minutos", "turno_dia", "faixa_distancia", "is_weekend",
                                          "receita_por_minuto", "receita_por_milha").collect()]
        assert got == [tuple(v[1:]) for v in ENRICH.values()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def golden(spark):
    rows = [
        trip(),
        trip(pickup_time=ts("2016-01-04 08:20:00"), dropoff_time=ts("2016-01-04 08:40:00"), trip_distance=4.0,
             fare_amount=20.10, total_amount=23.40),
        trip(vendor_id=2, payment_type=2, pickup_time=ts("2016-01-04 08:30:00"),
             dropoff_time=ts("2016-01-04 09:00:00"), trip_distance=9.0, fare_amount=40.0, tip_amount=0.0,
             total_amount=41.30),
        trip(vendor_id=2, payment_type=5, pickup_time=ts("2016-01-03 18:00:00"),
             dropoff_time=ts("2016-01-03 18:15:00"), trip_distance=3.0),
        trip(vendor_id=2, payment_type=6, pickup_time=ts("2016-01-03 23:00:01"),
             dropoff_time=ts("2016-01-03 23:00:59"), trip_distance=0.0),
        trip(pickup_time=ts("2015-01-05 08:00:00"), dropoff_time=ts("2015-01-05 08:10:00")),
        trip(),
        trip(pickup_time=ts("2016-01-04 08:05:00"), passenger_count=7),
    ]
    return frame(spark, rows)


def test_conflicting_twins_keep_the_fixed_survivor(spark):
    for rows in ([trip(), trip(dropoff_lon=0.0, dropoff_lat=0.0)], [trip(dropoff_lon=0.0, dropoff_lat=0.0), trip()]):
        out = dedup_trips(stage_trips(frame(spark, rows))).collect()
        assert len(out) == 1 and out[0].dropoff_lat == Decimal("40.780000")
    nulls = [trip(vendor_id=None), trip(vendor_id=None)]
    assert dedup_trips(stage_trips(frame(spark, nulls))).count() == 1


def test_dedup_is_idempotent_and_partition_independent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from metermart import jobs

    staged = jobs.staged(spark, folder)
    once = sorted(map(tuple, dedup_trips(staged).collect()), key=str)
    twice = sorted(map(tuple, dedup_trips(dedup_trips(staged)).collect()), key=str)
    shuffled = sorted(map(tuple, dedup_trips(staged.repartition(13).sortWithinPartitions(F.rand(3))).collect()),
                      key=str)
    assert once == twice == shuffled


def test_quality_gate_blocks_the_mart_in_strict_mode(spark):
    rows = [trip(vendor_id=v) for v in (1, 2, 3, 3, None)]
    staged = stage_trips(frame(spark, rows))
    assert null_key_violations(staged).count() == 1
    assert [tuple(r) for r in accepted_value_violations(staged).collect()] == [("vendor_id", 3, 2)]
    gate = {(r.check, r.column): (r.violations, r.passed) for r in quality_gate(staged).collect()}
    assert gate[("not_null", "vendor_id")] == (1, False)
    assert gate[("accepted_values", "vendor_id")] == (2, False)
    assert gate[("not_null", "payment_type")] == (0, True)
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with pytest.raises(QualityGateError):
        build_trip_mart({"t": frame(spark, rows)}, layout)
    assert store.current_version(spark, layout.mart) is None
    path = build_trip_mart({"t": frame(spark, rows)}, layout, mode="warn")
    assert spark.read.parquet(path).count() > 0


def test_rerun_publishes_an_identical_mart(spark):
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = build_trip_mart({"t": golden(spark)}, layout)
    a = sorted(map(tuple, spark.read.parquet(first).collect()))
    second = build_trip_mart({"t": golden(spark)}, layout)
    assert second != first
    assert sorted(map(tuple, spark.read.parquet(second).collect())) == a
    assert store.current_version(spark, layout.mart) == second


def test_single_rule_operators_and_generic_checks(spark):
    from metermart.operators import quality, validity

    staged = stage_trips(frame(spark, [trip(), trip(total_amount=13.35, vendor_id=None), trip(vendor_id=9)]))
    f = validity.flag_financial(staged).select("is_financial_valid").collect()
    assert [r[0] for r in f] == [1, 0, 1]
    assert quality.check_not_null(staged, "vendor_id").count() == 1
    assert [tuple(r) for r in quality.check_accepted_values(staged, "vendor_id", (1, 2)).collect()] == [(9, 1)]
    gate = quality.quality_gate(staged, checks=[quality.Check("not_null", "vendor_id")]).collect()
    assert [tuple(r) for r in gate] == [("not_null", "vendor_id", 1, False)]


def test_layers_are_queryable_by_name(spark):
    from metermart.operators.mart import read_mart
    from metermart.plans.batch import register_layers

    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    build_trip_mart({"t": golden(spark)}, layout)
    register_layers(spark, layout, stage_trips(golden(spark)))
    assert spark.sql("SELECT count(*) FROM stg_taxi").first()[0] == 8
    assert spark.sql("SELECT count(*) FROM int_taxi_flagged").first()[0] == 7
    assert spark.sql("SELECT count(*) FROM int_taxi_validate").first()[0] == 6
    assert spark.sql("SELECT sum(total_corridas) FROM mart_taxi_metrics").first()[0] == 6
    assert read_mart(spark, layout.mart).count() == 5


def test_csv_header_drift_end_to_end(spark, tmp_path):
    from metermart.schema import RAW_COLUMNS
    from metermart.sources.bronze import scan_csv
    from tests.fixtures import BASE

    def write(name, cols, row_values):
        with open(tmp_path / name, "w") as fh:
            fh.write(",".join(cols) + "\n")
            for vals in row_values:
                fh.write(",".join("" if vals[c] is None else str(vals[c]) for c in cols) + "\n")

    base = dict(BASE)
    cols = list(RAW_COLUMNS)
    swapped = cols[:]
    i, j = swapped.index("fare_amount"), swapped.index("tip_amount")
    swapped[i], swapped[j] = swapped[j], swapped[i]
    # Made-up uploads: a reordered header with another spelling, one lacking a column, one extra.
    write("a.csv", cols, [base])
    write("b.csv", [c if c != "RatecodeID" else "RateCodeID" for c in swapped], [{**base, "RateCodeID": 1}])
    write("c.csv", [c for c in cols if c != "improvement_surcharge"], [base])
    write("d.csv", cols + ["note"], [{**base, "note": "x"}])
    staged = stage_trips(scan_csv(spark, str(tmp_path / "*.csv")))
    rows = staged.collect()
    assert len(rows) == 4 and {r.fare_amount for r in rows} == {Decimal("10.00")}
    assert {r.tip_amount for r in rows} == {Decimal("2.00")} and {r.rate_code_id for r in rows} == {1}
    assert sorted(r.improvement_surcharge is None for r in rows) == [False, False, False, True]
    assert "note" not in staged.columns
    flags = flag_trips(dedup_trips(staged)).collect()
    assert len(flags) == 1 and flags[0].is_financial_valid == 1

    write("e.csv", [c for c in cols if c != "VendorID"], [base])
    with pytest.raises(Exception):
        stage_trips(scan_csv(spark, str(tmp_path / "e.csv")))
    write("f.csv", cols, [{**base, "total_amount": "abc"}])
    with pytest.raises(Exception):
        stage_trips(scan_csv(spark, str(tmp_path / "f.csv"))).collect()


def test_anomaly_scores_single_out_a_planted_outlier(spark):
    from metermart.operators.anomalies import trip_anomaly_scores

    rows = []
    for i in range(60):
        # Made-up ordinary trips: 1.5 to 3 miles, about 3.6 dollars a mile, 10 to 14 minutes.
        miles = 1.5 + (i % 7) * 0.25
        fare = round(2.5 + miles * 2.5, 2)
        start = dt.datetime(2016, 1, 4, 8, 0) + dt.timedelta(minutes=i)
        rows.append(trip(pickup_time=start, dropoff_time=start + dt.timedelta(minutes=10 + i % 5),
                         trip_distance=miles, fare_amount=fare, total_amount=round(fare + 3.3, 2)))
    # Made-up outlier: a short ride charged like a long one.
    rows.append(trip(pickup_time=ts("2016-01-04 10:00:00"), dropoff_time=ts("2016-01-04 10:12:00"),
                     trip_distance=1.0, fare_amount=180.0, total_amount=183.3))
    scores = trip_anomaly_scores(dedup_trips(stage_trips(frame(spark, rows)))).collect()
    top = max(scores, key=lambda r: r.anomaly_score)
    assert top.total_amount == Decimal("183.30") and top.is_anomaly
    assert sum(r.is_anomaly for r in scores) <= 3


def test_dashboard_bundle_skips_an_empty_period(spark):
    from metermart.plans.dashboard import refresh_dashboard

    mart = mart_from_staged(stage_trips(golden(spark)))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = {r.report: (r.produced, r.rows) for r in refresh_dashboard(spark, mart, f"{out}/q1").collect()}
    assert full["kpi_summary"] == (True, 1) and full["hourly_profile"] == (True, 3)
    assert full["weekday_profile"] == (True, 2) and full["payment_summary"] == (True, 4)
    june = {r.report: (r.produced, r.rows) for r in refresh_dashboard(
        spark, mart, f"{out}/june", dt.date(2016, 6, 1), dt.date(2016, 6, 30)).collect()}
    assert june["kpi_summary"] == (True, 1)
    assert all(not produced for name, (produced, _) in june.items() if name != "kpi_summary")


def test_readers_skip_an_interrupted_version(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = store.publish(spark.range(3).toDF("x"), table)
    # A write that stopped before its commit: files but no _SUCCESS marker.
    broken = os.path.join(table, "v-99999999999999999999-stopped")
    spark.range(100).toDF("x").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert store.current_version(spark, table) == first
    assert store.read_current(spark, table).count() == 3
    second = store.publish(spark.range(5).toDF("x"), table)
    assert store.current_version(spark, table) == second
    assert store.read_current(spark, table).count() == 5
    assert os.path.isdir(broken)
