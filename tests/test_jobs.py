"""Jobs by name: their columns, their stored tables when inputs change, and reports against pandas."""

import glob
import os
import shutil
import tempfile
from datetime import date
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metermart import jobs
from metermart.operators.quality import QualityGateError
from metermart.operators.staging import stage_trips
from metermart.plans.batch import mart_from_staged
from metermart.schema import MART_COLUMNS, RAW_COLUMNS
from metermart.sources import store, text
from metermart.sources.bronze import scan_csv
from tests.conftest import data_dir

with open(os.path.join(os.path.dirname(__file__), "query_columns.txt")) as lines:
    COLUMNS = dict(line.strip().split(": ", 1) for line in lines)


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns_and_types(spark, name):
    result = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert ", ".join(f"{column} {kind}" for column, kind in result.dtypes) == COLUMNS[name]


@pytest.fixture
def folder(spark):
    """A folder of its own, whose meter and feed tables can get more files."""
    place = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("meter_trips", "meter_trips_2015", "trip_feed"):
        os.mkdir(f"{place}/{table}.parquet")
        shutil.copy(f"{data_dir('sf0.001')}/{table}.parquet", f"{place}/{table}.parquet/part-0.parquet")
    return place


def add_file(spark, folder, table, condition):
    """Adds copies of the table's rows under ``condition``, a day later than they were, as one more file."""
    rows = spark.read.parquet(f"{folder}/{table}.parquet/part-0.parquet").where(condition)
    if table == "trip_feed":
        rows = rows.withColumn("feed_offset", F.col("feed_offset") + 10**9)
    rows = rows.withColumn("tpep_pickup_datetime", F.expr("tpep_pickup_datetime + interval 1 day")).withColumn(
        "tpep_dropoff_datetime", F.expr("tpep_dropoff_datetime + interval 1 day"))
    part = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows.coalesce(1).write.parquet(f"{part}/t")
    name = next(f for f in os.listdir(f"{part}/t") if f.endswith(".parquet"))
    shutil.copy(f"{part}/t/{name}", f"{folder}/{table}.parquet/part-1.parquet")


def test_changed_input_replaces_the_same_mart(spark, folder):
    place = jobs.layout_for(spark, folder)
    before = jobs.build_trip_mart(spark, folder).agg(F.sum("total_corridas")).first()[0]
    add_file(spark, folder, "meter_trips", "VendorID = 1")
    after = jobs.stored_mart(spark, folder).agg(F.sum("total_corridas")).first()[0]
    assert after > before and jobs.layout_for(spark, folder) == place


def test_added_feed_file_is_all_that_a_stream_reads(spark, folder):
    first = {f for f in jobs.feed_to_bronze(spark, folder).inputFiles()}
    add_file(spark, folder, "trip_feed", "VendorID = 1")
    both = jobs.feed_to_bronze(spark, folder)
    assert first < set(both.inputFiles())  # what was landed stays; only the new file is landed on top
    assert both.count() == spark.read.parquet(f"{folder}/trip_feed.parquet").count()


def test_upserts_build_on_each_other(spark, folder):
    rows = lambda df: {tuple(r) for r in df.select(*MART_COLUMNS).collect()}
    batch = rows(jobs.build_trip_mart(spark, folder))
    one = rows(jobs.upsert_mart_days(spark, folder))
    touched = {r[0] for r in spark.read.parquet(f"{folder}/trip_feed.parquet").select(
        F.col("tpep_pickup_datetime").cast("date")).distinct().collect()}
    assert one != batch and {r for r in one if r[0] not in touched} == {r for r in batch if r[0] not in touched}
    assert rows(jobs.upsert_mart_days(spark, folder)) == one
    add_file(spark, folder, "trip_feed", "VendorID = 1")
    trips = lambda mart: sum(r[MART_COLUMNS.index("total_corridas")] for r in mart)
    two = rows(jobs.upsert_mart_days(spark, folder))
    assert trips(two) > trips(one)
    # The same as one batch over everything, although the second run read the added file alone.
    files = [f"{folder}/{table}.parquet" for table in ("meter_trips", "meter_trips_2015", "trip_feed")]
    staged = [stage_trips(spark.read.parquet(file)) for file in files]
    assert two == rows(mart_from_staged(reduce(DataFrame.unionByName, staged)))
    landed = sorted(glob.glob(f"{store.storage_root(spark)}/{os.path.basename(folder)}-*/meter/live/*/bronze/increments/*"), key=os.path.getmtime)
    assert [spark.read.parquet(store.current_version(spark, path)).count() for path in landed] == [
        spark.read.parquet(f"{folder}/trip_feed.parquet/part-{i}.parquet").count() for i in range(2)]


def test_malformed_csv_rows_fail(spark):
    place = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, line in {"good": "1,2,3", "short": "1,2", "long": "1,2,3,4"}.items():
        with open(f"{place}/{name}.csv", "w") as file:
            file.write(f"VendorID,passenger_count,trip_distance\n{line}\n")
    assert scan_csv(spark, f"{place}/good.csv").count() == 1
    for name in ("short", "long"):
        with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
            scan_csv(spark, f"{place}/{name}.csv").select("VendorID").collect()


def test_text_fields_that_only_look_right(spark):
    # Made-up lines: a second of 60 and line breaks after a number.
    wrong = {"tpep_pickup_datetime": "2016-01-04 10:59:60", "passenger_count": "5\r", "VendorID": "1\n"}
    rows = [(i, "f", i, *[value if c == column else None for c in RAW_COLUMNS])
            for i, (column, value) in enumerate(wrong.items())]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, "
                                  + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert text.stage_trip_text(lines).count() == 0
    assert {r["failed_column"] for r in text.quarantine(lines).collect()} == set(wrong)
    assert {r["column_name"]: r["failures"] for r in text.cast_failure_report(lines).collect()} == dict.fromkeys(wrong, 1)


@pytest.fixture(scope="module")
def mart(spark):
    rows = jobs.stored_mart(spark, data_dir("sf0.01")).toPandas()
    for column in ("receita_total", "distancia_total_milhas"):
        rows[column] = rows[column].astype(float)
    return rows


@pytest.mark.parametrize("job, key, column, measure", [
    ("weekday_profile", "dia_semana_num", "volume", "total_corridas"),
    ("hourly_profile", "hora_dia", "volume", "total_corridas"),
    ("daily_kpis", "data_corrida", "revenue", "receita_total"),
])
def test_reports_add_up_like_pandas(spark, mart, job, key, column, measure):
    got = getattr(jobs, job)(spark, data_dir("sf0.01")).toPandas()
    if job != "daily_kpis":  # that one covers all dates, the others January to March 2016
        mart = mart[(mart.data_corrida >= date(2016, 1, 1)) & (mart.data_corrida <= date(2016, 3, 31))]
    assert dict(zip(got[key], got[column].astype(float))) == pytest.approx(
        mart.groupby(key)[measure].sum().astype(float).to_dict())


def test_replacing_a_period_leaves_other_dates(spark, folder):
    os.mkdir(f"{folder}/trip_text.parquet")
    shutil.copy(f"{data_dir('sf0.001')}/trip_text.parquet", f"{folder}/trip_text.parquet/part-0.parquet")
    rows = lambda df: {tuple(r) for r in df.select(*MART_COLUMNS).collect()}
    inside = lambda r: r[0] is not None and date(2016, 2, 1) <= r[0] <= date(2016, 2, 29)
    before, corrected = rows(jobs.build_trip_mart(spark, folder)), rows(jobs.build_trip_mart_from_text(spark, folder))
    once = rows(jobs.replace_mart_period(spark, folder))
    assert once == {r for r in before if not inside(r)} | {r for r in corrected if inside(r)} != before
    assert rows(jobs.replace_mart_period(spark, folder)) == once
    # Made-up lines of a vendor that doesn't exist.
    lines = spark.read.parquet(f"{folder}/trip_text.parquet/part-0.parquet").limit(3)
    lines.withColumn("VendorID", F.lit("9")).write.mode("append").parquet(f"{folder}/trip_text.parquet")
    with pytest.raises(QualityGateError):
        jobs.replace_mart_period(spark, folder, date(2016, 1, 1), date(2016, 1, 31), mode="strict")
    assert rows(store.read_current(spark, jobs.corrected_mart(spark, folder))) == once
