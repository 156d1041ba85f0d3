"""Folders of real CSV files loaded over several runs, and SQL over the layers."""

import os
import shutil
import tempfile
from collections import defaultdict

import pytest

from metermart import jobs
from metermart.__main__ import main
from metermart.operators.quality import QualityGateError
from metermart.plans.batch import Layout
from metermart.plans.csv_folder import load_csv_folder
from metermart.schema import MART_COLUMNS, RAW_COLUMNS
from metermart.sources import store
from tests.conftest import data_dir
from tests.fixtures import BASE


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df) -> set:
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def uploads(spark):
    """The csv_lines table as files, the last one with the line breaks of another system."""
    lines = defaultdict(dict)
    for r in spark.read.parquet(f"{data_dir('sf0.001')}/csv_lines.parquet").collect():
        lines[r.file_name][r.line_no] = r.line
    folder = new_folder()
    for i, (name, numbered) in enumerate(sorted(lines.items())):
        ending = "\r\n" if i == len(lines) - 1 else "\n"
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(ending.join(numbered[n] for n in sorted(numbered)) + ending)
    return folder


def test_files_over_several_runs_give_the_mart_of_one(spark, uploads):
    wanted = jobs.build_trip_mart_from_csv(spark, data_dir("sf0.001")).select(*MART_COLUMNS)
    names = sorted(os.listdir(uploads))
    before = {name: open(f"{uploads}/{name}", "rb").read() for name in names}
    at_once = Layout(new_folder())
    report = rows_of(load_csv_folder(spark, uploads, at_once, "warn"))
    assert rows_of(store.read_current(spark, at_once.mart)) == rows_of(wanted)
    assert {r[0] for r in report} == set(names) and all(r[1] == r[2] + r[3] and r[3] >= r[4] for r in report)
    quarantine = store.read_current(spark, at_once.quarantine).collect()
    assert len(quarantine) == sum(r[2] for r in report) > 0
    for r in quarantine:
        assert before[r.file_name].decode().splitlines()[r.line_no - 1] == r.line

    later, folder = Layout(new_folder()), new_folder()
    for some in (names[-1:], names[:1], [], names[1:-1]):
        for name in some:
            shutil.copy2(f"{uploads}/{name}", f"{folder}/{name}")
        last = load_csv_folder(spark, folder, later, "warn")
    assert rows_of(last) == report and rows_of(store.read_current(spark, later.mart)) == rows_of(wanted)
    assert {name: open(f"{folder}/{name}", "rb").read() for name in names} == before


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark):
    folder, layout = new_folder(), Layout(new_folder())
    with open(f"{folder}/my trips+1%.csv", "w") as file:  # made-up lines, every tenth blank or too short
        file.write("VendorID,payment_type\n" + "".join(f"{i % 2 + 1},1\n" if i % 10 else "\n" for i in range(2, 5002)))
    with open(f"{folder}/only header.csv", "w") as file:
        file.write("VendorID,payment_type")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        report = rows_of(load_csv_folder(spark, folder, layout, "warn"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert report == {("my trips+1%.csv", 5000, 500, 4500, 4500), ("only header.csv", 0, 0, 0, 0)}
    assert {r.line_no for r in store.read_current(spark, layout.quarantine).collect()} == set(range(10, 5002, 10))


def test_command_line_loads_a_folder_unless_a_line_is_broken(spark, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    folder, warehouse = new_folder(), new_folder()
    trip = {c.lower(): str(v) for c, v in BASE.items()}
    for name, header in {"a.csv": RAW_COLUMNS, "b.csv": [c.upper() for c in reversed(RAW_COLUMNS)] + ["note"]}.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(",".join(header) + "\n" + ",".join(trip.get(c.lower(), "") for c in header) + "\n")
    before = spark.conf.get("metermart.warehouse", None)
    try:
        assert main(["load_csv_folder", folder, "--warehouse", warehouse]) == 0
        layout = jobs.layout_for(spark, folder, ["csv_files"])
        assert store.read_current(spark, layout.mart).first().total_corridas == 1  # the same trip in both files
        with open(f"{folder}/c.csv", "w") as file:
            file.write('VendorID\n"1\n')
        for _ in range(2):  # the broken line counts although its file isn't read again
            with pytest.raises(QualityGateError):
                main(["load_csv_folder", folder, "--warehouse", warehouse])
        assert len(store.committed_versions(spark, layout.mart)) == 1
        assert main(["load_csv_folder", folder, "--warehouse", warehouse, "--mode", "warn"]) == 0
    finally:
        spark.conf.unset("metermart.warehouse") if before is None else spark.conf.set("metermart.warehouse", before)


def test_trips_by_layer_and_other_statements(spark):
    folder = data_dir("sf0.001")
    layers = [jobs.staged(spark, folder), jobs.flagged(spark, folder), jobs.valid_trips(spark, folder), jobs.enriched(spark, folder)]
    counts = defaultdict(lambda: [0] * 5)
    for i, layer in enumerate(layers):
        for (at,) in layer.select("pickup_time").collect():
            counts[at and at.date().replace(day=1)][i] += 1
    for r in jobs.stored_mart(spark, folder).collect():
        counts[r.data_corrida.replace(day=1)][4] += r.total_corridas
    assert {r[0]: list(r[1:]) for r in jobs.query_layers(spark, folder).collect()} == counts
    joined = """select V.vendor_id, count(*) n from INT_taxi_validate V join int_taxi_transforms e
                using (pickup_time, Vendor_ID, trip_distance, total_amount) group by 1"""
    assert {r.vendor_id: r.n for r in jobs.query_layers(spark, folder, joined).collect()} == {
        r.vendor_id: r["count"] for r in layers[2].groupBy("vendor_id").count().collect()}
