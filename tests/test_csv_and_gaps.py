"""CSV files with differing headers as one batch job, and outages of the feed."""

import csv
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from metermart import jobs
from metermart.operators.quality import QualityGateError
from metermart.plans import batch
from metermart.schema import RAW_COLUMNS
from metermart.sources import store
from metermart.sources.csv_lines import align_csv_lines
from tests.conftest import data_dir
from tests.fixtures import BASE

LINES = "line_id long, file_name string, line_no long, line string"


def test_fields_follow_each_files_header(spark):
    # Made-up files: other order and case, quotes, and lines with too few or too many fields.
    files = {"a": ["VendorID,passenger_count,other", "1,2,x", ",,", "1,2", "1,2,3,4", ""],
             "b": ['"PASSENGER_COUNT","store_and_fwd_flag","vendorid"', '"3","say ""a, b""",""', '4,' + "é" * 50_000 + ',2']}
    rows = [(i, name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    rows += [(99, "headless", 7, "1,2,3"), (98, "a", 9, None)]
    got = {(r.file_name, r.line_no): (r.complete, r.VendorID, r.passenger_count, r.store_and_fwd_flag)
           for r in align_csv_lines(spark.createDataFrame(rows, LINES)).collect()}
    bad = (False, None, None, None)
    assert got == {("a", 2): (True, "1", "2", None), ("a", 3): (True, "", "", None), ("a", 4): bad, ("a", 5): bad,
                   ("a", 6): bad, ("a", 9): bad, ("b", 2): (True, "", "3", 'say "a, b"'),
                   ("b", 3): (True, "2", "4", "é" * 50_000), ("headless", 7): bad}


def test_malformed_quotes_and_repeated_names(spark):
    # Made-up lines: quotes left open, text after a closed quote, and a header that names columns twice.
    files = {"a": ["VendorID,passenger_count", '"52,1', '"5"7,1', '5,"1""', '5"7,1', '"5","1"', ',""'],
             "b": ["VendorID,,,other,other", "1,2,3,4,5"], "c": ["\ufeffVendorID", "7"]}
    rows = [(i, name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    got = {(r.file_name, r.line_no): (r.complete, r.VendorID, r.passenger_count)
           for r in align_csv_lines(spark.createDataFrame(rows, LINES)).collect()}
    bad = (False, None, None)
    assert got == {("a", 2): bad, ("a", 3): bad, ("a", 4): bad, ("a", 5): (True, '5"7', "1"), ("a", 6): (True, "5", "1"),
                   ("a", 7): (True, "", ""), ("b", 2): (True, "1", None), ("c", 2): (True, "7", None)}


def test_every_line_of_the_csv_files_is_split_as_the_csv_module_does(spark):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/csv_lines.parquet")
    rows = [tuple(r) for r in table.select("file_name", "line_no", "line").collect()]
    headers = {f: [c.lower() for c in next(csv.reader([line]))] for f, nr, line in rows if nr == 1}
    want = {}
    for name, nr, line in rows:
        if nr > 1:
            fields = next(csv.reader([line]), [])
            fits = len(fields) == len(headers[name])
            named = dict(zip(headers[name], fields)) if fits else {}
            want[name, nr] = (fits, *[named.get(c.lower()) for c in RAW_COLUMNS])
    got = {(r.file_name, r.line_no): (r.complete, *[r[c] for c in RAW_COLUMNS]) for r in align_csv_lines(table).collect()}
    assert got == want


def test_strict_mode_writes_no_mart_after_a_broken_line(spark):
    header, good = ",".join(RAW_COLUMNS), ",".join(str(BASE[c]) for c in RAW_COLUMNS)
    build = lambda lines, layout: batch.build_trip_mart_from_csv(
        spark.createDataFrame([(i, "f", i + 1, line) for i, line in enumerate(lines)], LINES), layout)
    layout = batch.Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with pytest.raises(QualityGateError):
        build([header, good, "1,2"], layout)
    assert [r.line_no for r in store.read_current(spark, layout.quarantine).collect()] == [3]
    assert spark.read.parquet(build([header, good, good], layout)).first().total_corridas == 1


def test_feed_gaps_by_brute_force(spark):
    counts = Counter()
    for table in ("feed_archive", "trip_feed"):
        for (pickup,) in spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet").select("tpep_pickup_datetime").collect():
            if pickup:
                counts[pickup.replace(minute=0, second=0, microsecond=0)] += 1
    start, end = datetime(2016, 1, 29), datetime(2016, 4, 8)
    hours = [start + timedelta(hours=i) for i in range(int((end - start).total_seconds()) // 3600)]
    usual = defaultdict(list)
    for hour in hours:
        usual[hour.weekday(), hour.hour].append(counts[hour])
    mean = lambda hour: sum(usual[hour.weekday(), hour.hour]) / len(usual[hour.weekday(), hour.hour])
    want = {hour: (counts[hour], mean(hour)) for hour in hours if counts[hour] < 0.5 * mean(hour)}
    got = {r.pickup_hour: (r.messages, r.mean_messages) for r in jobs.feed_volume_gaps(spark, data_dir("sf0.01")).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[hour] == pytest.approx(want[hour]) for hour in want)
