"""Queries without an exact answer, checked by brute force on the sf0.01 tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from metermart import jobs
from metermart.operators import approx, geo
from metermart.operators.shared_rides import shared_ride_potential
from metermart.functions.grid import cell
from tests.conftest import data_dir

@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def enriched(spark, folder):
    return jobs.enriched(spark, folder).persist()


def _rank_ok(sorted_vals, value, q, n):
    lo, hi = max(1, math.ceil((q - 0.01) * n)), min(n, math.floor((q + 0.01) * n))
    return any(sorted_vals[r - 1] == value for r in range(lo, hi + 1))


def test_approx_fare_quantiles_rank_error(spark, enriched):
    got = {r.hour: r for r in approx.approx_fare_quantiles_by_hour(enriched).collect()}
    pdf = enriched.select(F.hour("pickup_time").alias("h"), F.col("total_amount").cast("double").alias("t")) \
        .filter(F.col("t").isNotNull()).toPandas()
    for h, grp in pdf.groupby("h"):
        vals = sorted(grp["t"])
        n = len(vals)
        r = got[h]
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, n), (h, q, v)


def test_approx_median_duration_rank_error(spark, enriched):
    got = {(r.turno_dia, r.faixa_distancia): r for r in approx.approx_median_duration(enriched).collect()}
    pdf = enriched.select("turno_dia", "faixa_distancia", "duracao_minutos").toPandas()
    for key, grp in pdf.groupby(["turno_dia", "faixa_distancia"]):
        vals = sorted(grp["duracao_minutos"])
        r = got[key]
        assert r.trips == len(vals)
        assert _rank_ok(vals, r.median_minutes, 0.5, len(vals))
        assert abs(r.mean_minutes - float(np.mean(vals))) < 1e-9


def test_approx_distinct_cells_error(spark, enriched):
    est = approx.approx_distinct_pickup_cells(enriched)
    x, y = cell(F.col("pickup_lon"), F.col("pickup_lat"))
    exact = (enriched.select(F.col("pickup_time").cast("date").alias("pickup_date"), "vendor_id",
                             F.when(x.isNotNull(), F.struct(x, y)).alias("c"))
             .groupBy(F.col("pickup_date").alias("d"), F.col("vendor_id").alias("v"))
             .agg(F.countDistinct("c").alias("exact")))
    cond = est.pickup_date.eqNullSafe(exact.d) & est.vendor_id.eqNullSafe(exact.v)
    rows = est.join(exact, cond).collect()
    assert len(rows) == est.count()
    errs = [abs(r.distinct_cells - r.exact) / max(r.exact, 1) for r in rows]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_top_cells_support(spark, enriched):
    got = {(r.cell_x, r.cell_y): r.est_trips for r in approx.approx_top_pickup_cells(enriched).collect()}
    exact = {(r.cell_x, r.cell_y): r.trips for r in geo.pickup_cell_counts(enriched).collect()}
    n = sum(exact.values())
    for c, t in exact.items():
        if t >= 0.01 * n:
            assert c in got
    for c, e in got.items():
        assert exact[c] >= 0.009 * n and abs(e - exact[c]) <= 0.001 * n


def test_stratified_sample_is_repeatable_and_proportional(spark, folder):
    dedup = jobs.deduplicated(spark, folder)
    a = approx.stratified_trip_sample(dedup, 0.01, 42)
    b = approx.stratified_trip_sample(dedup.repartition(7), 0.01, 42)
    ka = sorted(map(tuple, a.select("pickup_time", "vendor_id", "trip_distance", "total_amount").collect()), key=str)
    kb = sorted(map(tuple, b.select("pickup_time", "vendor_id", "trip_distance", "total_amount").collect()), key=str)
    assert ka == kb and len(set(ka)) == len(ka)
    sizes = {(r.vendor_id, r.month): r.n for r in approx.strata_sizes(dedup).collect()}
    got = {(r.vendor_id, r.month): r.n for r in approx.strata_sizes(a).collect()}
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - n * 0.01) <= 3 * math.sqrt(n * 0.01) + 1


def _assign(points, centers):
    d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1).sum()


def test_kmeans_is_a_good_fixed_point(spark, enriched):
    out = sorted(geo.pickup_kmeans(enriched, k=8).collect(), key=lambda r: r.cluster)
    centers = np.array([[r.center_lon, r.center_lat] for r in out])
    pts = np.array(geo.pickup_points(enriched).toPandas()[["lon", "lat"]])
    labels, cost = _assign(pts, centers)
    assert sum(r.size for r in out) == len(pts)
    for i, r in enumerate(out):
        mine = pts[labels == i]
        assert len(mine) == r.size
        assert np.abs(mine.mean(axis=0) - centers[i]).max() < 1e-4
    rng = np.random.default_rng(0)
    best = math.inf
    for _ in range(10):
        c = pts[rng.choice(len(pts), 8, replace=False)]
        for _ in range(100):
            lab, _ = _assign(pts, c)
            c = np.array([pts[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(8)])
        best = min(best, _assign(pts, c)[1])
    assert cost <= 1.1 * best


def test_centers_settle_from_the_points_between_clusters_alone(spark, monkeypatch):
    draw = np.random.default_rng(2)
    points = draw.normal(0, 0.02, (3000, 2)) + draw.choice([-0.03, 0, 0.03], (3000, 2))
    frame = spark.createDataFrame([(*map(float, p), 1.0) for p in points], "lon double, lat double, weight double").coalesce(2).persist()
    read, assigned = [], geo._assigned
    monkeypatch.setattr(geo, "_assigned", lambda rows, *a: read.append(rows.count()) or assigned(rows, *a))
    start = np.array([[-0.03, 0], [0.03, 0.001], [0, 0.03]])
    while np.abs((means := np.array([points[_assign(points, start)[0] == i].mean(axis=0) for i in range(3)])) - start).max() > 3e-4:
        start = means
    centers, sizes = geo._settled(frame, start, 1e-7)
    labels, _ = _assign(points, centers)
    assert sizes.tolist() == np.bincount(labels, minlength=3).tolist()
    assert all(np.abs(points[labels == i].mean(axis=0) - centers[i]).max() <= 1e-7 for i in range(3))
    assert len(read) > 2 and sum(n < 600 for n in read) >= len(read) / 2  # most steps read few points


def test_pagerank_matches_power_iteration(spark, enriched):
    flows = geo.od_cell_flows(enriched)
    got = {(r.cell_x, r.cell_y): r.rank for r in geo.od_cell_pagerank(flows).collect()}
    f = flows.select("from_x", "from_y", "to_x", "to_y", "trips").toPandas()
    nodes = sorted(set(zip(f.from_x, f.from_y)) | set(zip(f.to_x, f.to_y)))
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in f.itertuples():
        w[idx[(r.from_x, r.from_y)], idx[(r.to_x, r.to_y)]] += r.trips
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    for c, i in idx.items():
        assert abs(got[c] - r[i]) <= 1e-6 or abs(got[c] - r[i]) <= 1e-4 * r[i]


def test_schema_drift_kinds(spark, folder):
    rows = jobs.schema_drift_report(spark, folder).collect()
    kinds = {(r.source_table, r.canonical_column, r.source_column): r.kind for r in rows}
    assert all(k == "same" for (t, _, _), k in kinds.items() if t == "meter_trips")
    assert kinds[("meter_trips_2015", "RatecodeID", "RateCodeID")] == "case"
    assert kinds[("meter_trips_2015", None, "ehail_fee")] == "extra"
    assert kinds[("meter_trips_2015", "VendorID", "VendorID")] == "same"
    assert kinds[("meter_trips_2015", "fare_amount", "fare_amount")] == "moved"
    assert kinds[("trip_feed", None, "feed_offset")] == "extra"
    assert kinds[("trip_feed", "VendorID", "VendorID")] == "same"
    assert len([k for k in kinds if k[0] == "meter_trips"]) == 19


def test_csv_scan_aligns_columns_by_name(spark, tmp_path_factory):
    from metermart.sources.bronze import scan_csv

    d = str(tmp_path_factory.mktemp("csv"))
    # Made-up files: a reordered header, another spelling of a name, a missing and an extra column.
    files = {
        "a.csv": "VendorID,fare_amount,tip_amount,RatecodeID\n1,10.0,2.0,1\n",
        "b.csv": "tip_amount,VendorID,fare_amount,RateCodeID,note\n3.0,2,20.0,5,x\n",
    }
    for name, body in files.items():
        with open(os.path.join(d, name), "w") as fh:
            fh.write(body)
    for paths in ([os.path.join(d, f) for f in sorted(files)], os.path.join(d, "*.csv")):
        df = scan_csv(spark, paths)
        rows = sorted(tuple(r) for r in df.select("VendorID", "fare_amount", "tip_amount", "RatecodeID", "note").collect())
        assert rows == [("1", "10.0", "2.0", "1", None), ("2", "20.0", "3.0", "5", "x")]


def test_shared_rides_by_comparing_all_trips(spark, enriched, folder):
    twice = {frozenset([(r[0], *r[1:4]), (r[0], *r[4:7])]) for r in jobs.near_duplicate_trips(spark, folder).collect()}
    routes, hours = {}, {}
    for r in geo.with_cells(enriched).collect():
        hour = hours.setdefault((r.pickup_time.date(), r.pickup_time.hour), [0, 0])
        hour[0] += 1
        if r.cell_x is not None and r.to_x is not None:
            trip = (r.vendor_id, r.pickup_time, r.trip_distance, r.total_amount)
            routes.setdefault((r.cell_x, r.cell_y, r.to_x, r.to_y), []).append((trip, hour))
    for trips in routes.values():
        for i, (a, hour) in enumerate(trips):
            hour[1] += any(i != j and abs((a[1] - b[1]).total_seconds()) <= 900 and frozenset([a, b]) not in twice
                           for j, (b, _) in enumerate(trips))
    got = shared_ride_potential(enriched, max_wait=900).collect()
    assert {(r.data_corrida, r.hora_dia): [r.trips, r.shareable] for r in got} == hours
    assert sum(r.shareable for r in got) > 0
