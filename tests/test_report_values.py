"""The values of every report and analysis, worked out again with plain loops over the layers' rows."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from metermart import jobs
from metermart.operators.validity import flag_trips
from metermart.schema import DEDUP_KEYS, FLAG_COLUMNS, MART_COLUMNS, MONEY_PARTS
from metermart.sources.tables import METER_TABLES
from tests.conftest import data_dir

FLAGS = [flag.removeprefix("is_").removesuffix("_valid") for flag in FLAG_COLUMNS]


def plain(value):
    # The small addend keeps sums in another order from rounding a half the other way.
    return round(float(value) + 1e-8, 6) if isinstance(value, (float, Decimal)) else value


def groups(rows, key):
    found = defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return found


def total(rows, column):
    values = [r[column] for r in rows if r[column] is not None]
    return sum(values) if values else None


def mean(rows, column):
    values = [float(r[column]) for r in rows if r[column] is not None]
    return sum(values) / len(values) if values else None


def ratio(part, whole, times=100):
    return times * float(part) / float(whole) if part is not None and whole else None


def month(at):
    return at and (at.date() if hasattr(at, "date") else at).replace(day=1)


def day(at):
    return at and at.date()


def valid(row):
    return all(row[flag] == 1 for flag in FLAG_COLUMNS)


def key_of(row):
    return tuple(row[c] for c in DEDUP_KEYS)


class Layers:
    def __init__(self, spark, folder):
        self.raw = {t: spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in METER_TABLES}
        self.staged, self.flagged, self.trips, self.all_mart = (
            layer(spark, folder).collect() for layer in (jobs.staged, jobs.flagged, jobs.enriched, jobs.stored_mart))
        self.mart = [r for r in self.all_mart if r.data_corrida and date(2016, 1, 1) <= r.data_corrida <= date(2016, 3, 31)]
        self.days = {d: (total(g, "total_corridas"), total(g, "receita_total")) for d, g in
                     groups(self.all_mart, lambda r: r.data_corrida).items() if d}


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(spark, data_dir("sf0.001"))


def land_bronze(l):
    columns = [c for c in l.raw["meter_trips"][0].asDict()]
    named = lambda r: {k.lower(): v for k, v in r.asDict().items()}
    return [(*[named(r)[c.lower()] for c in columns], named(r).get("ehail_fee"), t) for t, rows in l.raw.items() for r in rows]


def duplicate_report(l):
    for key, g in groups(l.staged, key_of).items():
        distinct = len({tuple(r) for r in g})
        if len(g) > 1:
            yield (*key, len(g), distinct, distinct > 1)


def rejected_trips(l):
    return [(*r, ",".join(f for f, flag in zip(FLAGS, FLAG_COLUMNS) if not r[flag])) for r in l.flagged if not valid(r)]


def demand_peak(l):
    volumes = {h: total(g, "total_corridas") for h, g in groups(l.mart, lambda r: r.hora_dia).items()}
    return [(i, h, volumes[h]) for i, h in enumerate(sorted(volumes, key=lambda h: (-volumes[h], h))[:3], 1)]


def payment_mix_by_hour(l):
    hours = {h: total(g, "total_corridas") for h, g in groups(l.mart, lambda r: r.hora_dia).items()}
    return [(*k, n, ratio(n, hours[k[0]])) for k, g in groups(l.mart, lambda r: (r.hora_dia, r.payment_type)).items()
            for n in [total(g, "total_corridas")]]


def hour_of_week_profile(l):
    return [(*k, n, total(g, "receita_total"), ratio(total(g, "distancia_total_milhas"), total(g, "tempo_total_minutos"), 60),
             n / len({r.data_corrida for r in g})) for k, g in groups(l.mart, lambda r: (r.dia_semana_num, r.hora_dia)).items()
            for n in [total(g, "total_corridas")]]


def revenue_rollup_vendor_payment(l):
    sums = lambda g: (total(g, "total_corridas"), total(g, "receita_total"))
    yield (None, None, True, True, False, True, *sums(l.mart))
    for vendor, g in groups(l.mart, lambda r: r.vendor_id).items():
        yield (vendor, None, False, True, True, False, *sums(g))
        for payment, h in groups(g, lambda r: r.payment_type).items():
            yield (vendor, payment, False, False, False, False, *sums(h))


def hourly_vendor_pivot(l):
    for hour, g in groups(l.mart, lambda r: r.hora_dia).items():
        n = [sum(r.total_corridas for r in g if (r.vendor_id if r.vendor_id in (1, 2) else 3) == v) for v in (1, 2, 3)]
        yield (hour, *n, sum(n))


def shift_summary(l):
    for key, g in groups(l.mart, lambda r: (r.turno_dia, r.vendor_id)).items():
        trips = total(g, "total_corridas")
        yield (*key, trips, total(g, "receita_total"), sum(r.rentabilidade_media_minuto * r.total_corridas for r in g) / trips)


def vendor_shift_productivity(l):
    for key, g in groups(l.mart, lambda r: (r.vendor_id, r.turno_dia, r.dia_semana_num)).items():
        minutes, revenue = total(g, "tempo_total_minutos"), total(g, "receita_total")
        yield (*key, total(g, "total_corridas"), minutes, revenue, ratio(revenue, minutes, 60))


def airport_flat_fare_summary(l):
    for key, g in groups(l.trips, lambda r: (month(r.pickup_time), r.vendor_id)).items():
        if flat := [r for r in g if r.rate_code_id == 2]:
            yield (*key, len(flat), total(flat, "total_amount"), mean(flat, "fare_amount"), total(flat, "tolls_amount"),
                   mean(flat, "duracao_minutos"), ratio(len(flat), len(g)))


def payment_method_trend(l):
    for week, g in groups(l.trips, lambda r: day(r.pickup_time) - timedelta(days=r.pickup_time.weekday())).items():
        for kind, n in Counter({1: "card", 2: "cash"}.get(r.payment_type, "other") for r in g).items():
            yield week, kind, n, ratio(n, len(g))


def vendor_days(l):
    return {k: (total(g, "total_corridas"), total(g, "receita_total"))
            for k, g in groups(l.all_mart, lambda r: (r.vendor_id, r.data_corrida)).items() if k[1]}


def day_over_day_change(l):
    found = {k: v for k, v in vendor_days(l).items() if k[0] is not None}
    for (vendor, at), (trips, revenue) in found.items():
        before = max((d for v, d in found if v == vendor and d < at), default=None)
        last = found[vendor, before][0] if before else None
        yield vendor, at, trips, revenue, before, last and trips - last, last and ratio(trips - last, last)


def vendor_daily_rank(l):
    found = vendor_days(l)
    for (vendor, at), (trips, revenue) in found.items():
        yield at, vendor, revenue, trips, 1 + sum(d == at and r > revenue for (_, d), (_, r) in found.items())


def cumulative_revenue(l):
    for at, (trips, revenue) in l.days.items():
        so_far = [v for d, v in l.days.items() if month(d) == month(at) and d <= at]
        yield at, month(at), revenue, trips, sum(r for _, r in so_far), sum(n for n, _ in so_far)


def rolling_7day_trips(l):
    for at, (trips, revenue) in l.days.items():
        near = [v for d, v in l.days.items() if at - timedelta(days=6) <= d <= at]
        yield at, trips, revenue, sum(n for n, _ in near) / len(near), float(sum(r for _, r in near)) / len(near), len(near)


def busiest_hour_per_date(l):
    for at, g in groups(l.all_mart, lambda r: r.data_corrida).items():
        hours = {h: total(x, "total_corridas") for h, x in groups(g, lambda r: r.hora_dia).items()}
        hour = min(hours, key=lambda h: (-hours[h], h))
        yield at, hour, hours[hour], sum(hours.values())


def rate_code_summary(l):
    return [(k, len(g), sum(map(valid, g)), total(g, "total_amount"), mean(g, "fare_amount"))
            for k, g in groups(l.flagged, lambda r: r.rate_code_id).items()]


def store_and_forward_share(l):
    for key, g in groups(l.flagged, lambda r: (r.vendor_id, month(r.pickup_time))).items():
        said = [(r.store_and_fwd_flag or "").strip().upper() for r in g]
        held, free = said.count("Y"), said.count("N")
        yield *key, len(g), held, free, len(g) - held - free, ratio(held, held + free)


def passenger_count_distribution(l):
    return [(k, len(g), sum(map(valid, g)), ratio(len(g), len(l.flagged))) for k, g in groups(l.flagged, lambda r: r.passenger_count).items()]


def zero_distance_paid_trips(l):
    rows = [r for r in l.trips if r.trip_distance == 0 and r.total_amount > 0]
    return [(*k, len(g), total(g, "total_amount"), mean(g, "duracao_minutos")) for k, g in groups(rows, lambda r: (r.vendor_id, r.payment_type)).items()]


def missing_gps_rate(l):
    lost = lambda r, end: None in (r[f"{end}_lon"], r[f"{end}_lat"]) or r[f"{end}_lon"] == r[f"{end}_lat"] == 0
    for key, g in groups(l.flagged, lambda r: (r.vendor_id, day(r.pickup_time))).items():
        ends = [(lost(r, "pickup"), lost(r, "dropoff")) for r in g]
        yield *key, len(g), sum(a for a, _ in ends), sum(b for _, b in ends), ratio(sum(a or b for a, b in ends), len(g))


def exact_median_ticket_by_payment(l):
    def quantile(values, p):
        place = p * (len(values) - 1)
        low = int(place)
        return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])

    for payment, g in groups(l.trips, lambda r: r.payment_type).items():
        totals = sorted(float(r.total_amount) for r in g)
        yield payment, len(g), *[quantile(totals, p) for p in (0.25, 0.5, 0.75)]


def monthly_vendor_revenue(l):
    months = {m: total(g, "total_amount") for m, g in groups(l.trips, lambda r: month(r.pickup_time)).items()}
    return [(*k, len(g), total(g, "total_amount"), total(g, "tip_amount"), ratio(total(g, "total_amount"), months[k[0]]))
            for k, g in groups(l.trips, lambda r: (month(r.pickup_time), r.vendor_id)).items()]


def distance_band_summary(l):
    return [(k, len(g), total(g, "total_amount"), mean(g, "receita_por_milha"), mean(g, "duracao_minutos"))
            for k, g in groups(l.trips, lambda r: r.faixa_distancia).items()]


def weekend_profile(l):
    return [(*k, len(g), mean(g, "total_amount"), mean(g, "tip_amount"), mean(g, "passenger_count"))
            for k, g in groups(l.trips, lambda r: (r.is_weekend, r.pickup_time.hour)).items()]


def trip_weighted_kpis(l):
    g = [r for r in l.trips if date(2016, 1, 1) <= day(r.pickup_time) <= date(2016, 3, 31)]
    return [(len(g), total(g, "total_amount"), mean(g, "total_amount"), mean(g, "tip_amount"))]


def tip_rate_by_payment(l):
    for payment, g in groups(l.trips, lambda r: r.payment_type).items():
        paid = [r for r in g if None not in (r.tip_amount, r.fare_amount) and r.fare_amount > 0]
        yield payment, len(g), sum((r.tip_amount or 0) > 0 for r in g), ratio(total(paid, "tip_amount"), total(paid, "fare_amount"))


def fare_reconciliation_gap(l):
    def gap(r):
        terms = [r.total_amount, *[r[c] for c in MONEY_PARTS]]
        return None if None in terms else terms[0] - sum(terms[1:])

    def band(g):
        return ("missing" if g is None else "exact" if g == 0 else "within_tolerance" if abs(g) < Decimal("0.05")
                else "small" if abs(g) < 1 else "large")

    for key, g in groups([(r.vendor_id, gap(r)) for r in l.flagged], lambda x: (x[0], band(x[1]))).items():
        yield *key, len(g), None if key[1] == "missing" else sum(x[1] for x in g)


def clock_error_trips(l):
    def kind(r):
        if None in (r.pickup_time, r.dropoff_time):
            return "missing_time"
        if r.pickup_time.year not in (2015, 2016):
            return "year_out_of_range"
        if r.dropoff_time <= r.pickup_time:
            return "dropoff_not_after_pickup"
        return "over_24h" if r.dropoff_time - r.pickup_time > timedelta(days=1) else None

    for key, g in groups(l.flagged, lambda r: (r.vendor_id, kind(r))).items():
        times = [r.pickup_time for r in g if r.pickup_time]
        if key[1]:
            yield *key, len(g), min(times, default=None), max(times, default=None)


def long_trip_report(l):
    for r in l.trips:
        if reasons := [name for name, long in (("duration", r.duracao_minutos > 180), ("distance", r.trip_distance > 50)) if long]:
            yield *key_of(r), r.duracao_minutos, r.receita_por_milha, "both" if len(reasons) == 2 else reasons[0]


def implausible_speed_trips(l):
    for r in l.trips:
        speed = ratio(r.trip_distance, r.duracao_minutos, 60)
        if (speed or 0) > 60 or (speed is None and r.trip_distance > 1):
            yield *key_of(r), r.duracao_minutos, speed


def rejection_summary(l):
    return [(*k, len(g), total(g, "total_amount")) for k, g in groups(
        l.flagged, lambda r: (month(r.pickup_time), r.vendor_id, "".join(str(r[f]) for f in FLAG_COLUMNS))).items()]


def vendor_quality_scorecard(l):
    flagged = groups(l.flagged, lambda r: r.vendor_id)
    for vendor, g in groups(l.staged, lambda r: r.vendor_id).items():
        own = flagged[vendor]
        good = sum(map(valid, own))
        yield (vendor, len(g), len(own), ratio(len(g) - len(own), len(g)), sum(r.payment_type is None for r in g),
               sum(r.payment_type is not None and not 1 <= r.payment_type <= 6 for r in g),
               *[sum(not r[flag] for r in own) for flag in FLAG_COLUMNS], good, ratio(good, len(own)))


def mart_reconciliation(l):
    for name, trips, cells in (("trips", len(l.trips), "total_corridas"), ("passengers", total(l.trips, "passenger_count"), "total_passageiros"),
                               ("revenue", total(l.trips, "total_amount"), "receita_total"), ("minutes", total(l.trips, "duracao_minutos"), "tempo_total_minutos")):
        yield name, Decimal(trips), Decimal(total(l.all_mart, cells)), trips == total(l.all_mart, cells)


def cell_of(r):
    return int(r.pickup_lon * 100 // 1) - (r.pickup_lon * 100 % 1 != 0), int(r.pickup_lat * 100 // 1)


def pickup_grid_counts(l):
    return [(*k, len(g), total(g, "total_amount"), mean(g, "total_amount"))
            for k, g in groups(l.trips, lambda r: (*cell_of(r), r.pickup_time.hour)).items()]


def top_pickup_cells(l):
    cells = Counter(map(cell_of, l.trips))
    return [(i, *c, cells[c], ratio(cells[c], len(l.trips))) for i, c in enumerate(sorted(cells, key=lambda c: (-cells[c], c))[:20], 1)]


def mart_for_period(l):
    return [tuple(r[c] for c in MART_COLUMNS) for r in l.mart]


REPORTS = [land_bronze, duplicate_report, rejected_trips, mart_for_period, demand_peak, payment_mix_by_hour, hour_of_week_profile,
           revenue_rollup_vendor_payment, hourly_vendor_pivot, shift_summary, vendor_shift_productivity, airport_flat_fare_summary,
           payment_method_trend, day_over_day_change, vendor_daily_rank, cumulative_revenue, rolling_7day_trips, busiest_hour_per_date,
           rate_code_summary, store_and_forward_share, passenger_count_distribution, zero_distance_paid_trips, missing_gps_rate,
           exact_median_ticket_by_payment, monthly_vendor_revenue, distance_band_summary, weekend_profile, trip_weighted_kpis,
           tip_rate_by_payment, fare_reconciliation_gap, clock_error_trips, long_trip_report, implausible_speed_trips,
           rejection_summary, vendor_quality_scorecard, mart_reconciliation, pickup_grid_counts, top_pickup_cells]


@pytest.mark.parametrize("wanted", REPORTS, ids=lambda f: f.__name__)
def test_values(spark, layers, wanted):
    same = lambda rows: Counter(tuple(map(plain, row)) for row in rows)
    got, want = same(getattr(jobs, wanted.__name__)(spark, data_dir("sf0.001")).collect()), same(wanted(layers))
    assert got - want == want - got == Counter()


def test_keys_whose_survivor_hides_a_valid_trip(spark, layers):
    flagged = {key_of(r): valid(r) for r in layers.flagged}
    rows = groups(flag_trips(jobs.staged(spark, data_dir("sf0.001"))).collect(), key_of)
    want = {(*key, len(g), sum(map(valid, g))) for key, g in rows.items() if any(map(valid, g)) and not flagged[key]}
    assert {tuple(r) for r in jobs.dedup_order_impact(spark, data_dir("sf0.001")).collect()} == want
