"""Trip-level analyses over the silver layers (deduplicated, flagged and enriched trips).

All are aggregations with a partial (map-side) step before the shuffle, or plain filters,
so a hot key such as the meter-reset record costs one row per map task in the exchange.
Percent-of-total columns divide by a total taken over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metermart.functions.grid import has_position
from metermart.functions.numeric import cents_mean, pct
from metermart.functions.timefn import epoch_micros, month_start
from metermart.operators.dedup import nulls_last_struct
from metermart.operators.reports import DEFAULT_END, DEFAULT_START, as_date
from metermart.operators.validity import all_valid, flag_digits, reconciliation_gap, rule_columns
from metermart.rules import DEFAULT_RULES, Rules
from metermart.schema import DEDUP_KEYS, FLAG_COLUMNS, STAGED_COLUMNS


def mean_double(c: Column | str) -> Column:
    """Null-ignoring mean as a double, from an exact sum (order-independent for decimals)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("double") / F.count(c)


def _n() -> Column:
    return F.count(F.lit(1))


def _money_sum(c: str) -> Column:
    return F.sum(c).cast("decimal(38,2)")


def rate_code_summary(flagged: DataFrame) -> DataFrame:
    """Trips, valid trips, revenue and mean fare per rate code."""
    return flagged.groupBy("rate_code_id").agg(
        _n().alias("trips"),
        F.count_if(all_valid()).alias("valid_trips"),
        _money_sum("total_amount").alias("revenue"),
        mean_double("fare_amount").alias("avg_fare"),
    )


def normalized_flag(c: Column) -> Column:
    """Store-and-forward flag trimmed of any Unicode white space and upper-cased."""
    return F.upper(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def store_and_forward_share(trips: DataFrame) -> DataFrame:
    """Held ('Y'), not held ('N') and unknown flags per vendor and pickup month."""
    f = normalized_flag(F.col("store_and_fwd_flag"))
    agg = trips.groupBy("vendor_id", month_start("pickup_time").alias("month")).agg(
        _n().alias("trips"),
        F.count_if(f == "Y").alias("held"),
        F.count_if(f == "N").alias("not_held"),
        F.count_if(f.isNull() | ~f.isin("Y", "N")).alias("unknown"),
    )
    return agg.withColumn("held_pct", pct(F.col("held"), F.col("held") + F.col("not_held")))


def passenger_count_distribution(flagged: DataFrame) -> DataFrame:
    """Trips and valid trips per passenger count, with the share of all trips.

    The total is a window over the aggregated rows: one per distinct passenger count.
    """
    agg = flagged.groupBy("passenger_count").agg(
        _n().alias("trips"), F.count_if(all_valid()).alias("valid_trips"))
    return agg.withColumn("pct_of_trips", pct(F.col("trips"), F.sum("trips").over(Window.partitionBy())))


def zero_distance_paid_trips(enriched: DataFrame) -> DataFrame:
    """Valid trips charging money for zero miles, per vendor and payment type."""
    rows = enriched.filter((F.col("trip_distance") == 0) & (F.col("total_amount") > 0))
    return rows.groupBy("vendor_id", "payment_type").agg(
        _n().alias("trips"), _money_sum("total_amount").alias("revenue"),
        mean_double("duracao_minutos").alias("avg_minutes"))


def missing_gps_rate(trips: DataFrame) -> DataFrame:
    """Trips lacking a usable position at either end, per vendor and pickup date."""
    no_p = ~has_position(F.col("pickup_lon"), F.col("pickup_lat"))
    no_d = ~has_position(F.col("dropoff_lon"), F.col("dropoff_lat"))
    agg = trips.groupBy("vendor_id", F.col("pickup_time").cast("date").alias("pickup_date")).agg(
        _n().alias("trips"),
        F.count_if(no_p).alias("no_pickup_fix"),
        F.count_if(no_d).alias("no_dropoff_fix"),
        F.count_if(no_p | no_d).alias("_either"),
    )
    return agg.withColumn("no_fix_pct", pct(F.col("_either"), F.col("trips"))).drop("_either")


def exact_median_ticket_by_payment(enriched: DataFrame) -> DataFrame:
    """Exact quartiles of the total per payment type, linear interpolation between ranks.

    ``percentile`` keeps a value -> count map per group and merges partial maps, so its
    state grows with the distinct totals of a group (bounded by the fare schedule), not
    with its row count.
    """
    q = F.percentile(F.col("total_amount").cast("double"), [0.25, 0.5, 0.75])
    agg = (enriched.filter(F.col("total_amount").isNotNull())
           .groupBy("payment_type").agg(_n().alias("trips"), q.alias("q")))
    return agg.select("payment_type", "trips", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def monthly_vendor_revenue(enriched: DataFrame) -> DataFrame:
    """Valid trips, revenue and tips per pickup month and vendor, with revenue shares."""
    agg = enriched.groupBy(month_start("pickup_time").alias("month"), "vendor_id").agg(
        _n().alias("trips"), _money_sum("total_amount").alias("revenue"),
        _money_sum("tip_amount").alias("tips"))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return agg.withColumn("revenue_share_pct", pct(F.col("revenue"), month_total))


def distance_band_summary(enriched: DataFrame) -> DataFrame:
    """Trips, revenue, mean revenue per mile and mean duration per distance band."""
    return enriched.groupBy("faixa_distancia").agg(
        _n().alias("trips"), _money_sum("total_amount").alias("revenue"),
        cents_mean("receita_por_milha").alias("avg_revenue_per_mile"),
        mean_double("duracao_minutos").alias("avg_minutes"))


def weekend_profile(enriched: DataFrame) -> DataFrame:
    """Weekend against weekday trips by pickup hour: volume, mean total, tip, passengers."""
    return enriched.groupBy("is_weekend", F.hour("pickup_time").alias("hour")).agg(
        _n().alias("trips"), mean_double("total_amount").alias("avg_total"),
        mean_double("tip_amount").alias("avg_tip"),
        mean_double("passenger_count").alias("avg_passengers"))


def trip_weighted_kpis(enriched: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Headline KPIs per trip for pickups in the period (no filter without both bounds)."""
    start, end = as_date(start), as_date(end)
    rows = enriched
    if start is not None and end is not None:
        rows = rows.filter(F.col("pickup_time").cast("date").between(F.lit(start), F.lit(end)))
    return rows.agg(
        _n().alias("trips"), _money_sum("total_amount").alias("revenue"),
        mean_double("total_amount").alias("avg_ticket"), mean_double("tip_amount").alias("avg_tip"))


def tip_rate_by_payment(enriched: DataFrame) -> DataFrame:
    """Share of trips tipped and tips as a percent of fares, per payment type."""
    both = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull() & (F.col("fare_amount") > 0)
    agg = enriched.groupBy("payment_type").agg(
        _n().alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.sum(F.when(both, F.col("tip_amount"))).alias("_tips"),
        F.sum(F.when(both, F.col("fare_amount"))).alias("_fares"),
    )
    return agg.select("payment_type", "trips", "tipped_trips",
                      pct(F.col("_tips"), F.col("_fares")).alias("tip_rate_pct"))


def fare_reconciliation_gap(trips: DataFrame) -> DataFrame:
    """Trips by how far the total is from the sum of its parts, per vendor."""
    gap = reconciliation_gap()
    band = (F.when(gap.isNull(), "missing").when(gap == 0, "exact")
            .when(F.abs(gap) < 0.05, "within_tolerance").when(F.abs(gap) < 1, "small")
            .otherwise("large"))
    return (trips.select("vendor_id", gap.alias("gap"), band.alias("gap_band"))
            .groupBy("vendor_id", "gap_band")
            .agg(_n().alias("trips"), _money_sum("gap").alias("gap_sum")))


def clock_error_kind(rules: Rules = DEFAULT_RULES) -> Column:
    p, d = F.col("pickup_time"), F.col("dropoff_time")
    over_day = (epoch_micros(d) - epoch_micros(p)) > 86400 * 1000000
    return (F.when(p.isNull() | d.isNull(), "missing_time")
            .when(~F.year(p).isin(*rules.valid_years), "year_out_of_range")
            .when(d <= p, "dropoff_not_after_pickup")
            .when(over_day, "over_24h"))


def clock_error_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trips with impossible times, by vendor and the first error kind that applies."""
    return (trips.withColumn("error_kind", clock_error_kind(rules))
            .filter(F.col("error_kind").isNotNull())
            .groupBy("vendor_id", "error_kind")
            .agg(_n().alias("trips"), F.min("pickup_time").alias("min_pickup"),
                 F.max("pickup_time").alias("max_pickup")))


def long_trip_report(enriched: DataFrame, max_minutes: int = 180, max_miles: float = 50) -> DataFrame:
    """Valid trips longer than max_minutes or max_miles, with the reason."""
    long_t = F.col("duracao_minutos") > max_minutes
    long_d = F.col("trip_distance") > max_miles
    return enriched.filter(long_t | long_d).select(
        *DEDUP_KEYS, "duracao_minutos", "trip_distance", "receita_por_milha",
        F.when(long_t & long_d, "both").when(long_t, "duration").otherwise("distance").alias("reason"),
    ).select("pickup_time", "vendor_id", "trip_distance", "total_amount", "duracao_minutos",
             "receita_por_milha", "reason")


def implausible_speed_trips(enriched: DataFrame, max_mph: float = 60.0) -> DataFrame:
    """Valid trips faster than max_mph, or covering over a mile in zero minutes."""
    m = F.col("duracao_minutos")
    speed = F.when(m > 0, F.col("trip_distance").cast("double") / m.cast("double") * 60.0)
    return (enriched.withColumn("speed_mph", speed)
            .filter((F.col("speed_mph") > max_mph) | ((m == 0) & (F.col("trip_distance") > 1)))
            .select(*DEDUP_KEYS, "duracao_minutos", "speed_mph"))


def payment_method_trend(enriched: DataFrame) -> DataFrame:
    """Weekly share of card, cash and other payment codes among valid trips.

    Weeks start on Monday (``trunc`` of the pickup date); every code other than 1 (card)
    and 2 (cash), null included, is 'other'. The share divides by the week's total, a
    window over at most three aggregated rows per week.
    """
    p = F.col("payment_type")
    group = F.when(p == 1, "card").when(p == 2, "cash").otherwise("other")
    agg = enriched.groupBy(F.trunc(F.col("pickup_time").cast("date"), "week").alias("week"),
                           group.alias("payment_group")).agg(_n().alias("trips"))
    return agg.withColumn("share_pct", pct(F.col("trips"), F.sum("trips").over(Window.partitionBy("week"))))


def airport_flat_fare_summary(enriched: DataFrame, rate_code: int = 2) -> DataFrame:
    """Valid airport flat-rate trips per pickup month and vendor: trips, revenue, mean
    fare, tolls, mean minutes, and their share of the month's valid trips."""
    flat = F.col("rate_code_id") == rate_code
    agg = enriched.groupBy(month_start("pickup_time").alias("month"), "vendor_id").agg(
        F.count_if(flat).alias("trips"),
        F.sum(F.when(flat, F.col("total_amount"))).cast("decimal(38,2)").alias("revenue"),
        mean_double(F.when(flat, F.col("fare_amount"))).alias("avg_fare"),
        F.sum(F.when(flat, F.col("tolls_amount"))).cast("decimal(38,2)").alias("tolls"),
        mean_double(F.when(flat, F.col("duracao_minutos"))).alias("avg_minutes"),
        _n().alias("_all"),
    )
    return (agg.filter(F.col("trips") > 0)
            .withColumn("share_of_trips_pct", pct(F.col("trips"), F.col("_all"))).drop("_all"))


def rejection_summary(flagged: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month, vendor and combination of flags."""
    return flagged.groupBy(month_start("pickup_time").alias("pickup_month"), "vendor_id",
                           flag_digits().alias("flags")).agg(
        _n().alias("trips"), _money_sum("total_amount").alias("revenue"))


def vendor_quality_scorecard(staged: DataFrame, flagged: DataFrame,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per vendor: duplicate rate, payment-code problems, failed rules and valid rate.

    Two per-vendor aggregates joined on the vendor code; both sides have one row per
    vendor, so the join is between two tiny tables.
    """
    pay = F.col("payment_type")
    s = staged.groupBy("vendor_id").agg(
        _n().alias("staged"),
        F.count_if(pay.isNull()).alias("null_payment"),
        F.count_if(~pay.isin(*rules.payment_domain)).alias("bad_payment"),
    )
    f = flagged.groupBy(F.col("vendor_id").alias("_v")).agg(
        _n().alias("deduplicated"),
        *[F.count_if(F.col(c) == 0).alias(f"fail_{n}") for c, n in
          zip(FLAG_COLUMNS, ["financial", "business", "time", "location"])],
        F.count_if(all_valid()).alias("valid"),
    )
    j = s.join(f, s.vendor_id.eqNullSafe(f._v), "left")
    return j.select(
        "vendor_id", "staged", "deduplicated",
        pct(F.col("staged") - F.col("deduplicated"), F.col("staged")).alias("duplicate_pct"),
        "null_payment", "bad_payment", "fail_financial", "fail_business", "fail_time",
        "fail_location", "valid", pct(F.col("valid"), F.col("deduplicated")).alias("valid_pct"),
    )


def dedup_order_impact(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keys whose dedup survivor fails a rule while another row of the key passes all.

    One aggregate per key: the survivor (smallest row by the ordering columns, carrying
    its own validity), the row count and the valid-row count.
    """
    rc = rule_columns(rules)
    ok = F.coalesce(rc["is_financial_valid"] & rc["is_business_valid"] & rc["is_time_valid"]
                    & rc["is_location_valid"], F.lit(False))
    rest = [c for c in STAGED_COLUMNS if c not in DEDUP_KEYS]
    order = nulls_last_struct(rest)
    with_ok = staged.withColumn("_ok", ok)
    agg = with_ok.groupBy(*DEDUP_KEYS).agg(
        F.min(F.struct(order.alias("o"), F.col("_ok").alias("ok"))).alias("_s"),
        _n().alias("n_rows"),
        F.count_if(F.col("_ok")).alias("n_valid"),
    )
    return (agg.filter(~F.col("_s.ok") & (F.col("n_valid") > 0))
            .select(*DEDUP_KEYS, "n_rows", "n_valid"))


def mart_reconciliation(enriched: DataFrame, mart: DataFrame) -> DataFrame:
    """Trips, passengers, revenue and minutes on the enriched trips and on the mart.

    Each side is one aggregate row turned into (measure, value) rows; a union and a small
    group by measure put the two sides next to each other.
    """
    def side(df: DataFrame, exprs: dict[str, Column], name: str) -> DataFrame:
        agg = df.agg(*[e.cast("decimal(38,2)").alias(m) for m, e in exprs.items()])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in exprs])).alias("s"))
        return stacked.select("s.measure", F.col("s.v").alias(name))

    trips = side(enriched, {
        "trips": F.count(F.lit(1)), "passengers": F.sum("passenger_count"),
        "revenue": F.sum("total_amount"), "minutes": F.sum("duracao_minutos")}, "trips_value")
    marts = side(mart, {
        "trips": F.sum("total_corridas"), "passengers": F.sum("total_passageiros"),
        "revenue": F.sum("receita_total"), "minutes": F.sum("tempo_total_minutos")}, "mart_value")
    both = trips.unionByName(marts, allowMissingColumns=True).groupBy("measure").agg(
        F.max("trips_value").alias("trips_value"), F.max("mart_value").alias("mart_value"))
    return both.withColumn("equal", F.col("trips_value").eqNullSafe(F.col("mart_value")))
