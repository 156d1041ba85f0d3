"""Validity flags (financial, business, time, location) and the valid/rejected split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.rules import DEFAULT_RULES, Rules
from metermart.schema import FLAG_COLUMNS, MONEY_PARTS

RULE_NAMES = ["financial", "business", "time", "location"]


def _flag(rule: Column) -> Column:
    return F.when(rule, F.lit(1)).otherwise(F.lit(0))


def reconciliation_gap() -> Column:
    """total_amount minus the sum of its six parts, exact decimal; null if any term is null."""
    parts = F.col(MONEY_PARTS[0])
    for c in MONEY_PARTS[1:]:
        parts = parts + F.col(c)
    return F.col("total_amount") - parts


def rule_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """The four rules as boolean columns (null when an input is null)."""
    d = F.col("trip_distance")
    p = F.col("passenger_count")

    def lat_ok(c: str) -> Column:
        return F.col(c).between(F.lit(rules.min_lat), F.lit(rules.max_lat))

    def lon_ok(c: str) -> Column:
        return F.col(c).between(F.lit(rules.min_lon), F.lit(rules.max_lon))

    return {
        "is_financial_valid": F.abs(reconciliation_gap()) < F.lit(rules.financial_tolerance),
        "is_business_valid": (d >= 0) & (d < F.lit(rules.max_distance))
        & (p >= 0) & (p <= rules.max_passengers) & (F.col("fare_amount") >= 0),
        "is_time_valid": (F.col("dropoff_time") > F.col("pickup_time"))
        & F.year("pickup_time").isin(*rules.valid_years),
        "is_location_valid": lat_ok("pickup_lat") & lon_ok("pickup_lon")
        & lat_ok("dropoff_lat") & lon_ok("dropoff_lon"),
    }


def _add_flag(trips: DataFrame, name: str, rules: Rules) -> DataFrame:
    return trips.withColumn(name, _flag(rule_columns(rules)[name]))


def flag_financial(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """+is_financial_valid: |total - (fare + extra + tip + tolls + tax + surcharge)| < 0.05."""
    return _add_flag(trips, "is_financial_valid", rules)


def flag_business(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """+is_business_valid: 0 <= distance < 200, 0 <= passengers <= 6, fare >= 0."""
    return _add_flag(trips, "is_business_valid", rules)


def flag_time(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """+is_time_valid: drop-off strictly after pickup, pickup year 2015 or 2016."""
    return _add_flag(trips, "is_time_valid", rules)


def flag_location(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """+is_location_valid: both ends inside the city bounding box, edges included."""
    return _add_flag(trips, "is_location_valid", rules)


def flag_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the four 0/1 validity flags; a comparison involving null gives 0."""
    out = trips
    for step in (flag_financial, flag_business, flag_time, flag_location):
        out = step(out, rules)
    return out


def all_valid() -> Column:
    cond = F.col(FLAG_COLUMNS[0]) == 1
    for f in FLAG_COLUMNS[1:]:
        cond = cond & (F.col(f) == 1)
    return cond


def valid_trips(flagged: DataFrame) -> DataFrame:
    """Rows whose four flags are all 1; the flag columns stay."""
    return flagged.filter(all_valid())


def failed_rules() -> Column:
    """Names of the failing rules in rule order, joined by ','."""
    return F.concat_ws(
        ",", *[F.when(F.col(f) == 0, F.lit(n)) for f, n in zip(FLAG_COLUMNS, RULE_NAMES)]
    )


def rejected_trips(flagged: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with the names of the failing rules."""
    return flagged.filter(~all_valid()).withColumn("failed_rules", failed_rules())


def flag_digits() -> Column:
    """The four flags as a four-digit text in rule order, e.g. '1011'."""
    return F.concat(*[F.col(f).cast("string") for f in FLAG_COLUMNS])
