"""Data-quality checks on staged trips and the gate that guards the mart write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metermart.rules import DEFAULT_RULES, Rules
from metermart.schema import DEDUP_KEYS, RAW_COLUMNS, STAGED_COLUMNS


class QualityGateError(RuntimeError):
    """Raised when a staged-data check fails and the gate runs in strict mode."""


def _domains(rules: Rules) -> dict[str, tuple[int, ...]]:
    return {"vendor_id": rules.vendor_domain, "payment_type": rules.payment_domain}


@dataclass(frozen=True)
class Check:
    """A staged-data check: ``not_null`` on a column, or ``accepted_values`` with a domain."""

    check: str
    column: str
    values: tuple = ()

    def violation(self, value: Column | None = None) -> Column:
        """The rows violating the check, on the column or on ``value`` standing for it."""
        c = F.col(self.column) if value is None else value
        if self.check == "not_null":
            return c.isNull()
        if self.check == "accepted_values":
            return ~c.isin(*self.values)
        raise ValueError(self.check)


def default_checks(rules: Rules = DEFAULT_RULES) -> list[Check]:
    """Not-null and accepted values of the vendor and payment codes."""
    doms = _domains(rules)
    return [Check("not_null", "vendor_id"), Check("not_null", "payment_type"),
            Check("accepted_values", "vendor_id", doms["vendor_id"]),
            Check("accepted_values", "payment_type", doms["payment_type"])]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows violating a not-null check."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Rows per offending non-null value of ``column`` (null never offends)."""
    c = F.col(column)
    return df.filter(~c.isin(*values)).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n_records"))


def quality_gate(staged: DataFrame, rules: Rules = DEFAULT_RULES, checks: list[Check] | None = None) -> DataFrame:
    """Every check in one pass: one row per check with its violations and whether it passed.

    Every staged row counts, repeats included; a null never violates an accepted-values
    check. One aggregate computes all counts (a single scan, pruned to the checked
    columns), then an explode turns them into rows.
    """
    checks = checks or default_checks(rules)
    counts = staged.agg(*[F.count_if(ch.violation()).alias(f"_c{i}") for i, ch in enumerate(checks)])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(ch.check).alias("check"), F.lit(ch.column).alias("column"),
                 F.col(f"_c{i}").alias("violations")) for i, ch in enumerate(checks)])).alias("r")).select("r.*")
    return rows.select("check", "column", F.col("violations").cast("long").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))


def enforce_gate(report: DataFrame | list[tuple], mode: str = "strict") -> list[tuple]:
    """Evaluate the gate (a report DataFrame, one small action, or its rows). Strict mode
    raises on any failed check; warn mode returns the rows."""
    if mode not in ("strict", "warn"):
        raise ValueError("mode must be 'strict' or 'warn'")
    rows = report if isinstance(report, list) else [tuple(r) for r in report.collect()]
    failed = [r for r in rows if not r[3]]
    if failed and mode == "strict":
        raise QualityGateError(f"quality gate failed: {failed}")
    return rows


def null_key_violations(staged: DataFrame) -> DataFrame:
    """Staged rows with a null vendor or payment type, each once, with the failing column."""
    v, p = F.col("vendor_id").isNull(), F.col("payment_type").isNull()
    return staged.filter(v | p).withColumn(
        "failed_column",
        F.when(v & p, "both").when(v, "vendor_id").otherwise("payment_type"),
    )


def accepted_value_violations(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows per out-of-domain (column, code); nulls never appear."""
    doms = _domains(rules)
    bad = staged.select(F.explode(F.array(
        F.when(~F.col("vendor_id").isin(*doms["vendor_id"]),
               F.struct(F.lit("vendor_id").alias("column"), F.col("vendor_id").alias("value"))),
        F.when(~F.col("payment_type").isin(*doms["payment_type"]),
               F.struct(F.lit("payment_type").alias("column"), F.col("payment_type").alias("value"))),
    )).alias("b")).filter(F.col("b").isNotNull()).select("b.*")
    return bad.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_records"))


def duplicate_report(staged: DataFrame) -> DataFrame:
    """Dedup keys held by two or more staged rows, with whether the rows conflict.

    Two aggregations, both combined map-side: rows per full staged row, then per key. A key
    holding a large share of all rows shrinks to its distinct variants before the second
    shuffle.
    """
    per_row = staged.groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*DEDUP_KEYS).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    return per_key.filter(F.col("n_rows") > 1).withColumn("conflicting", F.col("n_distinct") > 1)


def schema_drift_report(spark: SparkSession, sources: dict[str, list[str]]) -> DataFrame:
    """How each source's header differs from the canonical 2016 header.

    One row per canonical column and per extra source column: 'same', 'moved', 'case',
    'missing' or 'extra'. Positions compare only the columns that match canonical ones.
    Headers are metadata, so this runs over the column lists, not over rows.
    """
    canon_lower = {c.lower(): c for c in RAW_COLUMNS}
    rows = []
    for table, cols in sources.items():
        matched = [c for c in cols if c.lower() in canon_lower]
        pos = {c: i + 1 for i, c in enumerate(matched)}
        by_lower = {c.lower(): c for c in cols}
        for i, canon in enumerate(RAW_COLUMNS):
            if canon in pos:
                kind = "same" if pos[canon] == i + 1 else "moved"
                rows.append((table, canon, canon, kind))
            elif canon.lower() in by_lower:
                rows.append((table, canon, by_lower[canon.lower()], "case"))
            else:
                rows.append((table, canon, None, "missing"))
        for c in cols:
            if c.lower() not in canon_lower:
                rows.append((table, None, c, "extra"))
    return spark.createDataFrame(
        rows, "source_table string, canonical_column string, source_column string, kind string"
    )
