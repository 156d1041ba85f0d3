"""Staging of raw CSV text lines: strict field parsing with a quarantine for bad lines.

Every rule is a Spark SQL expression (regular expressions, ``try_cast`` and
``try_make_timestamp_ntz``), so parsing runs inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.schema import COORD, INT, MONEY, RAW_COLUMNS, STAGED, TEXT, TS

# \\z, unlike $, doesn't accept a line break after the field.
_INT_RE = r"^[+-]?[0-9]+(\.0*)?\z"
_DEC_RE = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

_KIND_OF_RAW = {raw: kind for _, raw, kind in STAGED}


def trimmed(raw: Column) -> Column:
    """The field with leading and trailing ASCII spaces and tabs removed."""
    return F.btrim(raw, F.lit(" \t"))


def parse_trimmed(t: Column, kind: str) -> Column:
    """The parsed value of a trimmed present field, or null when it does not parse."""
    if kind == INT:
        return F.when(t.rlike(_INT_RE), F.substring_index(t, ".", 1).try_cast("int"))
    if kind in (MONEY, COORD):
        scale = 2 if kind == MONEY else 6
        return F.when(t.rlike(_DEC_RE), t.try_cast(f"decimal(10,{scale})"))
    if kind == TS:
        def part(pos: int, n: int) -> Column:
            return F.substring(t, pos, n).cast("int")

        return F.when(t.rlike(_TS_RE), F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(8,6)")))
    raise ValueError(kind)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Each line with, per field, its staged value ``_v_<c>`` and failure flag ``_f_<c>``.

    Fields are trimmed once and parsed once, in three narrow projections; a field fails
    when it is present (not blank after trimming) and does not parse. Text always parses.
    """
    keep = [c for c in lines.columns if c not in RAW_COLUMNS]
    step1 = lines.select(*keep, *RAW_COLUMNS,
                         *[trimmed(F.col(c)).alias(f"_t_{c}") for c in RAW_COLUMNS])
    values, present = [], []
    for c in RAW_COLUMNS:
        t = F.col(f"_t_{c}")
        ok = t.isNotNull() & (t != "")
        present.append(ok.alias(f"_p_{c}"))
        kind = _KIND_OF_RAW[c]
        value = F.when(ok, F.col(c)) if kind == TEXT else F.when(ok, parse_trimmed(t, kind))
        values.append(value.alias(f"_v_{c}"))
    step2 = step1.select(*keep, *RAW_COLUMNS, *values, *present)
    fails = [(F.lit(False) if _KIND_OF_RAW[c] == TEXT else F.col(f"_p_{c}") & F.col(f"_v_{c}").isNull())
             .alias(f"_f_{c}") for c in RAW_COLUMNS]
    return step2.select(*keep, *RAW_COLUMNS, *[f"_v_{c}" for c in RAW_COLUMNS], *fails)


def _any_fail() -> Column:
    cond = F.lit(False)
    for c in RAW_COLUMNS:
        cond = cond | F.col(f"_f_{c}")
    return cond


def stage_trip_text(lines: DataFrame) -> DataFrame:
    """Lines whose every present field parses, as staged trips with their line_id."""
    parsed = parsed_lines(lines).filter(~_any_fail())
    return parsed.select("line_id", *[F.col(f"_v_{raw}").alias(staged) for staged, raw, _ in STAGED])


def _first_failed() -> Column:
    return F.coalesce(*[F.when(F.col(f"_f_{c}"), F.lit(c)) for c in RAW_COLUMNS])


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines with a present field that does not parse, with the first failing column."""
    return (parsed_lines(lines).filter(_any_fail())
            .select("line_id", "file_name", "line_no", _first_failed().alias("failed_column")))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line parsed once: its place, its staged values and ``failed_column``, null for a good line.

    Where the lines have a column ``complete``, those for which it is false failed by their
    fields as a whole. A column ``line`` is kept for failed lines.
    """
    failed, kept = _first_failed(), []
    if "complete" in lines.columns:
        failed = F.when(~F.col("complete"), F.lit("fields")).otherwise(failed)
    if "line" in lines.columns:
        kept = [F.when(failed.isNotNull(), F.col("line")).alias("line")]
    return parsed_lines(lines).select("line_id", "file_name", "line_no", failed.alias("failed_column"), *kept,
                                      *[F.col(f"_v_{raw}").alias(staged) for staged, raw, _ in STAGED])


def cast_failure_report(lines: DataFrame) -> DataFrame:
    """Per file and column: failing fields, the file's line count and the first failure.

    One aggregate per file computes every column's failure count and its earliest failing
    raw value (``min_by`` on the line number); a stack then gives one row per column.
    """
    checked = parsed_lines(lines)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in RAW_COLUMNS:
        f = F.col(f"_f_{c}")
        aggs.append(F.count_if(f).alias(f"_n_{c}"))
        aggs.append(F.min_by(F.col(c), F.when(f, F.col("line_no"))).alias(f"_x_{c}"))
    per_file = checked.groupBy("file_name").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("failures"),
                 F.col(f"_x_{c}").alias("example")) for c in RAW_COLUMNS]))
    return (per_file.select("file_name", "lines", rows.alias("r"))
            .filter(F.col("r.failures") > 0)
            .select("file_name", "r.column_name", "r.failures", "lines", "r.example"))
