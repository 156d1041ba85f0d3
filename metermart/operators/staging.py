"""Staging: give raw trip rows the fixed 19-column staged schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.functions.numeric import exact_decimal
from metermart.schema import COORD, INT, MONEY, STAGED, TEXT, TS


def _resolve(df: DataFrame, name: str) -> str:
    """The input column matching ``name`` ignoring case; a missing column is an error."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"required column {name!r} is missing from the input {df.columns}")


def stage_column(src: Column, kind: str, source_type) -> Column:
    """Strict cast of one raw column to its staged type."""
    from pyspark.sql import types as T

    if kind == MONEY or kind == COORD:
        scale = 2 if kind == MONEY else 6
        if isinstance(source_type, (T.DoubleType, T.FloatType)):
            return exact_decimal(src.cast("double"), scale)
        return src.cast(f"decimal(10,{scale})")
    if kind == INT:
        if isinstance(source_type, (T.IntegerType, T.ShortType, T.ByteType)):
            return src.cast("int")
        # Round fractional inputs to the nearest integer, as the staged cast does.
        return F.round(src.cast("decimal(38,10)"), 0).cast("int")
    if kind == TS:
        if isinstance(source_type, T.TimestampNTZType):
            return src
        return src.cast("timestamp_ntz")
    if kind == TEXT:
        return src.cast("string")
    raise ValueError(kind)


def stage_trips(raw: DataFrame) -> DataFrame:
    """Rename and strictly cast the 19 trip columns; drop every other column and no rows.

    Money and distance become decimal(10,2), coordinates decimal(10,6), each the input
    double's exact value rounded half away from zero; overflow fails the job (ANSI mode).
    Raw names are matched ignoring case, so ``RateCodeID`` and ``RatecodeID`` are one column.
    """
    return raw.select(*staged_exprs(raw))


def staged_exprs(raw: DataFrame) -> list[Column]:
    """The 19 staged column expressions over ``raw``, for selects that keep other columns."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for staged, raw_name, kind in STAGED:
        src = _resolve(raw, raw_name)
        cols.append(stage_column(F.col(f"`{src}`"), kind, types[src]).alias(staged))
    return cols
