"""Wall-clock time arithmetic on TIMESTAMP_NTZ columns that never consults the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end, seconds ignored (08:00:59 -> 08:01:01 is 1).

    Days between the dates * 1440 + hour difference * 60 + minute difference, as a long.
    """
    s, e = _col(start), _col(end)
    return (
        F.datediff(e.cast("date"), s.cast("date")).cast("long") * 1440
        + (F.hour(e) - F.hour(s)).cast("long") * 60
        + (F.minute(e) - F.minute(s)).cast("long")
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp (fraction dropped)."""
    t = _col(ts)
    return (
        F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86400
        + F.hour(t).cast("long") * 3600
        + F.minute(t).cast("long") * 60
        + F.second(t).cast("long")
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, zone-free."""
    t = _col(ts)
    frac = (F.date_part(F.lit("SECOND"), t) * 1000000).cast("long") % 1000000
    return epoch_seconds(t) * 1000000 + frac


def from_epoch_micros(micros: Column | str) -> Column:
    """The wall-clock timestamp of ``epoch_micros``, zone-free."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.expr("interval '0.000001' second") * _col(micros)


def weekday_sunday0(ts: Column | str) -> Column:
    """Weekday with Sunday = 0 ... Saturday = 6, as a long."""
    return (F.dayofweek(_col(ts)) - 1).cast("long")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month as a date."""
    return F.trunc(_col(ts).cast("date"), "month")
