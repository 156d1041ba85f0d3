"""Exact rounding helpers built from Spark SQL arithmetic (whole-stage codegen friendly).

Spark casts a double to a decimal through its shortest decimal string, so 1.115 (stored as
1.11499999999999999...) becomes 1.12. Staging must instead round the double's exact binary
value. ``exact_decimal`` does that with an error-free product (Dekker's split), which needs
only double multiplication and addition and so stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: Veltkamp's constant that splits a double into two 26-bit halves.
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(x: Column | str, scale: int, precision: int = 10) -> Column:
    """Round a double's exact binary value half away from zero to ``decimal(precision, scale)``.

    ``units = floor(|x| * 10^scale)`` is the candidate magnitude in units of 10^-scale; the
    result is ``units + 1`` when the exact ``|x| * 10^(scale+1)`` reaches the tie point
    ``units * 10 + 5``. The exact product is ``p + err`` where ``err`` is recovered without
    rounding, and ``(p - tie) + err`` has the sign of the exact difference. The signed unit
    count divided by 10^scale is the double nearest a value with ``scale`` decimals, so the
    final cast (through its shortest decimal string) yields that value exactly. A value too
    large for the decimal type raises under ANSI mode, as does NaN or infinity.
    """
    x = _col(x)
    a = F.abs(x)
    c = float(10 ** (scale + 1))
    units = F.floor(a * float(10 ** scale)).cast("double")
    p = a * c
    t = a * _SPLITTER
    hi = t - (t - a)
    err = (hi * c - p) + (a - hi) * c
    up = ((p - (units * 10.0 + 5.0)) + err) >= 0.0
    magnitude = units + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))
    return (F.signum(x) * magnitude / float(10 ** scale)).cast(f"decimal({precision},{scale})")


def round2(x: Column | str) -> Column:
    """Round a double to two decimals half away from zero, as ``round(x * 100) / 100``."""
    return F.round(_col(x).cast("double") * 100.0, 0) / 100.0


def mean2(c: Column | str) -> Column:
    """Mean of a decimal column as a double rounded to two decimals (null-ignoring)."""
    c = _col(c)
    return round2(F.sum(c).cast("double") / F.count(c))


def cents_mean(c: Column | str) -> Column:
    """Mean of a double column holding two-decimal values, summed exactly in cents.

    Summing cents as longs makes the mean independent of summation order, so the result
    does not depend on partitioning.
    """
    c = _col(c)
    return F.sum(F.round(c * 100.0, 0).cast("long")).cast("double") / (F.count(c) * 100.0)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
