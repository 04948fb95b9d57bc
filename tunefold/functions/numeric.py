"""Exact decimal rounding of ratios.

Rounding a double such as 1.005 gives different answers in different engines, because the
stored binary value is not the decimal the user sees. ``round_ratio`` rounds the exact
quotient of two integers half away from zero using integer arithmetic only, so every engine
and every partitioning agrees on the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half-up (away from zero) to ``scale`` places, as a double.

    ``num`` and ``den`` must be integral. A zero or null denominator, or a null numerator,
    gives null.
    """
    n = _col(num).cast(_DEC) * F.lit(factor * 10**scale).cast(_DEC)
    d = F.nullif(_col(den).cast(_DEC), F.lit(0).cast(_DEC))
    two = F.lit(2).cast(_DEC)
    a = two * F.abs(n) + F.abs(d)
    b = two * F.abs(d)
    # floor(a / b) for a >= 0, b > 0, computed from an exact multiple of b
    whole = (a - a % b) / b
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return signed.cast("double") / F.lit(float(10**scale))


def scaled_integer(value: Column | str, scale: int) -> Column:
    """A double carrying at most ``scale`` decimals, as the integer ``value * 10**scale``."""
    return F.round(_col(value) * F.lit(float(10**scale))).cast("bigint")
