"""Rounding rules as Column expressions.

Two rules are in use and both are kept:

* ``round_half_even(x, n)`` reproduces rounding of a binary double to ``n``
  places, halves to even on the exact binary value (so 2.675 -> 2.67).
  ``format_number`` with a fixed pattern does exactly this; ``bround`` does not,
  because it rounds the decimal string instead of the binary value.
* ``round_half_up(x, n)`` is SQL ``ROUND`` on decimals: half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even on the binary value."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", x.cast("double"), F.lit(pattern)).cast("double")


def round_half_up(x: Column, places: int, precision: int = 10) -> Column:
    """SQL ROUND on an exact decimal, returned as ``decimal(precision, places)``."""
    return F.round(x, places).cast(f"decimal({precision},{places})")


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Hold ``x`` in [lo, hi]; null and NaN stay null instead of becoming a bound."""
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
            .otherwise(F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), x))))


def mean_half_up_1dp(x: Column, scale: int) -> Column:
    """Aggregate: mean of a decimal column with ``scale`` places, rounded to one place
    half away from zero, exactly (integer arithmetic on the unscaled sum).

    With p = sum of unscaled values and q = count * 10**(scale - 1), the mean
    times ten is p / q; rounding half away from zero is sign(p) * ((2|p| + q) div 2q).
    """
    unscaled = (x * F.lit(10 ** scale)).cast("long")
    p = F.sum(unscaled)
    q = F.count(x).cast("long") * F.lit(10 ** (scale - 1)) if scale >= 1 else F.count(x).cast("long")
    if scale < 1:
        p = p * F.lit(10)
    r = F.signum(p).cast("long") * F.call_function("div", F.abs(p) * F.lit(2) + q, q * F.lit(2))
    r = F.when(q > 0, r)
    return (r.cast("decimal(18,0)") / F.lit(10)).cast("decimal(10,1)")
