"""Ratio expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# z for a two-sided 95% interval.
Z_95 = 1.959963984540054


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def half_even_ratio(num: str | Column, den: str | Column, digits: int = 3) -> Column:
    """num / den rounded to ``digits`` decimals, halves to even.

    The ratio is taken first and then scaled, i.e. rint(num / den * 10^d) / 10^d,
    so 1/16 gives 0.062 and 203/400 gives 0.507. Null when den is 0.
    """
    scale = float(10 ** digits)
    return F.rint(safe_ratio(num, den) * F.lit(scale)) / F.lit(scale)


def wilson_bounds(p: str | Column, n: str | Column, z: float = Z_95) -> tuple[Column, Column]:
    """(lower, upper) of the Wilson score interval for a share p of n trials; null when n is 0."""
    pp, nn = _col(p), _col(n).cast("double")
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / nn
    centre = (pp + F.lit(z2) / (F.lit(2.0) * nn)) / denom
    half = F.lit(z) * F.sqrt(pp * (F.lit(1.0) - pp) / nn + F.lit(z2) / (F.lit(4.0) * nn * nn)) / denom
    valid = nn > 0
    return F.when(valid, centre - half), F.when(valid, centre + half)


def wilson_interval(k: str | Column, n: str | Column, z: float = Z_95) -> tuple[Column, Column, Column]:
    """(p, lower, upper) of the Wilson score interval for k successes in n trials."""
    p = safe_ratio(k, n)
    return (p, *wilson_bounds(p, n, z))
