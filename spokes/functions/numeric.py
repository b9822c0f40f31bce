"""Exact rounding for reported figures.

Money is summed as decimals and ratios are rounded with integer arithmetic, so a
report's two-decimal figures never suffer from binary floating-point drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used when summing or averaging money held as doubles.
_MONEY = "decimal(38,10)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pct_half_up(n: Column | str, d: Column | str, places: int = 2) -> Column:
    """``round(n * 100 / d, places)`` half up for non-negative counts, NULL when ``d`` is 0 or NULL."""
    return ratio_half_up(n, d, 100, places)


def ratio_half_up(n: Column | str, d: Column | str, factor: int = 100, places: int = 2) -> Column:
    """``round(n * factor / d, places)`` half up for non-negative integers, NULL unless ``d`` > 0.

    Computed as an integer floor division, so the exact quotient is rounded once and
    only the final value becomes a double.
    """
    num, den = _c(n).cast("bigint"), _c(d).cast("bigint")
    scale = 10 ** places
    a = num * (2 * factor * scale) + den
    b = den * 2
    q = (a - F.pmod(a, b)) / b
    return F.when(den > 0, q / F.lit(float(scale)))


def money(col: Column | str) -> Column:
    """A double amount as an exact decimal for summing."""
    return _c(col).try_cast(_MONEY)


def sum_money(col: Column | str, places: int = 2) -> Column:
    """Sum of non-NULL amounts rounded half up to ``places``; NULL when there are none."""
    return F.round(F.try_sum(money(col)), places).cast("double")


def avg_money(col: Column | str, places: int = 2) -> Column:
    """Mean of non-NULL amounts rounded half up to ``places``; NULL when there are none."""
    return F.round(F.avg(money(col)), places).cast("double")


def range_or_null(col: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """The value when inside ``[lo, hi]`` (either bound optional, both inclusive), else NULL."""
    c = _c(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (c >= lo)
    if hi is not None:
        ok = ok & (c <= hi)
    return F.when(ok, c)
