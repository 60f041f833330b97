"""Numeric helpers that stay exact across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """``num / den`` with NULL for a zero or NULL denominator."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_half_up(part, whole) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, from integer counts.

    Computed as ``floor((20000 * part + whole) / (2 * whole)) / 100`` in exact
    integer arithmetic, so ties never depend on binary floating point.
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    num = p * 20000 + w
    den = w * 2
    # num - num % den is an exact multiple of den, so this division is exact.
    floored = F.when(w > 0, (num - num % den) / den)
    return floored / 100


def nan_to_null(c) -> Column:
    """Turn NaN into NULL (NaN sorts above every number in Spark)."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))
