"""Column expressions for numbers: rounding, missing-value masks, finiteness.

Sources encode "no data" four ways (a fill sentinel such as -9999, NaN or
infinity, values beyond a physical range, raster 0).  These helpers turn each
into SQL NULL at ingest, because Spark treats ``NaN = NaN`` as true and its
aggregates do not skip NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places the way NumPy does: ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion; both disagree with NumPy on values that sit half-way after
    scaling, and the rounded coordinates decide which rows share a location.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else NULL."""
    c = col_of(c)
    return F.when(is_finite(c), c)


def mask_fill_value(c: Column | str, fill: float = -9999.0) -> Column:
    """NULL where the value equals the fill sentinel, NaN or infinity."""
    c = col_of(c)
    return F.when(is_finite(c) & (c != F.lit(fill)), c)


def mask_out_of_range(c: Column | str, lo: float = -60.0, hi: float = 60.0) -> Column:
    """NULL outside ``[lo, hi]`` (both ends kept) and for non-finite values."""
    c = col_of(c)
    return F.when(is_finite(c) & c.between(F.lit(lo), F.lit(hi)), c)
