"""Arithmetic helpers that keep the report's numeric conventions.

Spark runs with ANSI mode on, where integer overflow and division by zero
raise.  Every helper here spells out the zero and NULL cases instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round2(value: Column | str) -> Column:
    """Round to 2 decimals, ties to even, as ``numpy.round(x, 2)`` does.

    Neither ``F.round`` (half-up) nor ``F.bround`` (on the decimal text)
    matches NumPy; ``rint(x * 100) / 100`` does.
    """
    return F.rint(_c(value).cast("double") * F.lit(100.0)) / F.lit(100.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` in doubles; NULL when the denominator is 0 or NULL."""
    num = _c(numerator).cast("double")
    den = _c(denominator).cast("double")
    return F.when(den != 0, num / den)


def truncate_to_long(value: Column | str) -> Column:
    """Truncate a double toward zero (-7.9 gives -7); NULL, NaN and infinity give NULL."""
    v = _c(value)
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, v.cast("long"))


def growth_pct(current: Column | str, previous: Column | str, signed_infinity: bool = False) -> Column:
    """Percentage change over the previous period, rounded half-even to 2 places.

    The first period (no previous value) is 0.0.  A previous value of 0
    gives 0.0 when the current value is 0 too, else +Infinity (or
    -Infinity for a negative current value when ``signed_infinity``).
    """
    cur = _c(current).cast("double")
    prev = _c(previous).cast("double")
    # Decimal amounts are subtracted before they become doubles, so fractions stay exact until the division.
    change = (_c(current) - _c(previous)).cast("double")
    if signed_infinity:
        from_zero = F.when(cur > 0, F.lit(float("inf"))).when(cur < 0, F.lit(float("-inf"))).otherwise(0.0)
    else:
        from_zero = F.when(cur == 0, F.lit(0.0)).otherwise(F.lit(float("inf")))
    return (
        F.when(prev.isNull(), F.lit(0.0))
        .when(prev == 0, from_zero)
        .otherwise(round2(F.lit(100.0) * change / prev))
    )


def sum0(col: Column | str) -> Column:
    """Sum that is 0 over no values, as a sum of nothing should be."""
    return F.coalesce(F.sum(_c(col)), F.lit(0).cast("long"))
