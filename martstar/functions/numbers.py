"""Money and ratio rules.

Money stays decimal through every sum. A ratio divides two exact totals once,
as doubles, and is NULL when the divisor is zero or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    den = _col(denominator).cast("double")
    return F.when(den != 0, _col(numerator).cast("double") / den)


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals, returned as a double.

    The value goes through an exact decimal first so a double such as 1.005
    rounds as written.
    """
    x = _col(c)
    exact = x.cast("decimal(38,10)")
    return F.round(exact, scale).cast("double")
