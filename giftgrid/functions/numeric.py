"""Exact decimal arithmetic.

Money is kept as DECIMAL end to end and rounded once, half away from zero
(Spark's ``round`` on decimals), so results do not depend on floating point.
Spark's own ``avg`` of a decimal is already rounded to 6 places, which can
round a second time at the cent; means are therefore computed as
``sum / count`` at high scale and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Round to cents and type as DECIMAL(20,2)."""
    return F.round(_col(c), 2).cast(MONEY)


def ratio(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL.

    Both sides are cast to decimals of bounded precision first so Spark keeps
    at least 17 fractional digits before the single rounding step.
    """
    n = _col(num).cast("decimal(22,2)")
    d = _col(den).cast("decimal(22,2)")
    return F.round(F.try_divide(n, F.when(d != 0, d)), places)


def avg_money(total, count) -> Column:
    """Mean of money values from their exact sum and count, as DECIMAL(20,2)."""
    return ratio(total, count, 2).cast(MONEY)


def pct(num, den, places: int = 2) -> Column:
    """``100 * num / den`` rounded in decimal, returned as DOUBLE."""
    n = _col(num).cast("decimal(22,2)") * F.lit(100)
    d = _col(den).cast("decimal(22,2)")
    return F.round(F.try_divide(n, F.when(d != 0, d)), places).cast("double")


def round_double(c, places: int = 2) -> Column:
    """Round a DOUBLE half away from zero."""
    return F.round(_col(c), places).cast("double")
