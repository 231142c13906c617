"""Calendar keys for dates (no time zone applies to DATE values)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(c) -> Column:
    """'yyyy-MM' of a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM")


def duration_days(end, start) -> Column:
    """Signed days from ``start`` to ``end``."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s)
