"""Text standardisation for category columns (donor type, region)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def standardise(c) -> Column:
    """Trim surrounding blanks, upper-case the first character, lower-case the rest.

    NULL stays NULL and an all-blank value becomes ''. Applying it twice is the
    same as applying it once, and values that differ only in case or in
    surrounding blanks become equal.
    """
    col = F.col(c) if isinstance(c, str) else c
    t = F.trim(col)
    # One letter may have two as its capital ("ß"); only the first of them stays one.
    first = F.upper(F.substring(t, 1, 1))
    rest = F.concat(F.substring(first, 2, 1 << 30), F.substring(t, 2, 1 << 30))
    return F.concat(F.substring(first, 1, 1), F.lower(rest))
