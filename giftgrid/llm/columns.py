"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A column that a lambda refers to may be inlined into it and computed again
    for every element; a lambda's own variable never is.
    """
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES, -1), lambda w: w != "")


def total(numbers: Column) -> Column:
    """Sum of an array of integers as a long; 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def same_columns(changed: DataFrame, like: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``like``, in their order."""
    return changed.select(*[changed[f"`{name}`"] for name in like.columns])
