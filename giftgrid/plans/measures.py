"""Shared aggregates of valid gifts.

Gifts are always aggregated *before* they meet a dimension table: the
partial (map-side) aggregate collapses a donor or project that holds a large
share of all gifts into one row per task, so no join or window ever sees the
hot key at full size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftgrid.functions import money
from giftgrid.plans.validate import ValidTables

Measure = Callable[[ValidTables], DataFrame]


def stored_or_new(measure: Measure) -> Measure:
    """``measure``, read from the stored sums of the tables if they hold it."""

    @wraps(measure)
    def read_or_compute(v: ValidTables) -> DataFrame:
        name = measure.__name__
        return v.sums[name] if name in v.sums else measure(v)

    return read_or_compute


@stored_or_new
def per_donor(v: ValidTables) -> DataFrame:
    """One row per giver: total, num_donations, first/last date, largest gift, years."""
    return v.donations.groupBy("donor_id").agg(
        F.sum("amount").alias("total"),
        F.count(F.lit(1)).alias("num_donations"),
        F.min("donation_date").alias("first_date"),
        F.max("donation_date").alias("last_date"),
        F.max("amount").alias("largest"),
    )


@stored_or_new
def per_donor_year(v: ValidTables) -> DataFrame:
    """One row per giver and calendar year with gifts: n and total."""
    return v.donations.groupBy("donor_id", F.year("donation_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")
    )


def per_donor_activity(v: ValidTables) -> DataFrame:
    """Per giver: total, gift count, distinct active years, first/last active year, last date."""
    years = per_donor_year(v)
    return years.groupBy("donor_id").agg(
        F.sum("total").alias("total"),
        F.sum("n").alias("num_donations"),
        F.count(F.lit(1)).alias("years_active"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


@stored_or_new
def per_assignment(v: ValidTables) -> DataFrame:
    """One row per funded assignment: total_raised and num_donations."""
    return v.donations.groupBy("assignment_id").agg(
        F.sum("amount").alias("total_raised"), F.count(F.lit(1)).alias("num_donations")
    )


def per_donor_assignment(donations: DataFrame) -> DataFrame:
    """One row per giver and assignment pair: n and total."""
    return donations.groupBy("donor_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")
    )


@stored_or_new
def per_donor_region(v: ValidTables) -> DataFrame:
    """One row per giver and standardised region of the assignments they fund: n, total and number of these."""
    pairs = per_donor_assignment(v.donations)
    return (
        pairs.join(v.assignments.select("assignment_id", "region"), "assignment_id")
        .groupBy("donor_id", "region")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.count(F.lit(1)).alias("num_assignments"))
    )


def assignments_with_totals(v: ValidTables) -> DataFrame:
    """Every valid assignment with total_raised (NULL if unfunded) and num_donations (0)."""
    return v.assignments.join(per_assignment(v), "assignment_id", "left").withColumn(
        "num_donations", F.coalesce("num_donations", F.lit(0).cast("long"))
    )


def latest_year(donations: DataFrame) -> DataFrame:
    """One row: the largest calendar year of any gift."""
    return donations.agg(F.max(F.year("donation_date")).alias("latest_year"))


def grand_total(donations: DataFrame) -> DataFrame:
    """One row: the sum of all gifts as money."""
    return donations.agg(money(F.sum("amount")).alias("grand_total"))


#: Sums that many analyses start from, each much smaller than the gifts or costly to find.
SHARED_SUMS = (per_donor, per_donor_year, per_assignment, per_donor_region)
