"""Exploratory summaries of valid gifts, donors and assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftgrid.functions import avg_money, money, pct, ratio, round_double
from giftgrid.plans.measures import per_assignment, per_donor
from giftgrid.plans.validate import ValidTables


def overall_summary(v: ValidTables) -> DataFrame:
    """One row of headline statistics over all valid gifts.

    Every valid gift has a valid donor and assignment, so the three-way join
    of the star schema changes no count; distinct donors and assignments are
    therefore counted on the gifts themselves, without the joins.
    """
    g = v.donations
    return g.agg(
        F.count_distinct("donor_id").alias("total_donors"),
        F.count_distinct("assignment_id").alias("total_assignments"),
        F.count(F.lit(1)).alias("total_donations"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
        F.min("amount").alias("_min"),
        F.max("amount").alias("_max"),
        F.stddev_pop("amount").alias("_sd"),
    ).select(
        "total_donors",
        "total_assignments",
        "total_donations",
        money("_sum").alias("total_amount_raised"),
        avg_money("_sum", "_n").alias("avg_donation_amount"),
        money("_min").alias("min_donation"),
        money("_max").alias("max_donation"),
        round_double("_sd", 2).alias("stddev_donation"),
    )


def yearly_revenue(v: ValidTables) -> DataFrame:
    """Gifts, revenue, mean gift and share of all revenue per calendar year."""
    years = v.donations.groupBy(F.year("donation_date").alias("donation_year")).agg(
        F.count(F.lit(1)).alias("num_donations"), F.sum("amount").alias("_sum")
    )
    total = years.agg(F.sum("_sum").alias("_all"))
    return (
        years.crossJoin(F.broadcast(total))
        .select(
            F.col("donation_year").cast("int"),
            "num_donations",
            money("_sum").alias("total_amount"),
            avg_money("_sum", "num_donations").alias("avg_amount"),
            pct("_sum", "_all").alias("pct_of_total"),
        )
        .orderBy("donation_year")
    )


def donor_type_breakdown(v: ValidTables) -> DataFrame:
    """Giving per standardised donor type; donors without gifts are excluded."""
    donors = per_donor(v).join(v.donors.select("donor_id", "donor_type"), "donor_id")
    return (
        donors.groupBy("donor_type")
        .agg(
            F.count(F.lit(1)).alias("unique_donors"),
            F.sum("num_donations").alias("total_donations"),
            F.sum("total").alias("_sum"),
            F.max("largest").alias("_max"),
        )
        .select(
            "donor_type",
            "unique_donors",
            F.col("total_donations").cast("long"),
            money("_sum").alias("total_amount"),
            avg_money("_sum", "total_donations").alias("avg_amount"),
            money("_max").alias("max_amount"),
        )
        .orderBy(F.desc("total_amount"), "donor_type")
    )


# Performance bands with their lower score bound, highest first.
BANDS = (("High (8-10)", 8), ("Medium (5-7.99)", 5), ("Low (1-4.99)", None))


def performance_band(score) -> "F.Column":
    """'High (8-10)' from 8, 'Medium (5-7.99)' from 5, anything else (NULL too) 'Low (1-4.99)'."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s >= 8, F.lit(BANDS[0][0]))
        .when(s >= 5, F.lit(BANDS[1][0]))
        .otherwise(F.lit(BANDS[2][0]))
    )


def performance_bands(v: ValidTables) -> DataFrame:
    """Assignments per performance band with mean budget and negative-budget share."""
    a = v.assignments.withColumn("performance_band", performance_band("performance_score"))
    order = F.when(F.col("performance_band") == BANDS[0][0], 0).when(
        F.col("performance_band") == BANDS[1][0], 1
    ).otherwise(2)
    return (
        a.groupBy("performance_band")
        .agg(
            F.count(F.lit(1)).alias("num_assignments"),
            F.sum("budget").alias("_bsum"),
            F.count("budget").alias("_bn"),
            F.count_if(F.col("budget") < 0).alias("_neg"),
        )
        .select(
            "performance_band",
            "num_assignments",
            avg_money("_bsum", "_bn").alias("avg_budget"),
            pct("_neg", "num_assignments", 1).alias("pct_negative_budget"),
        )
        .orderBy(order)
    )


def regional_breakdown(v: ValidTables) -> DataFrame:
    """Per region: assignments, gifts, amount raised and gift-weighted means.

    Each assignment is paired with each of its gifts (or once with none), so
    its score and budget weigh ``max(1, gift count)``. The weights are applied
    to per-assignment totals instead of materialising the pairs.
    """
    a = v.assignments.join(per_assignment(v), "assignment_id", "left")
    w = F.greatest(F.coalesce(F.col("num_donations"), F.lit(0)), F.lit(1))
    return (
        a.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("num_assignments"),
            F.coalesce(F.sum("num_donations"), F.lit(0)).cast("long").alias("num_donations"),
            F.sum("total_raised").alias("_sum"),
            F.sum(F.col("performance_score") * w).alias("_ssum"),
            F.sum(F.when(F.col("performance_score").isNotNull(), w)).alias("_sw"),
            F.sum(F.col("budget") * w).alias("_bsum"),
            F.sum(F.when(F.col("budget").isNotNull(), w)).alias("_bw"),
        )
        .select(
            "region",
            "num_assignments",
            "num_donations",
            money("_sum").alias("total_raised"),
            avg_money("_ssum", "_sw").alias("avg_performance_score"),
            avg_money("_bsum", "_bw").alias("avg_budget"),
        )
        .orderBy(F.desc_nulls_last("total_raised"), "region")
    )


def calendar_dimensions(v: ValidTables) -> DataFrame:
    """Valid gifts with calendar year, month and quarter of the gift date."""
    d = F.col("donation_date")
    return v.donations.select(
        "*",
        F.year(d).alias("donation_year"),
        F.month(d).alias("donation_month"),
        F.quarter(d).alias("donation_quarter"),
    )


def enriched_gifts(v: ValidTables) -> DataFrame:
    """Each valid gift with its donor's and assignment's attributes."""
    return (
        v.donations.join(v.donors, "donor_id")
        .join(
            v.assignments.select("assignment_id", "assignment_name", "region", "performance_score"),
            "assignment_id",
        )
        .select(
            "donation_id",
            "donation_date",
            "amount",
            "donor_id",
            "donor_name",
            "donor_type",
            "assignment_id",
            "assignment_name",
            "region",
            "performance_score",
        )
    )


def donors_with_gifts(v: ValidTables) -> DataFrame:
    """Valid donors with at least one valid gift, each once."""
    givers = v.donations.select("donor_id").distinct()
    return v.donors.join(givers, "donor_id", "left_semi")


def seasonal_giving_profile(v: ValidTables) -> DataFrame:
    """Gift totals by calendar month (1-12) across all years."""
    months = v.donations.groupBy(
        F.month("donation_date").alias("calendar_month"), F.year("donation_date").alias("_y")
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    per_month = months.groupBy("calendar_month").agg(
        F.sum("_n").alias("num_donations"),
        F.sum("_s").alias("_sum"),
        F.count(F.lit(1)).alias("years_present"),
    )
    total = per_month.agg(F.sum("_sum").alias("_all"))
    return (
        per_month.crossJoin(F.broadcast(total))
        .select(
            F.col("calendar_month").cast("int"),
            F.col("num_donations").cast("long"),
            money("_sum").alias("total_amount"),
            "years_present",
            pct("_sum", "_all").alias("pct_of_total"),
        )
        .orderBy("calendar_month")
    )


def duration_correlation(v: ValidTables) -> DataFrame:
    """Pearson correlation of planned duration and amount raised, funded assignments only."""
    a = v.assignments.join(per_assignment(v), "assignment_id").select(
        F.datediff("end_date", "start_date").cast("double").alias("d"),
        F.col("total_raised").cast("double").alias("r"),
    )
    s = a.agg(
        F.count(F.lit(1)).alias("num_assignments"),
        F.covar_pop("d", "r").alias("_cov"),
        F.stddev_pop("d").alias("_sd"),
        F.stddev_pop("r").alias("_sr"),
    )
    den = F.col("_sd") * F.col("_sr")
    corr = F.when(
        (F.col("num_assignments") >= 2) & (F.col("_sd") > 0) & (F.col("_sr") > 0),
        F.round(F.col("_cov") / den, 6),
    )
    return s.select("num_assignments", corr.cast("double").alias("correlation"))


__all__ = [
    "overall_summary",
    "yearly_revenue",
    "donor_type_breakdown",
    "performance_bands",
    "regional_breakdown",
    "calendar_dimensions",
    "enriched_gifts",
    "donors_with_gifts",
    "seasonal_giving_profile",
    "duration_correlation",
    "ratio",
]
