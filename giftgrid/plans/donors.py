"""Donor analyses: rankings, segments, retention, running totals and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftgrid.functions import MONEY, avg_money, money, pct, ratio, tile_from_position
from giftgrid.operators.ranking import top_k, with_positions, with_ranks
from giftgrid.operators.running import with_running_frames
from giftgrid.plans.measures import (
    grand_total,
    latest_year,
    per_donor,
    per_donor_activity,
    per_donor_region,
    per_donor_year,
)
from giftgrid.plans.validate import ValidTables

# Value segments of givers, tile number to label.
SEGMENT_LABELS = {
    1: "Platinum (Top 25%)",
    2: "Gold (25-50%)",
    3: "Silver (50-75%)",
    4: "Bronze (Bottom 25%)",
}


def _label(tile_col: str) -> F.Column:
    expr = None
    for k, label in SEGMENT_LABELS.items():
        expr = (F.when(F.col(tile_col) == k, label) if expr is None else expr.when(F.col(tile_col) == k, label))
    return expr


def _named(df: DataFrame, v: ValidTables) -> DataFrame:
    return df.join(v.donors, "donor_id")


def top_donors(v: ValidTables, k: int = 10) -> DataFrame:
    """The ``k`` givers with the largest totals, ranked with gaps, with their share.

    The top ``k`` rows are taken first (a per-task top-k merged in one task)
    and ranked afterwards: every giver with a strictly larger total is among
    them, so the rank equals the rank over all givers.
    """
    givers = per_donor(v)
    best = top_k(givers, [F.desc("total"), F.asc("donor_id")], k)
    total = grand_total(v.donations)
    w = Window.orderBy(F.desc("total"))
    ranked = (
        F.broadcast(best)
        .join(v.donors, "donor_id")
        .crossJoin(F.broadcast(total))
        .withColumn("rank_overall", F.rank().over(w).cast("int"))
    )
    return ranked.select(
        "rank_overall",
        "donor_id",
        "donor_name",
        "donor_type",
        money("total").alias("total_donated"),
        "num_donations",
        avg_money("total", "num_donations").alias("avg_donation"),
        pct("total", "grand_total").alias("pct_of_total"),
    ).orderBy("rank_overall", "donor_id")


def donor_running_totals(v: ValidTables) -> DataFrame:
    """Every gift with the donor's running total and the mean of its last three gifts.

    A donor's gifts are ordered by date, then donation_id. A donor with a large
    share of all gifts is divided by day, so no task holds all of them.
    """
    gifts = with_running_frames(v.donations, "donor_id", "donation_date", "donation_id", "amount")
    return gifts.join(v.donors, "donor_id").select(
        "donor_id",
        "donor_name",
        "donor_type",
        "donation_id",
        "donation_date",
        "amount",
        money("running_sum").alias("running_total"),
        avg_money("frame_sum", "frame_count").alias("rolling_3_avg"),
    )


def _regions_of_givers(v: ValidTables) -> DataFrame:
    """Per giver: sorted distinct regions, their number, total and gift count."""
    return per_donor_region(v).groupBy("donor_id").agg(
        F.sort_array(F.collect_list("region")).alias("_regions"),
        F.count(F.lit(1)).alias("regions_covered"),
        F.sum("total").alias("total"),
        F.sum("n").alias("num_donations"),
    )


def cross_regional_donors(v: ValidTables) -> DataFrame:
    """Givers whose gifts reach assignments in two or more regions.

    Gifts are first reduced to (donor, assignment) pairs and then to
    (donor, region) pairs, so each giver's region list holds at most one
    entry per region.
    """
    r = _regions_of_givers(v).where(F.col("regions_covered") >= 2)
    return (
        _named(r, v)
        .orderBy(F.desc("regions_covered"), F.desc("total"), "donor_id")
        .select(
            "donor_name",
            "donor_type",
            "regions_covered",
            F.array_join("_regions", ", ").alias("regions_list"),
            money("total").alias("total_donated"),
        )
    )


def retention_classes(v: ValidTables) -> DataFrame:
    """Per giver: activity measures and ``retention_status``.

    'New': one active year, and it is the latest year of any gift.
    'Recurring': more than one active year. 'Lapsed': otherwise.
    """
    act = per_donor_activity(v).crossJoin(F.broadcast(latest_year(v.donations)))
    status = (
        F.when(F.col("years_active") > 1, F.lit("Recurring"))
        .when(F.col("last_year") == F.col("latest_year"), F.lit("New"))
        .otherwise(F.lit("Lapsed"))
    )
    return act.withColumn("retention_status", status)


def donor_retention(v: ValidTables) -> DataFrame:
    """Givers per retention class with mean and total lifetime value."""
    return (
        retention_classes(v)
        .groupBy("retention_status")
        .agg(F.count(F.lit(1)).alias("num_donors"), F.sum("total").alias("_sum"))
        .select(
            "retention_status",
            "num_donors",
            avg_money("_sum", "num_donors").alias("avg_lifetime_value"),
            money("_sum").alias("total_contribution"),
        )
        .orderBy(F.desc("total_contribution"), "retention_status")
    )


def lapsed_donor_reengagement(v: ValidTables) -> DataFrame:
    """Lapsed givers with their last gift and lifetime value, largest value first."""
    lapsed = retention_classes(v).where(F.col("retention_status") == "Lapsed")
    last = per_donor(v).select("donor_id", "last_date")
    return (
        _named(lapsed.join(last, "donor_id"), v)
        .select(
            "donor_id",
            "donor_name",
            "donor_type",
            F.col("last_date").alias("last_donation_date"),
            F.year("last_date").alias("last_active_year"),
            F.col("num_donations").cast("long"),
            money("total").alias("lifetime_value"),
        )
        .orderBy(F.desc("lifetime_value"), "donor_id")
    )


def giver_segments(v: ValidTables) -> DataFrame:
    """Per giver: total, gift count and ``value_quartile`` (1 = largest totals).

    Givers are ordered by total descending, then donor_id, and split into four
    equal-count tiles from their position, without a single-partition window.
    """
    givers = per_donor(v)
    pos = with_positions(givers, "total", "donor_id", descending=True)
    return pos.withColumn("value_quartile", tile_from_position("_pos", "_n", 4)).drop(
        "_pos", "_n", "_rank", "_dense_rank"
    )


def donor_value_segments(v: ValidTables) -> DataFrame:
    """Four equal-count value segments of givers with size, mean, total and frequency."""
    seg = giver_segments(v)
    return (
        seg.groupBy("value_quartile")
        .agg(
            F.count(F.lit(1)).alias("num_donors"),
            F.sum("total").alias("_sum"),
            F.sum("num_donations").alias("_gifts"),
        )
        .select(
            "value_quartile",
            _label("value_quartile").alias("segment_label"),
            "num_donors",
            avg_money("_sum", "num_donors").alias("avg_donated"),
            money("_sum").alias("segment_total"),
            ratio("_gifts", "num_donors", 1).cast("double").alias("avg_frequency"),
        )
        .orderBy("value_quartile")
    )


def top_quartile_revenue_share(v: ValidTables) -> DataFrame:
    """Share of all giving per value segment, with the cumulative share from the top."""
    seg = giver_segments(v).groupBy("value_quartile").agg(F.sum("total").alias("_sum"))
    total = seg.agg(F.sum("_sum").alias("_all"))
    w = Window.orderBy("value_quartile").rowsBetween(Window.unboundedPreceding, 0)
    return (
        seg.crossJoin(F.broadcast(total))
        .withColumn("_cum", F.sum("_sum").over(w))
        .select(
            "value_quartile",
            _label("value_quartile").alias("segment_label"),
            money("_sum").alias("segment_total"),
            pct("_sum", "_all").alias("share_pct"),
            pct("_cum", "_all").alias("cumulative_share_pct"),
        )
        .orderBy("value_quartile")
    )


def multi_region_ambassadors(v: ValidTables) -> DataFrame:
    """Platinum givers whose gifts reach two or more regions."""
    platinum = giver_segments(v).where(F.col("value_quartile") == 1).select("donor_id")
    r = _regions_of_givers(v).where(F.col("regions_covered") >= 2).join(platinum, "donor_id", "left_semi")
    return _named(r, v).select(
        "donor_id",
        "donor_name",
        "donor_type",
        "regions_covered",
        F.array_join("_regions", ", ").alias("regions_list"),
        money("total").alias("lifetime_value"),
        F.col("num_donations").cast("long"),
    ).orderBy(F.desc("lifetime_value"), "donor_id")


def frequent_donors(v: ValidTables, k: int = 20) -> DataFrame:
    """The ``k`` givers with the most gifts per active year, dense-ranked.

    Ranking happens after the top-k cut: every distinct value above a member
    of the top k is held by a member, so the dense rank is exact.
    """
    act = per_donor_activity(v).withColumn(
        "avg_donations_per_year", ratio("num_donations", "years_active", 2).cast(MONEY)
    )
    best = top_k(act, [F.desc("avg_donations_per_year"), F.asc("donor_id")], k)
    w = Window.orderBy(F.desc("avg_donations_per_year"))
    return (
        F.broadcast(best)
        .join(v.donors, "donor_id")
        .withColumn("freq_rank", F.dense_rank().over(w).cast("int"))
        .select(
            "freq_rank",
            "donor_id",
            "donor_name",
            "donor_type",
            "avg_donations_per_year",
            money("total").alias("lifetime_value"),
            F.col("years_active").cast("long"),
        )
        .orderBy("freq_rank", "donor_id")
    )


def donor_360(v: ValidTables) -> DataFrame:
    """One profile per valid donor; non-givers keep NULL measures but get a tier.

    ``value_tier`` tiles all donors by lifetime value descending (NULL last),
    then donor_id.
    """
    reach = per_donor_region(v).groupBy("donor_id").agg(
        F.sum("num_assignments").alias("assignments_supported"),
        F.count("region").alias("regions_supported"),
        F.array_join(F.array_sort(F.collect_list("region")), ",").alias("supported_regions"),
    )
    gifts = per_donor(v).join(reach, "donor_id")
    prof = v.donors.join(gifts, "donor_id", "left")
    tiers = with_positions(prof, "total", "donor_id", descending=True)
    return tiers.select(
        "donor_id",
        "donor_name",
        "donor_type",
        F.col("num_donations").alias("total_donations"),
        money("total").alias("lifetime_value"),
        avg_money("total", "num_donations").alias("avg_donation"),
        F.col("first_date").alias("first_donation_date"),
        F.col("last_date").alias("last_donation_date"),
        F.datediff("last_date", "first_date").alias("tenure_days"),
        F.col("assignments_supported").cast("long"),
        money("largest").alias("largest_gift"),
        F.col("regions_supported").cast("long"),
        "supported_regions",
        tile_from_position("_pos", "_n", 4).alias("value_tier"),
    )


def donor_leaderboard(v: ValidTables) -> DataFrame:
    """Every giver ranked by total overall and within donor type, ties sharing a rank."""
    givers = per_donor(v).join(v.donors, "donor_id")
    overall = with_ranks(givers, "total").withColumnRenamed("_rank", "overall_rank").drop(
        "_dense_rank", "_n"
    )
    typed = with_ranks(overall, "total", ["donor_type"]).withColumnRenamed("_rank", "type_rank")
    return typed.select(
        "donor_id",
        "donor_name",
        "donor_type",
        money("total").alias("total_donated"),
        F.col("num_donations").alias("donations_made"),
        F.col("overall_rank").cast("int"),
        F.col("type_rank").cast("int"),
    )


def donor_year_over_year(v: ValidTables) -> DataFrame:
    """Each giver's yearly total against their previous active year.

    The window is partitioned by donor over one row per active year, so even
    the largest giver contributes only a few rows to it.
    """
    y = per_donor_year(v)
    w = Window.partitionBy("donor_id").orderBy("year")
    y = y.withColumn("prev_active_year", F.lag("year").over(w)).withColumn(
        "_prev", F.lag("total").over(w)
    )
    return y.select(
        "donor_id",
        F.col("year").cast("int").alias("donation_year"),
        F.col("n").alias("num_donations"),
        money("total").alias("year_total"),
        F.col("prev_active_year").cast("int"),
        money("_prev").alias("prev_year_total"),
        pct(F.col("total") - F.col("_prev"), "_prev").alias("change_pct"),
    )


def cohort_retention_matrix(v: ValidTables) -> DataFrame:
    """Givers by year of first gift and how many of each cohort give in later years."""
    y = per_donor_year(v)
    first = y.groupBy("donor_id").agg(F.min("year").alias("cohort_year"))
    cy = y.join(first, "donor_id")
    sizes = first.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = cy.groupBy("cohort_year", F.col("year").alias("activity_year")).agg(
        F.count(F.lit(1)).alias("active_donors"), F.sum("total").alias("_amt")
    )
    return (
        cells.join(sizes, "cohort_year")
        .select(
            F.col("cohort_year").cast("int"),
            F.col("activity_year").cast("int"),
            "cohort_size",
            "active_donors",
            pct("active_donors", "cohort_size").alias("retention_pct"),
            money("_amt").alias("amount"),
        )
        .orderBy("cohort_year", "activity_year")
    )


def region_donor_type_totals(v: ValidTables) -> DataFrame:
    """Giving cross-tabulated by assignment region and donor type."""
    per_giver = per_donor_region(v).join(v.donors.select("donor_id", "donor_type"), "donor_id")
    return (
        per_giver.groupBy("region", "donor_type")
        .agg(
            F.count(F.lit(1)).alias("num_donors"),
            F.sum("n").cast("long").alias("num_donations"),
            money(F.sum("total")).alias("total_amount"),
        )
        .orderBy("region", "donor_type")
    )


def donor_upgrade_paths(v: ValidTables) -> DataFrame:
    """Moves of givers between value segments from one calendar year to the next.

    Each year's givers are ordered by what they gave in it, then donor_id, and
    split into four segments of equal size, 1 being the highest.
    """
    years = with_positions(per_donor_year(v), "total", "donor_id", ["year"], descending=True)
    years = years.select("donor_id", "year", tile_from_position("_pos", "_n", 4).alias("to_segment"))
    in_time = Window.partitionBy("donor_id").orderBy("year")
    moves = years.select("*", F.lag("to_segment").over(in_time).alias("from_segment"), F.lag("year").over(in_time).alias("_before"))
    moves = moves.where(F.col("_before") == F.col("year") - 1)
    movement = (
        F.when(F.col("to_segment") < F.col("from_segment"), "up").when(F.col("to_segment") > F.col("from_segment"), "down").otherwise("same")
    )
    return moves.groupBy("from_segment", "to_segment").agg(F.count("*").alias("num_moves")).select(
        "from_segment", "to_segment", movement.alias("movement"), "num_moves"
    )


def region_year_retention(v: ValidTables) -> DataFrame:
    """Givers of each retention class per region and year, and what they gave there.

    A giver has one class, from all gifts, and counts in every region and year
    that got one of them. Gifts are reduced per giver, assignment and year first.
    """
    gifts = v.donations.groupBy("donor_id", "assignment_id", F.year("donation_date").alias("donation_year")).agg(F.sum("amount").alias("total"))
    gifts = gifts.join(v.assignments.select("assignment_id", "region"), "assignment_id")
    givers = gifts.groupBy("region", "donation_year", "donor_id").agg(F.sum("total").alias("total"))
    classes = givers.join(retention_classes(v).select("donor_id", "retention_status"), "donor_id")
    counts = classes.groupBy("region", "donation_year", "retention_status").agg(F.count("*").alias("num_donors"), F.sum("total").alias("total"))
    everyone = F.sum("num_donors").over(Window.partitionBy("region", "donation_year"))
    return counts.withColumn("_all", everyone).select(
        "region", "donation_year", "retention_status", "num_donors", money("total").alias("total_amount"), pct("num_donors", "_all").alias("pct_of_donors")
    )
