"""The relational operations the analyses are built from, one small query each.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame, so
each operation can be run and checked on its own: projections and
predicates, joins and subqueries, aggregates, windows, sorts and top-k,
union and the scalar functions. Operations about NULLs, repeated rows and
orphans read the tables as stored; the others read the valid rows (see
``plans.validate``), where keys are unique.

All of them are Spark built-ins, with two exceptions made for scale:
windows without a partition key and rankings over per-donor or
per-assignment rows go through ``operators.ranking`` so no single task
orders every row, and the exact percentile is found from per-value ranks
instead of gathering all values into one aggregation buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftgrid.functions import avg_money, money, pct
from giftgrid.functions.calendar import duration_days, month_key
from giftgrid.functions.tiles import tile_from_position
from giftgrid.operators.ranking import exact_percentile, top_k as first_rows, with_positions, with_ranks
from giftgrid.operators.running import with_running_frames
from giftgrid.operators.validation import absent_keys
from giftgrid.plans.stored import stored_valid_tables
from giftgrid.plans.validate import ValidTables
from giftgrid.sources.tables import RawTables, load_raw_tables, read_table

# Donor type labels and their short codes; any other spelling maps to NULL.
DONOR_TYPE_CODES = {"Individual": "IND", "Organization": "ORG", "Corporate": "CORP"}


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    return load_raw_tables(spark, tables_dir)


def _valid(spark: SparkSession, tables_dir: str) -> ValidTables:
    return stored_valid_tables(spark, tables_dir)


def _giver_totals(g: DataFrame) -> DataFrame:
    return g.groupBy("donor_id").agg(F.sum("amount").alias("total"), F.count("*").alias("gifts"))


def _raised(g: DataFrame) -> DataFrame:
    return g.groupBy("assignment_id").agg(F.sum("amount").alias("raised"), F.count("*").alias("gifts"))


# ---- scans ----------------------------------------------------------------------


def scan_table(spark, tables_dir):
    """The stored gifts read by name under their declared schema, aliased and selected by alias."""
    g = read_table(spark, tables_dir, "donations").alias("g")
    return g.select("g.*")


# ---- projections, filters and predicates -----------------------------------


def project(spark, tables_dir):
    """Every gift column, an alias of the amount and a literal label."""
    g = _raw(spark, tables_dir).donations
    return g.select("*", F.col("amount").alias("gift_amount"), F.lit("gift").alias("record_kind"))


def filter_compare(spark, tables_dir):
    """Assignments with a positive budget that end at least 30 days after they start.

    Compares with a literal, with another column and with an expression; a
    NULL comparison drops the row.
    """
    a = _raw(spark, tables_dir).assignments
    return a.where(
        (F.col("budget") > 0)
        & (F.col("end_date") >= F.col("start_date"))
        & (duration_days("end_date", "start_date") >= 30)
    )


def is_null(spark, tables_dir):
    """Per stored gift, which of its columns are missing."""
    g = _raw(spark, tables_dir).donations
    cols = ("donor_id", "amount", "donation_date", "assignment_id")
    return g.select("donation_id", *[F.col(c).isNull().alias(f"{c}_missing") for c in cols])


def conjunction(spark, tables_dir):
    """Large and recent gift: a three-valued AND (NULL unless one side is false)."""
    g = _raw(spark, tables_dir).donations
    large = F.col("amount") >= 100
    recent = F.col("donation_date") >= F.lit("2022-01-01").cast("date")
    return g.select("donation_id", (large & recent).alias("large_recent"))


def case_searched(spark, tables_dir):
    """Gift size band: the first true condition wins, else 'other' (NULL amounts too)."""
    g = _raw(spark, tables_dir).donations
    band = (
        F.when(F.col("amount") >= 1000, "major")
        .when(F.col("amount") >= 100, "mid")
        .when(F.col("amount") > 0, "small")
        .otherwise("other")
    )
    return g.select("donation_id", "amount", band.alias("gift_band"))


def case_simple(spark, tables_dir):
    """Donor type short code; a spelling with no code (or NULL) gives NULL."""
    d = _raw(spark, tables_dir).donors
    code = None
    for label, short in DONOR_TYPE_CODES.items():
        hit = F.col("donor_type") == label
        code = F.when(hit, short) if code is None else code.when(hit, short)
    return d.select("donor_id", "donor_type", code.alias("type_code"))


def cte_chain(spark, tables_dir):
    """Donors who gave more than the mean donor: totals, their mean, then the filter.

    Each step is a named DataFrame; ``total > mean`` is tested as
    ``total * donors > grand total`` so no rounded mean decides a row.
    """
    totals = _giver_totals(_valid(spark, tables_dir).donations)
    overall = totals.agg(F.sum("total").alias("grand"), F.count("*").alias("donors"))
    above = totals.crossJoin(F.broadcast(overall)).where(F.col("total") * F.col("donors") > F.col("grand"))
    return above.select("donor_id", money("total").alias("total_given"))


# ---- joins and subqueries ---------------------------------------------------


def inner_join(spark, tables_dir):
    """Each valid gift with its donor's name."""
    v = _valid(spark, tables_dir)
    return v.donations.join(v.donors, "donor_id").select("donation_id", "donor_id", "donor_name", "amount")


def multiway_join(spark, tables_dir):
    """Each valid gift with its donor and its assignment."""
    v = _valid(spark, tables_dir)
    return (
        v.donations.join(v.donors, "donor_id")
        .join(v.assignments, "assignment_id")
        .select("donation_id", "donor_name", "assignment_name", "region", "amount")
    )


def left_join(spark, tables_dir):
    """Every valid assignment with each of its gifts; one NULL-gift row if it has none.

    An outer join can't split an assignment with very many gifts between tasks,
    an inner one can. So assignments without gifts are added separately.
    """
    v = _valid(spark, tables_dir)
    named = v.assignments.select("assignment_id", "assignment_name")
    funded = v.donations.select("assignment_id", "donation_id", "amount").join(named, "assignment_id")
    others = named.join(v.donations.select("assignment_id").distinct(), "assignment_id", "left_anti")
    return funded.unionByName(others, allowMissingColumns=True).select("assignment_id", "assignment_name", "donation_id", "amount")


def cross_join(spark, tables_dir):
    """Each valid gift beside the one-row total and count of all gifts.

    The right side is a global aggregate, one row by construction, so it is
    broadcast.
    """
    g = _valid(spark, tables_dir).donations
    stats = g.agg(money(F.sum("amount")).alias("total_amount"), F.count("*").alias("gift_count"))
    return g.select("donation_id", "amount").crossJoin(F.broadcast(stats))


def anti_join(spark, tables_dir):
    """Stored gifts whose donor does not exist (a NULL donor never exists).

    The anti join runs over distinct donors, so a donor with very many gifts is
    one row of it; the gifts of those without a match are then picked out.
    """
    r = _raw(spark, tables_dir)
    absent = absent_keys(r.donations, "donor_id", r.donors, "donor_id").select("donor_id", F.lit(True).alias("_absent"))
    gifts = r.donations.join(absent, "donor_id", "left").where("_absent OR donor_id IS NULL")
    return gifts.select(*r.donations.columns)


def derived_table_join(spark, tables_dir):
    """Each valid assignment joined to the per-assignment totals of its gifts."""
    v = _valid(spark, tables_dir)
    return v.assignments.join(_raised(v.donations), "assignment_id", "left").select(
        "assignment_id", "budget", money("raised").alias("raised"), "gifts"
    )


def scalar_subquery(spark, tables_dir):
    """Whether each valid gift is above the mean gift, with the mean's parts as scalar subqueries."""
    g = _valid(spark, tables_dir).donations
    n = g.agg(F.count("*")).scalar()
    s = g.agg(F.sum("amount")).scalar()
    above = F.when(F.col("amount") * n > s, "above mean").otherwise("not above mean")
    return g.select("donation_id", "amount", above.alias("against_mean"))


# ---- aggregations -------------------------------------------------------------


def count_rows(spark, tables_dir):
    """Per stored assignment key: all rows, and rows with an amount and with a donor."""
    g = _raw(spark, tables_dir).donations
    return g.groupBy("assignment_id").agg(
        F.count("*").alias("row_count"), F.count("amount").alias("amount_count"), F.count("donor_id").alias("donor_count")
    )


def count_distinct(spark, tables_dir):
    """Per assignment: distinct donors and distinct years with valid gifts (exact)."""
    g = _valid(spark, tables_dir).donations
    return g.groupBy("assignment_id").agg(
        F.count_distinct("donor_id").alias("donors"),
        F.count_distinct(F.year("donation_date")).alias("active_years"),
    )


def sum_avg(spark, tables_dir):
    """Per stored donor key: total and mean amount, skipping NULLs (NULL when none)."""
    g = _raw(spark, tables_dir).donations
    return g.groupBy("donor_id").agg(
        money(F.sum("amount")).alias("total_amount"),
        avg_money(F.sum("amount"), F.count("amount")).alias("avg_amount"),
    )


def min_max(spark, tables_dir):
    """Per stored assignment key: smallest and largest amount, date and year."""
    g = _raw(spark, tables_dir).donations
    year = F.year("donation_date")
    return g.groupBy("assignment_id").agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min("donation_date").alias("first_date"),
        F.max("donation_date").alias("last_date"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )


def stddev_population(spark, tables_dir):
    """Per stored assignment key: population standard deviation of amounts, 2 decimals."""
    g = _raw(spark, tables_dir).donations
    return g.groupBy("assignment_id").agg(F.round(F.stddev_pop("amount"), 2).alias("stddev_amount"))


def ordered_string_agg(spark, tables_dir):
    """Per donor: the sorted distinct regions funded, joined by ', '.

    Pairs are made distinct first, so a donor's list holds at most one entry
    per region however many gifts the donor made.
    """
    v = _valid(spark, tables_dir)
    pairs = v.donations.select("donor_id", "assignment_id").distinct().join(v.assignments.select("assignment_id", "region"), "assignment_id")
    pairs = pairs.select("donor_id", "region").distinct()
    return pairs.groupBy("donor_id").agg(
        F.array_join(F.sort_array(F.collect_list("region")), ", ").alias("regions")
    )


def percentile_cont(spark, tables_dir):
    """The 25th percentile of valid gift amounts, interpolated linearly."""
    g = _valid(spark, tables_dir).donations
    return exact_percentile(g, "amount", 0.25)


def conditional_count(spark, tables_dir):
    """Per stored assignment key: gifts of 1000 or more and gifts without an amount."""
    g = _raw(spark, tables_dir).donations
    return g.groupBy("assignment_id").agg(
        F.count_if(F.col("amount") >= 1000).alias("large_gifts"),
        F.count_if(F.col("amount").isNull()).alias("missing_amounts"),
    )


def global_aggregate(spark, tables_dir):
    """One row over all stored gifts: rows, amounts, total and date range."""
    g = _raw(spark, tables_dir).donations
    return g.agg(
        F.count("*").alias("row_count"),
        F.count("amount").alias("amount_count"),
        money(F.sum("amount")).alias("total_amount"),
        F.min("donation_date").alias("first_date"),
        F.max("donation_date").alias("last_date"),
    )


def group_by(spark, tables_dir):
    """Valid gifts per assignment and year (a column and an expression)."""
    g = _valid(spark, tables_dir).donations
    return g.groupBy("assignment_id", F.year("donation_date").alias("donation_year")).agg(
        F.count("*").alias("gifts"), money(F.sum("amount")).alias("total_amount")
    )


def having(spark, tables_dir):
    """Donors with at least three valid gifts."""
    g = _valid(spark, tables_dir).donations
    per = g.groupBy("donor_id").agg(F.count("*").alias("gifts"), money(F.sum("amount")).alias("total_amount"))
    return per.where(F.col("gifts") >= 3)


def reaggregate(spark, tables_dir):
    """Per region and year: assignments funded, total raised and the largest assignment's total.

    Gifts are summed per assignment and year first, then the much smaller
    result is joined to regions and summed again.
    """
    v = _valid(spark, tables_dir)
    fine = v.donations.groupBy("assignment_id", F.year("donation_date").alias("donation_year")).agg(
        F.sum("amount").alias("raised")
    )
    fine = fine.join(v.assignments.select("assignment_id", "region"), "assignment_id")
    return fine.groupBy("region", "donation_year").agg(
        F.count("*").alias("assignments_funded"),
        money(F.sum("raised")).alias("total_raised"),
        money(F.max("raised")).alias("largest_assignment_total"),
    )


# ---- windows ------------------------------------------------------------------


def rank_global(spark, tables_dir):
    """Every donor ranked by total valid giving, ties sharing a rank."""
    totals = _giver_totals(_valid(spark, tables_dir).donations)
    ranked = with_ranks(totals, "total")
    return ranked.select("donor_id", money("total").alias("total_given"), F.col("_rank").alias("giving_rank"))


def rank_partitioned(spark, tables_dir):
    """Every funded assignment ranked by amount raised within its region."""
    v = _valid(spark, tables_dir)
    raised = _raised(v.donations).join(v.assignments.select("assignment_id", "region"), "assignment_id")
    ranked = with_ranks(raised, "raised", partition_cols=["region"])
    return ranked.select("region", "assignment_id", money("raised").alias("raised"), F.col("_rank").alias("region_rank"))


def dense_rank(spark, tables_dir):
    """Every donor ranked by number of valid gifts, without gaps after ties."""
    totals = _giver_totals(_valid(spark, tables_dir).donations)
    ranked = with_ranks(totals, "gifts")
    return ranked.select("donor_id", "gifts", F.col("_dense_rank").alias("gifts_rank"))


def ntile(spark, tables_dir):
    """Donor quartiles by total valid giving (ties split by donor id, earlier tiles larger)."""
    totals = _giver_totals(_valid(spark, tables_dir).donations)
    pos = with_positions(totals, "total", "donor_id")
    return pos.select("donor_id", money("total").alias("total_given"), tile_from_position("_pos", "_n", 4).alias("quartile"))


def lag(spark, tables_dir):
    """Valid giving per month beside the previous month's total.

    One row per calendar month, so the unpartitioned window orders a few
    hundred rows whatever the data volume.
    """
    g = _valid(spark, tables_dir).donations
    monthly = g.groupBy(month_key("donation_date").alias("month")).agg(F.sum("amount").alias("total"))
    w = Window.orderBy(F.col("month").asc_nulls_last())
    return monthly.select("month", money("total").alias("total_amount"), money(F.lag("total").over(w)).alias("prev_month_amount"))


def running_sum(spark, tables_dir):
    """Each donor's running total over gifts in date order (id breaks ties), row frame."""
    g = with_running_frames(_valid(spark, tables_dir).donations, "donor_id", "donation_date", "donation_id", "amount")
    return g.select("donation_id", "donor_id", "donation_date", "amount", money("running_sum").alias("running_total"))


def moving_average(spark, tables_dir):
    """Each donor's mean of the current and two preceding gifts, in date order."""
    g = with_running_frames(_valid(spark, tables_dir).donations, "donor_id", "donation_date", "donation_id", "amount")
    return g.select("donation_id", "donor_id", "donation_date", "amount", avg_money("frame_sum", "frame_count").alias("moving_avg"))


def share_of_total(spark, tables_dir):
    """Each funded assignment's share of its region's total raised, in percent.

    Region totals are aggregated and joined back rather than summed over a
    window, so a region with most of the assignments is not one task.
    """
    v = _valid(spark, tables_dir)
    raised = _raised(v.donations).join(v.assignments.select("assignment_id", "region"), "assignment_id")
    regions = raised.groupBy("region").agg(F.sum("raised").alias("region_total"))
    return raised.join(regions, "region").select(
        "region", "assignment_id", money("raised").alias("raised"), pct("raised", "region_total").alias("share_pct")
    )


def window_over_aggregate(spark, tables_dir):
    """Valid gifts per year and the change from the previous year (a window over an aggregate)."""
    g = _valid(spark, tables_dir).donations
    yearly = g.groupBy(F.year("donation_date").alias("donation_year")).agg(F.count("*").alias("gifts"))
    w = Window.orderBy(F.col("donation_year").asc_nulls_last())
    return yearly.select("donation_year", "gifts", (F.col("gifts") - F.lag("gifts").over(w)).alias("change"))


# ---- sorts, limits and top-k --------------------------------------------------

def _gift_order() -> list:
    """Largest amount first, then date and ids: a total order on distinct gift rows."""
    return [
        F.col("amount").desc_nulls_last(),
        F.col("donation_date").asc_nulls_last(),
        F.col("donation_id").asc_nulls_last(),
        F.col("donor_id").asc_nulls_last(),
        F.col("assignment_id").asc_nulls_last(),
    ]


def sort(spark, tables_dir):
    """All stored gifts, largest first, then by date and ids (a range-partitioned sort)."""
    return _raw(spark, tables_dir).donations.orderBy(*_gift_order())


def sort_by_aggregate(spark, tables_dir):
    """Regions with their gift counts, ordered by total raised, which is not returned."""
    v = _valid(spark, tables_dir)
    per = v.donations.join(v.assignments.select("assignment_id", "region"), "assignment_id")
    per = per.groupBy("region").agg(F.count("*").alias("gifts"), F.sum("amount").alias("_total"))
    return per.orderBy(F.col("_total").desc(), F.col("region").asc()).drop("_total")


def sort_nulls_last(spark, tables_dir):
    """Stored assignments by performance score, highest first and missing scores last."""
    a = _raw(spark, tables_dir).assignments
    return a.select("assignment_id", "assignment_name", "performance_score").orderBy(
        F.desc_nulls_last("performance_score"),
        F.asc_nulls_last("assignment_id"),
        F.asc_nulls_last("assignment_name"),
    )


def top_k(spark, tables_dir):
    """The ten largest stored gifts (each task keeps its own ten; one task merges them)."""
    return first_rows(_raw(spark, tables_dir).donations, _gift_order(), 10)


# ---- set operations -------------------------------------------------------------


def union_all(spark, tables_dir):
    """Donor keys from the donor table and from gifts, by position, duplicates kept."""
    r = _raw(spark, tables_dir)
    listed = r.donors.select("donor_id", F.lit("donors").alias("source"))
    giving = r.donations.select(F.col("donor_id").alias("giver"), F.lit("donations").alias("origin"))
    return listed.union(giving)


# ---- scalar functions -----------------------------------------------------------


def round_amounts(spark, tables_dir):
    """Amounts to 1 decimal and a 15% fee to 2 decimals, halves away from zero."""
    g = _raw(spark, tables_dir).donations
    return g.select(
        "donation_id",
        F.round("amount", 1).alias("amount_1dp"),
        F.round(F.col("amount") * F.lit(0.15).cast("decimal(3,2)"), 2).alias("fee_15pct"),
    )


def absolute_values(spark, tables_dir):
    """Budget size and distance of the score from 5, whatever their sign."""
    a = _raw(spark, tables_dir).assignments
    return a.select(
        "assignment_id",
        F.abs("budget").alias("budget_abs"),
        F.abs(F.col("performance_score") - 5).alias("score_distance"),
    )


def arithmetic(spark, tables_dir):
    """Subtraction, multiplication and non-integer division of amounts."""
    g = _raw(spark, tables_dir).donations
    return g.select(
        "donation_id",
        (F.col("amount") - 10).alias("less_fee"),
        (F.col("amount") * 2).alias("doubled"),
        (F.col("amount") / 4).alias("quarter"),
    )


def nullif_divide(spark, tables_dir):
    """Percent of budget raised per valid assignment; NULL for a zero budget."""
    v = _valid(spark, tables_dir)
    raised = _raised(v.donations)
    return v.assignments.join(raised, "assignment_id", "left").select(
        "assignment_id", "budget", pct(F.coalesce("raised", F.lit(0)), "budget").alias("funded_pct")
    )


def coalesce(spark, tables_dir):
    """Raised and gift count per valid assignment, 0 where it has no gifts."""
    v = _valid(spark, tables_dir)
    raised = _raised(v.donations)
    return v.assignments.join(raised, "assignment_id", "left").select(
        "assignment_id",
        money(F.coalesce("raised", F.lit(0))).alias("raised"),
        F.coalesce("gifts", F.lit(0)).alias("gifts"),
    )


def gift_year(spark, tables_dir):
    """Calendar year of each stored gift."""
    g = _raw(spark, tables_dir).donations
    return g.select("donation_id", F.year("donation_date").alias("donation_year"))


def gift_month(spark, tables_dir):
    """'yyyy-MM' month key of each stored gift."""
    g = _raw(spark, tables_dir).donations
    return g.select("donation_id", month_key("donation_date").alias("month"))


def assignment_durations(spark, tables_dir):
    """Signed days from start to end of each stored assignment."""
    a = _raw(spark, tables_dir).assignments
    return a.select("assignment_id", duration_days("end_date", "start_date").alias("duration_days"))
