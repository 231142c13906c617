"""Assignment (project) analyses: top projects, Pareto shares, risk flags, durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftgrid.functions import MONEY, avg_money, money, pct, tile_from_position
from giftgrid.operators.ranking import exact_percentile, top_k, with_positions
from giftgrid.plans.measures import assignments_with_totals, per_assignment
from giftgrid.plans.validate import ValidTables


def coverage(total, budget) -> Column:
    """100 x raised / |budget|, 2 places; NULL for a NULL or zero budget."""
    b = F.col(budget) if isinstance(budget, str) else budget
    return pct(total, F.abs(b))


def top_assignments(v: ValidTables, k: int = 20) -> DataFrame:
    """The ``k`` assignments that raised the most, with coverage, region rank and quartile.

    All assignments are ordered by amount raised descending (unfunded last),
    then id. The top ``k`` are cut first; every assignment that raised
    strictly more than a member -- in its region too -- is itself a member,
    so ranks over the cut equal ranks over all rows. The quartile comes from
    the member's position and the count of all assignments.
    """
    a = assignments_with_totals(v)
    n = a.agg(F.count(F.lit(1)).alias("_n"))
    best = top_k(a, [F.desc_nulls_last("total_raised"), F.asc("assignment_id")], k)
    pos_w = Window.orderBy(F.desc_nulls_last("total_raised"), F.asc("assignment_id"))
    region_w = Window.partitionBy("region").orderBy(F.desc_nulls_last("total_raised"))
    out = (
        best.crossJoin(F.broadcast(n))
        .withColumn("_pos", F.row_number().over(pos_w))
        .withColumn("region_rank", F.rank().over(region_w).cast("int"))
    )
    return out.select(
        "assignment_id",
        "assignment_name",
        "region",
        "budget",
        money("total_raised").alias("total_raised"),
        coverage("total_raised", "budget").alias("budget_coverage_pct"),
        "performance_score",
        "num_donations",
        avg_money("total_raised", "num_donations").alias("avg_donation"),
        "region_rank",
        tile_from_position("_pos", "_n", 4).alias("quartile_raised"),
    ).orderBy(F.desc_nulls_last("total_raised"), "assignment_id")


def regional_pareto(v: ValidTables) -> DataFrame:
    """Each funded assignment's share and cumulative share of its region's total.

    The running sum per region uses the bucketed prefix operator, so a region
    (there are only a few) is not processed by a single task.
    """
    funded = v.assignments.join(per_assignment(v), "assignment_id").withColumn(
        "raised", money("total_raised")
    )
    pos = with_positions(funded, "raised", "assignment_id", ["region"], descending=True, measure="raised")
    return pos.select(
        "region",
        "assignment_id",
        "assignment_name",
        "raised",
        "performance_score",
        pct("raised", "_total").alias("pct_of_region"),
        pct("_cum", "_total").alias("cumulative_pct"),
    ).orderBy("region", F.desc("raised"), "assignment_id")


def assignments_with_risk_inputs(v: ValidTables) -> DataFrame:
    """Every valid assignment with total_raised as money, 0.00 when unfunded."""
    a = assignments_with_totals(v)
    return a.withColumn(
        "total_raised", F.coalesce(F.col("total_raised"), F.lit(0)).cast(MONEY)
    )


def underperforming_assignments(v: ValidTables, q: float = 0.25) -> DataFrame:
    """Assignments scoring under 5, flagged against the ``q`` percentile of amounts raised.

    The percentile is exact (linear interpolation) over all valid assignments,
    unfunded ones counting 0, and is taken before the score filter.
    """
    a = assignments_with_risk_inputs(v)
    threshold = exact_percentile(a, "total_raised", q).withColumnRenamed("percentile", "_threshold")
    flag = F.when(
        (F.col("performance_score") < 4) & (F.col("total_raised").cast("double") < F.col("_threshold")),
        F.lit("Critical Underperformer"),
    ).otherwise(F.lit("Watch List"))
    return (
        a.where(F.col("performance_score") < 5)
        .crossJoin(F.broadcast(threshold))
        .select(
            "assignment_id",
            "assignment_name",
            "region",
            "budget",
            "total_raised",
            "num_donations",
            "performance_score",
            coverage("total_raised", "budget").alias("coverage_ratio_pct"),
            flag.alias("risk_flag"),
        )
        .orderBy("performance_score", "total_raised", "assignment_id")
    )


# Duration buckets: label and inclusive upper bound in days (None = no bound).
DURATION_BUCKETS = (("0-30 days", 30), ("31-90 days", 90), ("91-180 days", 180), ("180+ days", None))


def duration_bucket(days) -> Column:
    d = F.col(days) if isinstance(days, str) else days
    expr = None
    for label, upper in DURATION_BUCKETS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(d <= upper, F.lit(label))
        else:
            expr = expr.when(d <= upper, F.lit(label))
    return expr


def duration_effectiveness(v: ValidTables) -> DataFrame:
    """Fundraising results per planned-duration bucket."""
    a = assignments_with_totals(v).withColumn(
        "_days", F.datediff("end_date", "start_date")
    )
    return (
        a.groupBy(duration_bucket("_days").alias("duration_bucket"))
        .agg(
            F.count(F.lit(1)).alias("num_assignments"),
            F.sum("total_raised").alias("_rsum"),
            F.count("total_raised").alias("_rn"),
            F.sum("num_donations").alias("_dsum"),
            F.sum("performance_score").alias("_psum"),
            F.count("performance_score").alias("_pn"),
            F.min("_days").alias("_shortest"),
        )
        .select(
            "duration_bucket",
            "num_assignments",
            avg_money("_rsum", "_rn").alias("avg_raised"),
            F.round(
                F.try_divide(F.col("_dsum").cast("decimal(22,2)"), F.col("num_assignments").cast("decimal(22,2)")),
                1,
            )
            .cast("double")
            .alias("avg_donations"),
            avg_money("_psum", "_pn").alias("avg_performance"),
            money("_rsum").alias("total_raised"),
            "_shortest",
        )
        .orderBy("_shortest")
        .drop("_shortest")
    )


def assignment_dashboard(v: ValidTables) -> DataFrame:
    """Every valid assignment with duration, amount raised, gift count and coverage."""
    a = assignments_with_risk_inputs(v)
    return a.select(
        "assignment_id",
        "assignment_name",
        "region",
        "start_date",
        "end_date",
        F.datediff("end_date", "start_date").alias("duration_days"),
        "budget",
        "performance_score",
        "total_raised",
        "num_donations",
        coverage("total_raised", "budget").alias("budget_coverage_pct"),
    )


def portfolio_workload(v: ValidTables) -> DataFrame:
    """Assignments that run in each region and month, their budget, and the busiest day.

    Starts and ends are counted per region and day and added up over time, so
    no task holds the assignments of a region.
    """
    a = v.assignments.where("start_date <= end_date")
    month = F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    months = a.select("region", month, F.abs("budget").alias("budget")).groupBy("region", "month").agg(
        F.count("*").alias("num_running"), F.coalesce(F.sum("budget"), F.lit(0)).cast("decimal(25,2)").alias("running_budget")
    )
    changes = a.select("region", F.col("start_date").alias("day"), F.lit(1).alias("n")).unionByName(
        a.select("region", F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("n"))
    )
    # The count changes on few days; each month's first day carries it over.
    days = changes.groupBy("region", "day").agg(F.sum("n").alias("n")).unionByName(months.select("region", F.col("month").alias("day"), F.lit(0).alias("n")))
    days = days.groupBy("region", "day").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    busiest = F.max(F.struct("running", (-F.unix_date("day")).alias("_back"), "day"))
    peaks = days.select("region", "day", F.sum("n").over(so_far).alias("running")).groupBy("region", F.trunc("day", "month").alias("month")).agg(busiest.alias("peak"))
    return months.join(peaks, ["region", "month"]).select(
        "region",
        F.date_format("month", "yyyy-MM").alias("month"),
        "num_running",
        "running_budget",
        F.col("peak.running").alias("peak_running"),
        F.col("peak.day").alias("peak_date"),
    )
