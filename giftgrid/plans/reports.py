"""Batch publishing: typed tables, dashboard views and the full report run."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftgrid.plans import assignments as A
from giftgrid.plans import donors as D
from giftgrid.plans import findings, patterns
from giftgrid.plans import quality as Q
from giftgrid.plans import summaries as S
from giftgrid.plans import trends as T
from giftgrid.plans.measures import SHARED_SUMS
from giftgrid.plans.stored import input_version, stored_valid_tables
from giftgrid.plans.validate import ValidTables
from giftgrid.sources.catalog import (
    ensure_database,
    is_complete,
    read_saved,
    save_table,
)
from giftgrid.sources.schemas import ASSIGNMENTS, DONATIONS, DONORS, MEDALS_DECLARED
from giftgrid.sources.tables import RawTables, conform

TYPED_TABLES = {"donors": DONORS, "assignments": ASSIGNMENTS, "donations": DONATIONS}


def create_typed_tables(raw: RawTables) -> DataFrame:
    """Create the database and store the three tables under their declared types.

    Every input row is stored unchanged. Repeated runs overwrite, so each
    stored table always holds exactly its input's rows.
    """
    spark = raw.donors.sparkSession
    ensure_database(spark)
    tables = {"donors": raw.donors, "assignments": raw.assignments, "donations": raw.donations}
    rows = []
    for name, schema in TYPED_TABLES.items():
        stored = save_table(conform(tables[name], schema), name)
        rows.append((name, stored.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_medals(medals: DataFrame) -> DataFrame:
    """The medal table under its declared nine-column names and types, values unchanged."""
    return medals.select(
        *[
            F.col(src.name).cast(dst.dataType).alias(dst.name)
            for src, dst in zip(medals.schema.fields, MEDALS_DECLARED.fields)
        ]
    )


# Dashboard views and the analyses behind them.
DASHBOARD_VIEWS: dict[str, Callable[[ValidTables], DataFrame]] = {
    "vw_donor_leaderboard": D.donor_leaderboard,
    "vw_assignment_dashboard": A.assignment_dashboard,
    "vw_monthly_kpi": T.monthly_kpi,
}


def publish_dashboard_views(v: ValidTables) -> DataFrame:
    """Create or replace the three dashboard views and snapshot tables of them.

    A view is a lazy, session-scoped name for the analysis; the snapshot is a
    stored table in the database that any session or application can read.
    """
    spark = v.donations.sparkSession
    rows = []
    for name, analysis in DASHBOARD_VIEWS.items():
        snapshot = save_table(analysis(v), f"{name}_snapshot")
        analysis(v).createOrReplaceTempView(name)
        rows.append((name, snapshot.count()))
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


# Analyses of valid rows stored by the full report run, by report name.
VALID_ROW_REPORTS: dict[str, Callable[[ValidTables], DataFrame]] = {
    "overall_summary": S.overall_summary,
    "yearly_revenue": S.yearly_revenue,
    "donor_type_breakdown": S.donor_type_breakdown,
    "performance_bands": S.performance_bands,
    "regional_breakdown": S.regional_breakdown,
    "calendar_dimensions": S.calendar_dimensions,
    "enriched_gifts": S.enriched_gifts,
    "donors_with_gifts": S.donors_with_gifts,
    "seasonal_giving_profile": S.seasonal_giving_profile,
    "duration_correlation": S.duration_correlation,
    "top_donors": D.top_donors,
    "donor_running_totals": D.donor_running_totals,
    "cross_regional_donors": D.cross_regional_donors,
    "donor_retention": D.donor_retention,
    "lapsed_donor_reengagement": D.lapsed_donor_reengagement,
    "donor_value_segments": D.donor_value_segments,
    "top_quartile_revenue_share": D.top_quartile_revenue_share,
    "multi_region_ambassadors": D.multi_region_ambassadors,
    "frequent_donors": D.frequent_donors,
    "donor_360": D.donor_360,
    "donor_leaderboard": D.donor_leaderboard,
    "donor_year_over_year": D.donor_year_over_year,
    "cohort_retention_matrix": D.cohort_retention_matrix,
    "region_donor_type_totals": D.region_donor_type_totals,
    "donor_upgrade_paths": D.donor_upgrade_paths,
    "region_year_retention": D.region_year_retention,
    "top_assignments": A.top_assignments,
    "regional_pareto": A.regional_pareto,
    "underperforming_assignments": A.underperforming_assignments,
    "duration_effectiveness": A.duration_effectiveness,
    "assignment_dashboard": A.assignment_dashboard,
    "portfolio_workload": A.portfolio_workload,
    "monthly_growth": T.monthly_growth,
    "monthly_kpi": T.monthly_kpi,
    "monthly_growth_by_region": T.monthly_growth_by_region,
    "key_findings": findings.key_findings,
    "gift_size_distribution": patterns.gift_size_distribution,
    "giving_streaks": patterns.giving_streaks,
    "assignment_funding_gap": patterns.assignment_funding_gap,
}


#: Changes whenever a report's rows do, so that results of older code aren't taken for finished.
RESULTS_VERSION = "3"


def with_stored_sums(v: ValidTables, run: str) -> ValidTables:
    """``v`` with the sums that many reports start from, each computed and stored once per run."""
    spark = v.donations.sparkSession
    sums = {}
    for measure in SHARED_SUMS:
        name = measure.__name__
        table = f"{run}__sums_{name}"
        sums[name] = read_saved(spark, table) if is_complete(spark, table) else save_table(measure(v), table)
    return replace(v, sums=sums)


def run_all_reports(
    spark: SparkSession, raw: RawTables, tables_dir: str, parallelism: int = 4
) -> DataFrame:
    """Validate, then run every report and store each as its own table.

    Reports are stored per input snapshot (``run_<version>_<report>``). A
    report counts as done only when its table was committed completely, so a
    restarted run skips finished reports and redoes any that were cut short.
    Independent reports run as concurrent Spark jobs to keep the cluster busy.
    Sums of the gifts that many reports start from are computed once for all.
    """
    run = f"run_{RESULTS_VERSION}_{input_version(spark, tables_dir)}"
    valid = with_stored_sums(stored_valid_tables(spark, tables_dir), run)
    jobs: dict[str, Callable[[], DataFrame]] = {}
    for name, check in Q.QUALITY_CHECKS.items():
        jobs[name] = lambda check=check: check(raw)
    for name, analysis in VALID_ROW_REPORTS.items():
        jobs[name] = lambda analysis=analysis: analysis(valid)

    def produce(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, build = item
        table = f"{run}__{name}"
        if not is_complete(spark, table):
            save_table(build(), table)
        return name, read_saved(spark, table).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(produce, jobs.items()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")
