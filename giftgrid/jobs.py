"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the stored tables as ``<name>.parquet``. Analyses of
giving read the valid rows of the three tables (see ``plans.validate``);
quality checks read the tables as stored. Jobs whose purpose is to store
data (validation, typed tables, merges, reports, views) write their tables
under the storage root of ``sources.catalog`` and return a summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftgrid.operators.materialize import store_rows
from giftgrid.plans import assignments as A
from giftgrid.plans import donors as D
from giftgrid.plans import contacts as C
from giftgrid.plans import findings, patterns
from giftgrid.plans import quality as Q
from giftgrid.plans import summaries as S
from giftgrid.plans import trends as T
from giftgrid.plans.stored import stored_valid_tables
from giftgrid.plans.validate import ValidTables, validate
from giftgrid.sources.catalog import save_table
from giftgrid.sources.tables import load_raw_tables, read_table


def _valid(spark: SparkSession, tables_dir: str) -> ValidTables:
    return stored_valid_tables(spark, tables_dir)


# ---- validation ---------------------------------------------------------------


def validate_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store accepted and rejected rows per table; return rejections per key and reason."""
    result = validate(load_raw_tables(spark, tables_dir), keep=store_rows)
    save_table(result.valid.donors, "valid_donors")
    save_table(result.valid.assignments, "valid_assignments")
    save_table(result.valid.donations, "valid_donations")
    for name, df in result.rejected.items():
        save_table(df, f"rejected_{name}")
    return save_table(result.report, "validation_report")


# ---- quality checks on stored tables ------------------------------------------


def null_audit(spark, tables_dir):
    return Q.null_audit(load_raw_tables(spark, tables_dir))


def duplicate_keys(spark, tables_dir):
    return Q.duplicate_keys(load_raw_tables(spark, tables_dir))


def negative_budgets(spark, tables_dir):
    return Q.negative_budgets(load_raw_tables(spark, tables_dir))


def inverted_date_ranges(spark, tables_dir):
    return Q.inverted_date_ranges(load_raw_tables(spark, tables_dir))


def amount_outliers(spark, tables_dir):
    return Q.amount_outliers(load_raw_tables(spark, tables_dir))


def orphan_references(spark, tables_dir):
    return Q.orphan_references(load_raw_tables(spark, tables_dir))


def donor_type_frequencies(spark, tables_dir):
    return Q.donor_type_frequencies(load_raw_tables(spark, tables_dir))


def standardise_donor_type(spark, tables_dir):
    """Store the standardised donor table and return it."""
    out = Q.standardise_donor_type(read_table(spark, tables_dir, "donors"))
    return save_table(out, "donors_standardised")


def quality_audit_report(spark, tables_dir):
    """Run the seven checks, store each result, return finding counts per check."""
    raw = load_raw_tables(spark, tables_dir)
    rows = []
    for name, check in Q.QUALITY_CHECKS.items():
        stored = save_table(check(raw), f"quality_{name}")
        rows.append((name, stored.count()))
    return spark.createDataFrame(rows, "check_name string, finding_rows bigint")


# ---- summaries ----------------------------------------------------------------


def overall_summary(spark, tables_dir):
    return S.overall_summary(_valid(spark, tables_dir))


def yearly_revenue(spark, tables_dir):
    return S.yearly_revenue(_valid(spark, tables_dir))


def donor_type_breakdown(spark, tables_dir):
    return S.donor_type_breakdown(_valid(spark, tables_dir))


def performance_bands(spark, tables_dir):
    return S.performance_bands(_valid(spark, tables_dir))


def regional_breakdown(spark, tables_dir):
    return S.regional_breakdown(_valid(spark, tables_dir))


def calendar_dimensions(spark, tables_dir):
    return S.calendar_dimensions(_valid(spark, tables_dir))


def enriched_gifts(spark, tables_dir):
    return S.enriched_gifts(_valid(spark, tables_dir))


def donors_with_gifts(spark, tables_dir):
    return S.donors_with_gifts(_valid(spark, tables_dir))


def seasonal_giving_profile(spark, tables_dir):
    return S.seasonal_giving_profile(_valid(spark, tables_dir))


def duration_correlation(spark, tables_dir):
    return S.duration_correlation(_valid(spark, tables_dir))


def key_findings(spark, tables_dir):
    return findings.key_findings(_valid(spark, tables_dir))


# ---- donors -------------------------------------------------------------------


def top_donors(spark, tables_dir):
    return D.top_donors(_valid(spark, tables_dir))


def donor_running_totals(spark, tables_dir):
    return D.donor_running_totals(_valid(spark, tables_dir))


def cross_regional_donors(spark, tables_dir):
    return D.cross_regional_donors(_valid(spark, tables_dir))


def donor_retention(spark, tables_dir):
    return D.donor_retention(_valid(spark, tables_dir))


def lapsed_donor_reengagement(spark, tables_dir):
    return D.lapsed_donor_reengagement(_valid(spark, tables_dir))


def donor_value_segments(spark, tables_dir):
    return D.donor_value_segments(_valid(spark, tables_dir))


def top_quartile_revenue_share(spark, tables_dir):
    return D.top_quartile_revenue_share(_valid(spark, tables_dir))


def multi_region_ambassadors(spark, tables_dir):
    return D.multi_region_ambassadors(_valid(spark, tables_dir))


def frequent_donors(spark, tables_dir):
    return D.frequent_donors(_valid(spark, tables_dir))


def donor_360(spark, tables_dir):
    return D.donor_360(_valid(spark, tables_dir))


def donor_leaderboard(spark, tables_dir):
    return D.donor_leaderboard(_valid(spark, tables_dir))


def donor_year_over_year(spark, tables_dir):
    return D.donor_year_over_year(_valid(spark, tables_dir))


def cohort_retention_matrix(spark, tables_dir):
    return D.cohort_retention_matrix(_valid(spark, tables_dir))


def region_donor_type_totals(spark, tables_dir):
    return D.region_donor_type_totals(_valid(spark, tables_dir))


# ---- assignments ----------------------------------------------------------------


def top_assignments(spark, tables_dir):
    return A.top_assignments(_valid(spark, tables_dir))


def regional_pareto(spark, tables_dir):
    return A.regional_pareto(_valid(spark, tables_dir))


def underperforming_assignments(spark, tables_dir):
    return A.underperforming_assignments(_valid(spark, tables_dir))


def duration_effectiveness(spark, tables_dir):
    return A.duration_effectiveness(_valid(spark, tables_dir))


def assignment_dashboard(spark, tables_dir):
    return A.assignment_dashboard(_valid(spark, tables_dir))


# ---- monthly trends -----------------------------------------------------------


def monthly_growth(spark, tables_dir):
    return T.monthly_growth(_valid(spark, tables_dir))


def monthly_kpi(spark, tables_dir):
    return T.monthly_kpi(_valid(spark, tables_dir))


def monthly_growth_by_region(spark, tables_dir):
    return T.monthly_growth_by_region(_valid(spark, tables_dir))


# ---- landing deliveries -------------------------------------------------------


def _parsed(spark, tables_dir):
    from giftgrid.sources.landing import parse_landing_lines

    return parse_landing_lines(read_table(spark, tables_dir, "landing_lines"))


def load_landing_files(spark, tables_dir):
    """Store typed records per target table and the quarantine; return every parsed line."""
    from giftgrid.sources.landing import quarantined, typed_records

    parsed = save_table(_parsed(spark, tables_dir), "landing_parsed")
    for table in ("donors", "assignments", "donations"):
        save_table(typed_records(parsed, table), f"landing_{table}")
    save_table(quarantined(parsed), "landing_quarantine")
    return parsed


def duplicate_deliveries(spark, tables_dir):
    from giftgrid.plans.landing import duplicate_deliveries as dup

    return dup(read_table(spark, tables_dir, "landing_lines"))


def merge_landing_donations(spark, tables_dir):
    from giftgrid.plans.landing import merge_donations

    merged = merge_donations(read_table(spark, tables_dir, "donations"), _parsed(spark, tables_dir))
    return save_table(merged, "merged_donations")


def merge_landing_donors(spark, tables_dir):
    from giftgrid.plans.landing import merge_donors

    merged = merge_donors(read_table(spark, tables_dir, "donors"), _parsed(spark, tables_dir))
    return save_table(merged, "merged_donors")


def merge_landing_assignments(spark, tables_dir):
    from giftgrid.plans.landing import merge_assignments

    merged = merge_assignments(read_table(spark, tables_dir, "assignments"), _parsed(spark, tables_dir))
    return save_table(merged, "merged_assignments")


# ---- publishing -----------------------------------------------------------------


def create_typed_tables(spark, tables_dir):
    from giftgrid.plans.reports import create_typed_tables as create

    return create(load_raw_tables(spark, tables_dir))


def load_medals(spark, tables_dir):
    """Store the medal table under its declared schema and return it."""
    from giftgrid.plans.reports import load_medals as typed

    return save_table(typed(read_table(spark, tables_dir, "medals")), "medals")


def publish_dashboard_views(spark, tables_dir):
    from giftgrid.plans.reports import publish_dashboard_views as publish

    return publish(_valid(spark, tables_dir))


def run_all_reports(spark, tables_dir):
    from giftgrid.plans.reports import run_all_reports as run

    return run(spark, load_raw_tables(spark, tables_dir), tables_dir)


# ---- sketches -----------------------------------------------------------------


def approx_unique_donors_monthly(spark, tables_dir):
    from giftgrid.plans.approx import approx_unique_donors_monthly as f

    return f(_valid(spark, tables_dir))


def approx_risk_threshold(spark, tables_dir):
    from giftgrid.plans.approx import approx_risk_threshold as f

    return f(_valid(spark, tables_dir))


def approx_donor_value_tiers(spark, tables_dir):
    from giftgrid.plans.approx import approx_donor_value_tiers as f

    return f(_valid(spark, tables_dir))


def approx_top_donors(spark, tables_dir):
    from giftgrid.plans.approx import approx_top_donors as f

    return f(_valid(spark, tables_dir))


# ---- models -------------------------------------------------------------------


def donor_lapse_model(spark, tables_dir):
    """Train on earlier years, store the model, store and return per-donor scores."""
    from giftgrid.plans.models import score_lapse, train_lapse_model
    from giftgrid.sources.catalog import table_path

    valid = _valid(spark, tables_dir)
    model = train_lapse_model(valid)
    model.write().overwrite().save(table_path(spark, "donor_lapse_model"))
    return save_table(score_lapse(model, valid), "donor_lapse_scores")


def monthly_revenue_forecast(spark, tables_dir):
    from giftgrid.plans.models import monthly_revenue_forecast as f

    return f(_valid(spark, tables_dir))


def donor_rfm_clusters(spark, tables_dir):
    from giftgrid.plans.models import donor_rfm_clusters as f

    return f(_valid(spark, tables_dir))


# ---- streaming ------------------------------------------------------------------


def _landing_source(tables_dir):
    return f"{tables_dir.rstrip('/')}/landing_lines.parquet"


def stream_ingest_landing(spark, tables_dir):
    """Drain the landing stream (resuming from its checkpoint) and return ingested lines."""
    from giftgrid.streaming import landing_stream as L

    source = _landing_source(tables_dir)
    # Progress saved under "ingest_landing_ranges" doesn't know when lines were received.
    paths = L.stream_paths(spark, "ingest_landing_times", source)
    L.ingest_landing(spark, source, paths)
    return L.ingested(spark, paths)


def stream_monthly_kpi(spark, tables_dir):
    from giftgrid.streaming import landing_stream as L

    source = _landing_source(tables_dir)
    # Progress saved under "monthly_kpi" has a state for each gift.
    paths = L.stream_paths(spark, "monthly_kpi_ranges", source)
    L.monthly_kpi_stream(spark, source, paths)
    return L.monthly_kpi_result(spark, paths)


def stream_donor_running_totals(spark, tables_dir):
    from giftgrid.streaming import landing_stream as L

    source = _landing_source(tables_dir)
    # Progress saved under "donor_totals" has a state for each gift.
    paths = L.stream_paths(spark, "donor_totals_ranges", source)
    L.donor_totals_stream(spark, source, paths)
    return L.donor_totals_result(spark, paths)


def stream_late_gift_cutoff(spark, tables_dir):
    from giftgrid.streaming import landing_stream as L

    source = _landing_source(tables_dir)
    paths = L.stream_paths(spark, "late_gift_first_records", source)
    L.late_cutoff_stream(spark, source, paths)
    return L.late_cutoff_result(spark, paths)


# ---- patterns of giving, medals -----------------------------------------------


def gift_size_distribution(spark, tables_dir):
    return patterns.gift_size_distribution(_valid(spark, tables_dir))


def giving_streaks(spark, tables_dir):
    return patterns.giving_streaks(_valid(spark, tables_dir))


def assignment_funding_gap(spark, tables_dir):
    return patterns.assignment_funding_gap(_valid(spark, tables_dir))


def medal_standings(spark, tables_dir):
    return patterns.medal_standings(read_table(spark, tables_dir, "medals"))


# ---- contacts with donors -----------------------------------------------------


def campaign_attribution(spark, tables_dir):
    return C.campaign_attribution(_valid(spark, tables_dir), read_table(spark, tables_dir, "contacts"))


def time_to_first_gift(spark, tables_dir):
    return C.time_to_first_gift(_valid(spark, tables_dir), read_table(spark, tables_dir, "contacts"))


def appeal_uplift(spark, tables_dir):
    return C.appeal_uplift(_valid(spark, tables_dir), read_table(spark, tables_dir, "contacts"))


# ---- more on donors, assignments and deliveries ----------------------------------


def donor_upgrade_paths(spark, tables_dir):
    return D.donor_upgrade_paths(_valid(spark, tables_dir))


def region_year_retention(spark, tables_dir):
    return D.region_year_retention(_valid(spark, tables_dir))


def portfolio_workload(spark, tables_dir):
    return A.portfolio_workload(_valid(spark, tables_dir))


def assignment_history(spark, tables_dir):
    """Store every version of each assignment's record and return them."""
    from giftgrid.plans.landing import assignment_history as history

    return save_table(history(read_table(spark, tables_dir, "assignments"), _parsed(spark, tables_dir)), "assignment_history")


def refresh_warehouse(spark, tables_dir):
    """Apply all deliveries, publish the warehouse as one release, and return how each month was restated."""
    from giftgrid.plans.warehouse import refresh_warehouse as refresh

    lines = read_table(spark, tables_dir, "landing_lines")
    return refresh(load_raw_tables(spark, tables_dir), _valid(spark, tables_dir).donations, lines)


def delivery_reconciliation(spark, tables_dir):
    from giftgrid.plans.landing import delivery_reconciliation as f

    return f(read_table(spark, tables_dir, "landing_lines"))


def gift_reporting_lag(spark, tables_dir):
    from giftgrid.plans.landing import gift_reporting_lag as f

    return f(_parsed(spark, tables_dir))
