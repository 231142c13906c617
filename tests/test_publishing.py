"""Jobs that store tables store the right rows, once."""

from __future__ import annotations

import re

import pytest

from giftgrid import jobs, relational
from giftgrid.plans.reports import DASHBOARD_VIEWS, RESULTS_VERSION, VALID_ROW_REPORTS, with_stored_sums
from giftgrid.plans.sql import REFERENCE_SQL
from giftgrid.plans.stored import input_version
from giftgrid.sources.catalog import database, latest_version, read_saved
from giftgrid.sources.tables import load_raw_tables, read_table
from tests.conftest import tables
from tests.test_validation_and_storage import SPLIT_SOON


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_typed_tables_and_medals(spark, fresh_output, scale):
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in jobs.create_typed_tables(spark, tables(scale)).collect()}
        raw = load_raw_tables(spark, tables(scale))
        for name in ("donors", "assignments", "donations"):
            stored = spark.table(f"{database(spark)}.{name}")
            assert rows(stored) == rows(getattr(raw, name)) and counts[name] == stored.count()
    medals = jobs.load_medals(spark, tables(scale))
    assert medals.columns == ["Year", "City", "Sport", "Discipline", "Athlete", "Country", "Gender", "Event", "Medal"]
    source = read_table(spark, tables(scale), "medals")
    assert rows(medals) == rows(source.select(*medals.columns)) == rows(spark.table(f"{database(spark)}.medals"))


def test_dashboard_views(spark, fresh_output):
    counts = {r.view_name: r.row_count for r in jobs.publish_dashboard_views(spark, tables("sf0.001")).collect()}
    valid = jobs._valid(spark, tables("sf0.001"))
    for name, analysis in DASHBOARD_VIEWS.items():
        want = rows(analysis(valid))
        assert rows(spark.table(name)) == rows(spark.table(f"{database(spark)}.{name}_snapshot")) == want
        assert counts[name] == len(want)


def test_reports_are_complete_and_stored_once(spark, fresh_output):
    # Analyses of valid rows, by the tables their reference statement reads.
    analyses = {
        name for name, sql in REFERENCE_SQL.items()
        if "v_donations" in sql and not re.search("contacts|landing_lines|d_reasons", sql)
    }
    assert analyses <= set(VALID_ROW_REPORTS)
    first = jobs.run_all_reports(spark, tables("sf0.001")).collect()
    counts = {r.report_name: r.row_count for r in first}
    assert set(VALID_ROW_REPORTS) <= set(counts)
    run = f"run_{RESULTS_VERSION}_{input_version(spark, tables('sf0.001'))}"
    valid = jobs._valid(spark, tables("sf0.001"))
    for name in ("top_donors", "donor_running_totals", "giving_streaks", "portfolio_workload"):
        assert rows(read_saved(spark, f"{run}__{name}")) == rows(VALID_ROW_REPORTS[name](valid))
    versions = {name: latest_version(spark, f"{run}__{name}") for name in counts}
    assert jobs.run_all_reports(spark, tables("sf0.001")).collect() == first
    assert {name: latest_version(spark, f"{run}__{name}") for name in counts} == versions


def test_reports_share_stored_sums(spark, fresh_output):
    valid = jobs._valid(spark, tables("sf0.001"))
    shared = with_stored_sums(valid, "run_test")
    gifts = set(valid.donations.inputFiles())
    for name in ("assignment_dashboard", "frequent_donors", "donor_year_over_year", "region_donor_type_totals"):
        alone, together = VALID_ROW_REPORTS[name](valid), VALID_ROW_REPORTS[name](shared)
        assert gifts <= set(alone.inputFiles()) and not gifts & set(together.inputFiles())
        assert rows(together) == rows(alone)
    again = with_stored_sums(valid, "run_test")
    assert all(again.sums[name].inputFiles() == df.inputFiles() for name, df in shared.sums.items())


def test_an_input_is_validated_once(spark, fresh_output):
    jobs.overall_summary(spark, tables("sf0.001"))
    plan = jobs.overall_summary(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "_versions" not in plan and "Window" not in plan


@pytest.mark.parametrize("job", ["enriched_gifts", "inner_join", "left_join", "multiway_join"])
def test_hot_donors_and_assignments_are_split(spark, fresh_output, job):
    # Valid rows are stored anew, in many files: Spark can't split a key that one task has read.
    # One assignment has 2 percent of all gifts, several times an even share of 100 partitions.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for key, value in (SPLIT_SOON | {"spark.sql.shuffle.partitions": "100"}).items():
        spark.conf.set(key, value)
    try:
        df = getattr(jobs, job, None) or getattr(relational, job)
        df = df(spark, tables("sf0.01"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in SPLIT_SOON:
            spark.conf.unset(key)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert "skew=true" in plan
