"""Each relational building block returns the same rows as its DuckDB statement.

Run on the 0.01 tables and on the odd copy, whose NULLs, repeated rows and
repeated keys reach the operations that read the tables as stored.
"""

from __future__ import annotations

import pytest

from giftgrid import relational as R
from giftgrid.plans.sql.relational import ORDERED_RESULTS, RELATIONAL_SQL
from tests.compare import assert_same, duck
from tests.conftest import tables

QUERIES = {
    "scan_table": R.scan_table,
    "project": R.project,
    "filter_compare": R.filter_compare,
    "is_null": R.is_null,
    "conjunction": R.conjunction,
    "case_searched": R.case_searched,
    "case_simple": R.case_simple,
    "cte_chain": R.cte_chain,
    "inner_join": R.inner_join,
    "multiway_join": R.multiway_join,
    "left_join": R.left_join,
    "cross_join": R.cross_join,
    "anti_join": R.anti_join,
    "derived_table_join": R.derived_table_join,
    "scalar_subquery": R.scalar_subquery,
    "count_rows": R.count_rows,
    "count_distinct": R.count_distinct,
    "sum_avg": R.sum_avg,
    "min_max": R.min_max,
    "stddev_population": R.stddev_population,
    "ordered_string_agg": R.ordered_string_agg,
    "percentile_cont": R.percentile_cont,
    "conditional_count": R.conditional_count,
    "global_aggregate": R.global_aggregate,
    "group_by": R.group_by,
    "having": R.having,
    "reaggregate": R.reaggregate,
    "rank_global": R.rank_global,
    "rank_partitioned": R.rank_partitioned,
    "dense_rank": R.dense_rank,
    "ntile": R.ntile,
    "lag": R.lag,
    "running_sum": R.running_sum,
    "moving_average": R.moving_average,
    "share_of_total": R.share_of_total,
    "window_over_aggregate": R.window_over_aggregate,
    "sort": R.sort,
    "sort_by_aggregate": R.sort_by_aggregate,
    "sort_nulls_last": R.sort_nulls_last,
    "top_k": R.top_k,
    "union_all": R.union_all,
    "round": R.round_amounts,
    "abs": R.absolute_values,
    "arithmetic": R.arithmetic,
    "nullif_divide": R.nullif_divide,
    "coalesce": R.coalesce,
    "year": R.gift_year,
    "month_key": R.gift_month,
    "datediff": R.assignment_durations,
}


def test_every_statement_has_a_query():
    assert set(QUERIES) == set(RELATIONAL_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RELATIONAL_SQL))
def test_matches_reference(spark, name, scale):
    tables_dir = tables(scale)
    df = QUERIES[name](spark, tables_dir)
    assert_same(df, duck(tables_dir), RELATIONAL_SQL[name], ordered=name in ORDERED_RESULTS)
