"""DuckDB statements for the relational building blocks in ``giftgrid.relational``.

Raw statements read the stored tables; the others read the valid rows
(``v_donors``, ``v_assignments``, ``v_donations``) defined with the analyses.
"""

from __future__ import annotations

from giftgrid.plans.sql.statements import _avg_money, _money, _pct, _with

_GIFT_ORDER = (
    "amount DESC NULLS LAST, donation_date ASC NULLS LAST, donation_id ASC NULLS LAST, "
    "donor_id ASC NULLS LAST, assignment_id ASC NULLS LAST"
)
_GIVERS = "givers AS (SELECT donor_id, sum(amount) AS total, count(*) AS gifts FROM v_donations GROUP BY donor_id)"
_RAISED = """raised AS (
  SELECT assignment_id, region, sum(amount) AS raised, count(*) AS gifts
  FROM v_donations JOIN v_assignments USING (assignment_id) GROUP BY assignment_id, region)"""

SCAN_TABLE_SQL = "SELECT g.* FROM donations AS g"

PROJECT_SQL = "SELECT *, amount AS gift_amount, 'gift' AS record_kind FROM donations"

FILTER_COMPARE_SQL = """
SELECT * FROM assignments
WHERE budget > 0 AND end_date >= start_date AND date_diff('day', start_date, end_date) >= 30"""

IS_NULL_SQL = """
SELECT donation_id, donor_id IS NULL AS donor_id_missing, amount IS NULL AS amount_missing,
       donation_date IS NULL AS donation_date_missing, assignment_id IS NULL AS assignment_id_missing
FROM donations"""

CONJUNCTION_SQL = """
SELECT donation_id, (amount >= 100) AND (donation_date >= DATE '2022-01-01') AS large_recent FROM donations"""

CASE_SEARCHED_SQL = """
SELECT donation_id, amount,
       CASE WHEN amount >= 1000 THEN 'major' WHEN amount >= 100 THEN 'mid' WHEN amount > 0 THEN 'small'
            ELSE 'other' END AS gift_band
FROM donations"""

CASE_SIMPLE_SQL = """
SELECT donor_id, donor_type,
       CASE donor_type WHEN 'Individual' THEN 'IND' WHEN 'Organization' THEN 'ORG' WHEN 'Corporate' THEN 'CORP'
       END AS type_code
FROM donors"""

CTE_CHAIN_SQL = _with(f"""
SELECT donor_id, {_money('total')} AS total_given FROM givers, overall WHERE total * donors > grand""",
    _GIVERS, "overall AS (SELECT sum(total) AS grand, count(*) AS donors FROM givers)")

INNER_JOIN_SQL = _with("""
SELECT donation_id, donor_id, donor_name, amount FROM v_donations JOIN v_donors USING (donor_id)""")

MULTIWAY_JOIN_SQL = _with("""
SELECT donation_id, donor_name, assignment_name, region, amount
FROM v_donations JOIN v_donors USING (donor_id) JOIN v_assignments USING (assignment_id)""")

LEFT_JOIN_SQL = _with("""
SELECT a.assignment_id, a.assignment_name, g.donation_id, g.amount
FROM v_assignments a LEFT JOIN v_donations g ON g.assignment_id = a.assignment_id""")

CROSS_JOIN_SQL = _with(f"""
SELECT donation_id, amount, s.total_amount, s.gift_count
FROM v_donations CROSS JOIN (SELECT {_money('sum(amount)')} AS total_amount, count(*) AS gift_count
                             FROM v_donations) s""")

ANTI_JOIN_SQL = """
SELECT * FROM donations g WHERE NOT EXISTS (SELECT 1 FROM donors d WHERE d.donor_id = g.donor_id)"""

DERIVED_TABLE_JOIN_SQL = _with(f"""
SELECT a.assignment_id, a.budget, {_money('t.raised')} AS raised, t.gifts
FROM v_assignments a LEFT JOIN (SELECT assignment_id, sum(amount) AS raised, count(*) AS gifts
                                FROM v_donations GROUP BY assignment_id) t ON t.assignment_id = a.assignment_id""")

SCALAR_SUBQUERY_SQL = _with("""
SELECT donation_id, amount,
       CASE WHEN amount * (SELECT count(*) FROM v_donations) > (SELECT sum(amount) FROM v_donations)
            THEN 'above mean' ELSE 'not above mean' END AS against_mean
FROM v_donations""")

COUNT_ROWS_SQL = """
SELECT assignment_id, count(*) AS row_count, count(amount) AS amount_count, count(donor_id) AS donor_count
FROM donations GROUP BY assignment_id"""

COUNT_DISTINCT_SQL = _with("""
SELECT assignment_id, count(DISTINCT donor_id) AS donors, count(DISTINCT year(donation_date)) AS active_years
FROM v_donations GROUP BY assignment_id""")

SUM_AVG_SQL = f"""
SELECT donor_id, {_money('sum(amount)')} AS total_amount, {_avg_money('sum(amount)', 'count(amount)')} AS avg_amount
FROM donations GROUP BY donor_id"""

MIN_MAX_SQL = """
SELECT assignment_id, min(amount) AS min_amount, max(amount) AS max_amount,
       min(donation_date) AS first_date, max(donation_date) AS last_date,
       min(year(donation_date)) AS first_year, max(year(donation_date)) AS last_year
FROM donations GROUP BY assignment_id"""

STDDEV_POPULATION_SQL = """
SELECT assignment_id, round(stddev_pop(amount), 2) AS stddev_amount FROM donations GROUP BY assignment_id"""

ORDERED_STRING_AGG_SQL = _with("""
SELECT donor_id, string_agg(DISTINCT region, ', ' ORDER BY region) AS regions
FROM v_donations JOIN v_assignments USING (assignment_id) GROUP BY donor_id""")

PERCENTILE_CONT_SQL = _with("""
SELECT quantile_cont(CAST(amount AS DOUBLE), 0.25) AS percentile FROM v_donations""")

CONDITIONAL_COUNT_SQL = """
SELECT assignment_id, count(*) FILTER (WHERE amount >= 1000) AS large_gifts,
       count(*) FILTER (WHERE amount IS NULL) AS missing_amounts
FROM donations GROUP BY assignment_id"""

GLOBAL_AGGREGATE_SQL = f"""
SELECT count(*) AS row_count, count(amount) AS amount_count, {_money('sum(amount)')} AS total_amount,
       min(donation_date) AS first_date, max(donation_date) AS last_date
FROM donations"""

GROUP_BY_SQL = _with(f"""
SELECT assignment_id, year(donation_date) AS donation_year, count(*) AS gifts, {_money('sum(amount)')} AS total_amount
FROM v_donations GROUP BY assignment_id, year(donation_date)""")

HAVING_SQL = _with(f"""
SELECT donor_id, count(*) AS gifts, {_money('sum(amount)')} AS total_amount
FROM v_donations GROUP BY donor_id HAVING count(*) >= 3""")

REAGGREGATE_SQL = _with(f"""
SELECT region, donation_year, count(*) AS assignments_funded, {_money('sum(raised)')} AS total_raised,
       {_money('max(raised)')} AS largest_assignment_total
FROM (SELECT assignment_id, year(donation_date) AS donation_year, sum(amount) AS raised
      FROM v_donations GROUP BY 1, 2) JOIN v_assignments USING (assignment_id)
GROUP BY region, donation_year""")

RANK_GLOBAL_SQL = _with(f"""
SELECT donor_id, {_money('total')} AS total_given, rank() OVER (ORDER BY total DESC NULLS LAST) AS giving_rank
FROM givers""", _GIVERS)

RANK_PARTITIONED_SQL = _with(f"""
SELECT region, assignment_id, {_money('raised')} AS raised,
       rank() OVER (PARTITION BY region ORDER BY raised DESC NULLS LAST) AS region_rank
FROM raised""", _RAISED)

DENSE_RANK_SQL = _with("""
SELECT donor_id, gifts, dense_rank() OVER (ORDER BY gifts DESC) AS gifts_rank FROM givers""", _GIVERS)

NTILE_SQL = _with(f"""
SELECT donor_id, {_money('total')} AS total_given,
       ntile(4) OVER (ORDER BY total DESC NULLS LAST, donor_id ASC NULLS LAST) AS quartile
FROM givers""", _GIVERS)

LAG_SQL = _with(f"""
SELECT month, {_money('total')} AS total_amount, {_money('lag(total) OVER (ORDER BY month NULLS LAST)')} AS prev_month_amount
FROM (SELECT strftime(donation_date, '%Y-%m') AS month, sum(amount) AS total FROM v_donations GROUP BY 1)""")

_DONOR_GIFT_ORDER = "PARTITION BY donor_id ORDER BY donation_date ASC NULLS LAST, donation_id ASC NULLS LAST"

RUNNING_SUM_SQL = _with(f"""
SELECT donation_id, donor_id, donation_date, amount,
       {_money(f'coalesce(sum(amount) OVER ({_DONOR_GIFT_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)')}
         AS running_total
FROM v_donations""")

MOVING_AVERAGE_SQL = _with(f"""
SELECT donation_id, donor_id, donation_date, amount,
       {_avg_money(f'sum(amount) OVER ({_DONOR_GIFT_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)',
                   f'count(*) OVER ({_DONOR_GIFT_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')} AS moving_avg
FROM v_donations""")

SHARE_OF_TOTAL_SQL = _with(f"""
SELECT region, assignment_id, {_money('raised')} AS raised,
       {_pct('raised', 'sum(raised) OVER (PARTITION BY region)')} AS share_pct
FROM raised""", _RAISED)

WINDOW_OVER_AGGREGATE_SQL = _with("""
SELECT year(donation_date) AS donation_year, count(*) AS gifts,
       count(*) - lag(count(*)) OVER (ORDER BY year(donation_date) NULLS LAST) AS change
FROM v_donations GROUP BY year(donation_date)""")

SORT_SQL = f"SELECT * FROM donations ORDER BY {_GIFT_ORDER}"

SORT_BY_AGGREGATE_SQL = _with("""
SELECT region, count(*) AS gifts FROM v_donations JOIN v_assignments USING (assignment_id)
GROUP BY region ORDER BY sum(amount) DESC, region""")

SORT_NULLS_LAST_SQL = """
SELECT assignment_id, assignment_name, performance_score FROM assignments
ORDER BY performance_score DESC NULLS LAST, assignment_id ASC NULLS LAST, assignment_name ASC NULLS LAST"""

TOP_K_SQL = f"SELECT * FROM donations ORDER BY {_GIFT_ORDER} LIMIT 10"

UNION_ALL_SQL = """
SELECT donor_id, 'donors' AS source FROM donors
UNION ALL
SELECT donor_id AS giver, 'donations' AS origin FROM donations"""

ROUND_SQL = """
SELECT donation_id, round(amount, 1) AS amount_1dp, round(amount * 0.15, 2) AS fee_15pct FROM donations"""

ABS_SQL = """
SELECT assignment_id, abs(budget) AS budget_abs, abs(performance_score - 5) AS score_distance FROM assignments"""

ARITHMETIC_SQL = """
SELECT donation_id, amount - 10 AS less_fee, amount * 2 AS doubled, amount / 4 AS quarter FROM donations"""

NULLIF_DIVIDE_SQL = _with(f"""
SELECT a.assignment_id, a.budget, {_pct('coalesce(t.raised, 0)', 'nullif(a.budget, 0)')} AS funded_pct
FROM v_assignments a LEFT JOIN (SELECT assignment_id, sum(amount) AS raised FROM v_donations GROUP BY 1) t
  ON t.assignment_id = a.assignment_id""")

COALESCE_SQL = _with(f"""
SELECT a.assignment_id, {_money('coalesce(t.raised, 0)')} AS raised, coalesce(t.gifts, 0) AS gifts
FROM v_assignments a LEFT JOIN (SELECT assignment_id, sum(amount) AS raised, count(*) AS gifts
                                FROM v_donations GROUP BY 1) t ON t.assignment_id = a.assignment_id""")

YEAR_SQL = "SELECT donation_id, year(donation_date) AS donation_year FROM donations"

MONTH_KEY_SQL = "SELECT donation_id, strftime(donation_date, '%Y-%m') AS month FROM donations"

DATEDIFF_SQL = """
SELECT assignment_id, date_diff('day', start_date, end_date) AS duration_days FROM assignments"""

# Statements whose row order is part of the result.
ORDERED_RESULTS = {"sort", "sort_by_aggregate", "sort_nulls_last", "top_k"}

RELATIONAL_SQL = {
    "scan_table": SCAN_TABLE_SQL,
    "project": PROJECT_SQL,
    "filter_compare": FILTER_COMPARE_SQL,
    "is_null": IS_NULL_SQL,
    "conjunction": CONJUNCTION_SQL,
    "case_searched": CASE_SEARCHED_SQL,
    "case_simple": CASE_SIMPLE_SQL,
    "cte_chain": CTE_CHAIN_SQL,
    "inner_join": INNER_JOIN_SQL,
    "multiway_join": MULTIWAY_JOIN_SQL,
    "left_join": LEFT_JOIN_SQL,
    "cross_join": CROSS_JOIN_SQL,
    "anti_join": ANTI_JOIN_SQL,
    "derived_table_join": DERIVED_TABLE_JOIN_SQL,
    "scalar_subquery": SCALAR_SUBQUERY_SQL,
    "count_rows": COUNT_ROWS_SQL,
    "count_distinct": COUNT_DISTINCT_SQL,
    "sum_avg": SUM_AVG_SQL,
    "min_max": MIN_MAX_SQL,
    "stddev_population": STDDEV_POPULATION_SQL,
    "ordered_string_agg": ORDERED_STRING_AGG_SQL,
    "percentile_cont": PERCENTILE_CONT_SQL,
    "conditional_count": CONDITIONAL_COUNT_SQL,
    "global_aggregate": GLOBAL_AGGREGATE_SQL,
    "group_by": GROUP_BY_SQL,
    "having": HAVING_SQL,
    "reaggregate": REAGGREGATE_SQL,
    "rank_global": RANK_GLOBAL_SQL,
    "rank_partitioned": RANK_PARTITIONED_SQL,
    "dense_rank": DENSE_RANK_SQL,
    "ntile": NTILE_SQL,
    "lag": LAG_SQL,
    "running_sum": RUNNING_SUM_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "share_of_total": SHARE_OF_TOTAL_SQL,
    "window_over_aggregate": WINDOW_OVER_AGGREGATE_SQL,
    "sort": SORT_SQL,
    "sort_by_aggregate": SORT_BY_AGGREGATE_SQL,
    "sort_nulls_last": SORT_NULLS_LAST_SQL,
    "top_k": TOP_K_SQL,
    "union_all": UNION_ALL_SQL,
    "round": ROUND_SQL,
    "abs": ABS_SQL,
    "arithmetic": ARITHMETIC_SQL,
    "nullif_divide": NULLIF_DIVIDE_SQL,
    "coalesce": COALESCE_SQL,
    "year": YEAR_SQL,
    "month_key": MONTH_KEY_SQL,
    "datediff": DATEDIFF_SQL,
}
