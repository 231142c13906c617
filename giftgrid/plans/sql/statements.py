"""DuckDB statements for the analyses, one top-level constant per result."""

from __future__ import annotations


def _cents(x: str) -> str:
    """Exact integer hundredths of a money (or count) expression."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def _rdiv(n: str, d: str) -> str:
    """Integer ``n / d`` rounded half away from zero; NULL when ``d`` is 0 or NULL."""
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE "
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def _avg_money(total: str, count: str) -> str:
    return f"CAST({_rdiv(_cents(total), f'CAST(({count}) AS HUGEINT)')} * 0.01 AS DECIMAL(20,2))"


def _pct(num: str, den: str, places: int = 2) -> str:
    scale = 10 ** (2 + places)
    return f"CAST({_rdiv(_cents(num) + f' * {scale}', _cents(den))} AS DOUBLE) / {10 ** places}"


def _money(x: str) -> str:
    return f"CAST(({x}) AS DECIMAL(20,2))"


def _std(c: str) -> str:
    return f"(upper(substr(trim({c}), 1, 1)) || lower(substr(trim({c}), 2)))"


# Valid rows: one copy of each row that passes every declared constraint.
VALID_ROWS = f"""
d_rows AS (SELECT donor_id, donor_name, donor_type, count(*) AS copies FROM donors GROUP BY ALL),
d_chk AS (SELECT *, count(*) OVER (PARTITION BY donor_id) AS versions FROM d_rows),
v_donors AS (
  SELECT donor_id, donor_name, {_std('donor_type')} AS donor_type FROM d_chk
  WHERE versions = 1 AND donor_name IS NOT NULL AND donor_type IS NOT NULL
    AND length(donor_name) <= 100),
a_rows AS (SELECT assignment_id, assignment_name, start_date, end_date, budget, region,
                  performance_score, count(*) AS copies FROM assignments GROUP BY ALL),
a_chk AS (SELECT *, count(*) OVER (PARTITION BY assignment_id) AS versions FROM a_rows),
v_assignments AS (
  SELECT assignment_id, assignment_name, start_date, end_date, budget, {_std('region')} AS region,
         performance_score FROM a_chk
  WHERE versions = 1 AND assignment_name IS NOT NULL AND start_date IS NOT NULL
    AND end_date IS NOT NULL AND region IS NOT NULL AND length(assignment_name) <= 100),
g_rows AS (SELECT donation_id, donor_id, amount, donation_date, assignment_id, count(*) AS copies
           FROM donations GROUP BY ALL),
g_chk AS (SELECT *, count(*) OVER (PARTITION BY donation_id) AS versions FROM g_rows),
v_donations AS (
  SELECT donation_id, donor_id, amount, donation_date, assignment_id FROM g_chk
  WHERE versions = 1 AND donor_id IS NOT NULL AND amount IS NOT NULL AND donation_date IS NOT NULL
    AND assignment_id IS NOT NULL
    AND donor_id IN (SELECT donor_id FROM v_donors)
    AND assignment_id IN (SELECT assignment_id FROM v_assignments))
"""


def _with(body: str, *ctes: str) -> str:
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH {VALID_ROWS}{extra}\n{body}"


GIVER_TOTALS = """givers AS (SELECT donor_id, sum(amount) AS total, count(*) AS n FROM v_donations GROUP BY donor_id)"""

ASSIGNMENT_TOTALS = """atot AS (
  SELECT a.*, t.total_raised, coalesce(t.n, 0) AS num_donations
  FROM v_assignments a LEFT JOIN (SELECT assignment_id, sum(amount) AS total_raised, count(*) AS n
                                  FROM v_donations GROUP BY assignment_id) t USING (assignment_id))"""

SEGMENTS = """seg AS (
  SELECT *, ntile(4) OVER (ORDER BY total DESC, donor_id) AS value_quartile FROM givers)"""

VALIDATION_REPORT_SQL = f"""
WITH {VALID_ROWS},
d_reasons AS (
  SELECT 'donors' AS table_name, donor_id AS key_value, unnest(list_filter([
    CASE WHEN versions > 1 THEN 'conflicting_key' END,
    CASE WHEN donor_id IS NULL THEN 'null_donor_id' END,
    CASE WHEN donor_name IS NULL THEN 'null_donor_name' END,
    CASE WHEN donor_type IS NULL THEN 'null_donor_type' END,
    CASE WHEN length(donor_name) > 100 THEN 'too_long_donor_name' END], lambda x: x IS NOT NULL)) AS reason,
    1 AS n FROM d_chk
  UNION ALL SELECT 'donors', donor_id, 'repeated_row', copies - 1 FROM d_chk WHERE copies > 1),
a_reasons AS (
  SELECT 'assignments', assignment_id, unnest(list_filter([
    CASE WHEN versions > 1 THEN 'conflicting_key' END,
    CASE WHEN assignment_id IS NULL THEN 'null_assignment_id' END,
    CASE WHEN assignment_name IS NULL THEN 'null_assignment_name' END,
    CASE WHEN start_date IS NULL THEN 'null_start_date' END,
    CASE WHEN end_date IS NULL THEN 'null_end_date' END,
    CASE WHEN region IS NULL THEN 'null_region' END,
    CASE WHEN length(assignment_name) > 100 THEN 'too_long_assignment_name' END], lambda x: x IS NOT NULL)),
    1 FROM a_chk
  UNION ALL SELECT 'assignments', assignment_id, 'repeated_row', copies - 1 FROM a_chk WHERE copies > 1),
g_reasons AS (
  SELECT 'donations', donation_id, unnest(list_filter([
    CASE WHEN versions > 1 THEN 'conflicting_key' END,
    CASE WHEN donation_id IS NULL THEN 'null_donation_id' END,
    CASE WHEN donor_id IS NULL THEN 'null_donor_id' END,
    CASE WHEN amount IS NULL THEN 'null_amount' END,
    CASE WHEN donation_date IS NULL THEN 'null_donation_date' END,
    CASE WHEN assignment_id IS NULL THEN 'null_assignment_id' END,
    CASE WHEN donor_id IS NOT NULL AND donor_id NOT IN (SELECT donor_id FROM v_donors)
         THEN 'orphan_donor_id' END,
    CASE WHEN assignment_id IS NOT NULL AND assignment_id NOT IN (SELECT assignment_id FROM v_assignments)
         THEN 'orphan_assignment_id' END], lambda x: x IS NOT NULL)),
    1 FROM g_chk
  UNION ALL SELECT 'donations', donation_id, 'repeated_row', copies - 1 FROM g_chk WHERE copies > 1),
allr AS (SELECT * FROM d_reasons UNION ALL SELECT * FROM a_reasons UNION ALL SELECT * FROM g_reasons)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, reason, CAST(sum(n) AS BIGINT) AS n_rows
FROM allr GROUP BY ALL
"""

NULL_AUDIT_SQL = """
SELECT 'donors' AS table_name, 'donor_id' AS column_name, count(*) AS total_rows, count(*) - count(donor_id) AS null_count FROM donors
UNION ALL SELECT 'donors', 'donor_name', count(*), count(*) - count(donor_name) FROM donors
UNION ALL SELECT 'donors', 'donor_type', count(*), count(*) - count(donor_type) FROM donors
UNION ALL SELECT 'assignments', 'assignment_id', count(*), count(*) - count(assignment_id) FROM assignments
UNION ALL SELECT 'assignments', 'assignment_name', count(*), count(*) - count(assignment_name) FROM assignments
UNION ALL SELECT 'assignments', 'budget', count(*), count(*) - count(budget) FROM assignments
UNION ALL SELECT 'donations', 'donation_id', count(*), count(*) - count(donation_id) FROM donations
UNION ALL SELECT 'donations', 'donor_id', count(*), count(*) - count(donor_id) FROM donations
UNION ALL SELECT 'donations', 'amount', count(*), count(*) - count(amount) FROM donations
"""

INVERTED_DATE_RANGES_SQL = """
SELECT assignment_id, assignment_name, start_date, end_date,
       CAST(date_diff('day', start_date, end_date) AS INTEGER) AS duration_days
FROM assignments WHERE end_date < start_date
"""

AMOUNT_OUTLIERS_SQL = """
WITH s AS (SELECT CAST(sum(amount) AS DOUBLE) / count(amount) AS m, stddev_pop(amount) AS sd FROM donations),
z AS (SELECT d.*, (CAST(amount AS DOUBLE) - m) / sd AS z FROM donations d, s WHERE sd > 0 AND amount IS NOT NULL)
SELECT donation_id, amount, donor_id, assignment_id, round(z, 2) AS z_score
FROM z WHERE abs(z) > 3 ORDER BY z DESC
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'orphan_donor_in_donations' AS issue, count(*) AS count FROM donations
WHERE donor_id IS NULL OR donor_id NOT IN (SELECT donor_id FROM donors WHERE donor_id IS NOT NULL)
UNION ALL
SELECT 'orphan_assignment_in_donations', count(*) FROM donations
WHERE assignment_id IS NULL OR assignment_id NOT IN (SELECT assignment_id FROM assignments WHERE assignment_id IS NOT NULL)
"""

STANDARDISE_DONOR_TYPE_SQL = f"""
SELECT donor_id, donor_name, {_std('donor_type')} AS donor_type FROM donors
"""

OVERALL_SUMMARY_SQL = _with(f"""
SELECT count(DISTINCT donor_id) AS total_donors, count(DISTINCT assignment_id) AS total_assignments,
       count(*) AS total_donations, {_money('sum(amount)')} AS total_amount_raised,
       {_avg_money('sum(amount)', 'count(amount)')} AS avg_donation_amount,
       {_money('min(amount)')} AS min_donation, {_money('max(amount)')} AS max_donation,
       round(stddev_pop(amount), 2) AS stddev_donation
FROM v_donations""")

YEARLY_REVENUE_SQL = _with(f"""
SELECT CAST(y AS INTEGER) AS donation_year, n AS num_donations, {_money('s')} AS total_amount,
       {_avg_money('s', 'n')} AS avg_amount, {_pct('s', 'sum(s) OVER ()')} AS pct_of_total
FROM (SELECT year(donation_date) AS y, count(*) AS n, sum(amount) AS s FROM v_donations GROUP BY 1)
ORDER BY donation_year""")

DONOR_TYPE_BREAKDOWN_SQL = _with(f"""
SELECT donor_type, count(DISTINCT g.donor_id) AS unique_donors, count(*) AS total_donations,
       {_money('sum(amount)')} AS total_amount, {_avg_money('sum(amount)', 'count(*)')} AS avg_amount,
       {_money('max(amount)')} AS max_amount
FROM v_donations g JOIN v_donors d USING (donor_id) GROUP BY donor_type ORDER BY total_amount DESC""")

PERFORMANCE_BANDS_SQL = _with(f"""
SELECT band AS performance_band, count(*) AS num_assignments,
       {_avg_money('sum(budget)', 'count(budget)')} AS avg_budget,
       {_pct('count(*) FILTER (WHERE budget < 0)', 'count(*)', 1)} AS pct_negative_budget
FROM (SELECT *, CASE WHEN performance_score >= 8 THEN 'High (8-10)'
                     WHEN performance_score >= 5 THEN 'Medium (5-7.99)' ELSE 'Low (1-4.99)' END AS band
      FROM v_assignments)
GROUP BY band ORDER BY CASE band WHEN 'High (8-10)' THEN 0 WHEN 'Medium (5-7.99)' THEN 1 ELSE 2 END""")

REGIONAL_BREAKDOWN_SQL = _with(f"""
SELECT region, count(DISTINCT a.assignment_id) AS num_assignments, count(g.donation_id) AS num_donations,
       {_money('sum(g.amount)')} AS total_raised,
       {_avg_money('sum(a.performance_score)', 'count(a.performance_score)')} AS avg_performance_score,
       {_avg_money('sum(a.budget)', 'count(a.budget)')} AS avg_budget
FROM v_assignments a LEFT JOIN v_donations g USING (assignment_id)
GROUP BY region ORDER BY total_raised DESC NULLS LAST""")

CALENDAR_DIMENSIONS_SQL = _with("""
SELECT *, CAST(year(donation_date) AS INTEGER) AS donation_year,
       CAST(month(donation_date) AS INTEGER) AS donation_month,
       CAST(quarter(donation_date) AS INTEGER) AS donation_quarter
FROM v_donations""")

ENRICHED_GIFTS_SQL = _with("""
SELECT g.donation_id, g.donation_date, g.amount, d.donor_id, d.donor_name, d.donor_type,
       a.assignment_id, a.assignment_name, a.region, a.performance_score
FROM v_donations g JOIN v_donors d USING (donor_id) JOIN v_assignments a USING (assignment_id)""")

DONORS_WITH_GIFTS_SQL = _with("""
SELECT * FROM v_donors WHERE donor_id IN (SELECT donor_id FROM v_donations)""")

SEASONAL_GIVING_PROFILE_SQL = _with(f"""
SELECT CAST(m AS INTEGER) AS calendar_month, n AS num_donations, {_money('s')} AS total_amount,
       years_present, {_pct('s', 'sum(s) OVER ()')} AS pct_of_total
FROM (SELECT month(donation_date) AS m, count(*) AS n, sum(amount) AS s,
             count(DISTINCT year(donation_date)) AS years_present FROM v_donations GROUP BY 1)
ORDER BY calendar_month""")

DURATION_CORRELATION_SQL = _with("""
SELECT count(*) AS num_assignments,
       CASE WHEN count(*) >= 2 AND stddev_pop(d) > 0 AND stddev_pop(r) > 0
            THEN round(covar_pop(d, r) / (stddev_pop(d) * stddev_pop(r)), 6) END AS correlation
FROM (SELECT CAST(date_diff('day', start_date, end_date) AS DOUBLE) AS d, CAST(t AS DOUBLE) AS r
      FROM v_assignments JOIN (SELECT assignment_id, sum(amount) AS t FROM v_donations GROUP BY 1)
      USING (assignment_id))""")

TOP_DONORS_SQL = _with(f"""
SELECT CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS rank_overall, donor_id, donor_name, donor_type,
       {_money('total')} AS total_donated, n AS num_donations, {_avg_money('total', 'n')} AS avg_donation,
       {_pct('total', '(SELECT sum(total) FROM givers)')} AS pct_of_total
FROM givers JOIN v_donors USING (donor_id)
ORDER BY total DESC, donor_id LIMIT 10""", GIVER_TOTALS)

DONOR_RUNNING_TOTALS_SQL = _with(f"""
SELECT donor_id, donor_name, donor_type, donation_id, donation_date, amount,
       {_money('sum(amount) OVER w')} AS running_total,
       {_avg_money('sum(amount) OVER w3', 'count(*) OVER w3')} AS rolling_3_avg
FROM v_donations JOIN v_donors USING (donor_id)
WINDOW w AS (PARTITION BY donor_id ORDER BY donation_date, donation_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w3 AS (PARTITION BY donor_id ORDER BY donation_date, donation_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)""")

REGIONS_OF_GIVERS = """reach AS (
  SELECT donor_id, count(DISTINCT region) AS regions_covered,
         string_agg(DISTINCT region, ', ' ORDER BY region) AS regions_list,
         sum(amount) AS total, count(*) AS n
  FROM v_donations JOIN v_assignments USING (assignment_id) GROUP BY donor_id)"""

CROSS_REGIONAL_DONORS_SQL = _with(f"""
SELECT donor_name, donor_type, regions_covered, regions_list, {_money('total')} AS total_donated
FROM reach JOIN v_donors USING (donor_id) WHERE regions_covered >= 2
ORDER BY regions_covered DESC, total DESC""", REGIONS_OF_GIVERS)

RETENTION = """act AS (
  SELECT donor_id, sum(amount) AS total, count(*) AS n, count(DISTINCT year(donation_date)) AS yrs,
         max(year(donation_date)) AS last_year, max(donation_date) AS last_date
  FROM v_donations GROUP BY donor_id),
cls AS (SELECT *, CASE WHEN yrs > 1 THEN 'Recurring'
                       WHEN last_year = (SELECT max(year(donation_date)) FROM v_donations) THEN 'New'
                       ELSE 'Lapsed' END AS retention_status FROM act)"""

DONOR_RETENTION_SQL = _with(f"""
SELECT retention_status, count(*) AS num_donors, {_avg_money('sum(total)', 'count(*)')} AS avg_lifetime_value,
       {_money('sum(total)')} AS total_contribution
FROM cls GROUP BY retention_status ORDER BY total_contribution DESC""", RETENTION)

LAPSED_DONOR_REENGAGEMENT_SQL = _with(f"""
SELECT donor_id, donor_name, donor_type, last_date AS last_donation_date,
       CAST(last_year AS INTEGER) AS last_active_year, n AS num_donations, {_money('total')} AS lifetime_value
FROM cls JOIN v_donors USING (donor_id) WHERE retention_status = 'Lapsed'
ORDER BY lifetime_value DESC, donor_id""", RETENTION)

DONOR_VALUE_SEGMENTS_SQL = _with(f"""
SELECT CAST(value_quartile AS INTEGER) AS value_quartile,
       CASE value_quartile WHEN 1 THEN 'Platinum (Top 25%)' WHEN 2 THEN 'Gold (25-50%)'
            WHEN 3 THEN 'Silver (50-75%)' ELSE 'Bronze (Bottom 25%)' END AS segment_label,
       count(*) AS num_donors, {_avg_money('sum(total)', 'count(*)')} AS avg_donated,
       {_money('sum(total)')} AS segment_total,
       CAST({_rdiv('CAST(sum(n) AS HUGEINT) * 10', 'CAST(count(*) AS HUGEINT)')} AS DOUBLE) / 10 AS avg_frequency
FROM seg GROUP BY value_quartile ORDER BY value_quartile""", GIVER_TOTALS, SEGMENTS)

TOP_QUARTILE_REVENUE_SHARE_SQL = _with(f"""
SELECT CAST(value_quartile AS INTEGER) AS value_quartile,
       CASE value_quartile WHEN 1 THEN 'Platinum (Top 25%)' WHEN 2 THEN 'Gold (25-50%)'
            WHEN 3 THEN 'Silver (50-75%)' ELSE 'Bronze (Bottom 25%)' END AS segment_label,
       {_money('s')} AS segment_total,
       {_pct('s', 'sum(s) OVER ()')} AS share_pct,
       {_pct('sum(s) OVER (ORDER BY value_quartile)', 'sum(s) OVER ()')} AS cumulative_share_pct
FROM (SELECT value_quartile, sum(total) AS s FROM seg GROUP BY 1) ORDER BY value_quartile""",
    GIVER_TOTALS, SEGMENTS)

MULTI_REGION_AMBASSADORS_SQL = _with(f"""
SELECT donor_id, donor_name, donor_type, regions_covered, regions_list,
       {_money('reach.total')} AS lifetime_value, reach.n AS num_donations
FROM reach JOIN v_donors USING (donor_id) JOIN seg USING (donor_id)
WHERE value_quartile = 1 AND regions_covered >= 2""", GIVER_TOTALS, SEGMENTS, REGIONS_OF_GIVERS)

FREQUENT_DONORS_SQL = _with(f"""
SELECT CAST(dense_rank() OVER (ORDER BY f DESC) AS INTEGER) AS freq_rank, donor_id, donor_name, donor_type,
       f AS avg_donations_per_year, {_money('total')} AS lifetime_value, yrs AS years_active
FROM (SELECT donor_id, sum(amount) AS total, count(DISTINCT year(donation_date)) AS yrs,
             {_avg_money('count(*)', 'count(DISTINCT year(donation_date))')} AS f
      FROM v_donations GROUP BY donor_id) JOIN v_donors USING (donor_id)
ORDER BY f DESC, donor_id LIMIT 20""")

DONOR_360_SQL = _with(f"""
SELECT d.donor_id, d.donor_name, d.donor_type, p.n AS total_donations, {_money('p.total')} AS lifetime_value,
       {_avg_money('p.total', 'p.n')} AS avg_donation, p.first_date AS first_donation_date,
       p.last_date AS last_donation_date, CAST(date_diff('day', p.first_date, p.last_date) AS INTEGER) AS tenure_days,
       p.na AS assignments_supported, {_money('p.largest')} AS largest_gift, p.nr AS regions_supported,
       p.regions AS supported_regions,
       CAST(ntile(4) OVER (ORDER BY p.total DESC NULLS LAST, d.donor_id) AS INTEGER) AS value_tier
FROM v_donors d LEFT JOIN (
  SELECT donor_id, count(*) AS n, sum(amount) AS total, min(donation_date) AS first_date,
         max(donation_date) AS last_date, count(DISTINCT assignment_id) AS na, max(amount) AS largest,
         count(DISTINCT region) AS nr, string_agg(DISTINCT region, ',' ORDER BY region) AS regions
  FROM v_donations JOIN v_assignments USING (assignment_id) GROUP BY donor_id) p USING (donor_id)""")

DONOR_LEADERBOARD_SQL = _with(f"""
SELECT donor_id, donor_name, donor_type, {_money('total')} AS total_donated, n AS donations_made,
       CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS overall_rank,
       CAST(rank() OVER (PARTITION BY donor_type ORDER BY total DESC) AS INTEGER) AS type_rank
FROM givers JOIN v_donors USING (donor_id)""", GIVER_TOTALS)

DONOR_YEAR_OVER_YEAR_SQL = _with(f"""
SELECT donor_id, CAST(y AS INTEGER) AS donation_year, n AS num_donations, {_money('s')} AS year_total,
       CAST(lag(y) OVER w AS INTEGER) AS prev_active_year, {_money('lag(s) OVER w')} AS prev_year_total,
       {_pct('s - lag(s) OVER w', 'lag(s) OVER w')} AS change_pct
FROM (SELECT donor_id, year(donation_date) AS y, count(*) AS n, sum(amount) AS s FROM v_donations GROUP BY 1, 2)
WINDOW w AS (PARTITION BY donor_id ORDER BY y)""")

COHORT_RETENTION_MATRIX_SQL = _with(f"""
SELECT CAST(cohort_year AS INTEGER) AS cohort_year, CAST(y AS INTEGER) AS activity_year, cohort_size,
       count(*) AS active_donors, {_pct('count(*)', 'cohort_size')} AS retention_pct, {_money('sum(s)')} AS amount
FROM (SELECT donor_id, year(donation_date) AS y, sum(amount) AS s FROM v_donations GROUP BY 1, 2) dy
JOIN (SELECT donor_id, min(year(donation_date)) AS cohort_year FROM v_donations GROUP BY 1) c USING (donor_id)
JOIN (SELECT cohort_year, count(*) AS cohort_size
      FROM (SELECT donor_id, min(year(donation_date)) AS cohort_year FROM v_donations GROUP BY 1) GROUP BY 1)
     USING (cohort_year)
GROUP BY cohort_year, y, cohort_size ORDER BY 1, 2""")

REGION_DONOR_TYPE_TOTALS_SQL = _with(f"""
SELECT region, donor_type, count(DISTINCT donor_id) AS num_donors, count(*) AS num_donations,
       {_money('sum(amount)')} AS total_amount
FROM v_donations JOIN v_assignments USING (assignment_id) JOIN v_donors USING (donor_id)
GROUP BY region, donor_type ORDER BY region, donor_type""")

TOP_ASSIGNMENTS_SQL = _with(f"""
SELECT assignment_id, assignment_name, region, budget, {_money('total_raised')} AS total_raised,
       {_pct('total_raised', 'abs(budget)')} AS budget_coverage_pct, performance_score, num_donations,
       {_avg_money('total_raised', 'num_donations')} AS avg_donation, region_rank, quartile_raised
FROM (SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY total_raised DESC NULLS LAST) AS INTEGER) AS region_rank,
             CAST(ntile(4) OVER (ORDER BY total_raised DESC NULLS LAST, assignment_id) AS INTEGER) AS quartile_raised
      FROM atot)
ORDER BY total_raised DESC NULLS LAST, assignment_id LIMIT 20""", ASSIGNMENT_TOTALS)

REGIONAL_PARETO_SQL = _with(f"""
SELECT region, assignment_id, assignment_name, {_money('raised')} AS raised, performance_score,
       {_pct('raised', 'sum(raised) OVER (PARTITION BY region)')} AS pct_of_region,
       {_pct('sum(raised) OVER (PARTITION BY region ORDER BY raised DESC, assignment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'sum(raised) OVER (PARTITION BY region)')} AS cumulative_pct
FROM v_assignments JOIN (SELECT assignment_id, sum(amount) AS raised FROM v_donations GROUP BY 1) USING (assignment_id)
ORDER BY region, raised DESC, assignment_id""")

UNDERPERFORMING_ASSIGNMENTS_SQL = _with(f"""
SELECT assignment_id, assignment_name, region, budget, {_money('coalesce(total_raised, 0)')} AS total_raised,
       num_donations, performance_score, {_pct('coalesce(total_raised, 0)', 'abs(budget)')} AS coverage_ratio_pct,
       CASE WHEN performance_score < 4 AND CAST(coalesce(total_raised, 0) AS DOUBLE) <
                 (SELECT quantile_cont(CAST(coalesce(total_raised, 0) AS DOUBLE), 0.25) FROM atot)
            THEN 'Critical Underperformer' ELSE 'Watch List' END AS risk_flag
FROM atot WHERE performance_score < 5 ORDER BY performance_score, total_raised, assignment_id""", ASSIGNMENT_TOTALS)

DURATION_EFFECTIVENESS_SQL = _with(f"""
SELECT bucket AS duration_bucket, count(*) AS num_assignments,
       {_avg_money('sum(total_raised)', 'count(total_raised)')} AS avg_raised,
       CAST({_rdiv('CAST(sum(num_donations) AS HUGEINT) * 10', 'CAST(count(*) AS HUGEINT)')} AS DOUBLE) / 10 AS avg_donations,
       {_avg_money('sum(performance_score)', 'count(performance_score)')} AS avg_performance,
       {_money('sum(total_raised)')} AS total_raised
FROM (SELECT *, date_diff('day', start_date, end_date) AS dd,
             CASE WHEN date_diff('day', start_date, end_date) <= 30 THEN '0-30 days'
                  WHEN date_diff('day', start_date, end_date) <= 90 THEN '31-90 days'
                  WHEN date_diff('day', start_date, end_date) <= 180 THEN '91-180 days'
                  ELSE '180+ days' END AS bucket FROM atot)
GROUP BY bucket ORDER BY min(dd)""", ASSIGNMENT_TOTALS)

ASSIGNMENT_DASHBOARD_SQL = _with(f"""
SELECT assignment_id, assignment_name, region, start_date, end_date,
       CAST(date_diff('day', start_date, end_date) AS INTEGER) AS duration_days, budget, performance_score,
       {_money('coalesce(total_raised, 0)')} AS total_raised, num_donations,
       {_pct('coalesce(total_raised, 0)', 'abs(budget)')} AS budget_coverage_pct
FROM atot""", ASSIGNMENT_TOTALS)

MONTHLY_GROWTH_SQL = _with(f"""
SELECT month, {_money('s')} AS total_amount, n AS num_donations, {_money('lag(s) OVER w')} AS prev_month_amount,
       {_pct('s - lag(s) OVER w', 'lag(s) OVER w')} AS mom_growth_pct
FROM (SELECT strftime(donation_date, '%Y-%m') AS month, sum(amount) AS s, count(*) AS n FROM v_donations GROUP BY 1)
WINDOW w AS (ORDER BY month) ORDER BY month""")

MONTHLY_KPI_SQL = _with(f"""
SELECT month, n AS total_donations, u AS unique_donors, {_money('s')} AS total_raised,
       {_avg_money('s', 'n')} AS avg_donation, {_pct('s - lag(s) OVER w', 'lag(s) OVER w')} AS mom_growth_pct
FROM (SELECT strftime(donation_date, '%Y-%m') AS month, count(*) AS n, count(DISTINCT donor_id) AS u,
             sum(amount) AS s FROM v_donations GROUP BY 1)
WINDOW w AS (ORDER BY month) ORDER BY month""")

MONTHLY_GROWTH_BY_REGION_SQL = _with(f"""
SELECT region, month, {_money('s')} AS total_amount, n AS num_donations,
       {_money('lag(s) OVER w')} AS prev_month_amount, {_pct('s - lag(s) OVER w', 'lag(s) OVER w')} AS mom_growth_pct
FROM (SELECT region, strftime(donation_date, '%Y-%m') AS month, sum(amount) AS s, count(*) AS n
      FROM v_donations JOIN v_assignments USING (assignment_id) GROUP BY 1, 2)
WINDOW w AS (PARTITION BY region ORDER BY month) ORDER BY region, month""")

KEY_FINDINGS_SQL = _with(f"""
SELECT (SELECT {_money('sum(amount)')} FROM v_donations) AS total_raised,
       (SELECT {_avg_money('sum(amount)', 'count(*)')} FROM v_donations) AS avg_donation,
       (SELECT {_avg_money('sum(performance_score)', 'count(performance_score)')} FROM v_assignments) AS avg_performance_score,
       (SELECT {_pct('count(*) FILTER (WHERE budget < 0)', 'count(*)', 1)} FROM v_assignments) AS pct_negative_budget,
       (SELECT CASE WHEN count(*) > 1 THEN {_pct('arg_max(s, y) - arg_min(s, y)', 'arg_min(s, y)')} END
        FROM (SELECT year(donation_date) AS y, sum(amount) AS s FROM v_donations GROUP BY 1)) AS revenue_change_pct,
       (SELECT donor_type FROM (SELECT donor_type, sum(amount) AS s FROM v_donations JOIN v_donors USING (donor_id)
                                GROUP BY 1) ORDER BY s DESC, donor_type LIMIT 1) AS top_donor_type,
       (SELECT region FROM (SELECT region, sum(amount) AS s FROM v_donations JOIN v_assignments USING (assignment_id)
                            GROUP BY 1) ORDER BY s DESC, region LIMIT 1) AS top_region,
       (SELECT {_pct('sum(total) FILTER (WHERE value_quartile = 1)', 'sum(total)')} FROM seg) AS top_quartile_share_pct
""", GIVER_TOTALS, SEGMENTS)

DUPLICATE_DELIVERIES_SQL = """
WITH rows AS (SELECT DISTINCT file_name, line_no, line, received_at FROM landing_lines),
dl AS (SELECT file_name, received_at, count(*) AS lines FROM rows GROUP BY 1, 2),
pf AS (SELECT file_name, count(*) AS deliveries, min(received_at) AS first_received_at,
              max(received_at) AS last_received_at, arg_min(lines, received_at) AS lines_per_delivery
       FROM dl GROUP BY 1 HAVING count(*) >= 2),
pairs AS (SELECT file_name, line_no, line, count(DISTINCT received_at) AS k FROM rows
          WHERE file_name IN (SELECT file_name FROM pf) GROUP BY 1, 2, 3)
SELECT pf.file_name, deliveries, first_received_at, last_received_at, lines_per_delivery,
       (SELECT min(k) FROM pairs p WHERE p.file_name = pf.file_name) = deliveries
       AND (SELECT min(lines) = max(lines) FROM dl WHERE dl.file_name = pf.file_name) AS identical
FROM pf
"""

GIFT_SIZE_DISTRIBUTION_SQL = _with(f"""
SELECT year(donation_date)::INT AS donation_year, coalesce(k, 0)::INT AS band, CAST(lo AS DECIMAL(12,2)) AS band_from,
       count(*) AS num_donations, {_money('sum(amount)')} AS total_amount,
       {_pct('sum(amount)', 'sum(sum(amount)) OVER (PARTITION BY year(donation_date))')} AS pct_of_revenue
FROM v_donations LEFT JOIN bands ON amount >= lo AND amount < 2 * lo
GROUP BY year(donation_date), k, lo
""", "bands AS (SELECT k, CAST(10 * 2 ** (k - 1) AS BIGINT) AS lo FROM range(1, 30) r(k))")

GIVING_STREAKS_SQL = _with("""
SELECT donor_id, donor_name, donor_type, (SELECT count(*) FROM months m WHERE m.donor_id = d.donor_id)::INT AS active_months,
       b.n::INT AS longest_streak, strftime(b.first, '%Y-%m') AS streak_start, strftime(b.last, '%Y-%m') AS streak_end,
       l.n::INT AS last_streak
FROM v_donors d
JOIN (SELECT * FROM streaks QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY n DESC, last DESC) = 1) b USING (donor_id)
JOIN (SELECT donor_id, n FROM streaks QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY last DESC) = 1) l USING (donor_id)
""", "months AS (SELECT DISTINCT donor_id, date_trunc('month', donation_date) AS month FROM v_donations)",
    """starts AS (SELECT *, lag(month) OVER (PARTITION BY donor_id ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS new
           FROM months)""",
    "numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY donor_id ORDER BY month) AS streak FROM starts)",
    """streaks AS (SELECT donor_id, count(*) AS n, min(month) AS first, max(month) AS last
            FROM numbered GROUP BY donor_id, streak)""")

ASSIGNMENT_FUNDING_GAP_SQL = _with(f"""
SELECT assignment_id, assignment_name, region, budget, {_money('raised')} AS total_raised, {_money('gap')} AS funding_gap,
       {_money('sum(gap) OVER (PARTITION BY region)')} AS region_gap,
       {_pct('gap', 'sum(gap) OVER (PARTITION BY region)')} AS gap_share_pct
FROM (SELECT *, coalesce(total_raised, 0) AS raised, abs(budget) - coalesce(total_raised, 0) AS gap FROM atot)
""", ASSIGNMENT_TOTALS)

MEDAL_STANDINGS_SQL = """
WITH won AS (SELECT DISTINCT year, sport, discipline, event, gender, country, medal FROM medals
             WHERE country IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')),
t AS (SELECT year, country, count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (medal = 'Silver') AS silver,
             count(*) FILTER (medal = 'Bronze') AS bronze, count(*) AS total FROM won GROUP BY ALL)
SELECT *, (SELECT count(*) + 1 FROM t o WHERE o.year = t.year
           AND (o.gold, o.silver, o.bronze) > (t.gold, t.silver, t.bronze))::INT AS games_rank
FROM t
"""

# Analyses with a reference statement, by query name.
USABLE_CONTACTS = f"""contacts_ok AS (
  SELECT contact_id, donor_id, contact_date, campaign, {_std('channel')} AS channel FROM (SELECT DISTINCT * FROM contacts)
  WHERE contact_id IN (SELECT contact_id FROM (SELECT DISTINCT * FROM contacts) GROUP BY 1 HAVING count(*) = 1)
    AND donor_id IS NOT NULL AND contact_date IS NOT NULL AND campaign IS NOT NULL AND channel IS NOT NULL)"""

CAMPAIGN_ATTRIBUTION_SQL = _with(f"""
SELECT campaign, channel, CAST(sum(c) AS BIGINT) AS num_contacts, count(DISTINCT donor_id) AS num_donors,
       count(donation_id) AS num_donations, {_money('coalesce(sum(amount), 0)')} AS total_amount
FROM (SELECT campaign, channel, 1 AS c, NULL AS donor_id, NULL AS donation_id, NULL AS amount FROM contacts_ok
      UNION ALL SELECT campaign, channel, 0, donor_id, donation_id, amount FROM credited)
GROUP BY campaign, channel
""", USABLE_CONTACTS, """credited AS (
  SELECT g.*, c.campaign, c.channel FROM v_donations g LEFT JOIN contacts_ok c
    ON c.donor_id = g.donor_id AND c.contact_date <= g.donation_date
  QUALIFY row_number() OVER (PARTITION BY donation_id ORDER BY contact_date DESC NULLS LAST, contact_id DESC) = 1)""")

TIME_TO_FIRST_GIFT_SQL = _with(f"""
SELECT strftime(met, '%Y-%m') AS month, count(*) FILTER (days < 0) AS gave_before,
       count(*) FILTER (days >= 0 OR days IS NULL) AS num_donors, count(*) FILTER (days >= 0) AS num_converted,
       {_pct('count(*) FILTER (days >= 0)', 'count(*) FILTER (days >= 0 OR days IS NULL)')} AS conversion_pct,
       CAST(median(days) FILTER (days >= 0) AS DOUBLE) AS median_days
FROM first_days GROUP BY month
""", USABLE_CONTACTS, """first_days AS (
  SELECT met, date_diff('day', met, gave) AS days
  FROM (SELECT donor_id, min(contact_date) AS met FROM contacts_ok GROUP BY donor_id) JOIN v_donors USING (donor_id)
  LEFT JOIN (SELECT donor_id, min(donation_date) AS gave FROM v_donations GROUP BY donor_id) USING (donor_id))""")

APPEAL_UPLIFT_SQL = _with(f"""
SELECT campaign, count(*) FILTER (asked) AS num_contacted, count(*) FILTER (asked AND gave) AS contacted_gave,
       count(*) FILTER (NOT asked) AS num_others, count(*) FILTER (NOT asked AND gave) AS others_gave,
       {_pct('count(*) FILTER (asked AND gave)', 'count(*) FILTER (asked)')} AS contacted_pct,
       {_pct('count(*) FILTER (NOT asked AND gave)', 'count(*) FILTER (NOT asked)')} AS others_pct,
       {_pct('count(*) FILTER (asked AND gave) * count(*) FILTER (NOT asked) - count(*) FILTER (NOT asked AND gave) * count(*) FILTER (asked)',
             'count(*) FILTER (asked) * count(*) FILTER (NOT asked)')} AS uplift_points
FROM on_file GROUP BY campaign
""", USABLE_CONTACTS, """spans AS (
  SELECT campaign, min(contact_date) AS a, max(contact_date) + 30 AS b FROM contacts_ok GROUP BY campaign)""", """on_file AS (
  SELECT s.campaign,
         CASE WHEN m.donor_id IS NOT NULL THEN (s.campaign, m.donor_id) IN (SELECT (campaign, donor_id) FROM contacts_ok) END AS asked,
         (s.campaign, m.donor_id) IN (SELECT (campaign, donor_id) FROM spans JOIN v_donations ON donation_date BETWEEN a AND b) AS gave
  FROM spans s LEFT JOIN (SELECT donor_id, min(contact_date) AS met FROM contacts_ok SEMI JOIN v_donors USING (donor_id)
                          GROUP BY donor_id) m ON met < a)""")

DONOR_UPGRADE_PATHS_SQL = _with("""
SELECT a.seg AS from_segment, b.seg AS to_segment,
       CASE WHEN b.seg < a.seg THEN 'up' WHEN b.seg > a.seg THEN 'down' ELSE 'same' END AS movement, count(*) AS num_moves
FROM yearly a JOIN yearly b ON a.donor_id = b.donor_id AND b.y = a.y + 1 GROUP BY ALL
""", """yearly AS (
  SELECT donor_id, y, ntile(4) OVER (PARTITION BY y ORDER BY total DESC, donor_id)::INT AS seg
  FROM (SELECT donor_id, year(donation_date) AS y, sum(amount) AS total FROM v_donations GROUP BY ALL))""")

REGION_YEAR_RETENTION_SQL = _with(f"""
SELECT region, y::INT AS donation_year, status AS retention_status, count(DISTINCT donor_id) AS num_donors,
       {_money('sum(amount)')} AS total_amount,
       {_pct('count(DISTINCT donor_id)', 'any_value(everyone)')} AS pct_of_donors
FROM (SELECT *, (SELECT count(DISTINCT donor_id) FROM classed o WHERE o.region = c.region AND o.y = c.y) AS everyone FROM classed c)
GROUP BY ALL
""", """classes AS (
  SELECT donor_id, CASE WHEN count(DISTINCT year(donation_date)) > 1 THEN 'Recurring'
                        WHEN max(year(donation_date)) = (SELECT max(year(donation_date)) FROM v_donations) THEN 'New'
                        ELSE 'Lapsed' END AS status
  FROM v_donations GROUP BY donor_id)""", """classed AS (
  SELECT region, year(donation_date) AS y, status, donor_id, amount
  FROM v_donations JOIN v_assignments USING (assignment_id) JOIN classes USING (donor_id))""")

PORTFOLIO_WORKLOAD_SQL = _with("""
SELECT region, strftime(m, '%Y-%m') AS month, num_running, CAST(running_budget AS DECIMAL(25,2)) AS running_budget, peak_running, peak_date
FROM (SELECT region, date_trunc('month', day) AS m, max(n) AS peak_running, min(day) FILTER (n = top) AS peak_date
      FROM (SELECT *, max(n) OVER (PARTITION BY region, date_trunc('month', day)) AS top FROM daily) GROUP BY ALL)
JOIN (SELECT region, date_trunc('month', day) AS m, count(DISTINCT assignment_id) AS num_running,
             coalesce(sum(abs(budget)) FILTER (day = greatest(start_date, date_trunc('month', day))), 0) AS running_budget
      FROM days GROUP BY ALL) USING (region, m)
""", """days AS (
  SELECT *, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day FROM v_assignments WHERE start_date <= end_date)""",
    "daily AS (SELECT region, day, count(*) AS n FROM days GROUP BY ALL)")

REFERENCE_SQL = {
    "donor_upgrade_paths": DONOR_UPGRADE_PATHS_SQL,
    "region_year_retention": REGION_YEAR_RETENTION_SQL,
    "portfolio_workload": PORTFOLIO_WORKLOAD_SQL,
    "campaign_attribution": CAMPAIGN_ATTRIBUTION_SQL,
    "time_to_first_gift": TIME_TO_FIRST_GIFT_SQL,
    "appeal_uplift": APPEAL_UPLIFT_SQL,
    "validate_constraints": VALIDATION_REPORT_SQL,
    "null_audit": NULL_AUDIT_SQL,
    "inverted_date_ranges": INVERTED_DATE_RANGES_SQL,
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "standardise_donor_type": STANDARDISE_DONOR_TYPE_SQL,
    "overall_summary": OVERALL_SUMMARY_SQL,
    "yearly_revenue": YEARLY_REVENUE_SQL,
    "donor_type_breakdown": DONOR_TYPE_BREAKDOWN_SQL,
    "performance_bands": PERFORMANCE_BANDS_SQL,
    "regional_breakdown": REGIONAL_BREAKDOWN_SQL,
    "calendar_dimensions": CALENDAR_DIMENSIONS_SQL,
    "enriched_gifts": ENRICHED_GIFTS_SQL,
    "donors_with_gifts": DONORS_WITH_GIFTS_SQL,
    "seasonal_giving_profile": SEASONAL_GIVING_PROFILE_SQL,
    "duration_correlation": DURATION_CORRELATION_SQL,
    "key_findings": KEY_FINDINGS_SQL,
    "top_donors": TOP_DONORS_SQL,
    "donor_running_totals": DONOR_RUNNING_TOTALS_SQL,
    "cross_regional_donors": CROSS_REGIONAL_DONORS_SQL,
    "donor_retention": DONOR_RETENTION_SQL,
    "lapsed_donor_reengagement": LAPSED_DONOR_REENGAGEMENT_SQL,
    "donor_value_segments": DONOR_VALUE_SEGMENTS_SQL,
    "top_quartile_revenue_share": TOP_QUARTILE_REVENUE_SHARE_SQL,
    "multi_region_ambassadors": MULTI_REGION_AMBASSADORS_SQL,
    "frequent_donors": FREQUENT_DONORS_SQL,
    "donor_360": DONOR_360_SQL,
    "donor_leaderboard": DONOR_LEADERBOARD_SQL,
    "donor_year_over_year": DONOR_YEAR_OVER_YEAR_SQL,
    "cohort_retention_matrix": COHORT_RETENTION_MATRIX_SQL,
    "region_donor_type_totals": REGION_DONOR_TYPE_TOTALS_SQL,
    "top_assignments": TOP_ASSIGNMENTS_SQL,
    "regional_pareto": REGIONAL_PARETO_SQL,
    "underperforming_assignments": UNDERPERFORMING_ASSIGNMENTS_SQL,
    "duration_effectiveness": DURATION_EFFECTIVENESS_SQL,
    "assignment_dashboard": ASSIGNMENT_DASHBOARD_SQL,
    "monthly_growth": MONTHLY_GROWTH_SQL,
    "monthly_kpi": MONTHLY_KPI_SQL,
    "monthly_growth_by_region": MONTHLY_GROWTH_BY_REGION_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "gift_size_distribution": GIFT_SIZE_DISTRIBUTION_SQL,
    "giving_streaks": GIVING_STREAKS_SQL,
    "assignment_funding_gap": ASSIGNMENT_FUNDING_GAP_SQL,
    "medal_standings": MEDAL_STANDINGS_SQL,
}
