"""Reference SQL (DuckDB dialect) stating what each analysis returns.

The statements read the stored tables ``donors``, ``assignments``,
``donations`` and ``landing_lines`` and are written independently of the
Spark plans, as a second statement of each result. Money ratios are rounded
exactly in integer arithmetic because DuckDB divides decimals as doubles.
"""

from giftgrid.plans.sql.statements import REFERENCE_SQL


def reference_sql(name: str) -> str:
    return REFERENCE_SQL[name]


__all__ = ["REFERENCE_SQL", "reference_sql"]
