"""Every analysis with a reference statement returns the same rows as DuckDB.

Run on the 0.01 tables and on the odd copy, whose nulls, repeated rows and
repeated keys exercise the validation rules.
"""

from __future__ import annotations

import pytest

from giftgrid import jobs
from giftgrid.plans.sql import REFERENCE_SQL
from tests.compare import assert_same, duck
from tests.conftest import tables

# Queries whose result order is part of the result (ties broken by id).
ORDERED = {"top_donors", "top_assignments", "frequent_donors", "monthly_growth", "monthly_kpi"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, name, scale):
    tables_dir = tables(scale)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), REFERENCE_SQL[name], ordered=name in ORDERED)
