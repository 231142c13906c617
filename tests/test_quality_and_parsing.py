"""Quality checks, donor types and delivered lines against rows written by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from giftgrid.functions.text import standardise
from giftgrid.sources.landing import parse_lines


@pytest.fixture(scope="module")
def raw(spark):
    donors = [(1, "Ann", "Individual"), (1, "Ann", "Individual"), (2, "Bo", " individual"), (3, "Cy", None)]
    assignments = [(7, "Well", "North", Decimal(-5)), (8, "Roof", "South", Decimal(0)), (9, "Barn", None, Decimal(-50)), (9, "Barn", None, None)]
    return SimpleNamespace(
        donors=spark.createDataFrame(donors, "donor_id long, donor_name string, donor_type string"),
        assignments=spark.createDataFrame(
            assignments, "assignment_id long, assignment_name string, region string, budget decimal(15,2)"
        ),
        donations=spark.createDataFrame([(5,), (5,), (5,), (6,)], "donation_id long"),
    )


def test_standardising_twice_changes_nothing(spark):
    df = spark.createDataFrame([("ßa",), (" CORPORATE ",), ("",), (None,), ("éCOLE",)], "t string")
    once = df.select(standardise("t").alias("t"))
    assert [r.t for r in once.collect()] == ["Ssa", "Corporate", "", None, "École"]
    assert once.select(standardise("t").alias("t")).collect() == once.collect()


@pytest.mark.parametrize(
    ("line", "name"),
    [
        ("1,Ann,Individual", "Ann"),
        ('1,O"Brien,Individual', 'O"Brien'),
        ('1,"Mill, Ann",Individual', "Mill, Ann"),
        ('1,"Ann ""A"" Mill",Individual', 'Ann "A" Mill'),
        ("1,,Individual\r", None),
    ],
)
def test_delivered_donor_lines(spark, line, name):
    rows = spark.createDataFrame(
        [("donors_20230102_1.csv", 1, line, datetime(2023, 1, 2))],
        "file_name string, line_no long, line string, received_at timestamp",
    )
    parsed = parse_lines(rows).first()
    assert parsed.reason is None
    assert list(parsed.fields) == ["1", name, "Individual"]
