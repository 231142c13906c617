"""Validation of the three fundraising tables.

Every analysis of giving reads the *valid rows* produced here: one copy of
each accepted row, with ``donor_type`` and ``region`` standardised. Gifts are
checked against accepted donors and assignments only, so every valid gift
has exactly one valid donor and one valid assignment.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftgrid.functions import standardise
from giftgrid.operators.validation import (
    Reference,
    TableRules,
    accepted_rows,
    check_table,
    rejected_rows,
    rejection_report,
)
from giftgrid.sources.schemas import (
    ASSIGNMENTS,
    DONATIONS,
    DONORS,
    MAX_NAME_LENGTH,
    NULLABLE,
)
from giftgrid.sources.tables import RawTables


def _rules(name: str, schema, key: str, long_cols: tuple[str, ...]) -> TableRules:
    required = tuple(f.name for f in schema.fields if f.name not in NULLABLE)
    return TableRules(name, key, required, {c: MAX_NAME_LENGTH for c in long_cols})


DONOR_RULES = _rules("donors", DONORS, "donor_id", ("donor_name",))
ASSIGNMENT_RULES = _rules("assignments", ASSIGNMENTS, "assignment_id", ("assignment_name",))
DONATION_RULES = _rules("donations", DONATIONS, "donation_id", ())


@dataclass(frozen=True)
class ValidTables:
    """Valid rows of the three tables (the input of every giving analysis).

    ``sums`` holds stored sums of the gifts, by the name of the measure that
    else computes them. Analyses that run together share them.
    """

    donors: DataFrame
    assignments: DataFrame
    donations: DataFrame
    sums: dict[str, DataFrame] = field(default_factory=dict)


class Validation:
    """Accepted rows, rejected rows with reasons, and the rejection report.

    Only the checked tables are planned up front; the rejected rows and the
    report are planned when first used, so an analysis that only needs the
    valid rows pays nothing for them.
    """

    def __init__(self, valid: ValidTables, checked: dict[str, tuple[DataFrame, TableRules, list[str]]]):
        self.valid = valid
        self._checked = checked

    @cached_property
    def rejected(self) -> dict[str, DataFrame]:
        return {name: rejected_rows(df, cols) for name, (df, _, cols) in self._checked.items()}

    @cached_property
    def report(self) -> DataFrame:
        parts = [rejection_report(df, rules) for df, rules, _ in self._checked.values()]
        result = parts[0]
        for other in parts[1:]:
            result = result.unionByName(other)
        return result


def validate(raw: RawTables, keep: Callable[[DataFrame], DataFrame] | None = None) -> Validation:
    """Split each table into accepted rows and rejected rows with reasons.

    ``keep`` is applied to each table's checked rows (distinct rows with their
    reasons) before anything is derived from them; a job that stores several
    results passes ``store_rows`` so each table is checked once, not once
    per stored result.
    """
    keep = keep or (lambda df: df)
    donor_cols = [f.name for f in DONORS.fields]
    assignment_cols = [f.name for f in ASSIGNMENTS.fields]
    donation_cols = [f.name for f in DONATIONS.fields]

    donors_checked = keep(check_table(raw.donors, DONOR_RULES))
    assignments_checked = keep(check_table(raw.assignments, ASSIGNMENT_RULES))
    donors_ok = accepted_rows(donors_checked, donor_cols)
    assignments_ok = accepted_rows(assignments_checked, assignment_cols)
    donations_checked = keep(
        check_table(
            raw.donations,
            DONATION_RULES,
            (
                Reference("donor_id", donors_ok, "donor_id"),
                Reference("assignment_id", assignments_ok, "assignment_id"),
            ),
        )
    )
    donations_ok = accepted_rows(donations_checked, donation_cols)

    valid = ValidTables(
        donors=donors_ok.withColumn("donor_type", standardise("donor_type")),
        assignments=assignments_ok.withColumn("region", standardise("region")),
        donations=donations_ok,
    )
    checked = {
        "donors": (donors_checked, DONOR_RULES, donor_cols),
        "assignments": (assignments_checked, ASSIGNMENT_RULES, assignment_cols),
        "donations": (donations_checked, DONATION_RULES, donation_cols),
    }
    return Validation(valid, checked)


def valid_tables(raw: RawTables) -> ValidTables:
    return validate(raw).valid
