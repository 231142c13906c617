"""Bringing the warehouse up to date with all deliveries, in one release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftgrid.functions import money, month_key
from giftgrid.operators.materialize import store_rows
from giftgrid.plans.landing import merge_assignments, merge_donations, merge_donors
from giftgrid.plans.reports import DASHBOARD_VIEWS
from giftgrid.plans.validate import validate
from giftgrid.sources.landing import parse_landing_lines, quarantined
from giftgrid.sources.releases import publish_release
from giftgrid.sources.tables import RawTables


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Gifts and their sum per month in two states of the valid gifts, and the change."""
    sides = [
        gifts.select(month_key("donation_date").alias("month"), F.col("amount").alias(f"_{side}"))
        for side, gifts in (("before", before), ("after", after))
    ]
    months = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("month").agg(
        *[f(f"_{side}").alias(f"{name}_{side}") for side in ("before", "after") for name, f in (("donations", F.count), ("total", F.sum))]
    )
    totals = {side: money(F.coalesce(f"total_{side}", F.lit(0))) for side in ("before", "after")}
    return months.select(
        "month",
        "donations_before",
        totals["before"].alias("total_before"),
        "donations_after",
        totals["after"].alias("total_after"),
        money(totals["after"] - totals["before"]).alias("change"),
    )


def refresh_warehouse(raw: RawTables, valid_before: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply all deliveries to the three tables, validate them and publish everything at once.

    The release ``warehouse`` holds the merged tables, their rejected rows with
    reasons, lines that did not parse, the dashboards with a snapshot of each,
    and the returned table: how each month's valid giving changed. The result
    depends on the inputs alone, so the job can be repeated.
    """
    parsed = store_rows(parse_landing_lines(lines))
    merged = RawTables(
        donors=store_rows(merge_donors(raw.donors, parsed)),
        assignments=store_rows(merge_assignments(raw.assignments, parsed)),
        donations=store_rows(merge_donations(raw.donations, parsed)),
    )
    checked = validate(merged, keep=store_rows)
    tables = {
        "warehouse_donors": merged.donors,
        "warehouse_assignments": merged.assignments,
        "warehouse_donations": merged.donations,
        "warehouse_quarantine": quarantined(parsed),
        "warehouse_restatement": restated_months(valid_before, checked.valid.donations),
    }
    tables |= {f"warehouse_rejected_{name}": rows for name, rows in checked.rejected.items()}
    tables |= {f"warehouse_{name}": analysis(checked.valid) for name, analysis in DASHBOARD_VIEWS.items()}
    return publish_release(tables, "warehouse")["warehouse_restatement"]
