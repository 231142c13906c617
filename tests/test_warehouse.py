"""A release appears whole or not at all, and the refreshed warehouse equals the merges it is made of."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from giftgrid import jobs
from giftgrid.plans.reports import DASHBOARD_VIEWS
from giftgrid.plans.validate import validate
from giftgrid.sources import releases
from giftgrid.sources.releases import publish_release
from giftgrid.sources.tables import RawTables, load_raw_tables
from tests.conftest import tables


@pytest.fixture()
def own_database(spark, fresh_output):
    """A database of its own, as tables of the catalog outlive a test's folder."""
    name = f"releases_{abs(hash(fresh_output))}"
    spark.conf.set("spark.giftgrid.database", name)
    yield name
    spark.conf.unset("spark.giftgrid.database")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_release_is_published_whole_or_not_at_all(spark, own_database, monkeypatch):
    pair = lambda n: {"small": spark.range(n), "large": spark.range(n * 10).withColumn("n", F.lit(n))}
    read = lambda: (spark.table(f"{own_database}.small").count(), spark.table(f"{own_database}.large").count())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(releases, "switch_release", stop)
        with pytest.raises(RuntimeError):
            publish_release(pair(2), "numbers")
        assert read() == (0, 0)
    publish_release(pair(3), "numbers")
    assert read() == (3, 30)
    with monkeypatch.context() as patch:
        patch.setattr(releases, "switch_release", stop)
        with pytest.raises(RuntimeError):
            publish_release(pair(4), "numbers")
    assert read() == (3, 30)
    with ThreadPoolExecutor(3) as pool:
        stored = list(pool.map(lambda n: publish_release(pair(n), "numbers"), [5, 6, 7]))
    small, large = read()
    assert small in (5, 6, 7) and large == small * 10
    assert [s["small"].count() for s in stored] == [5, 6, 7]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_warehouse(spark, own_database, scale):
    found = jobs.refresh_warehouse(spark, tables(scale))
    merged = RawTables(
        jobs.merge_landing_donors(spark, tables(scale)),
        jobs.merge_landing_assignments(spark, tables(scale)),
        jobs.merge_landing_donations(spark, tables(scale)),
    )
    for name in ("donors", "assignments", "donations"):
        assert rows(spark.table(f"{own_database}.warehouse_{name}")) == rows(getattr(merged, name))
    checked = validate(merged)
    for name, rejected in checked.rejected.items():
        assert rows(spark.table(f"{own_database}.warehouse_rejected_{name}")) == rows(rejected)
    for name, analysis in DASHBOARD_VIEWS.items():
        assert rows(spark.table(f"{own_database}.warehouse_{name}")) == rows(analysis(checked.valid))

    want = {}
    for side, gifts in enumerate((validate(load_raw_tables(spark, tables(scale))).valid.donations, checked.valid.donations)):
        for r in gifts.collect():
            month = want.setdefault(f"{r.donation_date:%Y-%m}", [0, 0, 0, 0])
            month[2 * side] += 1
            month[2 * side + 1] += r.amount
    assert {r.month: [r.donations_before, r.total_before, r.donations_after, r.total_after] for r in found.collect()} == want
    assert all(r.change == r.total_after - r.total_before for r in found.collect())
    assert rows(jobs.refresh_warehouse(spark, tables(scale))) == rows(found)
