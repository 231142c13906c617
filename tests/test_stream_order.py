"""Streams give the same rows whatever the order of deliveries, and new rows for a replaced table."""

from __future__ import annotations

import calendar
import datetime
import os

import pyarrow.parquet as pq
import pytest

from giftgrid import jobs
from giftgrid.plans.landing import candidates
from giftgrid.sources.landing import parse_landing_lines
from giftgrid.sources.tables import read_table
from giftgrid.streaming import landing_stream as L
from tests.conftest import tables


@pytest.fixture()
def latest_first(spark, tmp_path):
    """A way to stream the delivered lines in three parts, of which the latest deliveries come first."""
    lines = pq.read_table(f"{tables('sf0.001')}/landing_lines.parquet").sort_by("received_at")
    paths = L.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    source = tmp_path / "lines"
    source.mkdir()

    def run(start):
        step = -(-len(lines) // 3)
        for k in (2, 0, 1):
            pq.write_table(lines.slice(k * step, step), source / f"{k}.parquet")
            start(spark, str(source), paths)
        return paths

    return run


def test_the_earliest_delivery_counts(spark, latest_first):
    parsed = parse_landing_lines(read_table(spark, tables("sf0.001"), "landing_lines"))
    first = {}
    for r in sorted(candidates(parsed, "donations").collect(), key=lambda r: (r.received_at, r.file_name, r.line_no)):
        first.setdefault(r.donation_id, r)
    want = {}
    for r in first.values():
        day = r.donation_date
        month_end = datetime.datetime(day.year, day.month, calendar.monthrange(day.year, day.month)[1])
        row = want.setdefault(f"{day:%Y-%m}", [0, 0, 0])
        if r.received_at < month_end + datetime.timedelta(31):
            row[0], row[1] = row[0] + 1, row[1] + r.amount
        else:
            row[2] += 1
    found = L.late_cutoff_result(spark, latest_first(L.late_cutoff_stream)).collect()
    assert {r.month: [r.on_time_donations, r.on_time_total, r.late_donations] for r in found} == want


def test_lines_keep_their_earliest_delivery(spark, latest_first):
    want = {}
    for r in parse_landing_lines(read_table(spark, tables("sf0.001"), "landing_lines")).collect():
        key = r.file_name, r.line_no
        want[key] = min(want.get(key, r.received_at), r.received_at)
    found = L.ingested(spark, latest_first(L.ingest_landing)).collect()
    assert {(r.file_name, r.line_no): r.first_received_at for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("job", ["stream_monthly_kpi", "stream_donor_running_totals", "stream_late_gift_cutoff", "stream_ingest_landing"])
def test_a_replaced_table_is_read_anew(spark, fresh_output, tmp_path, job):
    lines = pq.read_table(f"{tables('sf0.001')}/landing_lines.parquet")
    results = []
    for folder, part in (("a", lines.slice(0, 300)), ("a", lines), ("b", lines)):
        (tmp_path / folder).mkdir(exist_ok=True)
        pq.write_table(part, tmp_path / "new.parquet")
        os.replace(tmp_path / "new.parquet", tmp_path / folder / "landing_lines.parquet")
        results.append(sorted(map(str, getattr(jobs, job)(spark, str(tmp_path / folder)).collect())))
    assert results[0] != results[1] == results[2]
