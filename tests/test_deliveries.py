"""Histories and counts of deliveries equal a plain pass over all delivered records."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from giftgrid import jobs
from giftgrid.plans.landing import LATEST, candidates
from giftgrid.sources.landing import TARGETS, parse_landing_lines
from giftgrid.sources.tables import read_table
from tests.conftest import tables

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def landed(request, spark):
    """Folder, all distinct lines, what parses of them, and the records that can enter a table, in their order."""
    tables_dir = tables(request.param)
    lines = read_table(spark, tables_dir, "landing_lines")
    parsed = parse_landing_lines(lines).persist()
    records = {t: sorted(candidates(parsed, t).collect(), key=lambda r: tuple(r[c] for c in LATEST)) for t in TARGETS}
    distinct = {(r.file_name, r.line_no, r.received_at) for r in lines.collect()}
    yield tables_dir, distinct, parsed.select("file_name", "received_at", "parsed").collect(), records
    parsed.unpersist()


def test_assignment_history(spark, landed, fresh_output):
    tables_dir, _, _, records = landed
    stored = defaultdict(set)
    for r in read_table(spark, tables_dir, "assignments").collect():
        stored[r.assignment_id].add(tuple(r)[1:])
    versions = {i: [(None, *rows)] for i, rows in stored.items() if len(rows) == 1}
    last_at = {(r.assignment_id, r.received_at): r for r in records["assignments"]}
    for (i, at), r in sorted(last_at.items(), key=lambda item: item[0][1]):
        values = tuple(r)[4:]
        if not versions.get(i) or versions[i][-1][1] != values:
            versions.setdefault(i, []).append((at, values))
    want = [
        (i, n, start, own[n][0] if n < len(own) else None, *values) for i, own in versions.items() for n, (start, values) in enumerate(own, 1)
    ]
    got = jobs.assignment_history(spark, tables_dir).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    merged = {tuple(r) for r in jobs.merge_landing_assignments(spark, tables_dir).collect()}
    delivered = {r.assignment_id for r in records["assignments"]}
    assert all((r.assignment_id, *tuple(r)[4:]) in merged for r in got if r.valid_to is None and r.assignment_id in delivered)


def test_every_delivered_line_is_accounted_for(spark, landed):
    tables_dir, distinct, parsed, records = landed
    total = Counter((f, at) for f, _, at in distinct)
    read, rejected = Counter((r.file_name, r.received_at) for r in parsed), Counter((r.file_name, r.received_at) for r in parsed if not r.parsed)
    complete = Counter((r.file_name, r.received_at) for rows in records.values() for r in rows)
    winners = {(t, r[3]): (r.file_name, r.received_at) for t, rows in records.items() for r in rows}
    applied = Counter(winners.values())
    want = {
        d: (d[0].split("_")[0], n, n - read[d], rejected[d], read[d] - rejected[d] - complete[d], complete[d] - applied[d], applied[d])
        for d, n in total.items()
    }
    got = jobs.delivery_reconciliation(spark, tables_dir).collect()
    assert {(r.file_name, r.received_at): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_reporting_lag(spark, landed):
    tables_dir, _, _, records = landed
    gifts = records["donations"]
    index = lambda d: d.year * 12 + d.month - 1
    last = max(index(r.received_at) for r in gifts) + 1
    want = {}
    for cut_off in range(min(index(r.donation_date) for r in gifts) + 1, last + 1):
        at = datetime.datetime(cut_off // 12, cut_off % 12 + 1, 1)
        known = {r.donation_id: r for r in gifts if r.received_at < at}
        for month in {index(r.donation_date) for r in gifts}:
            if month < cut_off:
                amounts = [r.amount for r in known.values() if index(r.donation_date) == month]
                want[f"{month // 12:04}-{month % 12 + 1:02}", cut_off - month - 1] = (len(amounts), sum(amounts, Decimal(0)))
    final = {m: want[m, a][1] for m, a in sorted(want)}
    pct = lambda x, of: float((100 * x / of).quantize(Decimal("0.01"), ROUND_HALF_UP)) if of else None
    got = {(r.month, r.months_after): (r.num_known, r.total_known, r.pct_of_final) for r in jobs.gift_reporting_lag(spark, tables_dir).collect()}
    assert got == {k: (n, total, pct(total, final[k[0]])) for k, (n, total) in want.items()}
