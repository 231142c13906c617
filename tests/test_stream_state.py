"""Gifts share the state that a stream keeps for them."""

from __future__ import annotations

import datetime
import os

from giftgrid.streaming import landing_stream as L


def test_thousands_of_gifts_share_a_state(spark, tmp_path):
    # Invented lines: 3000 gifts, of which every third is corrected by a later file.
    source = tmp_path / "lines"
    os.mkdir(source)
    paths = L.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    for day, step, amount in ((1, 1, 10), (2, 3, 25)):
        at = datetime.datetime(2024, 5, day)
        lines = [(f"donations_2024050{day}.csv", k + 2, f"{20000 + k},{k % 7},{amount}.00,2024-04-03,5", at) for k in range(0, 3000, step)]
        df = spark.createDataFrame(lines, L.LANDING_LINES)
        df.coalesce(1).write.mode("append").parquet(str(source))
        L.donor_totals_stream(spark, str(source), paths)
    state = spark.read.format("statestore").option("operatorId", 1).load(paths.checkpoint)
    assert state.count() == 1
    rows = L.donor_totals_result(spark, paths).collect()
    assert {r.donor_id: r.num_donations for r in rows} == {d: len(range(d, 3000, 7)) for d in range(7)}
    assert sum(r.total_donated for r in rows) == 2000 * 10 + 1000 * 25
