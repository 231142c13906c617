"""Streaming jobs equal a batch statement of their result; sketches stay within their bounds.

The stream tests split the delivered lines of the 0.01 tables into many
files by delivery time, stream the first half, stop, add the rest and
restart from the checkpoint: the final rows must equal the batch answer
over all lines, with nothing lost or counted twice.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from giftgrid import jobs
from giftgrid.sources.landing import parse_landing_lines, typed_records
from giftgrid.sources.schemas import LANDING_LINES
from giftgrid.sources.tables import read_table
from giftgrid.streaming import landing_stream as L
from tests.conftest import tables

GIFT_FIELDS = ("donation_id", "donor_id", "amount", "donation_date", "assignment_id")


def _split_source(tables_dir: str, parts: int) -> tuple[str, list[str]]:
    """Write the landing lines as ``parts`` files ordered by delivery time; return them unpublished."""
    t = pq.read_table(f"{tables_dir}/landing_lines.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("received_at", "ascending"), ("file_name", "ascending")]))
    stage = tempfile.mkdtemp(prefix="giftgrid-stage-")
    files = []
    step = -(-t.num_rows // parts)
    for i in range(parts):
        path = os.path.join(stage, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="giftgrid-source-"), files


def _publish(files: list[str], source: str) -> None:
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))


def _feed_gifts(spark, tables_dir):
    recs = typed_records(parse_landing_lines(read_table(spark, tables_dir, "landing_lines")), "donations")
    for c in GIFT_FIELDS:
        recs = recs.where(F.col(c).isNotNull())
    w = Window.partitionBy("donation_id").orderBy(
        F.desc("received_at"), F.desc("line_no"), F.desc("file_name")
    )
    return recs.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def _rows(df, cols):
    return sorted(
        tuple(round(float(r[c]), 2) if hasattr(r[c], "as_tuple") else r[c] for c in cols)
        for r in df.select(*cols).collect()
    )


@pytest.fixture(scope="module")
def stream_source():
    return _split_source(tables("sf0.01"), 8)


def _run_in_two_halves(spark, source, files, start, result, job):
    paths = L.stream_paths(spark, job, source)
    _publish(files[:4], source)
    start(spark, source, paths, max_files_per_trigger=2)
    _publish(files[4:], source)
    start(spark, source, paths, max_files_per_trigger=2)
    return result(spark, paths)


def test_monthly_kpi_stream_equals_batch(spark, fresh_output, stream_source):
    source, files = stream_source
    got = _run_in_two_halves(
        spark, source, files, L.monthly_kpi_stream, L.monthly_kpi_result, "test_kpi"
    )
    gifts = _feed_gifts(spark, tables("sf0.01"))
    want = gifts.groupBy(F.date_format("donation_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("total_donations"),
        F.count_distinct("donor_id").alias("unique_donors"),
        F.sum("amount").alias("total_raised"),
        F.round(F.sum("amount") / F.count(F.lit(1)), 2).alias("avg_donation"),
    )
    cols = ["month", "total_donations", "unique_donors", "total_raised", "avg_donation"]
    assert got.columns == cols
    assert _rows(got, cols) == _rows(want, cols)


def test_donor_totals_stream_equals_batch(spark, fresh_output):
    source, files = _split_source(tables("sf0.01"), 8)
    got = _run_in_two_halves(
        spark, source, files, L.donor_totals_stream, L.donor_totals_result, "test_donor_totals"
    )
    gifts = _feed_gifts(spark, tables("sf0.01"))
    want = gifts.groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("num_donations"),
        F.sum("amount").alias("total_donated"),
        F.min("donation_date").alias("first_donation_date"),
        F.max("donation_date").alias("last_donation_date"),
    )
    cols = ["donor_id", "num_donations", "total_donated", "first_donation_date", "last_donation_date"]
    assert got.columns == cols
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unique_donors_within_bound(spark, scale):
    got = {r["month"]: r for r in jobs.approx_unique_donors_monthly(spark, tables(scale)).collect()}
    gifts = jobs._valid(spark, tables(scale)).donations
    exact = (
        gifts.groupBy(F.date_format("donation_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("donor_id").alias("d"))
        .collect()
    )
    assert set(got) == {r["month"] for r in exact}
    for r in exact:
        g = got[r["month"]]
        assert g["num_donations"] == r["n"]
        if r["d"] < 150:
            assert g["approx_unique_donors"] == r["d"]
        else:
            assert abs(g["approx_unique_donors"] - r["d"]) <= 0.05 * r["d"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_donors_finds_every_heavy_hitter(spark, scale):
    support, error = 0.001, 0.00025
    got = {r["donor_id"]: r["est_count"] for r in jobs.approx_top_donors(spark, tables(scale)).collect()}
    gifts = jobs._valid(spark, tables(scale)).donations
    n = gifts.count()
    counts = {r["donor_id"]: r["c"] for r in gifts.groupBy("donor_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    for donor, c in counts.items():
        if c >= support * n:
            assert donor in got
        if donor in got:
            assert c >= (support - 2 * error) * n
            assert c - error * n <= got[donor] <= c


def test_approx_top_donors_runs_no_python(spark):
    plan = jobs.approx_top_donors(spark, tables("sf0.01"))._jdf.queryExecution().toString()
    assert "approx_top_k" in plan and "InPandas" not in plan


def test_approx_value_tiers_within_rank_error(spark):
    row = jobs.approx_donor_value_tiers(spark, tables("sf0.01")).collect()[0]
    totals = sorted(
        float(r["t"])
        for r in jobs._valid(spark, tables("sf0.01"))
        .donations.groupBy("donor_id")
        .agg(F.sum("amount").alias("t"))
        .collect()
    )
    n = len(totals)
    assert row["n_givers"] == n
    for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        v = row[name]
        below = sum(1 for t in totals if t < v)
        at_most = sum(1 for t in totals if t <= v)
        assert below / n <= q + 0.001 and at_most / n >= q - 0.001


def test_long_file_is_ingested_in_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "LINES_PER_STATE", 3)
    source = str(tmp_path / "lines")
    paths = L.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    for day, n in ((1, 8), (2, 10)):  # the second delivery repeats the first and adds two lines
        rows = [("donors_1.csv", i, f"{i},Donor {i},Individual", datetime(2024, 1, day)) for i in range(n)]
        spark.createDataFrame(rows, LANDING_LINES).write.mode("append").parquet(source)
        L.ingest_landing(spark, source, paths)
    found = sorted((r.line_no, r.first_received_at.day) for r in L.ingested(spark, paths).collect())
    assert found == [(i, 1 if i < 8 else 2) for i in range(10)]
