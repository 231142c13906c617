"""The distributed ranking operators equal Spark's built-in windows.

Inputs are small rows built here, with a hot group, ties, NULL values and a
NULL group key.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from giftgrid.operators.ranking import exact_percentile, with_positions, with_ranks


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(1, 1201):
        g = 1 if i % 3 else rnd.choice([2, 3, 4, None])  # group 1 holds two thirds of all rows
        v = None if i % 97 == 0 else rnd.choice([1, 2, 2, 3, 5, 8, 13, 100, -4, 0])
        amount = Decimal(rnd.randint(-500, 5000)) / 100
        data.append((i, g, v, amount))
    data.append((1201, 5, 7, Decimal("1.00")))  # a group of one row
    return spark.createDataFrame(
        data, "id long, g long, v long, amount decimal(10,2)"
    )


def _collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("descending", [True, False])
def test_ranks_match_windows(rows, descending):
    got = with_ranks(rows, "v", ["g"], descending=descending, buckets=4)
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    w = Window.partitionBy("g").orderBy(order)
    want = (
        rows.withColumn("_rank", F.rank().over(w))
        .withColumn("_dense_rank", F.dense_rank().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("g")))
    )
    cols = ["id", "_rank", "_dense_rank", "_n"]
    assert _collect(got, cols) == _collect(want, cols)


def test_global_ranks_match_windows(rows):
    got = with_ranks(rows, "v", buckets=5)
    w = Window.orderBy(F.col("v").desc_nulls_last())
    want = rows.withColumn("_rank", F.rank().over(w)).withColumn("_dense_rank", F.dense_rank().over(w))
    cols = ["id", "_rank", "_dense_rank"]
    assert _collect(got, cols) == _collect(want, cols)


@pytest.mark.parametrize("scale", ["log", "linear"])
def test_positions_and_frames_match_windows(rows, scale):
    got = with_positions(
        rows,
        "v",
        "id",
        ["g"],
        descending=True,
        measure="amount",
        buckets=4,
        scale=scale,
        trailing=3,
    )
    part = Window.partitionBy("g")
    w = part.orderBy(F.col("v").desc_nulls_last(), F.col("id").asc())
    want = (
        rows.withColumn("_pos", F.row_number().over(w))
        .withColumn("_cum", F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_total", F.sum("amount").over(part))
        .withColumn("_tsum", F.sum("amount").over(w.rowsBetween(-2, 0)))
        .withColumn("_tcnt", F.count(F.lit(1)).over(w.rowsBetween(-2, 0)))
    )
    cols = ["id", "_pos", "_cum", "_total", "_tsum", "_tcnt"]
    assert _collect(got, cols) == _collect(want, cols)


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.9, 1.0])
def test_exact_percentile_matches_builtin(rows, q):
    got = exact_percentile(rows.where(F.col("v").isNotNull()), "amount", q, buckets=4).collect()[0][0]
    want = rows.where(F.col("v").isNotNull()).agg(F.percentile(F.col("amount").cast("double"), q)).collect()[0][0]
    assert got == pytest.approx(want, abs=1e-9)


def test_running_sums_in_date_order(spark):
    """One donor with most of the gifts, ordered by date, with missing dates."""
    rnd = random.Random(3)
    first = date(2020, 1, 1)
    gifts = [
        (i, 1 if i % 10 else i, None if i % 50 == 0 else first + timedelta(days=rnd.randrange(300)), Decimal(i))
        for i in range(800)
    ]
    rows = spark.createDataFrame(gifts, "id long, donor long, day date, amount decimal(10,2)")
    got = with_positions(rows, "day", "id", ["donor"], descending=False, measure="amount", trailing=3)
    w = Window.partitionBy("donor").orderBy(F.col("day").asc_nulls_last(), "id")
    want = rows.select(
        "id",
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("amount").over(w.rowsBetween(-2, 0)).alias("_tsum"),
    )
    assert _collect(got, ["id", "_cum", "_tsum"]) == _collect(want, ["id", "_cum", "_tsum"])
