"""The lapse model meets its held-out quality bar; merges equal a brute-force upsert."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from giftgrid import jobs
from giftgrid.sources.landing import parse_landing_lines, typed_records
from giftgrid.sources.tables import read_table
from tests.conftest import tables

GIFT_FIELDS = ["donation_id", "donor_id", "amount", "donation_date", "assignment_id"]


def test_lapse_scores_rank_lapsed_donors_first(spark, fresh_output):
    scores = jobs.donor_lapse_model(spark, tables("sf0.01"))
    assert scores.columns == ["donor_id", "lapse_probability"]
    gifts = jobs._valid(spark, tables("sf0.01")).donations.withColumn("y", F.year("donation_date"))
    latest = gifts.agg(F.max("y")).collect()[0][0]
    earlier = gifts.where(F.col("y") < latest).select("donor_id").distinct()
    active = gifts.where(F.col("y") == latest).select("donor_id").distinct().withColumn("_a", F.lit(1))
    labelled = earlier.join(active, "donor_id", "left").select(
        "donor_id", F.when(F.col("_a").isNull(), 1.0).otherwise(0.0).alias("label")
    )
    # One score per donor with a gift before the latest year, every one a probability.
    assert scores.count() == labelled.count() == scores.select("donor_id").distinct().count()
    assert scores.where((F.col("lapse_probability") < 0) | (F.col("lapse_probability") > 1)).count() == 0
    joined = scores.join(labelled, "donor_id")
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="lapse_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(joined)
    assert auc >= 0.70


def _brute_force_merge(spark, tables_dir):
    base = read_table(spark, tables_dir, "donations")
    recs = typed_records(parse_landing_lines(read_table(spark, tables_dir, "landing_lines")), "donations")
    for c in GIFT_FIELDS:
        recs = recs.where(F.col(c).isNotNull())
    w = Window.partitionBy("donation_id").orderBy(
        F.desc("received_at"), F.desc("line_no"), F.desc("file_name")
    )
    winners = recs.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*GIFT_FIELDS)
    # rows without a winner stay, repeats included (a NULL id never matches, so it stays too)
    kept = base.join(winners.select("donation_id"), "donation_id", "left_anti").select(*GIFT_FIELDS)
    return kept.unionByName(winners)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_donations_equals_brute_force_and_is_idempotent(spark, fresh_output, scale):
    first = jobs.merge_landing_donations(spark, tables(scale))
    want = _brute_force_merge(spark, tables(scale))
    assert first.columns == GIFT_FIELDS
    got_rows = sorted(first.collect(), key=str)
    assert got_rows == sorted(want.collect(), key=str)
    again = jobs.merge_landing_donations(spark, tables(scale))
    assert sorted(again.collect(), key=str) == got_rows


def test_an_old_placeholder_date_takes_no_cluster(spark):
    rows = jobs.donor_rfm_clusters(spark, tables("sf0.01"))
    sizes = {r["cluster"]: r["count"] for r in rows.groupBy("cluster").count().collect()}
    assert sorted(sizes) == [1, 2, 3, 4]
    assert min(sizes.values()) > 0.02 * sum(sizes.values())
