"""References with a hot key are checked by a join that Spark can split; stored versions don't disturb each other."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from giftgrid.operators import validation
from giftgrid.operators.materialize import store_rows
from giftgrid.operators.validation import Reference, TableRules, absent_keys, accepted_rows, check_table, distinct_rows
from giftgrid.sources.catalog import database, is_complete, read_saved, save_table

SPLIT_SOON = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_parent_is_split(spark):
    for key, value in SPLIT_SOON.items():
        spark.conf.set(key, value)
    try:
        parents = spark.range(500).selectExpr("id AS donor_id", "'n' AS name")
        parents = accepted_rows(check_table(parents, TableRules("donors", "donor_id", ("name",))), ["donor_id"])
        gifts = spark.range(0, 40_000, 1, 8).selectExpr("id AS gift_id", "if(id % 2 = 0, 7, id % 600) AS donor_id")
        rules = TableRules("gifts", "gift_id", ("donor_id",))
        checked = check_table(gifts, rules, (Reference("donor_id", parents, "donor_id"),))
        orphans = [r for r in checked.collect() if r["_reasons"]]
        plan = checked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in SPLIT_SOON:
            spark.conf.unset(key)
    expected = [i for i in range(40_000) if i % 2 and i % 600 >= 500]
    assert sorted(r.gift_id for r in orphans) == expected
    assert "skew=true" in plan


def test_larger_tables_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 100)
    rows = spark.range(4000).selectExpr("id DIV 2 AS k", "if(id < 20, NULL, if(id < 40, id, 0)) AS x")
    found = distinct_rows(rows, "k")
    assert found.rdd.getNumPartitions() == 40
    counts = found.groupBy("_copies", "_versions").count().collect()
    # Pairs of equal rows, NULLs among them, are one row each; ten keys have two different rows.
    assert sorted(map(tuple, counts)) == [(1, 2, 20), (2, 1, 1990)]


@pytest.mark.parametrize("most", [0, 100])
def test_absent_keys(spark, monkeypatch, most):
    monkeypatch.setattr(validation, "MAX_BROADCAST_KEYS", most)
    gifts = spark.range(1000).selectExpr("if(id % 10 = 0, NULL, id % 7) AS donor_id")
    absent = absent_keys(gifts, "donor_id", spark.range(5), "id")
    assert sorted(r.donor_id for r in absent.collect()) == [5, 6]
    assert ("ResolvedHint" in absent._jdf.queryExecution().analyzed().toString()) == (most > 0)


def test_versions_are_independent(spark, fresh_output):
    assert not is_complete(spark, "numbers")
    with ThreadPoolExecutor(4) as pool:
        saved = list(pool.map(lambda n: save_table(spark.range(n), "numbers"), [10, 20, 30, 40]))
    assert [df.count() for df in saved] == [10, 20, 30, 40]
    last = save_table(spark.range(5), "numbers")
    assert saved[0].count() == 10 and last.count() == 5
    assert spark.table(f"{database(spark)}.numbers").count() == 5
    assert read_saved(spark, "numbers").count() == 5


def test_rows_with_a_key_of_their_own_stay_where_they_are(spark):
    alone = [(k, "a") for k in range(2000)]
    together = [(5000, "a"), (5000, "a"), (5000, "b"), (5001, None), (5001, None), (None, "a"), (None, "a"), (None, None)]
    rows = spark.createDataFrame(alone + together, "k long, x string")
    found = [tuple(r) for r in distinct_rows(rows, "k").select("k", "x", "_copies", "_versions").collect()]
    assert [r for r in found if r[0] is not None and r[0] < 5000] == [(*r, 1, 1) for r in alone]
    others = {(5000, "a", 2, 2), (5000, "b", 1, 2), (5001, None, 2, 1), (None, "a", 2, 2), (None, None, 1, 2)}
    assert {r for r in found if r[0] is None or r[0] >= 5000} == others and len(found) == 2005


def test_stored_rows_keep_names_types_and_values(spark, fresh_output):
    rows = spark.sql("SELECT 1L AS `a key`, CAST(1.5 AS DECIMAL(12, 2)) AS x, array('p', NULL) AS list UNION ALL SELECT NULL, NULL, NULL")
    stored = store_rows(rows)
    assert stored.dtypes == rows.dtypes and sorted(stored.collect(), key=str) == sorted(rows.collect(), key=str)
