"""Latest-record upserts keyed by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(candidates: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key``: the candidate with the largest ``order`` tuple.

    A single aggregate of ``max(struct(order..., values...))``: partial
    aggregation keeps one row per key per task, so a key with many
    deliveries never gathers them in one place.
    """
    best = candidates.groupBy(key).agg(F.max(F.struct(*order, *values)).alias("_w"))
    return best.select(key, *[F.col(f"_w.{v}").alias(v) for v in values])


def upsert(current: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    """``current`` with every row of a key present in ``winners`` replaced by the winner.

    Rows whose key has no winner stay unchanged, repeats included. The result
    depends only on the inputs, so running it again gives the same table.
    """
    kept = current.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*current.columns))
