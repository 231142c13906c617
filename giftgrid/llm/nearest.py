"""Approximate nearest neighbours by cosine, with early abandoned distances.

Vectors are dealt to lists around centres. A query scans the lists nearest to
it. Vectors are rotated at random first, so the distance over a few dimensions
tells how large the whole is likely to be: candidates that would not make it
are dropped after a block or two of columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftgrid.operators.materialize import materialize

BLOCK = 16
#: How many standard errors a partial distance must lie beyond the limit.
DOUBT = 2.1


def train_centres(sample: np.ndarray, n_lists: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Spherical k-means over unit vectors."""
    centres = sample[rng.choice(len(sample), min(n_lists, len(sample)), replace=False)]
    for _ in range(rounds):
        to = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, to, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def scan_list(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each rotated unit query the rows of ``vectors`` that may be among its ``k`` nearest."""
    dims = vectors.shape[1]
    first = np.argsort(ids, kind="stable")[: 8 * k]
    for at, query in enumerate(queries):
        start = first[ids[first] != own[at]]
        known = np.sort(((vectors[start] - query) ** 2).sum(axis=1))
        limit = known[k - 1] if len(known) >= k else np.inf
        alive = np.flatnonzero(ids != own[at])
        partial = np.zeros(len(alive))
        for a in range(0, dims, BLOCK):
            b = min(a + BLOCK, dims)
            partial += ((vectors[alive, a:b] - query[a:b]) ** 2).sum(axis=1)
            # Fewer columns leave more doubt; over all of them there is none.
            doubt = 0.0 if b == dims else DOUBT / np.sqrt(b)
            keep = partial <= limit * b / dims * (1 + doubt) ** 2 + 1e-9
            alive, partial = alive[keep], partial[keep]
        yield at, alive


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 20_000,
    probe_share: float = 0.8,
    rows_per_task: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``,
    the cosine in double precision over the vectors as given; equal scores are
    ranked by id. Centres are trained on at most ``sample_rows`` rows, all rows
    are indexed, and a query scans the nearest ``probe_share`` of the lists, or
    more until they hold ``k`` others. Vectors that are NULL, zero, of another
    length than most, or hold NULL or non-finite components take no part.
    Lists are scanned in parts, so rows that are all alike don't meet in one task.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks")
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    schema = "query_id long, rank int, id long, score double"
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    dims, n_rows = common["n"], common["count"]
    rows = rows.where(F.size("v") == dims)

    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    unit = lambda v: (u := v / np.abs(v).max(axis=1, keepdims=True)) / np.linalg.norm(u, axis=1, keepdims=True)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toPandas()["v"]
    centres = train_centres(unit(np.stack(sample)) @ rotation, int(np.clip(np.sqrt(n_rows) / 2, 1, 2048)), rng)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = np.argmax(unit(np.stack(batch["v"])) @ rotation @ centres.T, axis=1)
                yield batch.assign(list=near.astype(np.int32))

    indexed = materialize(rows.mapInPandas(assign, "id long, v array<double>, asks boolean, list int"))
    # One row per list, 2048 at most.
    sizes = np.zeros(len(centres), np.int64)
    for r in indexed.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    parts = np.maximum(1, -(-sizes // rows_per_task))
    n_probe = int(np.ceil(probe_share * len(centres)))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            order = np.argsort(-(unit(np.stack(batch["v"])) @ rotation @ centres.T), axis=1)
            enough = np.argmax(np.cumsum(sizes[order], axis=1) >= min(k + 1, sizes.sum()), axis=1) + 1
            lists = [o[: max(n_probe, e)] for o, e in zip(order, enough)]
            meets = [[(int(x), p) for x in own if sizes[x] for p in range(parts[x])] for own in lists]
            out = batch[["id", "v"]].assign(meets=meets).explode("meets", ignore_index=True)
            yield pd.DataFrame({"id": out["id"], "v": out["v"], "list": [m[0] for m in out["meets"]], "part": [m[1] for m in out["meets"]]})

    part_of = F.create_map(*[F.lit(int(x)) for pair in enumerate(parts) if pair[1] > 1 for x in pair]) if (parts > 1).any() else None
    n_parts = F.coalesce(part_of[F.col("list")], F.lit(1)) if part_of is not None else F.lit(1)
    dealt = indexed.select("id", "v", "list", F.pmod(F.xxhash64("id"), n_parts).cast("int").alias("part"))
    asked = indexed.where("asks").select("id", "v").mapInPandas(probe, "id long, v array<double>, list int, part int")
    # Queries of a crowded list are dealt out too; each group of them scans the part by itself.
    n_asked = asked.groupBy("list", "part").agg(F.ceil(F.count("*") / rows_per_task).cast("int").alias("groups"))
    n_asked = materialize(n_asked)
    asked = asked.join(n_asked, ["list", "part"]).withColumn("group", F.pmod(F.xxhash64("id"), F.col("groups")).cast("int"))
    dealt = dealt.join(n_asked, ["list", "part"]).withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))

    def scan(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            q, x, ids = np.stack(left["v"]), np.stack(right["v"]), right["id"].to_numpy()
            own, norms = left["id"].to_numpy(), np.sqrt((x * x).sum(axis=1))
            for at, rows in scan_list(unit(q) @ rotation, own, unit(x) @ rotation, ids, k):
                score = (x[rows] * q[at]).sum(axis=1) / (norms[rows] * np.sqrt((q[at] * q[at]).sum()))
                best = np.lexsort((ids[rows], -score))[:k]
                out += [(own[at], ids[rows[b]], score[b]) for b in best]
        return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    keys = ["list", "part", "group"]
    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(scan, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
