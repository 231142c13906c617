"""Hard negatives: rows of another label that score close to an anchor's positives.

Anchors are joined to a minimum spanning tree that also holds the origin. A
row's score at an anchor differs from its score at the anchor above by at most
the length of the edge between them times the row's norm. So only rows whose
bounds overlap a window that counts are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftgrid.operators.materialize import materialize


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """Edges ``(anchor, the one above it, length)`` from the top down, branch by branch.

    -1 is the origin, at the top of the tree.
    """
    norms = (anchors * anchors).sum(axis=1)
    nearest, length = np.full(len(anchors), -1), norms.copy()
    children: dict[int, list[tuple[int, float]]] = {}
    waiting = np.ones(len(anchors), bool)
    for _ in range(len(anchors)):
        k = int(np.argmin(np.where(waiting, length, np.inf)))
        waiting[k] = False
        children.setdefault(int(nearest[k]), []).append((k, float(np.sqrt(max(length[k], 0)))))
        to_k = norms + norms[k] - 2 * (anchors @ anchors[k])
        nearer = waiting & (to_k < length)
        nearest[nearer], length[nearer] = k, to_k[nearer]
    edges, todo = [], [(k, -1, d) for k, d in children.get(-1, [])]
    while todo:
        edge = todo.pop()
        edges.append(edge)
        todo += [(k, edge[0], d) for k, d in children.get(edge[0], [])]
    return edges


def bounded_scores(
    anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the rows that ``wanted(anchor, lowest, highest)`` picks by their bounds, and their scores."""
    norms = np.sqrt((rows * rows).sum(axis=1)) * (1 + 1e-9)
    edges = spanning_tree(anchors)
    below = np.bincount([above + 1 for _, above, _ in edges], minlength=len(anchors) + 1)
    bounds = {-1: (np.zeros(len(rows)), np.zeros(len(rows)))}
    for k, above, length in edges:
        # Sums of squares are rounded, so give way a little.
        reach = (length * (1 + 1e-9) + 1e-3) * norms
        low, high = bounds[above][0] - reach, bounds[above][1] + reach
        below[above + 1] -= 1
        if not below[above + 1]:
            del bounds[above]
        picked = np.flatnonzero(wanted(k, low, high))
        scores = rows[picked] @ anchors[k]
        low[picked] = high[picked] = scores
        if below[k + 1]:
            bounds[k] = low, high
        yield k, picked, scores


def at_least(low: np.ndarray, k: int) -> float:
    """A score that ``k`` rows with these lowest scores reach for sure."""
    return np.partition(low, len(low) - k)[len(low) - k] if len(low) >= k else -np.inf


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    n_positives: int = 5,
    n_negatives: int = 10,
    low_pct: int = 30,
    high_pct: int = 90,
    scale: int = 256,
    anchors_together: int = 1024,
    rows_together: int = 8192,
) -> DataFrame:
    """For each anchor and positive the best rows of other labels that score within a window.

    A component ``x`` becomes ``floor(scale * x)``; a row's score is its inner
    product with the anchor. Higher scores come first, then smaller ids. An
    anchor's positives are its first ``n_positives`` other rows of the same
    label. Its negatives for a positive have another label and score
    ``low_pct`` to ``high_pct`` percent of the positive's score. Returns
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``. Rows with a NULL id, label or vector, with NULL or
    non-finite components, with another number of them than most, or with
    components too large for exact scores take no part; of rows with one id
    the first by label and vector does. All anchors meet all rows, in blocks.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("v"), is_anchor.alias("asks")
    )
    # Sums of products below 2 ** 53 are exact in doubles.
    largest = F.sqrt(F.lit(2.0**53) / F.size("v")) / scale - 1
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL").where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest)))
    sizes = rows.groupBy(F.size("v").alias("dims")).agg(F.count("*").alias("n"), F.count_if("asks").alias("anchors"))
    common = sizes.orderBy(F.desc("n"), "dims").first()
    if common is None or not common["dims"]:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("v") == common["dims"]).withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    n_groups, n_parts = -(-common["anchors"] // anchors_together) or 1, -(-common["n"] // rows_together)

    def deal(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = rows.select("id", "label", "v", deal(n_parts, 0).alias("part"), everywhere(n_groups).alias("grp")).groupBy("grp", "part")
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("own")).select("id", "own.*").withColumn("grp", deal(n_groups, 1))

    def arrays(found: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = found.assign(v=found["v"].map(tuple)).sort_values(["id", "label", "v"]).drop_duplicates("id")
        return found["id"].to_numpy(), found["label"].to_numpy(), np.array(found["v"].tolist(), float)

    def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        return np.lexsort((ids, -scores))[:k]

    def positives(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(part):
            (own, own_label, a), (ids, labels, x) = arrays(asked), arrays(part)

            def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                like = (labels == own_label[k]) & (ids != own[k])
                return like & (high >= at_least(low[like], n_positives))

            for k, picked, scores in bounded_scores(a, x, wanted):
                out += [(own[k], ids[picked[b]], scores[b]) for b in best(ids[picked], scores, n_positives)]
        return pd.DataFrame(out, columns=["anchor_id", "id", "score"]).astype("int64")

    def negatives(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(part):
            (own, own_label, a), (ids, labels, x) = arrays(asked), arrays(part)
            liked = dict(zip(asked["id"], asked["positives"]))

            def windows(k: int) -> Iterator[tuple[int, int]]:
                for p in liked[own[k]]:
                    yield p["id"], p["score"]

            def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                other, picked = labels != own_label[k], np.zeros(len(ids), bool)
                for _, score in windows(k):
                    bottom, top = low_pct * score / 100 - 0.5, high_pct * score / 100 + 0.5
                    # Less half a unit, so that these are inside whatever the rounding.
                    inside = other & (low >= bottom + 1) & (high <= top - 1)
                    picked |= other & (low <= top) & (high >= max(bottom, at_least(low[inside], n_negatives)))
                return picked

            for k, picked, scores in bounded_scores(a, x, wanted):
                for positive, score in windows(k):
                    fits = np.flatnonzero((low_pct * score <= 100 * scores) & (100 * scores <= high_pct * score))
                    out += [
                        (own[k], positive, score, ids[picked[fits[b]]], scores[fits[b]]) for b in best(ids[picked[fits]], scores[fits], n_negatives)
                    ]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "id", "score"]).astype("int64")

    def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asked = anchors.withColumn("part", everywhere(n_parts)).groupBy("grp", "part")
    found = asked.cogroup(dealt).applyInPandas(positives, "anchor_id long, id long, score long")
    liked = first(found, ["anchor_id"], n_positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = materialize(anchors.join(liked, anchors["id"] == liked["anchor_id"])).withColumn("part", everywhere(n_parts)).groupBy("grp", "part")
    found = asked.cogroup(dealt).applyInPandas(negatives, "anchor_id long, positive_id long, positive_score long, id long, score long")
    ranked = first(found, ["anchor_id", "positive_id"], n_negatives)
    return ranked.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
