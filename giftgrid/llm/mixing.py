"""Mixing sources to target weights, in DataFrame expressions only.

Sources form a tree, for example domain, language, source. A token budget
flows from the root to the leaves by weight. What a child can't supply goes to
its siblings; only what all of them together lack is missing further up. Each
leaf then gives the documents at the front of its seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftgrid.llm.columns import WORD
from giftgrid.operators.materialize import materialize

#: Leaves that may be broadcast: some 100 bytes each.
BROADCAST_LEAVES = 100_000
#: Documents of a leaf whose order one task settles, on average.
SLICE_ROWS = 10_000


def share_out(nodes: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column) -> DataFrame:
    """``leaves`` with their ``budget``: ``nodes`` has the levels' columns and ``supply``.

    Level by level, a parent's budget is poured over its children. Those whose
    supply is smallest for their weight fill up first; what is left is shared
    among the others by weight, so no child gets more than it can supply.
    """
    nodes = nodes.withColumn("budget", F.least(budget.cast("double"), F.sum("supply").over(Window.partitionBy(F.lit(0)))))
    for depth, level in enumerate(levels):
        parent = list(levels[:depth]) or [F.lit(0)]
        known = weights.get(level) or {}
        weight = F.lit(1.0)
        if known:
            pairs = [x for name, value in known.items() for x in (F.lit(name), F.lit(float(value)))]
            weight = F.coalesce(F.create_map(*pairs)[F.coalesce(level, F.lit(""))], F.lit(float(min(known.values()))))
        children = nodes.groupBy(*levels[: depth + 1]).agg(
            F.sum("supply").alias("child_supply"), F.first("budget").alias("parent_budget")
        )
        children = children.withColumn("weight", weight).withColumn("fill", F.col("child_supply") / F.col("weight"))
        before = Window.partitionBy(*parent).orderBy("fill", F.col(level).asc_nulls_first())
        filled = F.coalesce(F.sum("child_supply").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(before.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        children = children.withColumn("left", F.col("parent_budget") - filled).withColumn(
            "rate", F.greatest(F.col("left"), F.lit(0.0)) / open_weight
        )
        # The first child that isn't filled sets the rate for all after it; theirs is lower.
        holds = F.max(F.when(F.col("rate") < F.col("fill"), F.col("rate"))).over(Window.partitionBy(*parent))
        share = F.least("child_supply", F.coalesce(holds, F.lit(float("inf"))) * F.col("weight"))
        children = children.select(*levels[: depth + 1], share.alias("child_budget"))
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"c.{c}")) for c in levels[: depth + 1]]
        nodes = (
            nodes.alias("n")
            .join(children.alias("c"), same)
            .select(*[f"n.{c}" for c in levels], "n.supply", F.col("c.child_budget").alias("budget"))
        )
    return nodes


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, str],
    weights: Mapping[str, Mapping[str, float]],
    share: float,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Choose documents so that tokens follow the target weights.

    ``levels`` names the tree's levels from the root down, each with the SQL
    expression of its value; ``weights`` gives the relative weight of values per level
    (the smallest given weight for other values, equal weights for a level
    without any). The budget is ``share`` of all tokens, a token being a run of
    visible characters. A leaf may go through its documents up to
    ``max_epochs`` times, each time in another seeded order; within an epoch it
    takes documents until the next one would exceed its budget.

    Returns the chosen rows with their columns and one struct column ``mix``:
    the levels, ``n_tokens`` and ``epoch`` (from 0); a document taken in
    several epochs has a row for each. NULL levels are values of their own.
    Documents without a token are never needed and are left out; rows with
    equal ids stay together. A column named ``mix`` is replaced.
    """
    names = list(levels)
    n_tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    tagged = docs.drop("mix").withColumn(
        "mix", F.struct(*[F.expr(value).cast("string").alias(name) for name, value in levels.items()], n_tokens.alias("n_tokens"))
    )
    sizes = materialize(tagged.where("mix.n_tokens > 0").select("mix.*", F.col(id_col).alias("id")))
    leaves = sizes.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs"))
    leaves = materialize(leaves)
    total = F.lit(float(leaves.agg(F.sum("tokens")).first()[0] or 0) * share)
    budgets = share_out(leaves.withColumn("supply", F.col("tokens") * max_epochs), names, weights, total)
    same = lambda a, b: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in names]
    budgets = leaves.alias("l").join(budgets.alias("b"), same("l", "b")).select("l.*", "b.budget")
    # Rounding must not cost a leaf its last document.
    full = F.floor((F.col("budget") + 0.5) / F.col("tokens"))
    budgets = materialize(
        budgets.withColumn("full_epochs", F.least(full, F.lit(max_epochs)).cast("int"))
        .withColumn("rest", F.col("budget") + 0.5 - F.col("full_epochs") * F.col("tokens"))
        .withColumn("slices", F.ceil(F.col("n_docs") / SLICE_ROWS))
    )
    small = F.broadcast(budgets) if budgets.count() <= BROADCAST_LEAVES else budgets

    # The last epoch is cut where its running total of tokens meets the rest.
    # Totals of slices of the order come first, so only one slice per leaf is
    # summed document by document.
    place = lambda key, epoch: F.pmod(F.xxhash64(F.lit(seed), epoch, key), F.lit(1 << 40))
    placed = sizes.alias("s").join(small.alias("b"), same("s", "b")).select(
        *[f"s.{c}" for c in names], "s.n_tokens", "b.rest", "b.slices", place(F.col("s.id"), F.col("b.full_epochs")).alias("place")
    )
    placed = placed.withColumn("slice", F.floor(F.col("place") * F.col("slices") / (1 << 40)))
    by_slice = placed.groupBy(*names, "slice").agg(F.sum("n_tokens").alias("slice_tokens"))
    order = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_slice = by_slice.withColumn("through", F.sum("slice_tokens").over(order))
    last = (
        by_slice.alias("s").join(small.alias("b"), same("s", "b"))
        .where("s.through > b.rest")
        .groupBy(*[F.col(f"s.{c}") for c in names])
        .agg(F.min_by(F.struct("s.slice", (F.col("s.through") - F.col("s.slice_tokens")).alias("before")), "s.slice").alias("last"))
    )
    last = F.broadcast(last) if budgets.count() <= BROADCAST_LEAVES else last
    within = Window.partitionBy(*[F.col(f"p.{c}") for c in names]).orderBy("p.place")
    over = (
        placed.alias("p").join(last.alias("l"), [*same("p", "l"), F.col("p.slice") == F.col("l.last.slice")])
        .select("p.*", (F.sum("p.n_tokens").over(within) + F.col("l.last.before")).alias("running"))
        .where("running > rest")
        .groupBy(*names)
        .agg(F.min("place").alias("stop"))
    )
    cuts = materialize(
        budgets.alias("b").join(over.alias("o"), same("b", "o"), "left").select("b.*", F.coalesce("o.stop", F.lit(1 << 40)).alias("stop"))
    )
    cuts = F.broadcast(cuts) if budgets.count() <= BROADCAST_LEAVES else cuts

    in_leaf = [F.col(f"d.mix.{c}").eqNullSafe(F.col(f"c.{c}")) for c in names]
    epochs = F.col("c.full_epochs") + (
        (F.col("c.full_epochs") < max_epochs) & (place(F.col(f"d.`{id_col}`"), F.col("c.full_epochs")) < F.col("c.stop"))
    ).cast("int")
    chosen = tagged.where("mix.n_tokens > 0").alias("d").join(cuts.alias("c"), in_leaf).where(epochs > 0)
    columns = [F.col(f"d.`{c}`") for c in docs.columns if c != "mix"]
    if max_epochs == 1:
        return chosen.select(*columns, F.col("d.mix").withField("epoch", F.lit(0)).alias("mix"))
    return chosen.select(*columns, F.col("d.mix").alias("mix"), F.explode(F.sequence(F.lit(0), epochs - 1)).alias("epoch")).select(
        *[c for c in docs.columns if c != "mix"], F.col("mix").withField("epoch", F.col("epoch")).alias("mix")
    )
