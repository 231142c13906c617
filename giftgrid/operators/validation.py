"""Bulk constraint checking: keys, required columns, lengths and references.

Declared constraints are enforced after the fact, as one distributed job per
table rather than row by row at insert time:

* exact repeated rows count once; every extra copy is rejected as
  ``repeated_row``;
* a key shared by two or more *distinct* rows rejects all of them as
  ``conflicting_key``;
* a NULL required column gives ``null_<column>``;
* an over-long name gives ``too_long_<column>``;
* a reference that matches no accepted parent gives ``orphan_<column>``
  (a NULL reference is only ``null_<column>``).

Only rows whose key occurs more than once are shuffled, unless there are very
many of them. References are checked by their distinct values, so rows need not
move to their parents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftgrid.operators.materialize import materialize

#: Rows of a table that one task sorts, where it has more than the shuffle partitions can take.
ROWS_PER_TASK = 1_000_000

#: So many keys, about 100 MB in memory, are sent to every executor.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class TableRules:
    """Constraints of one table."""

    name: str
    key: str
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Reference:
    """``column`` must match ``parent_key`` of an accepted parent row."""

    column: str
    parent: DataFrame
    parent_key: str


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct input row with ``_copies`` and ``_versions``.

    ``_copies`` is how often the exact row occurs; ``_versions`` is how many
    distinct rows share its key. First only keys are shuffled, to find those
    that occur more than once. If these are few, for a broadcast and beside the
    table's rows, rows with other keys stay where they are.
    """
    repeated = materialize(df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key))
    if not _fits_broadcast(repeated) or repeated.count() > df.count() // 10:
        return _compared_rows(df, key)
    marked = df.join(F.broadcast(repeated.withColumn("_repeated", F.lit(True))), key, "left").select(*df.columns, "_repeated")
    # Rows without a key are compared with each other.
    together = F.col("_repeated").isNotNull() | F.col(key).isNull()
    one = F.lit(1).cast("long")
    alone = marked.where(~together).drop("_repeated").withColumns({"_copies": one, "_versions": one})
    return alone.unionByName(_compared_rows(marked.where(together).drop("_repeated"), key))


def _fits_broadcast(keys: DataFrame) -> bool:
    """Whether the session allows broadcasts and ``keys`` are few enough for one."""
    allowed = not keys.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return allowed and keys.count() <= MAX_BROADCAST_KEYS


def _compared_rows(df: DataFrame, key: str) -> DataFrame:
    """``distinct_rows`` for rows that may all share their keys.

    Rows are dealt out by the key and sorted once; both counts read them in
    that order, so a task holds each of its rows once. A larger table is dealt
    out to more tasks, not to larger ones.
    """
    needed = math.ceil(df.count() / ROWS_PER_TASK)
    enough = needed <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(key) if enough else df.repartition(needed, key)
    same = Window.partitionBy(key, *[c for c in df.columns if c != key]).orderBy(key)
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select("*", F.row_number().over(same).alias("_copy"), F.count(F.lit(1)).over(every).alias("_copies"))
    rows = rows.where("_copy = 1").drop("_copy")
    return rows.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key)))


def absent_keys(df: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """The distinct values of ``column``, NULL aside, that no row of ``parent`` has as its key.

    Only distinct values are shuffled, so a value that many rows share costs as
    much as any other. The result is found at once. If it is small, it is marked
    for broadcasting (unless the session forbids that), and ``df`` can be joined
    with it where its rows lie.
    """
    used = df.select(column).where(F.col(column).isNotNull()).distinct()
    absent = materialize(used.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti"))
    return F.broadcast(absent) if _fits_broadcast(absent) else absent


def check_table(
    df: DataFrame, rules: TableRules, references: tuple[Reference, ...] = ()
) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies`` and an array ``_reasons``.

    ``_reasons`` is empty for a row that passes every check.
    """
    rows = distinct_rows(df, rules.key)
    checks = [F.when(F.col("_versions") > 1, F.lit("conflicting_key"))]
    checks += [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in rules.required]
    checks += [
        F.when(F.length(F.col(c)) > n, F.lit(f"too_long_{c}"))
        for c, n in rules.max_length.items()
    ]
    for i, ref in enumerate(references):
        flag = f"_ref{i}"
        # Spark can only split a hot key if it deals out both sides for the join,
        # which it does for a key that is computed here.
        absent = absent_keys(df, ref.column, ref.parent, ref.parent_key).select(
            F.col(ref.column).bitwiseOR(F.lit(0)).alias(ref.column), F.lit(True).alias(flag)
        )
        rows = rows.join(absent, ref.column, "left")
        checks.append(F.when(F.col(flag), F.lit(f"orphan_{ref.column}")))
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    extra = [f"_ref{i}" for i in range(len(references))]
    return rows.withColumn("_reasons", reasons).drop(*extra)


def accepted_rows(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that passed every check, one per distinct input row."""
    return checked.where(F.size("_reasons") == 0).select(*columns)


def rejection_report(checked: DataFrame, rules: TableRules) -> DataFrame:
    """``table_name, key_value, reason, n_rows`` for one checked table.

    Extra copies of a row are reported as ``repeated_row``; the remaining copy
    is reported once for every reason that applies to it.
    """
    repeats = checked.where(F.col("_copies") > 1).select(
        F.col(rules.key).alias("key_value"),
        F.lit("repeated_row").alias("reason"),
        (F.col("_copies") - 1).alias("n"),
    )
    reasons = checked.where(F.size("_reasons") > 0).select(
        F.col(rules.key).alias("key_value"),
        F.explode("_reasons").alias("reason"),
        F.lit(1).cast("long").alias("n"),
    )
    return (
        repeats.unionByName(reasons)
        .groupBy("key_value", "reason")
        .agg(F.sum("n").cast("long").alias("n_rows"))
        .select(
            F.lit(rules.name).alias("table_name"),
            F.col("key_value").cast("long"),
            "reason",
            "n_rows",
        )
    )


def rejected_rows(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Every rejected input row (copies expanded) with all its reasons."""
    repeats = checked.where(F.col("_copies") > 1).select(
        *columns,
        F.array(F.lit("repeated_row")).alias("reasons"),
        (F.col("_copies") - 1).alias("n_rows"),
    )
    bad = checked.where(F.size("_reasons") > 0).select(
        *columns, F.col("_reasons").alias("reasons"), F.lit(1).cast("long").alias("n_rows")
    )
    return repeats.unionByName(bad)
