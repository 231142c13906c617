"""Ranks, positions and running sums over a whole table without a global window.

A window with no ``PARTITION BY`` (or one partitioned by a handful of
categories) runs in a single task. These operators split the ordering into
value buckets so every window runs bucket by bucket, in parallel:

1. rows are reduced to *distinct order values* with their row count (a
   partial aggregate, so a value shared by many rows costs one row);
2. each distinct value gets a bucket of roughly equal row count: exact
   counts over many fine equal-width ranges of a monotone transform of the
   value (signed ``log1p`` or linear) are accumulated into bucket boundaries --
   exact aggregates only, so the assignment is deterministic and the same
   when recomputed after an executor loss;
3. per-bucket counts and sums (at most ``buckets`` rows per partition key)
   give each bucket its offset, and a window *within* each bucket finishes
   the prefix;
4. for row positions, rows that tie on the value are split again into id
   buckets, so even a value shared by a third of all rows is numbered by many
   tasks.

Equal values always fall in the same bucket, so ranks with ties are exact;
bucket balance only affects speed, never results.

Groups of every size take this one path. Numbers, dates and timestamps can be
ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from giftgrid.operators.materialize import materialize

MAX_BUCKETS = 4096

# Equal-width groups per bucket used to find equal-count bucket boundaries.
FINE_GROUPS_PER_BUCKET = 64


def default_buckets(spark: SparkSession) -> int:
    """One bucket per shuffle partition, within [2, MAX_BUCKETS]."""
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return max(2, min(n, MAX_BUCKETS))


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], nullable: list[str]) -> DataFrame:
    """Inner equi-join on ``keys``, keeping one copy of them.

    Keys in ``nullable`` (the partition columns) compare null-safely, so a
    NULL group key is a group like any other; Spark still plans ``<=>`` as a
    hash or sort-merge equi-join.
    """
    if not nullable:
        return left.join(right, keys)
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = [
        left[c].eqNullSafe(renamed[f"_r_{c}"]) if c in nullable else left[c] == renamed[f"_r_{c}"]
        for c in keys
    ]
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in keys])


def _window(parts: list[str]):
    return Window.partitionBy(*parts) if parts else Window.partitionBy(F.lit(0))


def _bucket(t: Column, lo: Column, hi: Column, buckets: int) -> Column:
    width = hi - lo
    return (
        F.when(t.isNull(), F.lit(buckets))
        .when(width <= 0, F.lit(0))
        .otherwise(F.least(F.lit(buckets - 1), F.floor((t - lo) / width * buckets).cast("int")))
    )


def _with_bucket(df: DataFrame, t: Column, out: str, buckets: int) -> DataFrame:
    """Add bucket ``out`` (0..buckets-1, NULL ``t`` -> ``buckets``) of roughly equal row counts.

    ``t`` is cut into ``FINE_GROUPS_PER_BUCKET * buckets`` equal-width groups
    over its min..max range; exact row counts per group (a bounded table) are
    accumulated in order and mapped to buckets. Every step is an exact
    aggregate, so the assignment is the same however often it is recomputed,
    and it is monotone in ``t``: equal values always share a bucket.
    """
    groups = buckets * FINE_GROUPS_PER_BUCKET
    staged = df.withColumn("_t", t)
    stats = staged.agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    staged = staged.crossJoin(F.broadcast(stats)).withColumn(
        "_g", _bucket(F.col("_t"), F.col("_lo"), F.col("_hi"), groups)
    ).drop("_t", "_lo", "_hi")
    hist = staged.groupBy("_g").agg(F.count(F.lit(1)).alias("_gc"))
    ordered = Window.partitionBy(F.lit(0)).orderBy("_g")
    bucket_map = (
        hist.withColumn(
            "_gcum",
            F.coalesce(F.sum("_gc").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_gtot", F.sum("_gc").over(Window.partitionBy(F.lit(0))))
        .select(
            "_g",
            F.when(F.col("_g") == groups, F.lit(buckets))
            .otherwise(F.least(F.lit(buckets - 1), F.floor(F.col("_gcum") * buckets / F.col("_gtot"))))
            .cast("int")
            .alias(out),
        )
    )
    return staged.join(F.broadcast(bucket_map), "_g").drop("_g")


def _value_key(df: DataFrame, value: str) -> DataFrame:
    """Null-safe join key for ``value``: a NULL flag plus the value, or 0 or the first day of 1970."""
    dtype = df.schema[value].dataType
    none = F.lit("1970-01-01") if isinstance(dtype, (DateType, TimestampType)) else F.lit(0)
    return df.withColumn("_vnull", F.col(value).isNull()).withColumn(
        "_vkey", F.coalesce(F.col(value), none.cast(dtype))
    )


def _as_number(df: DataFrame, value: str) -> Column:
    """``value`` as a DOUBLE in the same order: days for a date, seconds for a timestamp."""
    dtype = df.schema[value].dataType
    if isinstance(dtype, DateType):
        return F.unix_date(value).cast("double")
    return F.col(value).cast("double")


def value_ranks(
    df: DataFrame,
    value: str,
    partition_cols: tuple[str, ...] | list[str] = (),
    descending: bool = True,
    measure: str | None = None,
    buckets: int | None = None,
    scale: str = "log",
) -> DataFrame:
    """One row per partition key and distinct ``value`` with its place in the order.

    The order is ``value`` descending (or ascending), NULL last. ``scale``
    ("log" or "linear") is the transform whose equal-width ranges seed the
    buckets; it only affects balance. Columns:
    ``_cnt`` rows with this value, ``_before`` rows strictly before it,
    ``_rank`` (= ``_before + 1``, ties share it), ``_dense_rank``, ``_n`` rows
    in the partition and, with ``measure``, ``_msum`` (its sum over the
    value's rows), ``_mbefore`` (over rows strictly before) and ``_total``.
    Also the join keys ``_vnull`` and ``_vkey``.
    """
    parts = list(partition_cols)
    nb = buckets or default_buckets(df.sparkSession)
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if measure:
        aggs.append(F.sum(measure).alias("_msum"))
    distinct = materialize(df.groupBy(*parts, value).agg(*aggs))
    x = _as_number(df, value)
    sign = -1.0 if descending else 1.0
    t = F.signum(x) * F.log1p(F.abs(x)) if scale == "log" else x
    distinct = _with_bucket(distinct, F.lit(sign) * t, "_vb", nb)

    bucket_aggs = [F.sum("_cnt").alias("_bc"), F.count(F.lit(1)).alias("_bd")]
    if measure:
        bucket_aggs.append(F.sum("_msum").alias("_bm"))
    per_bucket = distinct.groupBy(*parts, "_vb").agg(*bucket_aggs)
    earlier = _window(parts).orderBy("_vb").rowsBetween(Window.unboundedPreceding, -1)
    whole = _window(parts)
    offsets = [
        F.coalesce(F.sum("_bc").over(earlier), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_bd").over(earlier), F.lit(0)).alias("_od"),
        F.sum("_bc").over(whole).alias("_n"),
    ]
    if measure:
        offsets += [
            F.coalesce(F.sum("_bm").over(earlier), F.lit(0)).alias("_om"),
            F.sum("_bm").over(whole).alias("_total"),
        ]
    per_bucket = per_bucket.select(*parts, "_vb", *offsets)

    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    within = (
        Window.partitionBy(*parts, "_vb")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = _join_on(distinct, per_bucket, [*parts, "_vb"], parts)
    ranked = ranked.withColumn(
        "_before", (F.col("_oc") + F.coalesce(F.sum("_cnt").over(within), F.lit(0))).cast("long")
    ).withColumn(
        "_dense_rank", (F.col("_od") + F.count(F.lit(1)).over(within) + 1).cast("int")
    )
    if measure:
        ranked = ranked.withColumn(
            "_mbefore", F.col("_om") + F.coalesce(F.sum("_msum").over(within), F.lit(0))
        )
    ranked = ranked.withColumn("_rank", (F.col("_before") + 1).cast("int"))
    keep = [*parts, value, "_cnt", "_before", "_rank", "_dense_rank", "_n"]
    if measure:
        keep += ["_msum", "_mbefore", "_total"]
    return _value_key(ranked.select(*keep), value)


def with_ranks(
    df: DataFrame,
    value: str,
    partition_cols: tuple[str, ...] | list[str] = (),
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """``df`` plus ``_rank`` (with gaps), ``_dense_rank`` and ``_n`` within each partition group.

    Ranks follow ``value`` descending (or ascending), NULL last; equal values
    share a rank.
    """
    parts = list(partition_cols)
    df = materialize(df)
    ranks = value_ranks(df, value, parts, descending, buckets=buckets).select(
        *parts, "_vnull", "_vkey", "_rank", "_dense_rank", "_n"
    )
    ranked = _join_on(_value_key(df, value), ranks, [*parts, "_vnull", "_vkey"], parts)
    return ranked.drop("_vnull", "_vkey").withColumn("_n", F.col("_n").cast("long"))


def with_positions(
    df: DataFrame,
    value: str,
    id_col: str,
    partition_cols: tuple[str, ...] | list[str] = (),
    descending: bool = True,
    measure: str | None = None,
    buckets: int | None = None,
    scale: str = "log",
    trailing: int | None = None,
) -> DataFrame:
    """``df`` plus each row's 1-based ``_pos`` in the order (value, then id ascending).

    Also ``_rank``, ``_dense_rank`` and ``_n``; with ``measure``, ``_cum`` (the
    running sum of ``measure`` through this row, 0 before any non-NULL
    amount) and ``_total`` (NULL when every amount is NULL). With ``measure``
    and ``trailing=k``, also ``_tsum`` and ``_tcnt``: the sum of ``measure``
    and the number of rows over this row and up to ``k - 1`` rows before it.
    """
    parts = list(partition_cols)
    pos = _bucketed_positions(materialize(df), value, id_col, parts, descending, measure, buckets, scale)
    return _trailing_sums(pos, parts, measure, trailing) if measure and trailing else pos


def _trailing_sums(pos: DataFrame, parts: list[str], measure: str, k: int) -> DataFrame:
    """Add ``_tsum``/``_tcnt`` over each row and the ``k - 1`` positions before it.

    Every row is sent to its own and the next ``k - 1`` positions and summed
    per (group, position): a shuffle on (group, position), so a group of any
    size is spread over many tasks.
    """
    spread = pos.select(
        *parts,
        F.explode(F.sequence(F.col("_pos"), F.col("_pos") + (k - 1))).alias("_tpos"),
        F.col(measure).alias("_tm"),
    )
    sums = spread.groupBy(*parts, "_tpos").agg(
        F.sum("_tm").alias("_tsum"), F.count(F.lit(1)).alias("_tcnt")
    )
    s = sums.select(*[F.col(c).alias(f"_t_{c}") for c in parts], "_tpos", "_tsum", "_tcnt")
    cond = [pos[c].eqNullSafe(s[f"_t_{c}"]) for c in parts] + [pos["_pos"] == s["_tpos"]]
    return pos.join(s, cond).drop(*[f"_t_{c}" for c in parts], "_tpos")


def _bucketed_positions(
    df: DataFrame,
    value: str,
    id_col: str,
    parts: list[str],
    descending: bool,
    measure: str | None,
    buckets: int | None,
    scale: str,
) -> DataFrame:
    nb = buckets or default_buckets(df.sparkSession)
    ranks = value_ranks(df, value, parts, descending, measure, nb, scale).drop(value, "_cnt")
    if measure:
        ranks = ranks.drop("_msum")

    rows = _with_bucket(_value_key(df, value), F.col(id_col).cast("double"), "_ib", nb)
    tie = [*parts, "_vnull", "_vkey"]
    aggs = [F.count(F.lit(1)).alias("_c2")]
    if measure:
        aggs.append(F.sum(measure).alias("_m2"))
    per_id_bucket = rows.groupBy(*tie, "_ib").agg(*aggs)
    earlier = Window.partitionBy(*tie).orderBy("_ib").rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.coalesce(F.sum("_c2").over(earlier), F.lit(0)).alias("_ob")]
    if measure:
        offs.append(F.coalesce(F.sum("_m2").over(earlier), F.lit(0)).alias("_omb"))
    per_id_bucket = per_id_bucket.select(*tie, "_ib", *offs)

    rows = _join_on(rows, per_id_bucket, [*tie, "_ib"], parts)
    w = Window.partitionBy(*tie, "_ib").orderBy(F.col(id_col).asc_nulls_last())
    rows = rows.withColumn("_rn", F.row_number().over(w))
    if measure:
        rows = rows.withColumn(
            "_mrun", F.sum(measure).over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
    rows = _join_on(rows, ranks, tie, parts)
    rows = rows.withColumn("_pos", (F.col("_before") + F.col("_ob") + F.col("_rn")).cast("long"))
    drop = ["_vnull", "_vkey", "_ib", "_ob", "_rn", "_before"]
    if measure:
        rows = rows.withColumn(
            "_cum",
            F.coalesce(F.col("_mbefore"), F.lit(0))
            + F.col("_omb")
            + F.coalesce(F.col("_mrun"), F.lit(0)),
        )
        drop += ["_omb", "_mrun", "_mbefore"]
    return rows.drop(*drop).withColumn("_n", F.col("_n").cast("long"))


def exact_percentile(df: DataFrame, value: str, q: float, buckets: int | None = None) -> DataFrame:
    """One row ``percentile`` (DOUBLE): the ``q`` quantile of ``value``.

    Linear interpolation between the ascending values at positions
    ``floor(h)`` and ``ceil(h)`` with ``h = 1 + q * (n - 1)``, as SQL
    ``PERCENTILE_CONT``. NULL values are ignored; no values gives NULL.
    Found from per-value ranks, so no task ever holds all the values.
    """
    vals = df.where(F.col(value).isNotNull())
    ranks = value_ranks(vals, value, (), descending=False, buckets=buckets)
    h = F.lit(1.0) + F.lit(q) * (F.col("_n") - 1)
    lo = F.floor(h)
    hi = F.ceil(h)

    def covers(p: Column) -> Column:
        return (F.col("_before") < p) & (p <= F.col("_before") + F.col("_cnt"))

    v = F.col(value).cast("double")
    picked = ranks.select(
        F.when(covers(lo), v).alias("_vlo"),
        F.when(covers(hi), v).alias("_vhi"),
        (h - lo).alias("_frac"),
    ).where(F.col("_vlo").isNotNull() | F.col("_vhi").isNotNull())
    one = picked.agg(F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"), F.max("_frac").alias("_frac"))
    return one.select(
        (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("percentile")
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (per-partition top-k, merged in one task)."""
    return df.orderBy(*order).limit(k)
