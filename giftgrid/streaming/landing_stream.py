"""Streaming ingestion of landing lines and the KPIs kept up to date from it.

All jobs read the landing lines as a file stream, parse them with the same
column expressions as the batch load, and keep per-key state in Spark's
state store through ``applyInPandasWithState``. Their sinks are append-only
and idempotent per micro-batch: ``foreachBatch`` writes batch ``N`` to its
own ``batch_id=N`` partition with overwrite, so a batch replayed after a
failure replaces its earlier attempt. Together with the checkpointed source
offsets and state this gives exactly-once results across stops and restarts.

Results that change over time (a month's KPIs, a donor's totals) are stored
as a changelog: each batch appends the new version of every key it changed,
and the current result is the latest version per key (or the sum of deltas).
"""

from __future__ import annotations

import hashlib
import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from giftgrid.functions import avg_money, money
from giftgrid.sources.catalog import output_root
from giftgrid.sources.landing import TARGETS, parse_lines, typed_records
from giftgrid.sources.schemas import LANDING_LINES

# A gift counts as on time if it arrives before midnight starting this many
# days after the last day of its month.
LATENESS_DAYS = 30


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job over one source."""

    checkpoint: str
    output: str

    def table(self, name: str) -> str:
        return f"{self.output}/{name}"


def stream_paths(spark: SparkSession, job: str, source: str) -> StreamPaths:
    """Where ``job`` keeps its progress over ``source``.

    A folder is taken to gain files, so its progress goes on. A single file
    can only be replaced: its size and time of change are part of the name,
    and a new state of it is read from the start.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        status = fs.getFileStatus(path)
        source = f"{source}:{status.getLen()}:{status.getModificationTime()}"
    key = hashlib.sha256(source.encode()).hexdigest()[:12]
    root = f"{output_root(spark)}/streams/{job}_{key}"
    return StreamPaths(f"{root}/_checkpoint", root)


def read_landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a file stream from a folder of Parquet files, or from one file."""
    reader = spark.readStream.schema(LANDING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _parsed_stream(lines: DataFrame) -> DataFrame:
    """Parsed lines. Copies of one delivered line are harmless downstream: every
    stateful step keeps one row per key and delivery, so no watermark (which
    would silently drop out-of-order rows) is needed."""
    return parse_lines(lines)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _run(query_writer, trigger_once: bool = True):
    q = query_writer.trigger(availableNow=True).start() if trigger_once else query_writer.start()
    q.awaitTermination()
    return q


def read_changelog(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as e:  # an empty stream has written nothing yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


# ---- ingestion with redelivery detection ---------------------------------------

INGEST_SCHEMA = (
    "file_name string, line_no bigint, first_received_at timestamp, target_table string, "
    "parsed boolean, reason string, fields array<string>"
)


LINES_PER_STATE = 10_000


def _first_deliveries(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per range of a file's lines: give out each line's first delivery, and any earlier one that comes later.

    The state holds the ingested line numbers and when they were received, at
    most ``LINES_PER_STATE``, so that a long file is shared by many tasks.
    """
    seen = dict(zip(*state.get)) if state.exists else {}
    batch = pd.concat(list(pdfs), ignore_index=True)
    batch = batch.sort_values(["received_at", "line_no"]).drop_duplicates("line_no", keep="first")
    received = [pd.Timestamp(at).value // 1000 for at in batch["received_at"]]
    fresh = [line not in seen or at < seen[line] for line, at in zip(batch["line_no"], received)]
    if any(fresh):
        seen.update({int(line): at for line, at, new in zip(batch["line_no"], received, fresh) if new})
        state.update((list(seen), list(seen.values())))
    yield batch[fresh].rename(columns={"received_at": "first_received_at"})[
        ["file_name", "line_no", "first_received_at", "target_table", "parsed", "reason", "fields"]
    ]


def ingest_landing(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
):
    """Run the ingestion stream until the source is drained (resumes from its checkpoint)."""
    parsed = _parsed_stream(read_landing_stream(spark, source, max_files_per_trigger))
    parsed = parsed.withColumn("line_range", F.floor(F.col("line_no") / LINES_PER_STATE))
    first = parsed.groupBy("file_name", "line_range").applyInPandasWithState(
        _first_deliveries,
        INGEST_SCHEMA,
        "line_nos array<bigint>, received_us array<bigint>",
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch, paths.table("ingested"), batch_id)
        as_received = batch.withColumnRenamed("first_received_at", "received_at")
        for table in TARGETS:
            _write_batch(typed_records(as_received, table), paths.table(f"typed_{table}"), batch_id)
        _write_batch(batch.where(~F.col("parsed")), paths.table("quarantine"), batch_id)
        batch.unpersist()

    writer = first.writeStream.foreachBatch(sink).option("checkpointLocation", paths.checkpoint)
    return _run(writer)


def ingested(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per line of a file, as first delivered."""
    df = read_changelog(spark, paths.table("ingested"))
    if df is None:
        return spark.createDataFrame([], INGEST_SCHEMA)
    values = [c for c in df.columns if c not in ("file_name", "line_no", "batch_id")]
    first = df.groupBy("file_name", "line_no").agg(F.min_by(F.struct(*values), "first_received_at").alias("_first"))
    return first.select("file_name", "line_no", "_first.*")


# ---- feed gifts with corrections --------------------------------------------------

GIFT_DELTA_SCHEMA = "donation_id bigint, donor_id bigint, donation_date date, d_count bigint, d_amount decimal(20,2)"


def _feed_gifts(parsed: DataFrame) -> DataFrame:
    recs = typed_records(parsed, "donations")
    cond = F.lit(True)
    for c in ("donation_id", "donor_id", "amount", "donation_date", "assignment_id"):
        cond = cond & F.col(c).isNotNull()
    return recs.where(cond)


GIFTS_PER_STATE = 10_000
GIFT_ORDER = ["received_at", "line_no", "file_name"]
GIFT_VALUES = ["donor_id", "donation_date", "amount"]


def _latest_gifts(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per range of gifts: keep each one's latest delivery; emit a retraction and an addition on change.

    The state holds the current winners, at most ``GIFTS_PER_STATE``: what
    orders them and the values they contribute, pickled as one table.
    """
    batch = pd.concat(list(pdfs), ignore_index=True).drop(columns="gift_range")
    batch = batch.sort_values(GIFT_ORDER).drop_duplicates("donation_id", keep="last")
    old = pickle.loads(state.get[0]) if state.exists else batch.iloc[:0]
    # Of equal deliveries the first stays, so the one already counted.
    both = pd.concat([old.assign(is_new=False), batch.assign(is_new=True)], ignore_index=True)
    both = both.sort_values([*GIFT_ORDER, "is_new"], ascending=[False, False, False, True])
    latest = both.drop_duplicates("donation_id", keep="first")
    added = latest[latest["is_new"]]
    if added.empty:
        return
    state.update((pickle.dumps(latest.drop(columns="is_new")),))
    retracted = old[old["donation_id"].isin(added["donation_id"])]
    for gifts, sign in ((retracted, -1), (added, 1)):
        deltas = gifts[["donation_id", "donor_id", "donation_date"]].assign(d_count=sign)
        yield deltas.assign(d_amount=[sign * amount for amount in gifts["amount"]])


def _gift_deltas(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    parsed = _parsed_stream(read_landing_stream(spark, source, max_files_per_trigger))
    gifts = _feed_gifts(parsed).select("donation_id", *GIFT_VALUES, *GIFT_ORDER)
    gifts = gifts.withColumn("gift_range", F.floor(F.col("donation_id") / GIFTS_PER_STATE))
    return gifts.groupBy("gift_range").applyInPandasWithState(
        _latest_gifts, GIFT_DELTA_SCHEMA, "gifts binary", "append", GroupStateTimeout.NoTimeout
    )


# ---- monthly KPIs -------------------------------------------------------------------


def _changelog_sink(paths: StreamPaths, name: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("version", F.lit(batch_id).cast("long")), paths.table(name), batch_id)

    return sink


def _latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The latest version of each key in a changelog."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def monthly_kpi_stream(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
):
    """Keep net gift count and amount per (month, donor) in the state store.

    Corrections arrive as a retraction of the old record and an addition of
    the new one, so the per-(month, donor) sums are always those of the
    current records; a month's distinct donors are the pairs with a positive
    count.
    """
    deltas = _gift_deltas(spark, source, max_files_per_trigger).withColumn(
        "month", F.date_format("donation_date", "yyyy-MM")
    )
    per_pair = deltas.groupBy("month", "donor_id").agg(
        F.sum("d_count").alias("gifts"), F.sum("d_amount").alias("amount")
    )
    writer = (
        per_pair.writeStream.outputMode("update")
        .foreachBatch(_changelog_sink(paths, "donor_month"))
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer)


def monthly_kpi_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = "month string, total_donations bigint, unique_donors bigint, total_raised decimal(20,2), avg_donation decimal(20,2)"
    log = read_changelog(spark, paths.table("donor_month"))
    if log is None:
        return spark.createDataFrame([], schema)
    pairs = _latest(log, ["month", "donor_id"], ["gifts", "amount"]).where(F.col("gifts") > 0)
    return (
        pairs.groupBy("month")
        .agg(
            F.sum("gifts").alias("_n"),
            F.count(F.lit(1)).alias("unique_donors"),
            F.sum("amount").alias("_s"),
        )
        .select(
            "month",
            F.col("_n").cast("long").alias("total_donations"),
            "unique_donors",
            money("_s").alias("total_raised"),
            avg_money("_s", "_n").alias("avg_donation"),
        )
        .orderBy("month")
    )


# ---- donor running totals -------------------------------------------------------------


def donor_totals_stream(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
):
    """Keep net gift count and amount per (donor, gift day) in the state store.

    A donor's state is one row per distinct gift day, bounded by the
    calendar; first and last gift dates are the extreme days with a positive
    count, so corrections that move a gift's date are handled exactly.
    """
    deltas = _gift_deltas(spark, source, max_files_per_trigger)
    per_day = deltas.groupBy("donor_id", "donation_date").agg(
        F.sum("d_count").alias("gifts"), F.sum("d_amount").alias("amount")
    )
    writer = (
        per_day.writeStream.outputMode("update")
        .foreachBatch(_changelog_sink(paths, "donor_days"))
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer)


def donor_totals_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    log = read_changelog(spark, paths.table("donor_days"))
    schema = "donor_id bigint, num_donations bigint, total_donated decimal(20,2), first_donation_date date, last_donation_date date"
    if log is None:
        return spark.createDataFrame([], schema)
    days = _latest(log, ["donor_id", "donation_date"], ["gifts", "amount"]).where(F.col("gifts") > 0)
    return days.groupBy("donor_id").agg(
        F.sum("gifts").cast("long").alias("num_donations"),
        money(F.sum("amount")).alias("total_donated"),
        F.min("donation_date").alias("first_donation_date"),
        F.max("donation_date").alias("last_donation_date"),
    )


# ---- on-time cut-off ------------------------------------------------------------------


def late_cutoff_stream(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
):
    """Append each batch's first record per gift to a log.

    Spark keeps no state for it, so none has to expire: whether a record is on
    time depends on the record alone, and the log decides which one counts.
    """
    parsed = _parsed_stream(read_landing_stream(spark, source, max_files_per_trigger))
    cutoff_day = F.date_add(F.last_day("donation_date"), LATENESS_DAYS + 1)
    on_time = F.unix_micros("received_at") < F.unix_date(cutoff_day).cast("long") * F.lit(86_400_000_000)
    record = F.struct(
        "received_at", "file_name", "line_no", "amount", F.date_format("donation_date", "yyyy-MM").alias("month"), on_time.alias("on_time")
    )
    gifts = _feed_gifts(parsed).select("donation_id", record.alias("record"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.groupBy("donation_id").agg(F.min("record").alias("record")), paths.table("first_records"), batch_id)

    return _run(gifts.writeStream.foreachBatch(sink).option("checkpointLocation", paths.checkpoint))


def late_cutoff_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per month: gifts whose earliest delivery was on time, and the number of the others."""
    schema = "month string, on_time_donations bigint, on_time_total decimal(20,2), late_donations bigint"
    log = read_changelog(spark, paths.table("first_records"))
    if log is None:
        return spark.createDataFrame([], schema)
    first = log.groupBy("donation_id").agg(F.min("record").alias("record")).select("record.*")
    return first.groupBy("month").agg(
        F.count_if("on_time").alias("on_time_donations"),
        money(F.coalesce(F.sum(F.when(F.col("on_time"), F.col("amount"))), F.lit(0))).alias("on_time_total"),
        F.count_if(~F.col("on_time")).alias("late_donations"),
    ).orderBy("month")


# Functions of this module run inside Python workers. Shipping them by value
# lets executors run them without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
