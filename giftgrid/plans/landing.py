"""Landing deliveries: parsing, redelivery detection and upserts into the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftgrid.functions import money, pct
from giftgrid.operators.materialize import materialize
from giftgrid.operators.upsert import latest_per_key, upsert
from giftgrid.sources.landing import LANDING_KEYS, TARGETS, parse_landing_lines, typed_records, typed_value
from giftgrid.sources.schemas import NULLABLE

# Order that decides the latest delivery of a record.
LATEST = ["received_at", "line_no", "file_name"]


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, with delivery times and whether all copies match.

    A delivery is a distinct (file_name, received_at). ``identical`` holds
    when every (line_no, line) pair occurs in every delivery of the file --
    checked exactly by counting deliveries per pair.
    """
    rows = lines.dropDuplicates(LANDING_KEYS)
    deliveries = rows.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("_lines"))
    per_file = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("_lines", "received_at").alias("lines_per_delivery"),
        F.max("_lines").alias("_max_lines"),
        F.min("_lines").alias("_min_lines"),
    ).where(F.col("deliveries") >= 2)
    pairs = (
        rows.join(per_file.select("file_name"), "file_name", "left_semi")
        .groupBy("file_name", "line_no", "line")
        .agg(F.count_distinct("received_at").alias("_in"))
    )
    coverage = pairs.groupBy("file_name").agg(F.min("_in").alias("_min_in"))
    out = per_file.join(coverage, "file_name")
    identical = (F.col("_min_in") == F.col("deliveries")) & (F.col("_max_lines") == F.col("_min_lines"))
    return out.select(
        "file_name",
        "deliveries",
        "first_received_at",
        "last_received_at",
        F.col("lines_per_delivery").cast("long"),
        identical.alias("identical"),
    )


def candidates(parsed: DataFrame, table: str) -> DataFrame:
    """Typed records of ``table`` whose required fields are all there."""
    needed = [f"{c} IS NOT NULL" for c in TARGETS[table].fieldNames() if c not in NULLABLE]
    return typed_records(parsed, table).where(" AND ".join(needed))


def _winners(parsed: DataFrame, table: str, key: str) -> DataFrame:
    columns = TARGETS[table].fieldNames()
    return latest_per_key(candidates(parsed, table), key, LATEST, [c for c in columns if c != key]).select(*columns)


def merge_donations(donations: DataFrame, parsed: DataFrame) -> DataFrame:
    """Donations after upserting delivered gift lines; the latest delivery wins."""
    return upsert(donations, _winners(parsed, "donations", "donation_id"), "donation_id")


def merge_donors(donors: DataFrame, parsed: DataFrame) -> DataFrame:
    """Donor registry after upserting delivered donor records (name and type trimmed)."""
    winners = _winners(parsed, "donors", "donor_id").select(
        "donor_id", F.trim("donor_name").alias("donor_name"), F.trim("donor_type").alias("donor_type")
    )
    return upsert(donors, winners, "donor_id")


def merge_assignments(assignments: DataFrame, parsed: DataFrame) -> DataFrame:
    """Assignments after upserting delivered records; NULL budget or score replaces too."""
    return upsert(assignments, _winners(parsed, "assignments", "assignment_id"), "assignment_id")


def assignment_history(assignments: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every version of each assignment's record and the time in which it held.

    The table's own row comes first, unless the table has different rows for
    its id. A delivered record starts a version if it differs from the one
    before it. Deliveries are reduced to the last record per id and time before
    they are put in order.
    """
    columns = assignments.columns
    values = [c for c in columns if c != "assignment_id"]
    stored = assignments.where("assignment_id IS NOT NULL").groupBy("assignment_id").agg(
        F.min(F.struct(*values)).alias("record"), F.max(F.struct(*values)).alias("_other")
    )
    stored = stored.where(F.col("record").eqNullSafe(F.col("_other"))).drop("_other")
    delivered = candidates(parsed, "assignments").groupBy("assignment_id", F.col("received_at").alias("valid_from")).agg(
        F.max(F.struct("line_no", "file_name", F.struct(*values).alias("record"))).alias("_last")
    )
    records = stored.unionByName(delivered.select("assignment_id", "valid_from", "_last.record"), allowMissingColumns=True)
    in_time = Window.partitionBy("assignment_id").orderBy(F.col("valid_from").asc_nulls_first())
    first = F.row_number().over(in_time) == 1
    versions = records.withColumn("_new", first | ~F.col("record").eqNullSafe(F.lag("record").over(in_time))).where("_new")
    return versions.select(
        "assignment_id",
        F.row_number().over(in_time).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        *[F.col(f"record.{c}").alias(c) for c in values],
    )


def _record_id() -> F.Column:
    """The id of a parsed line that can enter its table; NULL if a required field is missing."""
    out = F.lit(None).cast("long")
    for table, schema in TARGETS.items():
        typed = {f.name: typed_value(F.try_element_at("fields", F.lit(i)), f.dataType) for i, f in enumerate(schema.fields, 1)}
        complete = F.col("target_table") == table
        for name, value in typed.items():
            if name not in NULLABLE:
                complete = complete & value.isNotNull()
        out = F.when(F.col("parsed") & complete, typed[schema.fieldNames()[0]]).otherwise(out)
    return out


def delivery_reconciliation(lines: DataFrame) -> DataFrame:
    """What became of the lines of every delivered file, each counted once.

    Blank and header lines are skipped, lines that don't parse rejected, those
    without a required field incomplete. Of the others, the latest line of
    each record is applied to its table and supersedes the rest.
    """
    delivery = ["file_name", "received_at"]
    parsed = parse_landing_lines(lines).select(*LANDING_KEYS, "target_table", "parsed", _record_id().alias("record_id"))
    parsed = materialize(parsed)
    latest = parsed.where("record_id IS NOT NULL").groupBy("target_table", "record_id").agg(F.max(F.struct(*LATEST)).alias("line"))
    parts = [
        lines.select(*LANDING_KEYS).distinct().groupBy(*delivery).agg(F.count("*").alias("num_lines")),
        parsed.groupBy(*delivery).agg(
            F.count("*").alias("_read"), F.count_if(~F.col("parsed")).alias("rejected"), F.count("record_id").alias("_complete")
        ),
        latest.groupBy("line.file_name", "line.received_at").agg(F.count("*").alias("applied")),
    ]
    counts = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    names = ["num_lines", "_read", "rejected", "_complete", "applied"]
    sums = counts.groupBy(*delivery).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    return sums.select(
        *delivery,
        F.substring_index("file_name", "_", 1).alias("target_table"),
        "num_lines",
        (F.col("num_lines") - F.col("_read")).alias("skipped"),
        "rejected",
        (F.col("_read") - F.col("rejected") - F.col("_complete")).alias("incomplete"),
        (F.col("_complete") - F.col("applied")).alias("superseded"),
        "applied",
    )


def gift_reporting_lag(parsed: DataFrame) -> DataFrame:
    """Delivered giving of each month as known at its end and at every month's end after that.

    A delivered gift is known from the first month's end after its arrival
    until a later delivery replaces it. Both ends are counted per month, and
    the counts added up over time.
    """

    def months(day: F.Column) -> F.Column:
        return F.year(day) * 12 + F.month(day) - 1

    utc_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    gifts = candidates(parsed, "donations").select(
        "donation_id", *LATEST, "amount", months(F.col("donation_date")).alias("month"), (months(utc_day) + 1).alias("known")
    )
    last = gifts.agg(F.max("known").alias("last"))
    versions = gifts.groupBy("donation_id", "known").agg(F.max(F.struct(*LATEST, "month", "amount")).alias("gift"))
    replaced = F.lead("known").over(Window.partitionBy("donation_id").orderBy("known"))
    versions = versions.select("gift.month", "gift.amount", "known", replaced.alias("replaced"))
    changes = versions.select("month", F.col("known").alias("cut_off"), F.lit(1).alias("n"), "amount").unionByName(
        versions.where("replaced IS NOT NULL").select("month", F.col("replaced").alias("cut_off"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount"))
    )
    changes = changes.groupBy("month", "cut_off").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    # From here on, a few rows per month.
    shown = gifts.select("month").distinct().crossJoin(F.broadcast(last)).where("month < last")
    shown = shown.select("month", F.explode(F.sequence(F.col("month") + 1, "last")).alias("cut_off"), F.lit(True).alias("shown"))
    rows = changes.unionByName(shown, allowMissingColumns=True).groupBy("month", "cut_off").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"), F.max("shown").alias("shown")
    )
    so_far = Window.partitionBy("month").orderBy("cut_off").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("month", "cut_off", "shown", F.sum("n").over(so_far).alias("num_known"), F.sum("amount").over(so_far).alias("total"))
    final = F.last("total").over(Window.partitionBy("month").orderBy("cut_off").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return rows.withColumn("final", final).where("shown").select(
        F.date_format(first_day, "yyyy-MM").alias("month"),
        (F.col("cut_off") - F.col("month") - 1).cast("int").alias("months_after"),
        "num_known",
        money("total").alias("total_known"),
        pct("total", "final").alias("pct_of_final"),
    )
