"""Parsing delivered CSV lines into typed records.

Each landing row is one line of a delivered file; ``file_name`` starts with
the target table (``donations_20230102_0001.csv``). Fields are bound by
position in the table's declared column order. All parsing runs as Spark
column expressions (regular expressions, ``transform`` over the field
array, ``try_cast``), inside whole-stage code generation -- no Python runs
per line.

Rules:

* one trailing carriage return is stripped; a line that is then empty after
  trimming is blank and skipped, and a line equal to the target's column
  names joined by commas is a header and skipped;
* fields split on commas outside double quotes; a field opened by a quote
  (after optional blanks) runs to its closing quote, keeps commas and reads
  ``""`` as one quote; unquoted fields are trimmed and an empty one is NULL;
* ids must be integers, money a decimal with at most two places that fits
  its precision, dates exactly ``yyyy-mm-dd``;
* ``reason`` is NULL for a line that parses, else ``unknown_table``,
  ``field_count`` or ``bad_value`` (the first that applies). NULL required
  fields still parse: enforcing them is the validation job's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftgrid.sources.schemas import ASSIGNMENTS, DONATIONS, DONORS

TARGETS = {"donors": DONORS, "assignments": ASSIGNMENTS, "donations": DONATIONS}

# A comma and the field after it, from the left: quoted if it opens with a quote, else up to the next comma.
FIELD = r',( *"(?:[^"]++|"")*+"[^,]*|[^,]*)'
ID_PATTERN = r"^[+-]?[0-9]+$"
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

LANDING_KEYS = ["file_name", "line_no", "received_at"]


def _prepare_field(f: Column) -> Column:
    quoted = f.rlike('^ *"')
    inner = F.regexp_replace(F.regexp_extract(f, '^ *"(.*)"', 1), '""', '"')
    return F.when(quoted, inner).otherwise(F.nullif(F.trim(f), F.lit("")))


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """The field converted to ``dtype``; NULL when it does not conform."""
    if isinstance(dtype, T.LongType):
        return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(MONEY_PATTERN), text.try_cast(dtype.simpleString()))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    return text


def _bad_field(text: Column, dtype: T.DataType) -> Column:
    """True when a non-empty field fails its type."""
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return text.isNotNull() & (text != "") & typed_value(text, dtype).isNull()


def _table_checks(fields: Column, schema: T.StructType) -> tuple[Column, Column]:
    n = len(schema.fields)
    count_ok = F.size(fields) == n
    bad = F.lit(False)
    for i, f in enumerate(schema.fields):
        bad = bad | _bad_field(F.try_element_at(fields, F.lit(i + 1)), f.dataType)
    return count_ok, bad


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Parse landing lines; one row per distinct delivered line except blanks and headers.

    Columns: file_name, line_no, received_at, target_table, parsed, reason, fields.
    Rows equal in (file_name, line_no, received_at) are copies of one
    delivered line and appear once.
    """
    return parse_lines(lines.dropDuplicates(LANDING_KEYS))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every line as given (batch or streaming); blanks and headers are dropped."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    target = F.substring_index(F.col("file_name"), "_", 1)
    header = F.lit(None).cast("string")
    for name, schema in TARGETS.items():
        header = F.when(target == name, F.lit(",".join(schema.fieldNames()))).otherwise(header)
    staged = (
        lines.withColumn("_text", text)
        .withColumn("target_table", target)
        .where(F.trim("_text") != "")
        .where(~F.coalesce(F.col("_text") == header, F.lit(False)))
        .withColumn("fields", F.transform(F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(FIELD), 1), _prepare_field))
    )
    reason = F.when(~target.isin(*TARGETS), F.lit("unknown_table"))
    count_reason = None
    bad_reason = None
    for name, schema in TARGETS.items():
        count_ok, bad = _table_checks(F.col("fields"), schema)
        count_reason = (
            F.when((target == name) & ~count_ok, F.lit("field_count"))
            if count_reason is None
            else count_reason.when((target == name) & ~count_ok, F.lit("field_count"))
        )
        bad_reason = (
            F.when((target == name) & bad, F.lit("bad_value"))
            if bad_reason is None
            else bad_reason.when((target == name) & bad, F.lit("bad_value"))
        )
    reason = F.coalesce(reason, count_reason, bad_reason)
    return staged.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        "received_at",
        "target_table",
        F.col("reason").isNull().alias("parsed"),
        "reason",
        "fields",
    )


def typed_records(parsed: DataFrame, table: str) -> DataFrame:
    """Parsed lines of ``table`` as typed rows, keeping file_name, line_no and received_at."""
    schema = TARGETS[table]
    rows = parsed.where((F.col("target_table") == table) & F.col("parsed"))
    cols = [
        typed_value(F.try_element_at(F.col("fields"), F.lit(i + 1)), f.dataType)
        .cast(f.dataType)
        .alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return rows.select("file_name", "line_no", "received_at", *cols)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse, with their reason."""
    return parsed.where(~F.col("parsed"))
