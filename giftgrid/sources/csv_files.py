"""Reading delivered CSV files from a folder into a typed table.

Fields bind by position to the table's declared schema. A line that does not
parse under the schema is kept, not dropped: its typed columns are NULL and
``_corrupt_record`` holds its text, so a bad delivery can be reported and
replayed. Spark's CSV reader splits large files into byte ranges, so one big
delivery is read by many tasks.

Spark converts only the fields a query reads, so whether a line counts as
bad would depend on the query. The parsed rows are therefore stored once,
every field converted: checkpointed into ``spark.checkpoint.dir`` when the
session has one (shared storage, survives lost executors), else persisted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftgrid.operators.materialize import checkpoint_dir, materialize
from giftgrid.sources.schemas import TABLE_SCHEMAS

CORRUPT = "_corrupt_record"


def read_csv_files(spark: SparkSession, path: str, table: str, header: bool = False) -> DataFrame:
    """Rows of every CSV file under ``path`` as ``table``'s columns plus ``_corrupt_record``.

    A line equal to the table's column names joined by commas is a header and
    is skipped wherever it appears, so deliveries with and without a header
    line can share a folder. With ``header``, the first line of each file is
    skipped whatever it holds. Blanks and empty lines are skipped. Blanks around
    unquoted fields are trimmed, an empty field is NULL and dates are
    ``yyyy-MM-dd``; a line with a value that does not fit its column, or
    with too many or too few fields, keeps its text in ``_corrupt_record``.
    """
    schema = TABLE_SCHEMAS[table]
    with_bad = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    names = ",".join(schema.fieldNames())
    rows = (
        spark.read.schema(with_bad)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    # Every table starts with an integer id, so a header line never parses and
    # its first column is NULL. Testing that column too keeps it in every scan:
    # Spark refuses to read raw CSV for the corrupt-record column alone.
    first = F.col(schema.fieldNames()[0])
    is_header = first.isNull() & F.coalesce(F.trim(F.col(CORRUPT)) == F.lit(names), F.lit(False))
    return _store_once(rows.where(~is_header))


def _store_once(rows: DataFrame) -> DataFrame:
    if checkpoint_dir(rows) is not None:
        return materialize(rows)
    return rows.persist()


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Lines that parsed, without the corrupt-record column."""
    return rows.where(F.col(CORRUPT).isNull()).drop(CORRUPT)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Lines that did not parse: every column, the fields that did convert, and the text.

    The typed columns stay in the result because Spark reads the raw files
    again for each query and does not allow one that reads only the text.
    """
    return rows.where(F.col(CORRUPT).isNotNull())
