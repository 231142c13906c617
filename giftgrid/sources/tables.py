"""Reading the stored tables under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftgrid.sources.schemas import TABLE_SCHEMAS


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns, in order, cast to their declared types.

    Casting a column that already has the declared type is a no-op, so the
    projection costs nothing and lets Spark prune every other column at the
    scan.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` under its declared schema."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class RawTables:
    """The three fundraising tables as stored, before validation."""

    donors: DataFrame
    assignments: DataFrame
    donations: DataFrame


def load_raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(
        donors=read_table(spark, tables_dir, "donors"),
        assignments=read_table(spark, tables_dir, "assignments"),
        donations=read_table(spark, tables_dir, "donations"),
    )
