"""The valid rows of an input, validated once and shared by all analyses.

The first analysis of an input validates it and stores the three accepted
tables; later ones, in this session or another, read them. What is stored
belongs to one state of the input's files: their sizes and times of change are
part of its name, so a changed input is validated anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from giftgrid.plans.validate import ValidTables, validate
from giftgrid.sources.catalog import latest_version, save_table
from giftgrid.sources.tables import load_raw_tables

#: Changes whenever validation does, so that rows accepted by older rules aren't taken for valid.
RULES_VERSION = "1"

TABLES = ("donors", "assignments", "donations")


def input_version(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = TABLES) -> str:
    """Short name of the present state of some tables: their path, and size and time of change of each file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [tables_dir.rstrip("/")]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        for file in path.getFileSystem(conf).listStatus(path):
            parts.append(f"{name}:{file.getPath().getName()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def stored_valid_tables(spark: SparkSession, tables_dir: str) -> ValidTables:
    """The valid rows of the tables under ``tables_dir``, stored by whoever asks first."""
    prefix = f"valid_{RULES_VERSION}_{input_version(spark, tables_dir)}"
    names = [f"{prefix}__{table}" for table in TABLES]
    paths = [latest_version(spark, name) for name in names]
    if all(paths):
        return ValidTables(*[spark.read.parquet(path) for path in paths])
    valid = validate(load_raw_tables(spark, tables_dir)).valid
    return ValidTables(*[save_table(getattr(valid, table), name) for table, name in zip(TABLES, names)])
