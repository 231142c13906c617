"""Where results are stored, and how.

Results are written as Parquet under one storage root and registered as
external tables of one database, so other sessions (and other applications,
by path) can read them. The root is the session's ``spark.giftgrid.outputDir``
if set, else its warehouse directory -- both name shared storage on a
cluster. Nothing is ever written to a machine-local temporary folder.

Every run writes a table into a new folder of its own and then points the
table's name at it. So two runs never touch each other's files, and a result
read earlier stays readable. A folder is *complete* when its ``_SUCCESS``
marker exists: Spark writes it after every task's output has been committed.
Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "giftgrid"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.giftgrid.outputDir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def database(spark: SparkSession) -> str:
    return spark.conf.get("spark.giftgrid.database", None) or DEFAULT_DATABASE


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{database(spark)}.db/{name}"


def latest_version(spark: SparkSession, name: str) -> str | None:
    """Folder of the last complete version of table ``name``; None if there is none."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path(spark, name)}/*/_SUCCESS")
    fs = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(f.getModificationTime(), f.getPath().getParent().toString()) for f in fs.globStatus(markers) or []]
    return max(found)[1] if found else None


def is_complete(spark: SparkSession, name: str) -> bool:
    """True when a version of table ``name`` was written completely."""
    return latest_version(spark, name) is not None


def ensure_database(spark: SparkSession) -> str:
    db = database(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    return db


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name``, publish it, and read it back.

    Repeated runs replace what the name stands for, never append. The returned
    DataFrame reads this version's files, whatever later runs store.
    """
    spark = df.sparkSession
    path = f"{table_path(spark, name)}/{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    db = ensure_database(spark)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}` USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE `{db}`.`{name}` SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE `{db}`.`{name}`")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE `{db}`.`{name}`")
    return spark.read.parquet(path)


def read_saved(spark: SparkSession, name: str) -> DataFrame:
    """The last complete version of table ``name``."""
    path = latest_version(spark, name)
    if path is None:
        raise FileNotFoundError(f"no complete version of table {name}")
    return spark.read.parquet(path)
