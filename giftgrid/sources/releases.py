"""Several tables published by one step.

A release is a set of tables that belong together. Each table keeps one
partition per release; what users read is a view of the partition that a
table of one row, ``<group>_release``, names. Publishing writes all partitions
and then points that one table at the new name, which the catalog does at once
or not at all. So every reader sees one whole release: a run that stops earlier
changes nothing, and of two runs at once the last to finish stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftgrid.sources.catalog import ensure_database, table_path


def publish_release(tables: dict[str, DataFrame], group: str) -> dict[str, DataFrame]:
    """Store ``tables`` as a new release of ``group`` and return what was stored.

    Each is then readable as the view of its name in the database. Earlier
    releases stay until their owner removes them.
    """
    spark = next(iter(tables.values())).sparkSession
    db, release = ensure_database(spark), uuid.uuid4().hex
    pointer = f"`{db}`.`{group}_release`"
    stored = {}
    for name, df in tables.items():
        folder = f"{table_path(spark, f'{name}_releases')}"
        df.write.parquet(f"{folder}/release={release}")
        stored[name] = spark.read.schema(df.schema).parquet(f"{folder}/release={release}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}_releases` ({columns}, release STRING) "
            f"USING parquet PARTITIONED BY (release) LOCATION '{folder}'"
        )
        spark.sql(f"ALTER TABLE `{db}`.`{name}_releases` ADD IF NOT EXISTS PARTITION (release = '{release}')")
        spark.sql(f"REFRESH TABLE `{db}`.`{name}_releases`")

    names = table_path(spark, f"{group}_release")
    spark.range(1).select(F.lit(release).alias("release")).coalesce(1).write.parquet(f"{names}/{release}")
    if not spark.catalog.tableExists(pointer):
        spark.range(0).select(F.lit("").alias("release")).write.mode("ignore").parquet(f"{names}/none")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {pointer} (release STRING) USING parquet LOCATION '{names}/none'")
    for name, df in tables.items():
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS SELECT {columns} FROM `{db}`.`{name}_releases` "
            f"WHERE release = (SELECT max(release) FROM {pointer})"
        )
    switch_release(spark, pointer, f"{names}/{release}")
    return stored


def switch_release(spark: SparkSession, pointer: str, folder: str) -> None:
    """The one step that publishes a release."""
    spark.sql(f"ALTER TABLE {pointer} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {pointer}")
