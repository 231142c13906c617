"""Cutting lineage where an operator reads its input several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's checkpoint folder (``spark.checkpoint.dir``), or None."""
    try:
        return df.sparkSession.sparkContext.getCheckpointDir()
    except Exception:
        return None


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it from there.

    Operators that make several passes over their input (bucket boundaries,
    per-bucket offsets, the final join) call this so the plan that produced
    the input -- validation, joins, aggregates -- runs once instead of once per
    pass. The checkpoint lives in shared storage, so a lost executor costs a
    re-read, not a recomputation. Without a checkpoint folder the input is
    returned unchanged: results are the same, the input is only recomputed.
    """
    if checkpoint_dir(df) is None:
        return df
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as a Parquet table, which takes a fraction of the space.

    Meant for whole tables. What Spark knows about the order and partitioning
    of the rows is lost.
    """
    folder = checkpoint_dir(df)
    if folder is None:
        return df
    path = f"{folder}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """A folder that all executors can write to: the checkpoint folder, else the warehouse.

    The warehouse is a machine-local folder unless it is set otherwise, which
    loses results on a cluster: there, one of the two has to be configured.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local") and "spark.sql.warehouse.dir" not in dict(
        spark.sparkContext.getConf().getAll()
    ):
        raise ValueError("set spark.checkpoint.dir or spark.sql.warehouse.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")
