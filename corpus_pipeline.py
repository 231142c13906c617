"""From raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame, which is stored before the next step reads it. All
steps but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftgrid.llm.columns import same_columns
from giftgrid.llm.jobs import MIX_LEVELS, MIX_SHARE, MIX_WEIGHTS, read, tokenizer_json
from giftgrid.llm.mixing import mix_sources
from giftgrid.llm.packing import pack_documents
from giftgrid.llm.quality import clean_lines
from giftgrid.llm.secrets import remove_secrets
from giftgrid.llm.simhash import near_duplicates


def with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that fail or lose too much.

    Documents without text fail.
    """
    judged = clean_lines(docs).where("quality.kept")
    return same_columns(with_text(judged, F.col("quality.text")), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id stay or go together, those without one included.
    """
    kept = near_duplicates(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by marks; every document stays."""
    clean = remove_secrets(docs)
    return same_columns(with_text(clean, F.col("text")), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents, each once at most, so that tokens follow the target weights."""
    return same_columns(mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, MIX_SHARE), docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, one row per piece of a document."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Each stage's result is stored in a new folder under the session's
    checkpoint folder, or its warehouse where none is set, and read from there.
    """
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
