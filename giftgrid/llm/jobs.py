"""The corpus operators applied to stored tables, one function per job.

Each function takes ``(spark, tables_dir)``, reads ``<name>.parquet`` files
there and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftgrid.llm.collocations import mine_collocations
from giftgrid.llm.dialogues import rotate_perspectives
from giftgrid.llm.html_text import extract_text
from giftgrid.llm.mixing import mix_sources
from giftgrid.llm.nearest import nearest_neighbours
from giftgrid.llm.packing import pack_documents
from giftgrid.llm.quality import clean_lines
from giftgrid.llm.repeated_text import remove_repeated_text
from giftgrid.llm.secrets import scan_secrets
from giftgrid.llm.simhash import near_duplicates
from giftgrid.llm.token_files import read_token_files, write_token_files
from giftgrid.operators.materialize import shared_folder

#: Levels of the source tree, from the root down, as SQL expressions.
MIX_LEVELS = {
    "domain": "CASE WHEN length(text) >= 5000 THEN 'long-form' ELSE 'short-form' END",
    "lang": "lang",
    "source": "source",
}
#: Relative weights; levels and values without one share alike.
MIX_WEIGHTS = {"domain": {"long-form": 2, "short-form": 3}, "lang": {"en": 5, "de": 2, "fr": 2, "es": 1}}
#: Share of all tokens that a mix takes.
MIX_SHARE = 0.8


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    judged = clean_lines(read(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id",
        *[
            f"quality.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
                "kept",
                "n_removed_lines",
                "lost_share",
            )
        ],
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes known from earlier ones."""
    return remove_repeated_text(read(spark, tables_dir, "documents")).drop("kept")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents chosen so that tokens follow the target weights, up to twice each."""
    mixed = mix_sources(read(spark, tables_dir, "documents"), MIX_LEVELS, MIX_WEIGHTS, MIX_SHARE, max_epochs=2)
    return mixed.select("doc_id", "mix.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's visible text."""
    return extract_text(read(spark, tables_dir, "pages")).select("page_id", "url", "text")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[f"secrets.{c}" for c in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")])


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the byte-level BPE tokenizer in ``folder``, by default ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_json(), with_ids=False)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of all documents in packed files and read them back, one row per document."""
    folder = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    write_token_files(read(spark, tables_dir, "documents"), folder, tokenizer_json())
    return read_token_files(spark, folder, with_ids=False)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return mine_collocations(read(spark, tables_dir, "documents"))


def rotated_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return rotate_perspectives(read(spark, tables_dir, "conversations"))
