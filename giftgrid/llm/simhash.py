"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set if more than half of the text's word shingles have
it set in their 64-bit hash, so texts that share most shingles differ in few
bits. Fingerprints are linked by walking pairs of nodes of a binary trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftgrid.llm.components import connected_components
from giftgrid.llm.trie_join import link_groups
from giftgrid.operators.materialize import materialize

#: For each byte value, which of its eight bits are set, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text; 0 if it has no word. Only A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1 :].tolist())], dtype=np.uint64
    )
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits((2 * counts > len(hashes)).ravel(), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, bits)`` per row of ``docs``; ``bits`` is the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "id long, bits long")


def _blocks(bits: Column, n_blocks: int) -> Column:
    """The fingerprint rotated so that each of its blocks leads once, as structs of (turn, bits)."""
    width = 64 // n_blocks
    return F.array(
        *[
            F.struct(
                F.lit(turn).alias("turn"),
                F.shiftleft(bits, turn * width).bitwiseOR(F.shiftrightunsigned(bits, 64 - turn * width)).alias("bits"),
            )
            for turn in range(n_blocks)
        ]
    )


def link_fingerprints(classes: DataFrame, max_distance: int = 3, rows_per_task: int = 1_000_000) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``max_distance`` bits.

    ``classes`` has one row ``(bits, node)`` per different fingerprint. Cut
    into ``max_distance + 1`` blocks, two such fingerprints agree in a whole
    block, so each block in turn leads the trie and its values divide the work
    among tasks. A value shared by more than ``rows_per_task`` fingerprints is
    dealt into parts, and each pair of parts meets in a task of its own.
    """
    n_blocks = max_distance + 1
    width = 64 // n_blocks
    turned = classes.select("node", F.explode(_blocks(F.col("bits"), n_blocks)).alias("t")).select("node", "t.*")
    turned = turned.withColumn("block", F.shiftrightunsigned("bits", 64 - width))
    # At most n_blocks * 2^width rows, whatever the number of documents.
    sizes = turned.groupBy("turn", "block").agg(F.ceil(F.count("*") / rows_per_task).cast("int").alias("parts"))
    turned = turned.join(F.broadcast(sizes) if width <= 16 else sizes, ["turn", "block"])
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    meets = F.explode(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, part), F.greatest(k, part)))
    )
    dealt = turned.select("node", "bits", "turn", "block", meets.alias("pair")).select(
        F.xxhash64("turn", "block", "pair").alias("key"), "bits", "node"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(table: pa.Table) -> pa.RecordBatch:
            keys, bits, nodes = (table.column(i).to_numpy() for i in range(3))
            bits = bits.view(np.uint64)
            order = np.lexsort((bits, keys))
            a, b = link_groups(keys[order], bits[order], max_distance)
            nodes = nodes[order]
            return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            if not len(keys):
                continue
            # The last key of a batch may go on in the next one.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[-1].column(0)[-1].as_py() != keys[-1]):
                yield edges(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield edges(pa.Table.from_batches(held))

    return (
        dealt.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    id that can be reached over links of at most ``max_distance`` differing
    bits, the row's own id included. Equal fingerprints are one class from the
    start, so copies never multiply. NULL, empty and blank texts have
    fingerprint 0 and are linked like any other. Rows without an id keep a
    fingerprint and take the id of their class, NULL if it has none. Repeated
    rows are returned as often as they occur.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    classes = materialize(prints.groupBy("bits").agg(F.min("id").alias("node")).where("node is not null"))
    components = connected_components(link_fingerprints(classes, max_distance))
    # Classes of their own need no lookup; the rest is small beside the documents.
    moved = classes.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(materialize(moved), "bits", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
