"""Files of token ids in the fewest bits that hold the vocabulary.

A file holds documents one after another. Their ids are cut into blocks of
``BLOCK_IDS``, each packed with a fixed number of bits per id, lowest bits
first. Behind the blocks stand, as little-endian 64-bit numbers, the byte
offset of every block and of their end, the documents' ids and the place of
every document's first token and of the last one's end; then ``TRAILER``.
So any document can be read alone, and a block is unpacked by numpy at once.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftgrid.llm.tokens import shared_encoder

BLOCK_IDS = 1 << 16
#: Mark, bits per id, documents without an id (they stand first), documents, blocks, start of the block offsets.
TRAILER = struct.Struct("<4sIqqqq")
MARK = b"TIDS"
#: Documents read together.
READ_TOGETHER = 256


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    low_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : -(-bits // 8)]
    if bits % 8 == 0:
        return low_bytes.tobytes()
    return np.packbits(np.unpackbits(low_bytes, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``packed``."""
    low_bytes = np.frombuffer(packed, np.uint8)
    if bits % 8:
        flat = np.unpackbits(low_bytes, count=bits * count, bitorder="little").reshape(count, bits)
        low_bytes = np.packbits(flat, axis=1, bitorder="little")
    out = np.zeros((count, 4), np.uint8)
    out[:, : -(-bits // 8)] = low_bytes.reshape(count, -(-bits // 8))
    return out.view("<u4").ravel()


class TokenFileWriter:
    """Writes documents to an open binary file; at most a block of ids waits in memory."""

    def __init__(self, file, bits: int):
        self.file, self.bits = file, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_unnamed = 0
        self.offsets, self.docs, self.starts = array("q", [0]), array("q"), array("q", [0])

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"token id {ids.max()} does not fit into {self.bits} bits")
        self.n_unnamed += doc_id is None
        self.docs.append(doc_id or 0)
        self.starts.append(self.starts[-1] + len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write_blocks(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _write_blocks(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, n, BLOCK_IDS):
            block = pack_ids(ids[at : min(at + BLOCK_IDS, n)], self.bits)
            self.file.write(block)
            self.offsets.append(self.offsets[-1] + len(block))
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        """Write what waits and the tables behind the blocks."""
        if self.n_waiting:
            self._write_blocks(self.n_waiting)
        for table in (self.offsets, self.docs, self.starts):
            self.file.write(np.array(table, "<i8").tobytes())
        self.file.write(TRAILER.pack(MARK, self.bits, self.n_unnamed, len(self.docs), len(self.offsets) - 1, self.offsets[-1]))


class TokenFile:
    """Reads any run of tokens, or any document, of an open file that can seek."""

    def __init__(self, file):
        self.file = file
        end = file.seek(0, 2)
        mark, self.bits, self.n_unnamed, n_docs, n_blocks, tables = TRAILER.unpack(self._read(end - TRAILER.size, end))
        if mark != MARK:
            raise ValueError("not a file of token ids")
        numbers = np.frombuffer(self._read(tables, end - TRAILER.size), "<i8")
        self.offsets, self.docs, self.starts = np.split(numbers, [n_blocks + 1, n_blocks + 1 + n_docs])
        self._block = lru_cache(maxsize=2)(self._unpack_block)

    def _read(self, start: int, end: int) -> bytes:
        self.file.seek(start)
        return self.file.read(end - start)

    def _unpack_block(self, k: int) -> np.ndarray:
        count = min(BLOCK_IDS, int(self.starts[-1]) - k * BLOCK_IDS)
        return unpack_ids(self._read(int(self.offsets[k]), int(self.offsets[k + 1])), self.bits, count)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids at places ``start`` to ``end`` of the file, ``end`` exclusive."""
        parts = [
            self._block(k)[max(0, start - k * BLOCK_IDS) : end - k * BLOCK_IDS]
            for k in range(start // BLOCK_IDS, -(-end // BLOCK_IDS) if end > start else 0)
        ]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def document(self, k: int) -> tuple[int | None, np.ndarray]:
        """Id and tokens of the ``k``-th document."""
        doc_id = None if k < self.n_unnamed else int(self.docs[k])
        return doc_id, self.tokens(int(self.starts[k]), int(self.starts[k + 1]))


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a path or URI."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2
) -> None:
    """Encode every text and store the ids under ``folder``, in ascending order of ``id_col``.

    ``folder`` is a new folder that all executors can write to, as a path or a
    URI. ``tokenizer_json`` is the content of a tokenizer file. A document is
    its text's ids and ``end_id``; a NULL text counts as empty. Documents
    without an id come first, those that share one stand in order of their
    texts' hashes. Each task writes one file, named anew in each attempt; the
    Parquet table ``folder/files`` lists those that count, so what a lost
    executor began is ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    keys = ["id", F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        system, path = open_folder(folder)
        system.create_dir(path)
        name, writer, file = f"{uuid.uuid4().hex}.ids", None, None
        for batch in batches:
            for doc_id, tokens in encoder.encode_rows(batch):
                if writer is None:
                    file = system.open_output_stream(f"{path}/{name}")
                    writer = TokenFileWriter(file, bits)
                writer.add(doc_id, np.append(tokens, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            file.close()
            row = {"shard": [TaskContext.get().partitionId()], "name": [name], "n_ids": [writer.starts[-1]]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("shard", pa.int32()), ("name", pa.string()), ("n_ids", pa.int64())]))

    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(write, "shard int, name string, n_ids long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """The documents that ``write_token_files`` stored under ``folder``.

    One row per document: its id, ``start`` (tokens of all documents before
    it), ``n_tokens``, ``ids_crc32`` over its ids as little-endian 32-bit
    numbers and, if ``with_ids``, the ``ids``. Files are read independently.
    """
    files = spark.read.parquet(f"{folder}/files")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.withColumn("first", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    names = ["id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for file_row in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{path}/{file_row['name']}") as file:
                tokens = TokenFile(file)
                for at in range(0, len(tokens.docs), READ_TOGETHER):
                    span = range(at, min(at + READ_TOGETHER, len(tokens.docs)))
                    ids, found = zip(*map(tokens.document, span))
                    columns = [
                        pa.array(ids, pa.int64()),
                        pa.array(tokens.starts[span.start : span.stop] + file_row["first"], pa.int64()),
                        pa.array([len(t) for t in found], pa.int64()),
                        pa.array([zlib.crc32(t.astype("<u4").tobytes()) for t in found], pa.int64()),
                    ]
                    if with_ids:
                        columns.append(pa.array([t.astype(np.int32) for t in found], pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name in names)
    dealt = files.select("name", "first").repartition(max(1, files.count()))
    return dealt.mapInArrow(read, schema).withColumnRenamed("id", id_col)
