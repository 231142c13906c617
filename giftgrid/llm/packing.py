"""Packing documents into token sequences of fixed length, in their order.

Documents are laid end to end and the stream is cut into windows. Dynamic
programming picks the cuts, at ends of documents or sentences, that minimise
padding plus a penalty for each document cut in two.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftgrid.llm.tokens import shared_encoder

#: Tokens whose cuts are chosen together.
BLOCK_TOKENS = 1 << 21


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, window: int, per_sequence: int) -> list[int]:
    """Positions at which to cut a stream; the last of ``ends`` is its length.

    A sequence costs its padding up to ``window``, nothing if its length is a
    power of two (of a sixteenth of ``window`` at least), and ``per_sequence``; a cut costs its penalty. ``ends`` rise
    by at most ``window``. The best earlier cut within reach stands at the head
    of a queue that only keeps candidates worth waiting for.
    """
    places = np.r_[0, ends]
    lowest = np.searchsorted(places, ends - window)  # the first place within reach of each end
    pairs = [np.zeros((0, 3), np.int64)]
    for power in (1 << k for k in range(window.bit_length()) if 1 << k >= window // 16):
        earlier = np.searchsorted(places, ends - power)
        exact = np.flatnonzero(places[earlier] == ends - power)
        pairs.append(np.column_stack([exact + 1, earlier[exact], np.full(len(exact), power)]))
    unpadded = np.concatenate(pairs)
    unpadded = iter(unpadded[np.argsort(unpadded[:, 0], kind="stable")].tolist())
    end, start, power = next(unpadded, (0, 0, 0))
    # The cost up to each place, plus the place itself: what a full window adds to it is the same everywhere.
    values, back, queue = [0], [0], deque([0])
    for j, (low, extra) in enumerate(zip(lowest.tolist(), (penalties + per_sequence).tolist()), 1):
        while queue[0] < low:
            queue.popleft()
        reach = queue[0]
        value = values[reach] + window
        while end == j:
            if values[start] + power < value:
                value, reach = values[start] + power, start
            end, start, power = next(unpadded, (0, 0, 0))
        value += extra
        values.append(value)
        back.append(reach)
        while queue and values[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(ends)
    while j:
        cuts.append(int(places[j]))
        j = back[j]
    return cuts[::-1]


def _boundaries(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, window: int, cut_penalty: int):
    """Where the stream may be cut, and the penalty of each place."""
    ends_doc = np.zeros(len(ids) + 1, bool)
    ends_doc[doc_ends] = True
    may_end = sentence_end[ids] | ends_doc[1:]
    ends = np.flatnonzero(may_end) + 1
    gaps = np.diff(ends, prepend=0)
    for end, gap in zip(ends[gaps > window].tolist(), gaps[gaps > window].tolist()):
        may_end[end - gap + window - 1 : end - 1 : window] = True  # a sentence longer than a window is cut anywhere
    ends = np.flatnonzero(may_end) + 1
    return ends, np.where(ends_doc[ends], 0, cut_penalty)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2048,
    end_id: int = 1,
    cut_penalty: int = 16,
    per_sequence: int = 16,
    with_ids: bool = True,
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    ``tokenizer_json`` is the content of a tokenizer file. A document is its
    text's ids and ``end_id``; a NULL text counts as empty. One row per piece:
    the document's id, ``start`` and ``length`` of the piece in the document's
    ids, ``ids_crc32`` over them as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, if
    ``with_ids``, the ``ids``. Pieces of a sequence follow each other without
    a gap. Each partition of ``docs`` is packed by itself in the order of its
    rows, so nothing is shuffled; its last sequence may need padding. Repeated
    rows are packed as often as they occur.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        sentence_end = encoder.sentence_ends
        sequence = TaskContext.get().partitionId() << 32
        # Pieces waiting to be packed: (document, start in it, its tokens, ids).
        waiting: list[tuple] = []
        n_waiting = 0

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting, n_waiting
            ids = np.concatenate([p[3] for p in waiting])
            ends = np.cumsum([len(p[3]) for p in waiting])
            cuts = choose_cuts(*_boundaries(ids, ends, sentence_end, window, cut_penalty), window, per_sequence)
            if not last:  # what the final sequence holds is packed with what follows
                cuts.pop()
            stop = cuts[-1] if cuts else 0
            columns: list[list] = [[] for _ in range(8)]
            marks = np.union1d(ends[ends <= stop], np.array(cuts, np.int64))
            at = piece = n_cut = begin = 0
            rest = []
            for mark in marks.tolist():
                doc, start, doc_tokens, own = waiting[piece]
                base = int(ends[piece]) - len(own)
                part = ids[at:mark]
                row = (doc, start + at - base, mark - at, zlib.crc32(part.astype("<u4").tobytes()), doc_tokens, sequence, at - begin)
                for column, value in zip(columns, [*row, part if with_ids else None]):
                    column.append(value)
                at = mark
                if mark == ends[piece]:
                    piece += 1
                if mark == cuts[n_cut]:
                    n_cut, begin, sequence = n_cut + 1, mark, sequence + 1
            for k in range(piece, len(waiting)):
                doc, start, doc_tokens, own = waiting[k]
                skip = max(0, stop - (int(ends[k]) - len(own)))
                rest.append((doc, start + skip, doc_tokens, own[skip:]))
            waiting, n_waiting = rest, len(ids) - stop
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            if with_ids:
                arrays.append(pa.array(columns[7], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            for doc, ids in encoder.encode_rows(batch):
                ids = np.append(ids, np.uint32(end_id))
                waiting.append((doc, 0, len(ids), ids))
                n_waiting += len(ids)
                if n_waiting >= BLOCK_TOKENS:
                    yield emit(last=False)
        if waiting:
            yield emit(last=True)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    schema = ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name in names)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
