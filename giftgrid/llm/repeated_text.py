"""Removing long passages that already occur in an earlier document.

Every string of ``length`` bytes is compared with every other, in three steps.
The text is cut into pieces so that equal strings always carry the same key,
the smallest hash of the 16-byte strings inside them. Keys travel first, each
with a hash of its whole piece. Pieces equal to one of an earlier document are
settled by that. Where different pieces of several documents share a key, the
text of one copy of each follows, to the task of its key. There the suffixes of
all pieces are put in order, where neighbours with a common prefix of
``length`` bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftgrid.llm.suffix_order import shares_prefix, suffix_order, words8

#: Length of the strings whose hashes key the pieces.
SEED_BYTES = 16
#: Text that one step of a task works on; longer texts are cut with an overlap.
CHUNK_BYTES = 1 << 21
#: Pieces that a task holds back, so that those of one key travel together.
WAITING_BYTES = 1 << 27
#: Never part of UTF-8 text.
SEPARATOR = 255

#: A run of strings as one number: its start, then in these bits how many they are.
RUN_BITS = 22

#: Bytes of a piece's hash that travel beside its key, which is a hash of a part of it.
CONTENT_BYTES = 6

NUMBERS = "bucket int, key binary, doc binary, start binary, n binary"
KEYS = f"{NUMBERS}, content binary"
PIECES = f"{NUMBERS}, text binary"
COVER = "id long, start long, n long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    for _ in range(2):
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :])


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compressed integers; equal high bytes lie together and take no room."""
    return zstandard.compress(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unsqueeze(data: bytes) -> np.ndarray:
    turned = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(turned.T).view(np.int64).ravel()


def _squeeze_ids(ids: np.ndarray) -> bytes:
    """Compressed differences of integers that mostly ascend in small steps."""
    return _squeeze(np.diff(ids.astype(np.int64), prepend=0))


def _packed_texts(texts: DataFrame) -> DataFrame:
    """Columns id and text, with each text compressed for its way to another task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = [None if t is None else compress(t.encode()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "text"])

    return texts.mapInArrow(pack, "id long, text binary")


def _text_bytes(text: str | bytes | None) -> bytes:
    """The UTF-8 bytes of a text or of a compressed one; none for NULL."""
    if isinstance(text, bytes):
        return zstandard.decompress(text)
    return (text or "").encode()


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The concatenated ranges from ``start`` to ``start + size``."""
    ends = np.cumsum(size)
    places = np.repeat(start - (ends - size), size)
    places += np.arange(len(places))
    return places


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The concatenated slices ``data[start : start + size]``."""
    return data[_places(start, size)]


def cut_pieces(texts: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """Pieces ``(key, doc, start, n, content)`` of chunks ``(doc, offset, bytes)``, their places in the text, and it.

    A piece holds ``n`` successive strings of ``length`` bytes with one key. Its
    content is a hash of all its bytes.
    """
    data = np.frombuffer(bytes([SEPARATOR]).join(t for _, _, t in texts) + bytes([SEPARATOR]) * length, np.uint8)
    sizes = np.array([len(t) for _, _, t in texts])
    begins = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    word = words8(data)
    hashes = _mix(word)
    # The first and the last eight bytes of a seed hold all of it.
    seeds = _mix(word[: 8 - SEED_BYTES] ^ hashes[SEED_BYTES - 8 :])
    key = _sliding_min(seeds, length - SEED_BYTES + 1)
    strings = np.maximum(sizes - length + 1, 0)
    at = _places(begins, strings)
    keys = key[at]
    new = np.r_[True, keys[1:] != keys[:-1]] if len(at) else np.array([], bool)
    firsts = np.cumsum(strings)[:-1]
    new[firsts[firsts < len(at)]] = True
    first = np.flatnonzero(new)
    n = np.diff(np.r_[first, len(at)])
    keys, at = keys[first], at[first]
    chunk = np.searchsorted(begins, at, "right") - 1
    docs = np.array([d for d, _, _ in texts], np.int64)[chunk]
    starts = at - begins[chunk] + np.array([o for _, o, _ in texts], np.int64)[chunk]
    return keys, docs, starts, n, _slice_hashes(hashes, at, n + length - 1), at, data


def _slice_hashes(hashes: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of a text, at the cost of one pass over it.

    ``hashes`` are those of all 8-byte strings of the text. Each is weighted by a
    power for its place. A slice's hash is a difference of their running sums,
    divided by the weight of its first place.
    """
    weights = np.cumprod(np.full(len(hashes), 0xD6E8FEB86659FD93, np.uint64))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * weights)]
    weight = weights[at]
    # Newton's steps to the inverse of an odd number double its right bits, five at first.
    inverse = np.uint64(3) * weight ^ np.uint64(2)
    for _ in range(4):
        inverse *= np.uint64(2) - weight * inverse
    return _mix((sums[at + size - 7] - sums[at]) * inverse)


def _content_hashes(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``, eight bytes long at least."""
    return _slice_hashes(_mix(words8(data)), at, size)


def _copies(ids: np.ndarray, n: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each piece occurs in a smaller document of the same batch."""
    out = np.zeros(len(ids), bool)
    ordered = np.sort(ids)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(shared):
        return out
    # Most ids occur once, and only the others need to be put in order.
    of = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, ids), len(shared) - 1)] == ids)
    of = of[np.lexsort((docs[of], n[of], ids[of]))]
    new = np.r_[True, (ids[of][1:] != ids[of][:-1]) | (n[of][1:] != n[of][:-1])]
    least = docs[of][np.flatnonzero(new)][np.cumsum(new) - 1]
    out[of] = docs[of] > least
    return out


def repeated_in(docs: np.ndarray, n: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``(piece, offset, n)`` of strings that also start in a piece of a smaller document.

    ``text`` holds the pieces one after another, each ``n + length - 1`` bytes long.
    """
    sizes = n + length - 1
    begins = np.r_[0, np.cumsum(sizes)[:-1]]
    piece = np.repeat(np.arange(len(n)), sizes)
    offset = np.arange(len(text)) - begins[piece]
    order = suffix_order(text, length)
    order = order[offset[order] < n[piece[order]]]
    run = np.cumsum(~shares_prefix(order, words8(text), length)) - 1
    least = np.full(run[-1] + 1 if len(run) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, run, docs[piece[order]])
    found = np.sort(order[docs[piece[order]] > least[run]])
    if not len(found):
        return found, found, found
    new = np.flatnonzero(np.r_[True, (np.diff(found) != 1) | (np.diff(piece[found]) != 0)])
    return piece[found[new]], offset[found[new]], np.diff(np.r_[new, len(found)])


def _in_several(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs in more than one document, and whether it is its key's first or last by document."""
    order = np.lexsort((docs, keys))
    new = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]]) if len(keys) else np.array([], int)
    last = np.r_[new[1:], len(keys)] - 1 if len(keys) else new
    several, outer = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    several[order] = np.repeat(docs[order][new] != docs[order][last], last - new + 1)
    outer[order[new]] = outer[order[last]] = True
    return several, outer


def _joined(runs: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of runs that touch or overlap, put together."""
    runs = np.sort(runs)
    start = runs >> RUN_BITS
    end = np.maximum.accumulate(start + (runs & ((1 << RUN_BITS) - 1)))
    new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return list(zip(start[new].tolist(), end[np.r_[new[1:], len(runs)] - 1].tolist()))


def _chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of ``(doc, offset, bytes)`` of about ``CHUNK_BYTES`` from columns id and text.

    A third column names the runs of strings to take; documents without any are left out.
    """
    chunk, held = [], 0
    for batch in batches:
        for k, doc in enumerate(batch.column(0).to_pylist()):
            if batch.num_columns > 2 and not batch.column(2)[k].is_valid:
                continue
            data = _text_bytes(batch.column(1)[k].as_py())
            n = len(data) - length + 1
            runs = _joined(batch.column(2)[k].values.to_numpy()) if batch.num_columns > 2 else [(0, n)]
            for start, end in runs:
                end = min(end, n)
                for offset in range(start, end, CHUNK_BYTES):
                    part = data[offset : min(offset + CHUNK_BYTES, end) + length - 1]
                    chunk.append((doc, offset, part))
                    held += len(part)
                    if held >= CHUNK_BYTES:
                        yield chunk
                        chunk, held = [], 0
    if chunk:
        yield chunk


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each bucket; they must arrive in order of it."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["bucket"] != row["bucket"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _read_pieces(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """Key, document, start and number of strings of all pieces in ``rows``."""
    keys = np.concatenate([np.frombuffer(r["key"], np.uint32) for r in rows])
    docs = np.concatenate([np.cumsum(_unsqueeze(r["doc"])) for r in rows])
    return keys, docs, *(np.concatenate([_unsqueeze(r[c]) for r in rows]) for c in ("start", "n"))


def _read_contents(rows: list[dict]) -> np.ndarray:
    """The pieces' hashes, from ``CONTENT_BYTES`` bytes each."""
    data = np.frombuffer(b"".join(r["content"] for r in rows), np.uint8).reshape(-1, CONTENT_BYTES)
    return np.pad(data, ((0, 0), (0, 8 - CONTENT_BYTES))).view(np.uint64).ravel()


def _cover(docs: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (docs, start, n)], ["id", "start", "n"])


def repeated_strings(texts: DataFrame, packed: DataFrame, length: int) -> DataFrame:
    """``(id, start, n)``: from byte ``start`` on, ``n`` successive strings of ``length``
    bytes each also start in a document with a smaller id.

    ``texts`` has the columns id and text, ``packed`` the same with compressed texts.
    """
    spark = texts.sparkSession
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = 4 * n_tasks

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pieces without their text, a row for each bucket."""
        waiting: dict[int, list[tuple]] = {}

        def rows() -> pa.RecordBatch:
            columns: list[list] = [list(waiting), [], [], [], [], []]
            for parts in waiting.values():
                key, ids, starts, n, content = map(np.concatenate, zip(*parts))
                for column, value in zip(
                    columns[1:], (key.tobytes(), _squeeze_ids(ids), _squeeze(starts), _squeeze(n), content.tobytes())
                ):
                    column.append(value)
            waiting.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.int32(), *[pa.binary()] * 5])],
                ["bucket", "key", "doc", "start", "n", "content"],
            )

        size = 0
        for chunk in _chunks(batches, length):
            keys, docs, starts, n, contents, _, _ = cut_pieces(chunk, length)
            if not len(keys):
                continue
            contents >>= np.uint64(64 - 8 * CONTENT_BYTES)
            # Copies within the chunk are settled here; bucket -1 - k marks them.
            copy = _copies(contents ^ keys, n, docs)
            bucket = (_mix(keys) % np.uint64(n_buckets)).astype(np.int32)
            bucket = np.where(copy, -1 - bucket, bucket)
            order = np.argsort(bucket, kind="stable")
            bounds = np.flatnonzero(np.diff(bucket[order])) + 1
            short = (keys >> np.uint64(32)).astype(np.uint32)
            content = contents.view(np.uint8).reshape(-1, 8)[:, :CONTENT_BYTES]
            for of in np.split(order, bounds):
                hashes = (short[of], content[of]) if bucket[of[0]] >= 0 else (short[:0], content[:0])
                waiting.setdefault(int(bucket[of[0]]), []).append((hashes[0], docs[of], starts[of], n[of], hashes[1]))
            size += 34 * len(keys)
            if size >= WAITING_BYTES:
                yield rows()
                size = 0
        if waiting:
            yield rows()

    def compare_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces that are copies, and those that only their text can tell apart."""
        for rows in _by_bucket(batches):
            keys, docs, start, n = _read_pieces(rows)
            if rows[0]["bucket"] < 0:
                copy = np.ones(len(n), bool)
            else:
                copy = _copies(_read_contents(rows) ^ (keys.astype(np.uint64) << np.uint64(32)), n, docs)
            left = np.flatnonzero(~copy)
            if len(left):
                left = left[_in_several(keys[left], docs[left])[0]]
            of = np.r_[np.flatnonzero(copy), left]
            columns = [docs[of], start[of], n[of], np.arange(len(of)) < copy.sum()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "start", "n", "is_copy"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}

        def deal(chunk: list[tuple[int, int, bytes]]) -> int:
            """Put the chunk's pieces to their buckets; returns the bytes they take."""
            keys, ids, starts, n, contents, at, data = cut_pieces(chunk, length)
            # Copies within the chunk are settled here, so that what thousands
            # of documents share travels once. Bucket -1 - k marks them.
            copy = _copies(contents ^ keys, n, ids)
            bucket = (_mix(keys) % np.uint64(n_buckets)).astype(np.int32)
            bucket = np.where(copy, -1 - bucket, bucket)
            order = np.argsort(bucket, kind="stable")
            bucket = bucket[order]
            first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else []
            size = 0
            for a, b in zip(first, [*first[1:], len(bucket)]):
                of = order[a:b]
                text = b"" if bucket[a] < 0 else _gather(data, at[of], n[of] + length - 1).tobytes()
                # Half a key will do: pieces that share it by chance are compared for nothing.
                key = (keys[of] >> np.uint64(32)).astype(np.uint32).tobytes() if text else b""
                waiting.setdefault(int(bucket[a]), []).append((key, ids[of], starts[of], n[of], text))
                size += len(text) + 28 * len(of)
            return size

        def rows() -> pa.RecordBatch:
            """All waiting pieces, a row for each bucket; together they compress well."""
            columns: list[list] = [list(waiting), [], [], [], [], []]
            for parts in waiting.values():
                key, ids, starts, n, text = zip(*parts)
                columns[1].append(b"".join(key))
                columns[2].append(_squeeze_ids(np.concatenate(ids)))
                columns[3].append(_squeeze(np.concatenate(starts)))
                columns[4].append(_squeeze(np.concatenate(n)))
                columns[5].append(zstandard.compress(b"".join(text), 3))
            waiting.clear()
            kinds = [pa.int32(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "key", "doc", "start", "n", "text"]
            )

        size = 0
        for chunk in _chunks(batches, length):
            size += deal(chunk)
            if size >= WAITING_BYTES:
                yield rows()
                size = 0
        if waiting:
            yield rows()

    def settle(rows: list[dict]) -> pa.RecordBatch:
        keys, docs, start, n = _read_pieces(rows)
        if rows[0]["bucket"] < 0:
            return _cover(docs, start, n)
        text = np.frombuffer(b"".join(zstandard.decompress(r["text"]) for r in rows), np.uint8)
        sizes = n + length - 1
        begins = np.r_[0, np.cumsum(sizes)[:-1]]

        left = np.flatnonzero(_in_several(keys, docs)[0])
        copy = np.zeros(len(n), bool)
        if len(left):
            copy[left] = _copies(_content_hashes(text, begins[left], sizes[left]), n[left], docs[left])
            left = left[~copy[left]]
            left = left[_in_several(keys[left], docs[left])[0]]
        piece, offset, count = repeated_in(docs[left], n[left], _gather(text, begins[left], sizes[left]), length)
        whole = np.flatnonzero(copy)
        return _cover(
            np.r_[docs[whole], docs[left][piece]], np.r_[start[whole], start[left][piece] + offset], np.r_[n[whole], count]
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(settle, _by_bucket(batches))

    def meet(pieces: DataFrame) -> DataFrame:
        return pieces.repartition(n_tasks, "bucket").sortWithinPartitions("bucket")

    listed = meet(texts.where("id is not null").mapInArrow(list_keys, KEYS))
    compared = listed.mapInArrow(compare_keys, f"{COVER}, is_copy boolean")
    run = F.shiftleft("start", RUN_BITS).bitwiseOR(F.col("n"))
    runs = compared.where("not is_copy").groupBy("id").agg(F.collect_list(run).alias("runs"))
    # A left join, as the one with the result below, so that Spark shuffles the texts once for both.
    wanted = packed.join(runs, "id", "left").select("id", "text", "runs")
    found = meet(wanted.mapInArrow(cut, PIECES)).mapInArrow(find, COVER)
    return found.unionByName(compared.where("is_copy").select("id", "start", "n"))


def remove_repeated_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50
) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts in a document with a smaller id.

    Returns per row of ``docs`` its id, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept`` (the other bytes, in order; a cut may fall
    within a character) and ``kept_sha256``. A NULL text counts as empty. Rows
    without an id, and texts shorter than ``length`` bytes, stay whole. Ids are
    taken as unique: repeated rows don't remove each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = _packed_texts(texts)
    cover = repeated_strings(texts, packed, length)
    cover = cover.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("cover"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cover in zip(batch.column(1), batch.column(2)):
                data = _text_bytes(text.as_py())
                n_removed = n_spans = 0
                if cover.is_valid:
                    change = np.zeros(len(data) + 1, np.int32)
                    start = cover.values.field(0).to_numpy()
                    end = start + cover.values.field(1).to_numpy() + length - 1
                    inside = end <= len(data)
                    np.add.at(change, start[inside], 1)
                    np.add.at(change, end[inside], -1)
                    removed = np.cumsum(change)[:-1] > 0
                    n_removed = int(removed.sum())
                    n_spans = int((removed & ~np.r_[False, removed[:-1]]).sum())
                    data = np.frombuffer(data, np.uint8)[~removed].tobytes()
                rows.append((len(data) + n_removed, n_removed, n_spans, data, hashlib.sha256(data).hexdigest()))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return (
        packed.join(cover, "id", "left")
        .select("id", "text", "cover")
        .mapInArrow(cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
        .withColumnRenamed("id", id_col)
    )
