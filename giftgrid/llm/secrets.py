"""Finding secrets in texts, also where they are encoded.

A worklist holds layers of text. Each layer is scanned; parts of it that are
percent-encoded, escaped, base64 or compressed are decoded into new layers
until nothing new appears. What is found inside a layer is reported at the
place in the original text that holds it.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in reporting order, with their patterns and the shortest value that counts.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_WORD = re.compile("password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE, MIN_ACCESS = 8, 16

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
MIN_BASE64 = 16
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: One line, or more where the text is wrapped; the last may be of any length.
BASE64 = re.compile(
    r"[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*[A-Za-z0-9+/_-]{16,}+)*+(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++(?![ \t]+\w))?={0,2}"
)
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")

#: Compressed layers are read in steps of this size. The overlap lets a secret
#: across two steps be seen: its word and the first characters of its value do.
STEP, OVERLAP = 1 << 22, 1 << 14

Span = tuple[int, int]


class Layer:
    """Decoded text, with the place in the original text of each of its parts."""

    def __init__(self, text: str, starts: list[int], places: list[Span], exact: list[bool]):
        self.text, self.starts, self.places, self.exact = text, starts, places, exact

    def original(self, start: int, end: int) -> Span:
        a, b = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        first = self.places[a][0] + (start - self.starts[a] if self.exact[a] else 0)
        last = self.places[b][0] + end - self.starts[b] if self.exact[b] else self.places[b][1]
        return first, last


def scan(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets written plainly in ``text``."""
    found = []
    if ASSIGN_WORD.search(text):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def _unescape(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str]) -> Layer | None:
    """The layer with all matches of ``pattern`` decoded in place."""
    parts, starts, places, exact = [], [], [], []
    at = size = 0

    def add(text: str, a: int, b: int, plain: bool) -> None:
        nonlocal size
        if not text:
            return
        # A plain part may itself come from several parts of the layer below.
        cuts = [a]
        if plain:
            k = bisect_right(layer.starts, a)
            while k < len(layer.starts) and layer.starts[k] < b:
                cuts.append(layer.starts[k])
                k += 1
        for c, d in zip(cuts, [*cuts[1:], b]):
            starts.append(size + c - a)
            places.append(layer.original(c, d))
            exact.append(plain and layer.exact[bisect_right(layer.starts, c) - 1])
        parts.append(text)
        size += len(text)

    for m in pattern.finditer(layer.text):
        add(layer.text[at : m.start()], at, m.start(), True)
        add(decode(m[0]), *m.span(), False)
        at = m.end()
    if not at:
        return None
    add(layer.text[at:], at, len(layer.text), True)
    return Layer("".join(parts), starts, places, exact) if parts else None


def _from_percent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _from_escapes(run: str) -> str:
    units = re.findall(r"\\[ux]([0-9A-Fa-f]+)", run)
    return b"".join(int(u, 16).to_bytes(2, "big") for u in units).decode("utf-16-be", "replace")


def _inflate(data: bytes) -> Iterator[bytes]:
    """The decompressed data in overlapping steps; ends where the stream is damaged."""
    engine, tail = zlib.decompressobj(zlib.MAX_WBITS | 32), b""
    try:
        while data and not engine.eof:
            piece = engine.decompress(data, STEP)
            if not piece:
                break
            yield tail + piece
            tail, data = piece[-OVERLAP:], engine.unconsumed_tail
    except zlib.error:
        return


def _join(parts: Iterable[tuple[str, Span]]) -> Layer:
    """A layer of decoded texts, each with the place it comes from."""
    parts = [part for part in parts if part[0]]
    starts = [0, *accumulate(len(text) for text, _ in parts)][: len(parts)]
    return Layer("".join(text for text, _ in parts), starts, [place for _, place in parts], [False] * len(parts))


def _from_base64(lines: list[str], places: list[Span]) -> Iterator[Layer]:
    """What base64 lines hold when read as one run: as text, and decompressed if it is compressed.

    Bytes that are no text are replaced, since a secret may stand between them.
    """
    run = "".join(lines).rstrip("=").replace("-", "+").replace("_", "/")
    run = run[: len(run) - (len(run) % 4 == 1)]
    data = base64.b64decode(run + "=" * (-len(run) % 4))
    cuts = [0, *(3 * n // 4 for n in accumulate(map(len, lines[:-1]))), len(data)]
    for encoding in _encodings(data):
        decoder = codecs.getincrementaldecoder(encoding)("replace")
        yield _join((decoder.decode(data[a:b], b == len(data)), at) for a, b, at in zip(cuts, cuts[1:], places))
    if data.startswith(COMPRESSED):
        whole = (places[0][0], places[-1][1])
        for piece in _inflate(data):
            for encoding in _encodings(piece):
                yield _join([(piece.decode(encoding, "replace"), whole)])


def _encodings(data: bytes) -> tuple[str, ...]:
    return ("utf-8", "utf-16-le", "utf-16-be") if b"\0" in data else ("utf-8",)


def _base64_runs(text: str) -> Iterator[list[Span]]:
    """Places of the lines of each base64 run: every line alone, and wrapped ones together.

    Wrapped lines have one width, but for the last, which may be shorter, and
    the first, which may follow other text.
    """
    for block in BASE64.finditer(text):
        lines = [m.span() for m in BASE64_LINE.finditer(text, *block.span())]
        yield from ([line] for line in lines if line[1] - line[0] >= MIN_BASE64)
        width = [b - a for a, b in lines]
        for first in range(len(lines) - 1):
            if first and width[first] == width[first - 1]:
                continue
            end = first + 2
            while end < len(lines) and width[end] == width[first + 1]:
                end += 1
            yield lines[first : end + (end < len(lines) and width[end] < width[first + 1])]


def _decoded(layer: Layer) -> Iterator[Layer]:
    """The layers right inside ``layer``, one at a time."""
    if "%" in layer.text and (inner := _unescape(layer, PERCENT, _from_percent)):
        yield inner
    if "\\" in layer.text and (inner := _unescape(layer, ESCAPE, _from_escapes)):
        yield inner
    for (start, end), *rest in _base64_runs(layer.text):
        # What stands before the data, such as a path, may look like a part of it.
        for skipped in range(4 if end - start >= MIN_BASE64 + 3 else 1):
            lines = [(start + skipped, end), *rest]
            yield from _from_base64([layer.text[a:b] for a, b in lines], [layer.original(a, b) for a, b in lines])


def find_secrets(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """``(plain, all)`` spans ``(kind, start, end)`` in code points, each in order of start, then kind.

    ``plain`` has what is written in the text itself, ``all`` also what decoding
    uncovers. Of the layers inside each other only one per depth is held.
    """
    order = lambda spans: sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    plain = order(scan(text))
    found = set(plain)
    work = [_decoded(Layer(text, [0], [(0, len(text))], [True]))]
    # The same text may be decoded at several places; each of them counts.
    seen = {(hashlib.sha256(text.encode("utf-8", "replace")).digest(), (0, len(text)))}
    while work:
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
        elif inner.text:
            key = hashlib.sha256(inner.text.encode("utf-8", "replace")).digest(), inner.original(0, len(inner.text))
            if key not in seen:
                seen.add(key)
                found.update((kind, *inner.original(a, b)) for kind, a, b in scan(inner.text))
                work.append(_decoded(inner))
    return plain, order(found)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind's mark."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Scan whole texts for secrets, encoded ones included.

    Returns the columns of ``docs`` and a struct column ``secrets``: ``n_assign``,
    ``n_access`` and ``n_hex`` (plainly written ones), ``base_sha256`` (SHA-256 of
    their ``kind:start:end``, comma-joined), ``spans`` (all, joined likewise) and
    ``redacted`` (the text without them; NULL if nothing was found). A NULL text
    counts as empty. A column of ``docs`` named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    fields = "n_assign:long,n_access:long,n_hex:long,base_sha256:string,spans:string,redacted:string"
    kinds = [pa.int64()] * 3 + [pa.string()] * 3
    names = [f.split(":")[0] for f in fields.split(",")]
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = lambda spans: ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        for batch in batches:
            rows = []
            for value in batch.column(at):
                text = value.as_py() or ""
                plain, spans = find_secrets(text)
                counts = [sum(kind == k for kind, _, _ in plain) for k in KINDS]
                digest = hashlib.sha256(write(plain).encode()).hexdigest()
                rows.append((*counts, digest, write(spans), redact(text, spans) if spans else None))
            columns = list(zip(*rows)) or [()] * len(names)
            found = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "secrets"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, secrets struct<{fields}>")


def remove_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by a mark; other rows are unchanged."""
    found = scan_secrets(docs, text_col)
    return found.withColumn(text_col, F.coalesce("secrets.redacted", text_col)).drop("secrets")
