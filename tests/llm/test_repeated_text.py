"""Removal of repeated passages against a brute-force version, on invented texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from giftgrid.llm.repeated_text import _content_hashes, cut_pieces, remove_repeated_text
from giftgrid.llm.suffix_order import shares_prefix, sort_directly, suffix_order, words8


def test_suffix_order_matches_plain_sorting():
    rng = random.Random(1)
    for alphabet in (b"ab", b"abcd\x00\xff", bytes(range(256))):
        for n in (0, 1, 2, 7, 300):
            text = bytes(rng.choice(alphabet) for _ in range(n)) + b"aaaa" * (n % 3)
            order = suffix_order(np.frombuffer(text, np.uint8), 12)
            assert sorted(order) == list(range(len(text)))
            prefixes = [text[i : i + 12] for i in order]
            assert prefixes == sorted(prefixes)
            whole = [i for i in order if i + 12 <= len(text)]
            same = shares_prefix(np.array(whole, int), words8(np.frombuffer(text, np.uint8)), 12)
            expected = [a > 0 and text[whole[a - 1] :][:12] == text[whole[a] :][:12] for a in range(len(whole))]
            assert same.tolist() == expected


def brute_force(docs: list[tuple[int, str | None]], length: int) -> dict:
    first: dict[bytes, int] = {}
    texts = {i: (t or "").encode() for i, t in docs}
    for i in sorted(texts):
        for a in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][a : a + length], i)
    out = {}
    for i, t in texts.items():
        gone = [False] * len(t)
        for a in range(len(t) - length + 1):
            if first[t[a : a + length]] < i:
                gone[a : a + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def invented_docs() -> list[tuple[int, str | None]]:
    rng = random.Random(7)
    words = ["the", "öde", "of", "river", "ß", "stone", "a", "lantern", "quietly", "\x00", "🙂"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    shared = [prose(20) for _ in range(4)]
    docs = [(i * 3, " ".join([prose(rng.randrange(1, 60)), rng.choice(shared), prose(10)])) for i in range(60)]
    docs += [(500 + i, docs[i][1]) for i in range(10)]
    docs += [(600, None), (601, ""), (602, "x" * 49), (603, "x" * 50), (604, "x" * 400), (605, "ab" * 200)]
    docs += [(606, "ba" * 150), (607, "x" * 51), (-5, "x" * 60), (608, prose(5000)), (609, docs[3][1][5:])]
    return docs


def test_removes_what_brute_force_removes(spark):
    docs = invented_docs()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    rows = remove_repeated_text(df).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert len(rows) == len(docs)
    assert found == brute_force(docs, 50)


@pytest.mark.parametrize("rows", [[], [(None, "text", 1), (2, None, None)]])
def test_rows_without_id_or_text_stay_whole(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, start long")
    assert [r.n_removed for r in remove_repeated_text(df).collect()] == [0] * len(rows)


def test_equal_pieces_are_known_by_their_hash():
    # Invented text with many equal and nearly equal slices.
    rng = random.Random(3)
    text = b"".join(rng.choice([b"abcdefgh", b"abcdefgi", b"xxxxxxxx"]) for _ in range(600))
    at, size = np.arange(4000), np.array([50 + rng.randrange(3) for _ in range(4000)])
    hashes = _content_hashes(np.frombuffer(text, np.uint8), at, size).tolist()
    slices = [text[a : a + n] for a, n in zip(at, size)]
    assert len(set(hashes)) == len(set(slices)) == len(set(zip(hashes, slices))) < 4000


def test_pieces_come_with_the_hash_of_their_bytes():
    # Invented texts, one of them too short to hold a string of 50 bytes.
    texts = [(4, 0, b"a stone and a quiet lantern " * 9), (5, 100, b"short"), (9, 7, b"b stone and a quiet lantern " * 5)]
    keys, docs, starts, n, contents, at, data = cut_pieces(texts, 50)
    assert contents.tolist() == _content_hashes(data, at, n + 49).tolist()
    by_doc = {doc: (offset, text) for doc, offset, text in texts}
    for doc, start, count, place in zip(docs, starts, n, at):
        offset, text = by_doc[doc]
        assert data[place : place + count + 49].tobytes() == text[start - offset :][: count + 49]
    assert {d: n[docs == d].sum() for d in (4, 5, 9)} == {4: 9 * 28 - 49, 5: 0, 9: 5 * 28 - 49}


@pytest.mark.parametrize("depth", [3, 4, 8, 11, 16, 50])
def test_suffixes_are_sorted_by_any_number_of_bytes(depth):
    rng = random.Random(depth)
    # Invented text with long repeats and zero bytes at its end.
    text = b"".join(rng.choice([b"abcdefgh", b"abcdefgi", b"\x00"]) for _ in range(200)) + b"\x00" * 5
    starts = np.arange(1, len(text), 2)
    order = sort_directly(starts, words8(np.frombuffer(text, np.uint8)), depth)
    prefixes = [text[i : i + depth].ljust(depth, b"\x00") for i in order]
    assert sorted(order) == starts.tolist() and prefixes == sorted(prefixes)
