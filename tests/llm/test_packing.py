"""Packing is checked by an exact round trip; the choice of cuts against trying them all."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from giftgrid.llm.packing import choose_cuts, pack_documents


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def cost(cuts, penalty, window, per_sequence):
    out = 0
    for a, b in zip([0, *cuts], cuts):
        if b - a > window:
            return float("inf")
        out += (0 if (b - a) & (b - a - 1) == 0 else window - (b - a)) + per_sequence + penalty[b]
    return out


def test_cuts_are_as_cheap_as_any():
    rng = random.Random(3)
    for _ in range(200):
        window = rng.choice([8, 13, 16])
        ends = np.cumsum([rng.randint(1, 8) for _ in range(rng.randint(1, 9))])
        penalties = np.array([rng.choice([0, 3]) for _ in ends])
        penalty = dict(zip(ends.tolist(), penalties.tolist()))
        cuts = choose_cuts(ends, penalties, window, 2)
        inner = ends[:-1].tolist()
        choices = (c for k in range(len(inner) + 1) for c in itertools.combinations(inner, k))
        best = min(cost([*c, int(ends[-1])], penalty, window, 2) for c in choices)
        assert cuts[-1] == ends[-1]
        assert cost(cuts, penalty, window, 2) == best


def test_round_trip(spark, tokenizer_json):
    rng = random.Random(5)
    words = ["stone", "river.", "Ärger", "  ", "\n", "don't", "x9", "<|endoftext|>", "🙂", "light!"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 80, 900]))) for _ in range(60)]
    texts += [None, "", " ", "a ", " a", "a\n b", "word " * 6000, "x" * 30000, texts[0]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_documents(df, tokenizer_json).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == r.length > 0
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert len(pieces) == len(texts)
    for doc, text in enumerate(texts):
        parts = sorted(pieces[doc], key=lambda r: r.start)
        ids = [i for r in parts for i in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in parts] == np.cumsum([0, *[r.length for r in parts]])[:-1].tolist()
        assert {r.doc_tokens for r in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *[r.length for r in parts]])[:-1].tolist()
        assert sum(r.length for r in parts) <= 2048


def test_little_padding(spark, tokenizer_json):
    rng = random.Random(6)
    sentence = lambda: " ".join(rng.choice(["stone", "river", "light"]) for _ in range(rng.randint(3, 30))) + "."
    texts = [(i, " ".join(sentence() for _ in range(rng.randint(1, 120)))) for i in range(300)]
    df = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    lengths = [r["sum(length)"] for r in pack_documents(df, tokenizer_json).groupBy("sequence_id").sum("length").collect()]
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in lengths)
    assert padding < 0.03 * sum(lengths)


def test_no_documents(spark, tokenizer_json):
    df = spark.createDataFrame([], "doc_id long, text string, start string")
    assert pack_documents(df, tokenizer_json).count() == 0
