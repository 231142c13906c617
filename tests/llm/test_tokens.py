"""The encoder that remembers words is checked against the tokenizer itself."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from giftgrid.llm import tokens


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def some_texts(seed: int, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    odd = ["", "\n", "a\nb", " x", "x ", "don't", "Ärger.", "9.", "?!", "🙂,", "<|endoftext|>"]
    word = lambda: "".join(rng.choice("abcdeor") for _ in range(rng.randint(1, 7))) + rng.choice(["", "", "", ".", ","])
    texts = [" ".join(rng.choice(odd) if rng.random() < 0.01 else word() for _ in range(rng.randint(0, 90))) for _ in range(n)]
    return [*texts, None, "", " ", "a ", " a", "\n", texts[0]]


def test_ids_are_the_tokenizers_even_after_words_were_forgotten(tokenizer_json, monkeypatch):
    monkeypatch.setattr(tokens, "TEXT_TOGETHER", 2000)
    encoder, tokenizer = tokens.WordCachingEncoder(tokenizer_json, max_words=500), Tokenizer.from_str(tokenizer_json)
    for seed in range(6):
        texts = some_texts(seed)
        rows = pa.record_batch({"id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts, pa.string())})
        found = list(encoder.encode_rows(rows))
        assert [doc for doc, _ in found] == list(range(len(texts)))
        assert [ids.tolist() for _, ids in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert 0 < len(encoder.words) < 1500


def test_each_different_word_is_looked_up_once(tokenizer_json, monkeypatch):
    encoder = tokens.WordCachingEncoder(tokenizer_json)
    looked_up = []
    runs = encoder._runs
    monkeypatch.setattr(encoder, "_runs", lambda words: looked_up.extend(words) or runs(words))
    encoder.encode(pa.array(["one stone and one river and one stone"] * 100))
    assert sorted(looked_up) == ["and", "one", "river", "stone"]


def test_no_rows(tokenizer_json):
    rows = pa.record_batch({"id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    assert list(tokens.WordCachingEncoder(tokenizer_json).encode_rows(rows)) == []
