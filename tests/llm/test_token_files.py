"""Token files are checked by exact round trips against the tokenizer itself."""

from __future__ import annotations

import io
import os
import random
import uuid
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from giftgrid.llm.token_files import BLOCK_IDS, TokenFile, TokenFileWriter, pack_ids, read_token_files, unpack_ids, write_token_files
from giftgrid.operators.materialize import shared_folder


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_ids_take_the_given_bits(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (unpack_ids(packed, bits, 1001) == ids).all()


def test_whole_bytes_are_stored_as_they_are():
    ids = np.array([1, 258, 65535], np.uint32)
    assert pack_ids(ids, 16) == ids.astype("<u2").tobytes()
    assert unpack_ids(pack_ids(ids[:0], 16), 16, 0).tolist() == []


def test_any_run_of_tokens_can_be_read():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 5000, n, dtype=np.uint32) for n in (3, 0, 3 * BLOCK_IDS + 5, 1, BLOCK_IDS - 9, 70)]
    out = io.BytesIO()
    writer = TokenFileWriter(out, 13)
    for k, ids in enumerate(docs):
        writer.add(k * 10 if k else None, ids)
    writer.close()
    file = TokenFile(io.BytesIO(out.getvalue()))
    everything = np.concatenate(docs)
    for k, ids in enumerate(docs):
        doc_id, found = file.document(k)
        assert doc_id == (k * 10 if k else None) and (found == ids).all()
    for start, end in [(0, 0), (5, 6), (BLOCK_IDS - 1, BLOCK_IDS + 1), (7, len(everything)), (BLOCK_IDS, 2 * BLOCK_IDS)]:
        assert (file.tokens(start, end) == everything[start:end]).all()
    with pytest.raises(ValueError):
        writer.add(1, np.array([1 << 13], np.uint32))


def test_documents_return_in_order(spark, tokenizer_json):
    rng = random.Random(5)
    words = ["stone", "river.", "Ärger,", "  ", "\n", "\nab,", "don't,", "x9;", "<|endoftext|>", "🙂.", "?!,", "light!"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 80, 900]))) for _ in range(300)]
    texts += [None, "", " ", "word " * 60000, "x" * 30000, texts[0]]
    rows = [(rng.randrange(10**9), text, "clash") for text in texts] + [(None, "no id", "a"), (None, None, "b"), (7, "twice", "c"), (7, "twice", "d")]
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    df = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)
    write_token_files(df, folder, tokenizer_json)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    want = sorted((-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in found) == want
    assert [r.doc_id is None for r in found[:3]] == [True, True, False]
    named = [r.doc_id for r in found[2:]]
    assert named == sorted(named)
    start = 0
    for r in found:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += len(r.ids)


def test_no_documents(spark, tokenizer_json):
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_json)
    assert read_token_files(spark, folder).count() == 0
