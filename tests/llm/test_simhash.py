"""Fingerprints and groups of near-duplicates against comparing all pairs, on invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from giftgrid.llm.simhash import near_duplicates
from giftgrid.llm.trie_join import link_groups


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: dict[int, int], distance: int) -> dict[int, int]:
    """The smallest id reachable over pairs of fingerprints within ``distance`` bits."""
    least = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a, x in nodes.items():
            for b, y in nodes.items():
                if least[b] < least[a] and (x ^ y).bit_count() <= distance:
                    least[a], changed = least[b], True
    return least


def invented_docs() -> list[tuple[int, str | None]]:
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("Stone", "river", "ÄRger", "lamp", "🙂") for b in range(60)]
    base = [[rng.choice(words) for _ in range(400)] for _ in range(12)]
    docs = []
    for text in base:
        for _ in range(5):
            near = list(text)
            near[rng.randrange(400)] = "other"
            docs.append("\t".join(near))
            text = near
    docs += [None, "", " \n ", "one", "One", "two words", "a b c", "A B\x0bC", "a b c", docs[0].upper(), docs[7]]
    return [(i, t) for i, t in zip(rng.sample(range(1000), len(docs)), docs)]


def test_matches_comparing_all_pairs(spark):
    docs = invented_docs()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in docs}
    groups = plain_components(prints, 3)
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i, _ in docs}
    assert len(set(groups.values())) < len(docs) - 30


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_connects_what_pairs_connect(distance):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 4)).astype(np.uint64)
    bits = np.unique(rng.choice(centres, 400) ^ np.bitwise_xor.reduce(flips, axis=1))
    a, b = link_groups(np.zeros(len(bits), int), bits, distance)
    linked = {i: i for i in range(len(bits))}
    linked.update(zip(a.tolist(), b.tolist()))
    assert linked == plain_components(dict(enumerate(bits.tolist())), distance)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, bits int, component_id string"
    rows = [(None, "a b c d", 1, "x"), (5, "a b c d", 2, None), (5, "a b c d", 2, None), (None, None, 3, None)]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
