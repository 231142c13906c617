"""Phrase mining is compared with a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from giftgrid.llm.collocations import mine_collocations
from giftgrid.llm.phrase_trie import END, PhraseTrie


def plain(rows, min_count, longest, top, covered_pct=100):
    """Counts all phrases, scores all cuts and ranks, one group after another."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                own.update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        best = []
        for p, a in found.items():
            holds = [c for q, c in found.items() if len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q)))]
            if any(100 * c >= covered_pct * a for c in holds):
                continue
            score, k = min((1000 * a * total // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.mark.parametrize("seed, covered_pct", [(1, 100), (2, 60)])
def test_equals_plain_count(spark, seed, covered_pct):
    rng = random.Random(seed)
    words = ["Time", "time", "flies", "like", "an", "arrow", "É", " x", "a\x00b", "the", "the", "the"]
    rows = []
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "de", None]), text))
    rows += [("en", "once upon a time there was " * 40), ("xx", None), ("xx", ""), (None, "."), ("en", rows[0][1]), ("en", "word")]
    rows += [("de", "tail"), ("de", "head")] * 30
    df = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int").repartition(4)
    found = mine_collocations(df, min_count=8, top=50, covered_pct=covered_pct, filter_bits=12)
    assert sorted(map(tuple, found.collect())) == plain(rows, 8, 5, 50, covered_pct)


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_gives_back_what_it_counted():
    rng = random.Random(4)
    trie, want, got = PhraseTrie(burst=4, most=60), Counter(), Counter()
    for _ in range(5000):
        length = rng.randint(2, 5)
        phrase = tuple(int(rng.paretovariate(0.7)) % 40 for _ in range(length))
        trie.add(phrase + (END,) * (5 - length), 2)
        want[phrase] += 2
        for run in trie.spill(trie.most):
            assert run == sorted(run) and len({p[0] for p, _ in run}) == 1
            got.update(dict(run))
        assert trie.size <= trie.most
    for run in trie.spill(0):
        got.update(dict(run))
    assert got == want and not trie.root
