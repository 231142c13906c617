"""Budgets against plain water-filling, and the documents chosen against the budgets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from giftgrid.llm.mixing import mix_sources

LEVELS = {"domain": "domain", "lang": "lang", "source": "source"}
WEIGHTS = {"domain": {"web": 1, "books": 3}, "lang": {"en": 4, "fr": 2}}


def pour(budget: float, children: list[tuple[float, float]]) -> list[float]:
    """Shares of ``(weight, supply)`` children, by bisection of the common rate."""
    if budget >= sum(s for _, s in children):
        return [s for _, s in children]
    low, high = 0.0, 1e9
    for _ in range(200):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(s, rate * w) for w, s in children) < budget else (low, rate)
    return [min(s, low * w) for w, s in children]


def expected(supply: dict, budget: float, depth: int = 0) -> dict:
    if depth == 3:
        (leaf,) = supply
        return {leaf: budget}
    parts = defaultdict(dict)
    for leaf, tokens in supply.items():
        parts[leaf[depth]][leaf] = tokens
    weights = WEIGHTS.get(list(LEVELS)[depth])
    weight = lambda v: weights.get(v, min(weights.values())) if weights else 1
    shares = pour(budget, [(weight(v), sum(p.values())) for v, p in parts.items()])
    return {k: v for share, p in zip(shares, parts.values()) for k, v in expected(p, share, depth + 1).items()}


def invented(n: int) -> list[tuple]:
    rng = random.Random(2)
    pick = lambda *v: rng.choice(v)
    return [
        (i, "w " * rng.randint(1, 30), pick("web", "web", "web", "books"), pick("en", "fr", None), pick("a", "b", "c"), "x")
        for i in range(n)
    ]


def check(spark, share: float, max_epochs: int) -> None:
    rows = invented(3000)
    df = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, rest string")
    out = mix_sources(df, LEVELS, WEIGHTS, share, max_epochs, seed=4).select("doc_id", "mix.*").collect()
    supply = Counter()
    for _, text, *leaf, _ in rows:
        supply[tuple(leaf)] += len(text.split())
    budget = expected({k: v * max_epochs for k, v in supply.items()}, share * sum(supply.values()))
    taken = Counter()
    for r in out:
        taken[r.domain, r.lang, r.source] += r.n_tokens
    assert max(Counter((r.doc_id, r.epoch) for r in out).values()) == 1
    for leaf, tokens in budget.items():
        assert tokens - 30 <= taken[leaf] <= tokens + 1
    for doc, n in Counter(r.doc_id for r in out).items():
        assert n <= max_epochs
        assert {r.epoch for r in out if r.doc_id == doc} == set(range(n)) if doc % 100 == 0 else True


def test_one_epoch(spark):
    check(spark, 0.6, 1)


def test_repeated_epochs(spark):
    check(spark, 1.1, 3)


def test_everything_fits(spark):
    df = spark.createDataFrame(invented(50), "doc_id long, text string, domain string, lang string, source string, mix string")
    out = mix_sources(df, LEVELS, WEIGHTS, 1.0)
    assert out.count() == 50


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (2, "", "a", "b", "c"), (None, "one two", None, None, None), (3, "x", "a", "b", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    assert {r.doc_id for r in mix_sources(df, LEVELS, {}, 1.0).collect()} == {None, 3}
    assert mix_sources(df.limit(0), LEVELS, {}, 1.0).count() == 0
