"""The way from documents to token sequences, on invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng: random.Random, sentences: int) -> str:
    words = [a + b for a in ("lan", "ri", "stone", "mea", "cor") for b in ("tern", "ver", "dow", "ner", "th", "bridge")]
    line = lambda: " ".join(f"{rng.choice(words)}{rng.choice(words)}" for _ in range(12)).capitalize() + "."
    return "\n".join(line() for _ in range(sentences))


def test_stages_keep_what_is_good(spark, tmp_path):
    rng = random.Random(4)
    docs = [(i, prose(rng, 30), "en", f"s{i % 3}") for i in range(40)]
    docs.append((100, docs[5][1], "en", "s1"))
    docs.append((101, docs[6][1] + "\nOne more.", "en", "s2"))
    docs += [(102, None, None, None), (103, "", "en", "s1"), (104, "Home | About | Help\n" * 20, "en", "s1")]
    # An invented credential, only for this test.
    docs.append((105, prose(rng, 30) + "\nThe password: hunter2hunter2 was written here.", "de", "s1"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table = spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], schema)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    results, current = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, current, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        current = results[name] = spark.read.parquet(f"{tmp_path}/{k}")
        if name != "packing":
            assert current.columns == table.columns
    ids = lambda name: sorted(r.doc_id for r in results[name].select("doc_id").collect())
    assert ids("quality rules") == [*range(40), 100, 101, 105]
    assert ids("near-duplicates") in ([*range(40), 105], [*range(40), 101, 105])
    assert ids("secrets") == ids("near-duplicates")
    clean = results["secrets"].where("doc_id = 105").first()
    assert "hunter2" not in clean.text and "was written here." in clean.text and clean.n_chars == len(clean.text)
    mixed = ids("source mix")
    assert len(set(mixed)) == len(mixed) and set(mixed) <= set(ids("secrets")) and len(mixed) > 25
    pieces = results["packing"].collect()
    assert {p.doc_id for p in pieces} == set(mixed)
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
