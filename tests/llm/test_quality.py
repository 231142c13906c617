"""Measures of the quality rules against plain Python, and verdicts on invented documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from giftgrid.llm.quality import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_plain_python(spark):
    rng = random.Random(2)
    words = ["stone", "Ärger.", "🙂", "a b", "#", "100%", "<b>", "\n", "\x0b", "", "river!", "\r\n", " "]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 12, 60, 400]))) for _ in range(80)]
    texts += [None, "", "\n\n", "one", "a b c d e " * 3, "same line.\n" * 4, "x " * 20000, "no space " + "y" * 50000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.quality for r in clean_lines(df).collect()}
    for i, text in enumerate(texts):
        q = found[i]
        measured = (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed)
        assert measured == plain_measures(text), repr(text)[:200]
        assert not (q.kept and q.base_failed)


def test_lines_go_first_then_documents(spark):
    prose = "The ferry crossed the wide river slowly while the children counted every passing gull."
    more = "Nobody on the pier had expected the old captain to return before the first winter storm."
    menu = "Home | About | Shop | Contact | Help"
    docs = [
        (1, f"{menu}\n{prose}\n\n{more}\nClick here to read more."),
        (2, f"{prose}\n{more}"),
        (3, "\n".join([menu, "Jobs | Press | Sitemap | Partners", "News > Local > Harbour > Ferries > Timetable", prose])),
    ]
    df = spark.createDataFrame([(i, t, "old") for i, t in docs], "doc_id long, text string, quality string")
    found = {r.doc_id: r.quality for r in clean_lines(df).collect()}
    assert found[1].kept and found[1].text == f"{prose}\n\n{more}" and found[1].n_removed_lines == 2
    assert found[2].kept and found[2].text == docs[1][1] and found[2].lost_share == 0
    assert not found[3].kept and not found[3].base_failed
    assert clean_lines(df.limit(0)).count() == 0


def test_short_sentences_with_symbols_stay(spark):
    good = [
        "Sales rose 5% in May.",
        "It costs $5 or 4 $.",
        "Only 12 % came back!",
        "* Bring a warm coat.",
        "## What happened next?",
        "> He never said so.",
        "Smith & Sons closed.",
    ]
    bad = ["* Home | About | Help.", "# # # Top.", "News > Local > Ferries.", "<b> 5% off! </b>"]
    df = spark.createDataFrame([(1, "\n".join(good + bad))], "doc_id long, text string")
    quality = clean_lines(df).first().quality
    assert quality.text.split("\n") == good and quality.n_removed_lines == len(bad)
    assert clean_lines(spark.createDataFrame([(1, "\n".join(good))], df.schema)).first().quality.kept


def test_lines_of_other_languages(spark):
    good = [
        "नदी के किनारे एक पुराना घर था।",
        "هل رأيت السفينة القديمة؟",
        "河边有一座老房子。",
        "Am Ufer stand ein altes Haus.",
        "Il faisait froid ce matin-là.",
        "¿Quién vive en la casa vieja?",
    ]
    bad = ["Alle Rechte vorbehalten.", "Politique de confidentialité.", "Conditions d’utilisation.", "¡Haga clic aquí!", "पुराना घर"]
    df = spark.createDataFrame([(1, "\n".join(good + bad)), (2, "\n".join(good))], "doc_id long, text string")
    found = {r.doc_id: r.quality for r in clean_lines(df).collect()}
    assert found[1].text.split("\n") == good and found[1].n_removed_lines == len(bad)
    assert found[2].kept and found[2].lost_share == 0
