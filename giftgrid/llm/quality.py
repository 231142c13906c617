"""Line-first quality rules for documents, in DataFrame expressions only.

Each line is judged by itself; lines that fail are removed, and a document is
rejected if too little of it is left. Everything about a document is computed
within its row, so no rule shuffles text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftgrid.llm.columns import WORD, let, total, words_of

SYMBOLS = r"[#*$%&|<>]"
#: Symbols as prose has them: one heading, list or quote mark in front, prices,
#: percentages, and "&" between two words.
PROSE_SYMBOLS = (
    r"^\s*(?:#{1,6}|[*>])(?=\s)|(?<=\d)[ \u00a0\u202f]?[%$]|[%$](?=[ \u00a0\u202f]?\.?\d)"
    r"|(?<=[\p{L}\d.])\s?&(?=\s?[\p{L}\d])"
)

#: Phrases of page furniture by language. A short line with any of them is boilerplate.
BOILERPLATE = {
    "en": [
        "accept all cookies",
        "all rights reserved",
        "back to top",
        "click here",
        "cookie policy",
        "enable javascript",
        "privacy policy",
        "read more",
        "sign up for our newsletter",
        "skip to content",
        "terms of service",
        "terms of use",
    ],
    "de": [
        "alle cookies akzeptieren",
        "alle rechte vorbehalten",
        "cookie-richtlinie",
        "datenschutzerklärung",
        "hier klicken",
        "javascript aktivieren",
        "newsletter abonnieren",
        "nutzungsbedingungen",
        "zum inhalt springen",
        "zum seitenanfang",
    ],
    "fr": [
        "accepter tous les cookies",
        "activer javascript",
        "aller au contenu",
        "cliquez ici",
        "conditions d['’]utilisation",
        "lire la suite",
        "politique de confidentialité",
        "politique de cookies",
        "retour en haut",
        "tous droits réservés",
    ],
    "es": [
        "aceptar todas las cookies",
        "condiciones de uso",
        "haga clic aquí",
        "leer más",
        "política de cookies",
        "política de privacidad",
        "saltar al contenido",
        "todos los derechos reservados",
        "términos de uso",
        "volver arriba",
    ],
}
_BOILERPLATE = "|".join(phrase for phrases in BOILERPLATE.values() for phrase in phrases)

#: Marks that end a sentence: Latin, Chinese and Japanese, Hindi, Arabic and
#: Urdu, Armenian, Amharic, Khmer, Burmese, Tibetan.
SENTENCE_END = "[.!?…。！？｡．।॥؟۔։።፧។။།]"

WINDOW = 5


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs more than once.

    Windows are compared by 64-bit hash. Equal hashes become neighbours by
    sorting (hash, position) pairs, and the positions found cover five words
    each, less where the next one begins earlier.
    """

    def covered(positions: Column) -> Column:
        return total(
            F.transform(
                positions,
                lambda p, i: F.least(F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)),
            )
        )

    def repeated(pairs: Column) -> Column:
        def has_twin(pair: Column, i: Column) -> Column:
            return (F.get(pairs, i - 1)["h"] == pair["h"]) | (F.get(pairs, i + 1)["h"] == pair["h"])

        return F.sort_array(F.transform(F.filter(pairs, has_twin), lambda pair: pair["at"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        # Texts without any repeat are the rule, and need no sorting.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(pairs, repeated), covered)
        )

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    return let(F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), count)


def line_fault(line: Column, max_symbols_per_word: float, boilerplate_chars: int) -> Column:
    """The first rule that a line breaks, or NULL.

    ``navigation``: more separators and markup symbols per word than allowed,
    not counting those that prose has;
    ``boilerplate``: a short line with a phrase of page furniture;
    ``punctuation``: no sentence ends in it. Lines without a word pass.
    """
    return (
        F.when(
            line.rlike(SYMBOLS)
            & (
                F.regexp_count(F.regexp_replace(line, PROSE_SYMBOLS, ""), F.lit(SYMBOLS))
                > max_symbols_per_word * F.regexp_count(line, F.lit(WORD))
            ),
            "navigation",
        )
        .when((F.length(line) <= boilerplate_chars) & F.lower(line).rlike(_BOILERPLATE), "boilerplate")
        .when(~line.rlike(SENTENCE_END) & line.rlike(WORD), "punctuation")
    )


def clean_lines(
    docs: DataFrame,
    text_col: str = "text",
    max_symbols_per_word: float = 0.1,
    boilerplate_chars: int = 80,
    max_lost_share: float = 0.3,
    min_words: int = 10,
    max_repeated_percent: int = 20,
) -> DataFrame:
    """Judge every line, remove those that fail, then judge the document.

    Returns the columns of ``docs`` and one struct column ``quality``:

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
      ``n_repeat_words``: measures of the text as given;
    * ``base_failed``: fewer than ``min_words`` words, or more than
      ``max_repeated_percent`` percent of them in repeated five-word windows;
    * ``n_removed_lines``, ``lost_share``: lines that failed and their share of
      the text's characters;
    * ``text``: the lines that passed, in order, blank ones included;
    * ``kept``: neither ``base_failed`` nor ``lost_share`` above ``max_lost_share``.

    A NULL or empty text has no words, so it fails. Repeated rows are judged
    alike. A column of ``docs`` named ``quality`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - F.length(F.regexp_replace(text, WORD, ""))).cast("long").alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    def line_verdicts(lines: Column) -> Column:
        with_words = F.filter(lines, lambda line: line.rlike(WORD))
        return F.struct(
            let(with_words, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            F.transform(
                lines,
                lambda line: F.struct(
                    line.alias("line"),
                    line_fault(line, max_symbols_per_word, boilerplate_chars).isNotNull().alias("fails"),
                ),
            ).alias("judged"),
        )

    def verdict(found: Column) -> Column:
        words, lines = found["words"], found["lines"]
        failed = F.filter(lines["judged"], lambda x: x["fails"])
        lost = total(F.transform(failed, lambda x: F.length(x["line"]))) / F.greatest(F.length(text), F.lit(1))
        base_failed = (words["n_words"] < min_words) | (
            100 * words["n_repeat_words"] > max_repeated_percent * words["n_words"]
        )
        return F.struct(
            words["n_words"].alias("n_words"),
            words["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            lines["n_dup_lines"].alias("n_dup_lines"),
            words["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            F.size(failed).cast("long").alias("n_removed_lines"),
            lost.alias("lost_share"),
            F.array_join(
                F.transform(F.filter(lines["judged"], lambda x: ~x["fails"]), lambda x: x["line"]), "\n"
            ).alias("text"),
            (~base_failed & (lost <= max_lost_share)).alias("kept"),
        )

    found = F.struct(
        let(words_of(text), measures).alias("words"),
        let(F.split(text, "\n", -1), line_verdicts).alias("lines"),
    )
    return docs.withColumn("quality", let(found, verdict))
