"""Phrases whose words stand together more often than by chance.

Every task counts phrases in a trie and hands over sorted runs of its subtrees,
packed by the first words of the phrases. Runs with the same first words meet in
one task, which merges them. Three passes before that find the words, pairs and triples
that are frequent at all: a phrase can't be more frequent than any part of it,
so the trie never sees the others. These passes add up counters by hash, and
what they find is kept in bit tables of fixed size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftgrid.llm.phrase_trie import END, PhraseTrie, split_words
from giftgrid.operators.materialize import materialize

#: Bytes of text whose words are looked at together.
TEXT_TOGETHER = 16 << 20
#: Phrases that a task holds before it hands them over.
PHRASES_TOGETHER = 1 << 19
#: Bytes of text for each part of the phrases that is merged at once, and the fewest parts.
TEXT_OF_PART, LEAST_PARTS = 32 << 20, 256
#: Counters of phrases by hash, and those of one block, as powers of two.
COUNTER_BITS, BLOCK_BITS = 34, 24
#: Counts that a task holds before it adds them up.
COUNTS_TOGETHER = 1 << 22
_ODD = np.uint64(0x9E3779B97F4A7C15)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Texts of one group at a time, about ``TEXT_TOGETHER`` bytes or a single text."""
    for batch in batches:
        groups = batch.column(0).dictionary_encode()
        for k, group in enumerate(groups.dictionary.to_pylist()):
            texts = batch.column(1).take(pa.array(np.flatnonzero(groups.indices.to_numpy() == k)))
            size = np.cumsum([0, *map(len, texts.to_pylist())]) if texts.nbytes > TEXT_TOGETHER else np.array([0, 0])
            cuts = [0, *(np.flatnonzero(np.diff(size // (TEXT_TOGETHER // 4)) > 0) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield group, texts.slice(a, b - a)


def bit_table(places: DataFrame, bits: int) -> np.ndarray:
    """``2 ** bits`` bits of which those are set that a number in column ``place`` ends with."""
    end = f"(place & {(1 << bits) - 1})"
    set_bits = places.selectExpr(f"CAST({end} DIV 32 AS INT) AS at", f"shiftleft(1L, CAST({end} & 31 AS INT)) AS bit")
    found = set_bits.groupBy("at").agg(F.bit_or("bit").alias("bit")).toPandas()
    table = np.zeros(1 << (bits - 5), np.uint32)
    table[found["at"].to_numpy(np.int64)] = found["bit"].to_numpy(np.int64)
    return table


def is_set(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    place = places & np.uint64(32 * len(table) - 1)
    return (table[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def counter_of(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - COUNTER_BITS)


def possible_phrases(group: str, words: tuple, known: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all phrases that have one word more than the last of the tables ``known`` tells of.

    Phrases with a rare part are left out. The second result tells for each
    table at which words a phrase begins that it knows as frequent.
    """
    places, different, continues = words
    seed = xxhash.xxh32_intdigest(group)
    single = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in different), np.uint64, len(different))[places]
    at, hashes, begins = np.arange(len(places)), single, []
    for length, table in enumerate(known, 1):
        frequent = np.zeros(len(places) + 1, bool)
        frequent[at] = is_set(table, counter_of(hashes))
        begins.append(frequent)
        longer = frequent[at] & frequent[at + 1] & continues[at]
        at, hashes = at[longer], hashes[longer] * _ODD + single[at[longer] + length]
    return hashes, begins


def add_up(places: list[np.ndarray], counts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each different place, in order, and the sum of its counts, ``most`` at the most."""
    place, n = np.concatenate(places), np.concatenate(counts)
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.zeros(0, int)
    return place[first], np.minimum(np.add.reduceat(n[order], first), most) if len(first) else n


def frequent_phrases(texts: DataFrame, min_count: int, known: list[np.ndarray]) -> DataFrame:
    """The counters that phrases one word longer than ``known`` bring to ``min_count``, in column ``place``.

    There are ``2 ** COUNTER_BITS`` counters, in blocks that tasks add up one
    by one. Phrases that share a counter by chance can only let more through.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts, held = [], [], 0

        def blocks() -> pa.RecordBatch:
            place, n = add_up(places, counts, min_count)
            block = (place >> np.uint64(BLOCK_BITS)).astype(np.int32)
            cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True]) if len(block) else np.zeros(1, int)
            place = (place & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint32)
            packer, data = zstandard.ZstdCompressor(1), []
            for a, b in zip(cuts, cuts[1:]):
                # Equal high bytes lie together and take no room.
                numbers = np.r_[np.diff(place[a:b], prepend=np.uint32(0)), n[a:b].astype(np.uint32)]
                data.append(packer.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(block[cuts[:-1]]), pa.array(data, pa.binary())], ["block", "counts"])

        for group, part in in_slices(batches):
            place, n = np.unique(counter_of(possible_phrases(group, split_words(part), known)[0]), return_counts=True)
            places.append(place)
            counts.append(n)
            held += len(n)
            if held >= COUNTS_TOGETHER:
                yield blocks()
                places, counts, held = [], [], 0
        if held:
            yield blocks()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((block, data) for batch in batches for block, data in zip(*(c.to_pylist() for c in batch.columns)))
        for block, same in groupby(rows, key=lambda row: row[0]):
            places, counts, held = [], [], 0
            for _, data in same:
                turned = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
                steps, n = np.ascontiguousarray(turned.T).view(np.uint32).reshape(2, -1)
                places.append(np.cumsum(steps, dtype=np.uint32))
                counts.append(n)
                held += len(n)
                if held >= COUNTS_TOGETHER + 2 * len(places[0]):
                    place, n = add_up(places, counts, min_count)
                    places, counts, held = [place], [n], len(n)
            place, n = add_up(places, counts, min_count)
            yield pa.RecordBatch.from_arrays([pa.array(place[n >= min_count].astype(np.int64) + (block << BLOCK_BITS))], ["place"])

    counted = texts.mapInArrow(count, "block int, counts binary")
    return counted.repartition("block").sortWithinPartitions("block").mapInArrow(add, "place long")


def count_phrases(texts: DataFrame, min_count: int, longest: int, filter_bits: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``min_count`` times or more, and all words of each group.

    ``texts`` has columns ``grp`` and ``text``, neither with NULLs. Returns
    ``grp, phrase, f`` and ``grp, n``.
    """
    known: list[np.ndarray] = []
    for _ in range(3):
        known.append(bit_table(frequent_phrases(texts, min_count, known), filter_bits))
    n_parts = LEAST_PARTS + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_OF_PART

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        ids: dict[bytes, int] = {}
        names: list[str] = []
        waiting: dict[tuple[int, str], list[tuple[str, int]]] = {}
        held = 0

        def put(group: str, start: str, found: list[tuple[str, int]]) -> None:
            nonlocal held
            waiting.setdefault((xxhash.xxh64_intdigest(start) % n_parts, group), []).extend(found)
            held += len(found)

        def put_runs(group: str, down_to: int) -> None:
            text = lambda phrase: " ".join([names[k] for k in phrase])
            for run in tries[group].spill(down_to):
                pairs: Counter = Counter()
                for start, same in groupby(run, key=lambda found: found[0][:3]):
                    same = list(same)
                    pairs[start[:2]] += sum(n for _, n in same)
                    if len(start) == 3:
                        put(group, text(start), [(text(phrase), n) for phrase, n in same])
                for pair, n in pairs.items():
                    put(group, text(pair), [(text(pair), n)])

        def packed() -> pa.RecordBatch:
            nonlocal held
            packer, columns = zstandard.ZstdCompressor(1), ([], [])
            for found in waiting.values():
                found.sort()
                columns[0].append(packer.compress("\n".join([phrase for phrase, _ in found]).encode()))
                columns[1].append(packer.compress(np.array([n for _, n in found], np.int64).tobytes()))
            parts, groups = zip(*waiting)
            waiting.clear()
            held = 0
            kinds = [pa.int64(), pa.string(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip((parts, groups, *columns), kinds)], ["part", "grp", "phrases", "counts"]
            )

        for group, part in in_slices(batches):
            places, different, _ = found = split_words(part)
            words, pairs, triples = possible_phrases(group, found, known)[1]
            n = np.bincount(places[words[:-1]], minlength=len(different))
            often = np.flatnonzero(n).tolist()
            # The phrase without a word stands for all words.
            put(group, "", [("", len(places))])
            for word, count in zip((different[k].decode() for k in often), n[often].tolist()):
                put(group, word, [(word, count)])

            at = np.flatnonzero(pairs)
            lasts, own = np.zeros(len(places) + longest, np.int64), np.full(len(different), END)
            for k in np.unique(places[np.r_[at, at + 1]]).tolist():
                own[k] = ids.setdefault(different[k], len(ids))
                if own[k] == len(names):
                    names.append(different[k].decode())
            lasts[: len(places)] = own[places]
            triples = np.r_[triples, np.zeros(longest, bool)]
            columns, goes_on = [lasts[at], lasts[at + 1]], np.ones(len(at), bool)
            for k in range(2, longest):
                goes_on &= triples[at + k - 2]
                columns.append(np.where(goes_on, lasts[at + k], END))
            trie = tries.setdefault(group, PhraseTrie())
            for phrase, n in Counter(zip(*(c.tolist() for c in columns))).items():
                trie.add(phrase, n)
            # The groups share the room of one trie.
            for other in tries:
                put_runs(other, 0 if len(names) > trie.most else trie.most // len(tries))
            if len(names) > trie.most:
                ids, names = {}, []
            if held >= PHRASES_TOGETHER:
                yield packed()
        for group in tries:
            put_runs(group, 0)
        if held:
            yield packed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, group), same in groupby(rows, key=lambda row: row[:2]):
            whole: Counter = Counter()
            for _, _, phrases, counts in same:
                numbers = np.frombuffer(zstandard.decompress(counts), np.int64).tolist()
                for phrase, n in zip(zstandard.decompress(phrases).decode().split("\n"), numbers):
                    whole[phrase] += n
            # Words and pairs came with counts of their own; of longer phrases every start counts too.
            begun = whole.copy()
            for phrase, n in whole.items():
                for _ in range(phrase.count(" ") - 2):
                    phrase = phrase[: phrase.rindex(" ")]
                    begun[phrase] += n
            found = [(phrase, n) for phrase, n in begun.items() if n >= min_count]
            if found:
                names, numbers = zip(*found)
                columns = [pa.array([group] * len(found), pa.string()), pa.array(names, pa.string()), pa.array(numbers, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["grp", "phrase", "f"])

    runs = texts.mapInArrow(phrases, "part long, grp string, phrases binary, counts binary")
    merged = runs.repartition("part").sortWithinPartitions("part", "grp").mapInArrow(merge, "grp string, phrase string, f long")
    counts = materialize(merged)
    return counts.where("phrase <> ''"), counts.where("phrase = ''").select("grp", F.col("f").alias("n"))


def _parts(words: Column, keep: Callable[[Column, Column], Column], longest: int) -> Column:
    """Runs of successive ``words`` whose start (from 1) and length pass ``keep``, as texts."""
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda a: F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.struct(a.alias("a"), n.alias("n")))))
    return F.transform(F.filter(runs, lambda r: keep(r["a"], r["n"])), lambda r: F.array_join(F.slice(words, r["a"], r["n"]), " "))


def mine_collocations(
    docs: DataFrame,
    group_col: str = "lang",
    text_col: str = "text",
    min_count: int = 100,
    longest: int = 5,
    top: int = 2000,
    covered_pct: int = 100,
    filter_bits: int = 26,
) -> DataFrame:
    """The phrases of each group whose words attract each other most.

    Texts are split at punctuation and line ends into pieces, these at blanks
    into words; A-Z count as lower case. NULL texts are empty, a NULL group is
    ``und``. Phrases have 2 to ``longest`` words and occur ``min_count`` times
    or more, overlaps included. A cut divides a phrase into two parts that occur
    ``l`` and ``r`` times; it scores ``1000 * a * n / (l * r)``, rounded down,
    for ``a`` occurrences of the phrase and ``n`` words in its group. The
    lowest score counts, at the earliest such cut. A phrase goes if a longer one
    that holds it occurs at least ``covered_pct`` percent as often. Returns
    ``rank`` (from 1), ``phrase, a, l, r, n, score`` for the ``top`` phrases of
    each group by score, count and text. Counts are exact; more ``filter_bits``
    only save work where very many words are frequent.
    """
    texts = docs.select(
        F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    counts, totals = count_phrases(texts, min_count, longest, filter_bits)
    found = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    n_words = F.size("words")
    inside = _parts(F.col("words"), lambda a, n: (n > 1) & (n < n_words) & (a + n <= n_words + 1), longest)
    covered = found.select("grp", F.explode(inside).alias("phrase"), "f").groupBy("grp", "phrase").agg(F.max("f").alias("longer"))
    left = found.join(covered, ["grp", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_pct * F.col("f"), F.lit(True)))

    cuts = left.select("grp", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), n_words - 1)).alias("k"))
    side = lambda start, length, name: F.array_join(F.slice("words", start, length), " ").alias(name)
    cuts = cuts.select("grp", "phrase", "a", "k", side(F.lit(1), F.col("k"), "first"), side(F.col("k") + 1, n_words - F.col("k"), "rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("grp", F.col("phrase").alias(part), F.col("f").alias(count)), ["grp", part])
    cuts = cuts.join(totals, "grp")
    exact = {c: f"CAST({c} AS DECIMAL(18, 0))" for c in "alrn"}
    cuts = cuts.withColumn("score", F.expr(f"({exact['a']} * {exact['n']} * 1000BD) DIV ({exact['l']} * {exact['r']})"))
    best = cuts.groupBy("grp", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("grp").alias(group_col), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
