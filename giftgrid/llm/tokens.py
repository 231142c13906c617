"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: New words that the tokenizer sees as one text.
WORDS_TOGETHER = 100
#: Marks that are a token of their own at the end of a word.
FINAL_MARKS = ".,;:!?"
#: Bytes of text whose words are looked up together.
TEXT_TOGETHER = 4 << 20


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordCachingEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return WordCachingEncoder(tokenizer_json)


class IdTable:
    """Runs of ids, one behind the other; run 0 is empty."""

    def __init__(self):
        self.ids, self.stops = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> range:
        """Append runs of these lengths and return their numbers."""
        first = len(self.stops)
        self.stops = np.r_[self.stops, len(self.ids) + np.cumsum(lengths)]
        self.ids = np.r_[self.ids, ids]
        return range(first, len(self.stops))

    def join(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``runs`` in a row, and the length of each run."""
        lengths = np.diff(self.stops, prepend=0)[runs]
        stops = np.cumsum(lengths)
        places = np.repeat(self.stops[runs] - stops, lengths)
        places += np.arange(len(places))
        return self.ids[places], lengths


class WordCachingEncoder:
    """Encodes texts as ``Tokenizer`` does, each different word once.

    The pre-tokenizer always cuts before a single space between two visible
    characters, so the ids of `` word`` are the same wherever it stands. It cuts
    between a letter or digit and a final punctuation mark too. Texts with other
    spacing, or with an added token's string, are encoded whole. About
    ``max_words`` words are remembered, those in recent use.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_000_000):
        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_words = max_words
        self.table = IdTable()
        marks = self._encode(list(FINAL_MARKS))
        self.marks = dict(zip(FINAL_MARKS, self.table.add(np.concatenate(marks), [len(ids) for ids in marks])))
        # Each known word's run in the table, and for each run the last call that used it.
        self.words: dict[str, int] = {}
        self.last_use = np.zeros(0, np.int64)
        self.calls = 0

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.frombuffer(array("I", e.ids), np.uint32) for e in found]

    def _add_words(self, words: list[str]) -> None:
        """Store the ids of each word after a space; they begin with the only token that starts with one."""
        if words:
            texts = [f" {' '.join(words[k : k + WORDS_TOGETHER])}" for k in range(0, len(words), WORDS_TOGETHER)]
            ids = np.concatenate(self._encode(texts))
            starts = np.flatnonzero(self.starts_with_space[ids])
            self.words.update(zip(words, self.table.add(ids, np.diff(starts, append=len(ids))), strict=True))

    def _learn(self, words: list[str]) -> None:
        """Know all of ``words`` but those with white space at an end, whose ids depend on what is around them."""
        new, marked = {}, []
        for word in words:
            if not word or word[0].isspace() or word[-1].isspace():
                continue
            if word[-1] in self.marks and word[-2:-1].isalnum() and word.isascii():
                marked.append(word)
                word = word[:-1]
            if word not in self.words:
                new[word] = None
        self._add_words(list(new))
        if marked:
            parts = np.array([(self.words[word[:-1]], self.marks[word[-1]]) for word in marked])
            ids, lengths = self.table.join(parts.ravel())
            self.words.update(zip(marked, self.table.add(ids, lengths.reshape(-1, 2).sum(axis=1))))

    def _forget(self) -> None:
        """Drop the half of the words whose last use is longest ago."""
        limit = np.median(self.last_use[list(self.words.values())])
        kept = {word: run for word, run in self.words.items() if self.last_use[run] > limit}
        runs = np.array([*self.marks.values(), *kept.values()])
        last_use, (ids, lengths) = self.last_use[runs], self.table.join(runs)
        self.table = IdTable()
        runs = self.table.add(ids, lengths)
        self.words = dict(zip(kept, runs[len(self.marks) :]))
        self.last_use = np.r_[0, last_use]

    def _runs(self, words: list[str]) -> np.ndarray:
        """The run of each word's ids in the table; 0 if they depend on what is around the word."""
        if len(self.words) > self.max_words:
            self._forget()
        runs = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        new = np.flatnonzero(runs == 0)
        unknown = [words[k] for k in new.tolist()]
        self._learn(unknown)
        runs[new] = [self.words.get(word, 0) for word in unknown]
        self.calls += 1
        self.last_use = np.r_[self.last_use, np.full(len(self.table.stops) - len(self.last_use), self.calls)]
        self.last_use[runs] = self.calls
        return runs

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, none for NULL. Each different word of all of them is looked up once."""
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        ends = np.cumsum(split.value_lengths().to_numpy())
        firsts = np.r_[0, ends[:-1]]
        words = split.flatten()
        # No space stands before a text's first word.
        heads = words.take(pa.array(firsts)).to_pylist()
        coded = words.dictionary_encode()
        runs = self._runs(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        unknown = runs == 0
        unknown[firsts], runs[firsts] = [head[-1:].isspace() for head in heads], 0
        whole = np.logical_or.reduceat(unknown, firsts)
        for added in self.added:
            whole |= pc.match_substring(texts, added).to_numpy(zero_copy_only=False)

        ids, lengths = self.table.join(runs)
        rests = np.split(ids, np.cumsum(lengths)[ends[:-1] - 1])
        found = [np.concatenate(parts) for parts in zip(self._encode(heads), rests)]
        again = np.flatnonzero(whole)
        for k, ids in zip(again.tolist(), self._encode(texts.take(pa.array(again)).to_pylist())):
            found[k] = ids
        return found

    def encode_rows(self, rows: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
        """Id and token ids of each row of an id and a text, about ``TEXT_TOGETHER`` bytes at a time."""
        docs, texts = rows.columns
        part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)) // TEXT_TOGETHER
        cuts = np.unique(np.r_[0, 1 + np.flatnonzero(np.diff(part)), len(rows)]).tolist()
        for start, stop in zip(cuts, cuts[1:]):
            yield from zip(docs[start:stop].to_pylist(), self.encode(texts[start:stop]))

    @cached_property
    def starts_with_space(self) -> np.ndarray:
        """For each id, whether its token begins with a space."""
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        return np.array([token.startswith("Ġ") for token in tokens])

    @cached_property
    def sentence_ends(self) -> np.ndarray:
        """For each id, whether a sentence or line may end with its token."""
        size = self.tokenizer.get_vocab_size()
        ends = np.zeros(size, bool)
        for i in range(size):
            ends[i] = self.tokenizer.decode([i], skip_special_tokens=False).rstrip(" ").endswith((".", "!", "?", "\n", "。"))
        return ends
