"""Words of many texts at once, and a trie that counts phrases of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: End of a phrase that is shorter than the others.
END = -1

# What a byte is: 0 part of a word, 1 a blank between words, 2 the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Every word of a string array as its place in a list of different words.

    Returns those places in the order of the texts, the different words, with
    A-Z in lower case, and for each word whether the next one continues its
    piece: nothing but blanks stands between the two.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    begin, end = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    if begin == end:
        return np.zeros(0, np.int32), [], np.zeros(0, bool)
    data = np.frombuffer(data, np.uint8)[begin:end]
    kind = _KIND[data]
    first = (offsets[:-1] - begin)[np.diff(offsets) > 0]  # where a text begins
    in_word = kind == 0
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    starts[first] = in_word[first]
    pieces = kind == 2
    pieces[first] = True  # a text that begins with a mark has no word before it
    starts = np.flatnonzero(starts)
    piece = np.cumsum(pieces, dtype=np.int32)[starts]
    lengths = np.add.reduceat(in_word, starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
    ends = np.r_[np.int32(0), np.cumsum(lengths, dtype=np.int32)]
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[data[in_word]])])
    coded = words.dictionary_encode()
    continues = np.zeros(len(starts), bool)
    continues[:-1] = piece[:-1] == piece[1:]
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), continues


class Container(dict):
    """Counts of phrases by what follows their place in the trie."""


class PhraseTrie:
    """Counts of phrases of equally many word ids, shorter ones filled up with ``END``.

    A container of more than ``burst`` phrases is replaced by a level of the
    trie with a container for each next word. Once the trie holds more than
    ``most`` phrases it gives away its largest subtrees.
    """

    def __init__(self, burst: int = 8192, most: int = 400_000):
        self.burst, self.most = burst, most
        self.root: dict[int, dict] = {}
        self.size = 0

    def add(self, phrase: tuple[int, ...], n: int) -> None:
        above, at = self.root, 0
        node = above.get(phrase[0])
        while node is not None and type(node) is not Container:
            at += 1
            above, node = node, node.get(phrase[at])
        if node is None:
            node = above[phrase[at]] = Container()
        rest = phrase[at + 1 :]
        if rest in node:
            node[rest] += n
            return
        node[rest] = n
        self.size += 1
        if len(node) > self.burst and len(rest) > 1:
            level = above[phrase[at]] = {}
            for (word, *others), count in node.items():
                level.setdefault(word, Container())[tuple(others)] = count

    def _phrases(self, node: dict, prefix: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int]]:
        for key, value in node.items():
            if type(node) is Container:
                yield prefix + key, value
            else:
                yield from self._phrases(value, (*prefix, key))

    def spill(self, down_to: int) -> Iterator[list[tuple[tuple[int, ...], int]]]:
        """Remove the largest subtrees until ``down_to`` phrases are left.

        Each gives a sorted run of its phrases and how often they occur.
        """
        if self.size <= down_to:
            return
        sizes = {word: sum(1 for _ in self._phrases(node, ())) for word, node in self.root.items()}
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= down_to:
                return
            self.size -= sizes[word]
            phrases = self._phrases(self.root.pop(word), (word,))
            yield sorted((phrase[: phrase.index(END)] if phrase[-1] == END else phrase, n) for phrase, n in phrases)
