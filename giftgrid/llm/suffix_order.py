"""Order of a text's suffixes by two-stage sorting, in numpy."""

from __future__ import annotations

import numpy as np


def words8(data: np.ndarray) -> np.ndarray:
    """For each byte position the next eight bytes as one number, first byte highest.

    Past the end the text counts as zero bytes.
    """
    padded = np.r_[data, np.zeros(7, np.uint8)]
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later.

    The first byte that differs from its successor decides for the whole run
    before it. The last suffix is larger than the empty one after it.
    """
    n = len(data)
    rises = np.zeros(n, bool)
    rises[:-1] = data[:-1] < data[1:]
    decides = np.ones(n, bool)
    decides[:-1] = data[:-1] != data[1:]
    at = np.flatnonzero(decides)
    return rises[at[np.searchsorted(at, np.arange(n))]]


def _in_order(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys that have so many bits, and whether each key in it is larger than the last.

    Numbers that hold a key and its place are much faster to sort than places by their keys.
    """
    for_place = np.uint64(len(keys).bit_length())
    if bits + int(for_place) <= 64:
        both = np.sort(keys << for_place | np.arange(len(keys), dtype=np.uint64))
        order, ordered = (both & ((np.uint64(1) << for_place) - np.uint64(1))).astype(np.int64), both >> for_place
    else:
        order = np.argsort(keys)
        ordered = keys[order]
    return order, np.r_[False, ordered[1:] != ordered[:-1]]


def sort_directly(starts: np.ndarray, word: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` ordered by the first ``depth`` bytes there; longer ties stay in any order.

    Ranks of all strings of four bytes give those of strings twice as long, and
    so on. The last step puts two overlapping strings together.
    """
    if not len(starts):
        return starts
    width = min(4, depth)
    keys, bits = np.r_[word, np.zeros(depth, np.uint64)] >> np.uint64(64 - 8 * width), 8 * width
    while width < depth:
        order, larger = _in_order(keys, bits)
        ranks = np.empty(len(keys), np.uint64)
        ranks[order] = np.cumsum(larger)
        step = min(width, depth - width)
        # Past the end there are zeros only, which no string is smaller than: their rank is 0.
        rank_bits = len(keys).bit_length()
        keys, bits = ranks << np.uint64(rank_bits) | np.r_[ranks[step:], np.zeros(step, np.uint64)], 2 * rank_bits
        width += step
    return starts[_in_order(keys[starts], bits)[0]]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` (uint8), ordered by their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted. A scan over the
    buckets of first bytes, lowest first, then places the others: each goes to
    the next free place of its own bucket when its successor is passed.
    """
    n = len(data)
    if n == 0:
        return np.array([], np.int64)
    small = smaller_than_next(data)
    direct = sort_directly(np.flatnonzero(small), words8(data), depth)
    first = data[direct]
    bounds = np.searchsorted(first, np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[n - 1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        run = np.concatenate(induced[byte]) if induced[byte] else np.array([], np.int64)
        bucket = []
        while len(run):
            bucket.append(run)
            before = run[run > 0] - 1
            run = before[data[before] == byte]
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        whole = np.concatenate(bucket)
        order.append(whole)
        before = whole[whole > 0] - 1
        before = before[data[before] > byte]
        if len(before):
            to = data[before]
            by_byte = np.argsort(to, kind="stable")
            before, to = before[by_byte], to[by_byte]
            cuts = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
            for a, b in zip(cuts, np.r_[cuts[1:], len(to)]):
                induced[to[a]].append(before[a:b])
    return np.concatenate(order)


def shares_prefix(order: np.ndarray, word: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``length`` bytes with the one before it."""
    padded = np.r_[word, np.zeros(length + 8, np.uint64)]
    same = np.ones(max(len(order) - 1, 0), bool)
    offsets = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    for at in offsets:
        values = padded[order + at]
        same &= values[1:] == values[:-1]
    return np.r_[False, same] if len(order) else same
