"""Self-join of 64-bit fingerprints within a Hamming distance, in numpy.

The fingerprints of a group form a binary trie: sorted, each node is a range
of the array. Pairs of nodes are walked down together. A pair whose prefixes
already differ in too many bits is dropped with everything below it, and so is
a pair of nodes whose fingerprints are all known to be connected.
"""

from __future__ import annotations

import numpy as np

#: Node pairs that are expanded together; the rest waits on a stack.
FRONTIER = 1 << 17


def _connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of ``a[i]`` and ``b[i]``; the smallest index names each."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low != high
        if not open_.any():
            return label
        np.minimum.at(label, high[open_], low[open_])
        while True:
            shorter = label[label]
            if np.array_equal(shorter, label):
                break
            label = shorter


def link_groups(group: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what links of up to ``max_distance`` bits connect.

    ``group`` and ``bits`` (uint64) must be sorted together, without repeats.
    Returns index pairs, one for each row that is not the first of its
    component, so their number never exceeds the number of rows.
    """
    n = len(bits)
    label = np.arange(n)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else np.array([], int)
    ends = np.r_[starts[1:], n] if n else starts
    multiple = ends - starts > 1
    starts, ends = starts[multiple], ends[multiple]
    ones = {}
    zero = np.zeros(len(starts), np.int64)
    stack = [(63, starts, ends, starts, ends, zero)] if len(starts) else []

    while stack:
        bit, a0, a1, b0, b1, distance = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack.append((bit, a0[half:], a1[half:], b0[half:], b1[half:], distance[half:]))
            a0, a1, b0, b1, distance = a0[:half], a1[:half], b0[:half], b1[:half], distance[:half]
            stack.append((bit, a0, a1, b0, b1, distance))
            continue

        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaves.any():
            x, y = a0[leaves], b0[leaves]
            near = np.bitwise_count(bits[x] ^ bits[y]) <= max_distance
            if near.any():
                label = _connect(label, x[near], y[near])
        # One label from end to end means that nothing below can add a connection.
        changes = np.r_[0, np.cumsum(label[1:] != label[:-1])] if n else label
        joined = (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0]) & (label[a0] == label[b0])
        go = ~(leaves | joined)
        if not go.any() or bit < 0:
            continue
        a0, a1, b0, b1, distance = a0[go], a1[go], b0[go], b1[go], distance[go]

        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((bits >> np.uint64(bit)) & np.uint64(1))].astype(np.int64)
        one = ones[bit]
        a_mid = a1 - (one[a1] - one[a0])
        b_mid = b1 - (one[b1] - one[b0])
        other = a0 != b0
        children = [
            (a0, a_mid, b0, b_mid, distance),
            (a_mid, a1, b_mid, b1, distance),
            (a0, a_mid, b_mid, b1, distance + 1),
            tuple(x[other] for x in (a_mid, a1, b0, b_mid, distance + 1)),
        ]
        c0, c1, d0, d1, distance = (np.concatenate(x) for x in zip(*children))
        alive = (c1 > c0) & (d1 > d0) & (distance <= max_distance)
        alive &= ~((c0 == d0) & (c1 - c0 == 1))
        if alive.any():
            stack.append((bit - 1, c0[alive], c1[alive], d0[alive], d1[alive], distance[alive]))

    rest = np.flatnonzero(label != np.arange(n))
    return rest, label[rest]
