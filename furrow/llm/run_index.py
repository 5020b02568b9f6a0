"""A run-length index of a repetitive collection of byte strings.

The suffixes of the collection are sorted, and the byte before each suffix in that order is its
Burrows-Wheeler transform.  Copies make long runs of equal bytes in it, so the index keeps only the
first and the last suffix of each run, with the length each shares with the suffix next to it in order.
Within a run, that length falls by one with each byte read, so these samples give the longest match of
every position with any other position: its matching statistics.
"""

from __future__ import annotations

import numpy as np

# A byte that no UTF-8 text holds ends each string, so no match longer than a string's rest counts.
END = 0xFF


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number in reading order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(data)]
    return out


def suffix_order(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by prefixes of doubling length."""
    n, length = len(data), 8
    order = np.argsort(words)
    key = words[order]
    while True:
        rank = np.empty(n, np.int64)
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank[order] = new
        if not n or new[-1] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:max(n - length, 0)] = rank[length:] + 1
        pair = (rank << 32) | after
        # Only positions that still share their rank with a neighbour move.
        tied = np.zeros(n, bool)
        same = new[1:] == new[:-1]
        tied[1:] = same
        tied[:-1] |= same
        places = np.flatnonzero(tied)
        order[places] = order[places][np.argsort(pair[order[places]])]
        key, length = pair[order], 2 * length


def shared_lengths(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes are equal from positions ``a`` and ``b`` on, counted up to ``most``."""
    out, at, live = np.zeros(len(a), np.int64), 0, np.arange(len(a))
    while len(live) and at < most:
        x, y = a[live] + at, b[live] + at
        inside = (x < len(words)) & (y < len(words))
        live, x, y = live[inside], x[inside], y[inside]
        differ = words[x] ^ words[y]
        lead = (differ == 0).astype(np.int64)  # equal bytes before the first difference
        for i in range(1, 8):
            lead += differ < np.uint64(1 << (64 - 8 * i))
        out[live] = at + lead
        live, at = live[lead == 8], at + 8
    return np.minimum(out, most)


def matching_statistics(strings: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each position of the collection the longest match with another one, exact up to ``most``.

    ``strings`` holds the strings back to back, each ended by ``END``; ``starts`` are their positions.
    """
    n = len(strings)
    words = _words(strings)
    order = suffix_order(strings, words)
    before = np.where(order > 0, strings[order - 1], END)
    # A string's first position starts a run of its own, so that no length is carried over an end.
    head = np.zeros(n, bool)
    head[starts] = True
    change = np.concatenate([[True], before[1:] != before[:-1]])
    first = change | head[order]
    last = np.concatenate([change[1:], [True]]) | head[order]
    best, longest = np.zeros(n, np.int64), most + int(np.diff(np.append(starts, n)).max(initial=0))
    for sampled, step in ((np.flatnonzero(first), -1), (np.flatnonzero(last), 1)):
        near = sampled + step
        held = (near >= 0) & (near < n)
        lengths = np.zeros(len(sampled), np.int64)
        lengths[held] = shared_lengths(words, order[sampled[held]], order[near[held]], longest)
        places = order[sampled]
        by_place = np.argsort(places)
        places, lengths = places[by_place], lengths[by_place]
        sample = np.searchsorted(places, np.arange(n), side="right") - 1
        best = np.maximum(best, lengths[sample] - (np.arange(n) - places[sample]))
    return np.minimum(best, most)
