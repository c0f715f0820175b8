"""A run-compressed Burrows-Wheeler transform that tells how long each suffix matches its neighbour.

In repetitive text the transform has few runs.  How far a suffix agrees with
the one before it in sorted order is compared only where a run begins; along
a run each value is one less than that of the position before, so streaming
over the text once yields them all.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, part: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of what follows them up to the end of their part.

    ``part`` is each position's part and ``ends`` where parts end.  Equal
    suffixes are in the order of their parts.
    """
    n = len(text)
    left = ends[part] - np.arange(n)
    code = np.zeros(n, np.uint64)  # the next 7 bytes, each plus one, so that an end sorts first
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    for k in range(7):
        code = (code << np.uint64(9)) | np.where(left > k, padded[k : n + k], np.uint64(0))
    longest, step = int(left.max()), 7
    rank = np.unique(code, return_inverse=True)[1].astype(np.int64)
    while step < longest:
        further = np.where(left > step, np.concatenate([rank[step:], np.zeros(min(step, n), np.int64)])[:n] + 1, 0)
        rank = np.unique(rank * (n + 1) + further, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable")


class RunIndex:
    """The transform of ``text`` as runs, with the text position sampled where each run begins and ends."""

    def __init__(self, text: np.ndarray, sizes: np.ndarray):
        self.text, self.ends = text, np.cumsum(sizes)
        self.part = np.repeat(np.arange(len(sizes)), sizes)
        self.order = suffix_order(text, self.part, self.ends)
        starts = np.zeros(len(text), bool)
        starts[self.ends - sizes] = True
        before = np.where(starts, -1, np.roll(text, 1).astype(np.int16))[self.order]
        heads = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (before[1:] < 0)]))
        self.symbols, self.first = before[heads], self.order[heads]
        self.last_of_previous = self.order[np.maximum(heads, 1) - 1]
        self.heads = heads

    def matching_lengths(self) -> np.ndarray:
        """For each position of the text, how many bytes its suffix shares with the one sorted before it."""
        a, b = self.first, self.last_of_previous
        room = np.minimum(self.ends[self.part[a]] - a, self.ends[self.part[b]] - b)
        room[self.heads == 0] = 0
        shared = np.zeros(len(a), np.int64)
        going = np.flatnonzero(room > 0)
        while len(going):
            same = self.text[a[going] + shared[going]] == self.text[b[going] + shared[going]]
            going = going[same]
            shared[going] += 1
            going = going[shared[going] < room[going]]
        reach = np.zeros(len(self.text), np.int64)
        reach[a] = a + shared
        return np.maximum(np.maximum.accumulate(reach) - np.arange(len(self.text)), 0)
