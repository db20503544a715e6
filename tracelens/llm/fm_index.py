"""A full-text index over a sequence of numbered words: counts and locates phrases without scanning the sequence.

The words before the sorted suffixes (the Burrows-Wheeler transform) are kept
in a wavelet matrix, which tells how often a word occurs in any prefix of
them. A phrase is searched from its last word to its first; each word narrows
the range of suffixes that start with what was read so far. Positions are
stored for a sample of the suffixes; others step back word by word to the next
sampled one.

Word 0 is a break. Phrases hold no breaks, and no two breaks are equal, so
sorting never looks past one.
"""

from __future__ import annotations

import numpy as np


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; breaks come first, by position.

    Each round doubles the number of words compared and sorts again only the
    suffixes that are still tied.
    """
    breaks = np.cumsum(words == 0)
    first = np.where(words == 0, breaks - 1, words + breaks[-1])
    order = np.argsort(first, kind="stable")
    rank = np.searchsorted(first[order], first)
    size, compared, tied = len(words), 1, np.arange(len(words))
    while True:
        runs = np.flatnonzero(np.diff(rank[order[tied]], prepend=-1))
        lengths = np.diff(runs, append=len(tied))
        tied = tied[np.repeat(lengths > 1, lengths)]
        if not len(tied):
            return order
        starts = order[tied]
        key = rank[starts] * size + rank[np.minimum(starts + compared, size - 1)]
        again = np.argsort(key, kind="stable")
        order[tied] = starts = starts[again]
        changes = np.diff(key[again], prepend=-1) != 0
        rank[starts] = tied[np.flatnonzero(changes)][np.cumsum(changes) - 1]
        compared *= 2


class WaveletMatrix:
    """Rank queries over a sequence of numbers: one bit of every number per level, the zeros moved to the front."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (values >> shift & 1).astype(bool)
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((shift, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])
        # Equal numbers now lie together.
        heads = np.flatnonzero(np.diff(values, prepend=-1))
        self.first = np.zeros(1 << bits, np.int64)
        self.first[values[heads]] = heads

    def rank(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each value occurs before each end."""
        at = ends
        for shift, before, zeros in self.levels:
            ones = before[at]
            at = np.where(values >> shift & 1, zeros + ones, at - ones)
        return at - self.first[values]

    def at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each place and how often it occurs before it."""
        at, values = places, np.zeros(len(places), np.int64)
        for shift, before, zeros in self.levels:
            ones = before[at]
            bit = before[at + 1] > ones
            values |= bit.astype(np.int64) << shift
            at = np.where(bit, zeros + ones, at - ones)
        return values, at - self.first[values]


class PhraseIndex:
    """The index of one sequence; its last word must be a break, and all words are below ``vocabulary``."""

    def __init__(self, words: np.ndarray, vocabulary: int, sample_every: int = 16):
        order = suffix_order(words)
        self.size = len(words)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=vocabulary))])
        previous = words[order - 1]
        self.wavelet = WaveletMatrix(previous, max(1, int(vocabulary - 1).bit_length()))
        # A suffix after a break is always sampled: steps back never need the order of breaks.
        sampled = (order % sample_every == 0) | (previous == 0)
        self.sampled_before = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, position)`` of every occurrence.

        A phrase is a row with its last word first, filled up with zeros.
        """
        number = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        found = []
        for step in range(phrases.shape[1] + 1):
            word = phrases[number, step] if step < phrases.shape[1] else np.zeros(len(number), np.int64)
            done = word == 0
            found.append((number[done], low[done], high[done]))
            number, low, high, word = (x[~done] for x in (number, low, high, word))
            low, high = (self.smaller[word] + self.wavelet.rank(word, end) for end in (low, high))
            some = low < high
            number, low, high = number[some], low[some], high[some]
        number, low, high = (np.concatenate(x) for x in zip(*found))
        times = high - low
        rows = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        return np.repeat(number, times), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions, pending, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(pending):
            stored = self.sampled_before[rows + 1] > self.sampled_before[rows]
            positions[pending[stored]] = self.positions[self.sampled_before[rows[stored]]] + steps
            pending, rows = pending[~stored], rows[~stored]
            words, before = self.wavelet.at(rows)
            rows, steps = self.smaller[words] + before, steps + 1
        return positions
