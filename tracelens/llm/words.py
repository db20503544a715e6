"""A growing table of per-word features, so that a repeated word is analysed once per Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np


class _Index(dict):
    """Numbers words in order of first use and remembers which are new."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class WordTable:
    """Rows of ``describe(words)`` looked up by word.

    ``describe`` maps a list of distinct words to an array with one row each.
    The table is emptied between lookups once it holds over ``limit`` words,
    which bounds its memory on any vocabulary.
    """

    def __init__(self, describe: Callable[[Sequence[str]], np.ndarray], limit: int = 300_000):
        self._describe = describe
        self._limit = limit
        self._index = _Index()
        self._rows: np.ndarray | None = None

    def __call__(self, words: Iterable[str]) -> np.ndarray:
        if len(self._index) > self._limit:
            self._index, self._rows = _Index(), None
        numbers = np.fromiter(map(self._index.__getitem__, words), np.int64)
        if self._index.fresh or self._rows is None:
            rows = self._describe(self._index.fresh)
            used = len(self._index) - len(self._index.fresh)
            if self._rows is None or len(self._rows) < len(self._index):
                grown = np.empty((2 * len(self._index) + 1024, *rows.shape[1:]), rows.dtype)
                if self._rows is not None:
                    grown[:used] = self._rows[:used]
                self._rows = grown
            self._rows[used : used + len(rows)] = rows
            self._index.fresh = []
        return self._rows[numbers]
