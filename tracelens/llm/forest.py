"""A union-find forest over the rows of one batch."""

from __future__ import annotations

import numpy as np


class Forest:
    """Groups ``size`` numbered items by links; each group is named by its smallest number."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[i]`` and ``b[i]`` for every i."""
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
