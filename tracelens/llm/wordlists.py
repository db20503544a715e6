"""Splits texts into lists of words, as bytes, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


class WordSplitter:
    """Words are runs of ASCII letters, characters beyond ASCII and, if ``digits``, 0-9; A-Z count as a-z."""

    def __init__(self, digits: bool, piece_bytes: int = 1 << 22):
        kept = b"abcdefghijklmnopqrstuvwxyz" + (b"0123456789" if digits else b"") + bytes(range(128, 256))
        self._table = bytes(b if b in kept else 32 for b in bytes(range(256)).lower())
        self._piece_bytes = piece_bytes

    def __call__(self, text: bytes | None) -> Iterator[list[bytes]]:
        """The words of a text in order, in lists of about ``piece_bytes`` each; nothing for None."""
        spaced = (text or b"").translate(self._table)
        start = 0
        while start < len(spaced):
            end = spaced.find(b" ", start + self._piece_bytes)
            end = len(spaced) if end < 0 else end
            yield spaced[start:end].split()
            start = end


def text_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow column in UTF-8."""
    return (value.as_py() for value in column.cast(pa.binary()))
