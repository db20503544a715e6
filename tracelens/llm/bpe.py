"""Byte-pair encoding as a bounded-lookahead streaming transducer, and the decoder back to text.

Merges far to the right can only change a token through a chain of merges that
reach leftwards one after the other, each of a later rank than the one before.
The longest such chain in a merge list bounds how many bytes after a token
boundary can still move it. The encoder computes this lookahead once and then
reads a long piece in windows: tokens that end at least the lookahead before
the end of the window are final and leave at once, so memory does not depend
on the length of the piece.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import cached_property

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level vocabularies with English contractions.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 characters as themselves and the other bytes from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token boundary that decide whether it stands, for merges in rank order.

    New input on the right first matters to a merge (left, right) whose right
    part starts there; the change has then moved to the start of its left
    part. Only a later merge can carry it on, and only if its right part
    starts with that left part.
    """
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in merges:
        carried = max((reach.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        moved = len(left) + carried
        reach[left] = max(reach.get(left, 0), moved)
        longest = max(longest, moved)
    return longest


class BytePairCodec:
    """Encodes and decodes text with a byte-level vocabulary given as the JSON text of a tokenizer file."""

    def __init__(self, definition: str, cache: int = 800_000):
        parsed = json.loads(definition)
        symbols = _byte_of_symbol()
        spelled = {token: bytes(map(symbols.__getitem__, token)) for token in parsed["model"]["vocab"] if all(c in symbols for c in token)}
        id_of = {data: parsed["model"]["vocab"][token] for token, data in spelled.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self._merges = [(spelled[a], spelled[b]) for a, b in pairs]
        self._byte_id = [id_of[bytes([b])] for b in range(256)]
        self._merged = [id_of[a + b] for a, b in self._merges]
        self._rank = {id_of[a] << 32 | id_of[b]: i for i, (a, b) in enumerate(self._merges)}
        self._special = {t["content"]: t["id"] for t in parsed.get("added_tokens", ())}
        self._bytes_of = {i: b for b, i in id_of.items()} | {i: t.encode() for t, i in self._special.items()}
        self._text_of_id = {i: str(i) for i in self._bytes_of}
        self._splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        self._cache: dict[str, tuple[int, ...]] = {}
        self._cache_size = cache

    @cached_property
    def lookahead(self) -> int:
        return sufficient_lookahead(self._merges)

    def _merge(self, data: bytes) -> list[int]:
        """Token ids of ``data``: the pair of the lowest rank merges first, the leftmost of equals."""
        parts = list(map(self._byte_id.__getitem__, data))
        rank, never = self._rank.get, len(self._merged)
        ranks = [rank(a << 32 | b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            parts[i] = merged = self._merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | merged, never)
            if i < len(ranks):
                ranks[i] = rank(merged << 32 | parts[i + 1], never)
        return parts

    def stream(self, data: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one piece that arrives in chunks; each id leaves once later bytes cannot change it."""
        held = b""
        for chunk in data:
            held += chunk
            if len(held) < 2 * self.lookahead:
                continue
            done = 0
            for token in self._merge(held):
                end = done + len(self._bytes_of[token])
                if end > len(held) - self.lookahead:
                    break
                done = end
                yield token
            held = held[done:]
        yield from self._merge(held)

    def _piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        if len(data) <= 64:
            ids = tuple(self._merge(data))
            if len(self._cache) >= self._cache_size:
                self._cache.clear()
            self._cache[piece] = ids
            return ids
        return tuple(self.stream(data[i : i + 256] for i in range(0, len(data), 256)))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the strings of special tokens become these tokens."""
        ids: list[int] = []
        known, extend = self._cache, ids.extend
        for part in self._splitter.split(text) if self._splitter else (text,):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for piece in PIECES.findall(part):
                extend(known.get(piece) or self._piece(piece))
        return ids

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text in portions as ids arrive.

        A character whose bytes are split over tokens waits for its last
        byte; bytes that form no character become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            yield machine.decode(self._bytes_of[i])
        yield machine.decode(b"", final=True)

    def round_trip(self, text: str, portion: int = 4096) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids in decimal joined by commas, SHA-256 of the decoded text."""
        ids = self.encode(text)
        id_hash, text_hash = hashlib.sha256(), hashlib.sha256()
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), portion):
            part = ids[at : at + portion]
            id_hash.update(("," if at else "").encode() + ",".join(map(self._text_of_id.__getitem__, part)).encode())
            text_hash.update(machine.decode(b"".join(map(self._bytes_of.__getitem__, part))).encode())
        text_hash.update(machine.decode(b"", final=True).encode())
        return len(ids), id_hash.hexdigest(), text_hash.hexdigest()


def read_definition(path: str) -> str:
    """The JSON text of a tokenizer file, read where the job starts and sent to the executors with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(text: Column, definition: str) -> Column:
    """The ids of each whole text; NULL counts as empty."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = BytePairCodec(definition)
        for texts in batches:
            yield pd.Series([codec.encode(t or "") for t in texts])

    return encode(text)


def text_of_ids(ids: Column, definition: str) -> Column:
    """The text of each id sequence; NULL counts as empty."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = BytePairCodec(definition)
        for rows in batches:
            yield pd.Series(["".join(codec.decode(row)) if row is not None else "" for row in rows])

    return decode(ids)


def round_trip_digests(documents: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: every text encoded and decoded again.

    Shows that a vocabulary restores a corpus, and lets two runs be compared,
    without storing the ids. A NULL text counts as empty.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec(definition)
        for texts in batches:
            yield pd.DataFrame([codec.round_trip(t or "") for t in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("digest")).select("doc_id", "digest.*")
