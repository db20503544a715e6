"""Finds passages of benchmark items in training documents.

Every run of ``window`` words of an item is a phrase, and so is an item with
fewer words. A task indexes its documents shard by shard (see ``fm_index``)
and searches all phrases in each shard; overlapping occurrences merge into
spans of words to remove. Words that no phrase uses only break the sequence,
and stretches too short for any phrase are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.fm_index import PhraseIndex
from tracelens.llm.wordlists import WordSplitter, text_bytes
from tracelens.session import settle

_SPANS = "array<struct<first:long,last:long>>"


class Phrases:
    """The distinct phrases of some benchmark items, as numbered words, and the items that hold each."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items if name is not None})
        numbers = {name: i for i, name in enumerate(self.names)}
        phrases, owners = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        for name, text in items:
            words = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text.split()])[::-1]
            if len(words) < window:
                words = np.pad(words, (0, window - len(words)))
            phrases.append(np.lib.stride_tricks.sliding_window_view(words, window))
            owners.append(np.full(len(phrases[-1]), numbers.get(name, -1)))
        self.phrases, which = np.unique(np.concatenate(phrases), axis=0, return_inverse=True)
        self.lengths = (self.phrases > 0).sum(axis=1)
        pairs = np.unique(np.column_stack([which.ravel(), np.concatenate(owners)]), axis=0)
        pairs = pairs[pairs[:, 1] >= 0]
        self.owners = pairs[:, 1]
        self.owned = np.searchsorted(pairs[:, 0], np.arange(len(self.phrases) + 1))

    def occurrences(self, words: np.ndarray, shard_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(phrase number, position)`` of all occurrences in numbered words, 0 being any other word."""
        if not len(self.phrases):
            return
        known = np.concatenate([[False], words > 0, [False]])
        starts, ends = np.flatnonzero(~known[:-1] & known[1:]), np.flatnonzero(known[:-1] & ~known[1:])
        long_enough = ends - starts >= self.lengths.min()
        starts, lengths = starts[long_enough], (ends - starts)[long_enough] + 1
        # The stretches one after the other, each followed by a break.
        where = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        kept = np.append(words, 0)[where]
        for start in range(0, len(kept), shard_words):
            shard = np.append(kept[start : start + shard_words + self.phrases.shape[1]], 0)
            phrase, position = PhraseIndex(shard, len(self.vocabulary) + 1).search(self.phrases)
            yield phrase, where[start + position]

    def items_of(self, phrase: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct ``(document, item number)`` for phrases found in documents."""
        found = np.unique(np.column_stack([document, phrase]), axis=0)
        times = self.owned[found[:, 1] + 1] - self.owned[found[:, 1]]
        entry = np.arange(times.sum()) + np.repeat(self.owned[found[:, 1]] - np.cumsum(times) + times, times)
        pairs = np.unique(np.column_stack([np.repeat(found[:, 0], times), self.owners[entry]]), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _item_pieces(window: int, piece_words: int = 5_000):
    """Items as ``(item_id, words)`` in pieces that share ``window - 1`` words, so that none is long and no phrase is lost."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(digits=True)
        for batch in batches:
            names, found = [], []
            for name, text in zip(batch.column("item_id").to_pylist(), text_bytes(batch.column("text"))):
                held, shared = [], 0
                for words in split(text):
                    held += words
                    while len(held) > piece_words + window:
                        names.append(name)
                        found.append(b" ".join(held[:piece_words]))
                        held, shared = held[piece_words - window + 1 :], window - 1
                if len(held) > shared:
                    names.append(name)
                    found.append(b" ".join(held))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.binary())], ["item_id", "words"])

    return pieces


def _search(phrases: Phrases, keep_text: bool, shard_words: int):
    """Adds the occurrences of ``phrases`` to the spans and items of documents."""
    split = WordSplitter(digits=True)

    def located(ids: pa.Array, texts: pa.Array, words: list[np.ndarray], spans: list, items: list) -> pa.RecordBatch:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # One break ends each document.
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        flat = np.zeros(starts[-1], np.int32)
        for start, some in zip(starts, words):
            flat[start : start + len(some)] = some
        change = np.zeros(len(flat) + 1, np.int32)
        for i, known in enumerate(spans):
            for span in known or ():
                change[starts[i] + span["first"]] += 1
                change[starts[i] + span["last"] + 1] -= 1
        holders, held = [], []
        for phrase, position in phrases.occurrences(flat, shard_words):
            np.add.at(change, position, 1)
            np.add.at(change, position + phrases.lengths[phrase], -1)
            document, item = phrases.items_of(phrase, np.searchsorted(starts, position, "right") - 1)
            holders.append(document)
            held.append(item)
        names = {i: set(known) for i, known in enumerate(items) if known}
        for document, item in zip(np.concatenate([*holders, []]).astype(int).tolist(), np.concatenate([*held, []]).astype(int).tolist()):
            names.setdefault(document, set()).add(phrases.names[item])
        hit = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
        first, last = np.flatnonzero(hit > 0), np.flatnonzero(hit < 0) - 1
        document = np.searchsorted(starts, first, "right") - 1
        merged = pa.StructArray.from_arrays([pa.array(first - starts[document]), pa.array(last - starts[document])], ["first", "last"])
        columns = {
            "doc_id": ids,
            "text": texts if keep_text else pa.nulls(len(ids), pa.string()),
            "n_words": pa.array(sizes),
            "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(document, np.arange(len(ids) + 1)).astype(np.int32)), merged),
            "items": pa.array([sorted(names.get(i, ())) for i in range(len(ids))], pa.list_(pa.string())),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = phrases.vocabulary.get
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            words, size, start = [], 0, 0
            for i, text in enumerate(text_bytes(texts), 1):
                pieces = [np.fromiter((number(w, 0) for w in some), np.int32, len(some)) for some in split(text)]
                words.append(np.concatenate([np.empty(0, np.int32), *pieces]))
                size += len(words[-1])
                if size > shard_words or i == len(ids):
                    yield located(ids[start:i], texts[start:i], words, spans[start:i], items[start:i])
                    words, size, start = [], 0, i

    return search


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10, shard_words: int = 1_000_000, block_bytes: int = 4 << 20) -> DataFrame:
    """What every document shares with the benchmark: ``doc_id, n_words, spans, items``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; further columns are ignored. Words are runs of ASCII letters,
    digits and characters beyond ASCII, A-Z as a-z. ``spans`` are the first and
    last word (from 0) of each passage to remove, ``items`` the sorted ids (as
    strings) of the items with a phrase in the document. NULL and wordless
    texts have no words and no phrases. Items without an id mark words but are
    not listed; rows that share an id are one item. Every row of ``documents``
    gives one row.

    The phrases go to the tasks in blocks of about ``block_bytes`` of item
    text. Most benchmarks are one block; each further one takes another pass
    over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    pieces = settle(items.mapInArrow(_item_pieces(window), "item_id string, words binary"))
    size = pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = documents.select("doc_id", "text", F.lit(None).cast(_SPANS).alias("spans"), F.lit(None).cast("array<string>").alias("items"))
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text string, n_words long, spans {_SPANS}, items array<string>"
    for block in range(blocks):
        rows = pieces.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect()
        phrases, more = Phrases([(r["item_id"], bytes(r["words"])) for r in rows], window), block + 1 < blocks
        found = found.select("doc_id", "text", "spans", "items").mapInArrow(_search(phrases, more, shard_words), schema)
        found = settle(found) if more else found
    return found.drop("text")
