"""How far the sources of a language differ in the words they use.

A term's weight in a group of documents is its smoothed share among the terms
the language keeps. Two groups are compared by the sum of ``(p - q)^2 / (p + q)``
over all kept terms, in whole numbers, so the result is exact and does not
depend on the order of the work.

Most terms are missing from most groups. Comparing all groups term by term
would therefore mostly add up the same few numbers, and pairing the postings
of every term would send the square of their number through a shuffle. Here
the terms are cut into blocks by hash. Inside a block every group in turn
scatters its terms through the term-major index into one dense accumulator
with a place for each peer. The accumulator starts from what the sum would be
if no term occurred in both groups; the scattered entries correct that where
one does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.wordlists import WordSplitter, text_bytes
from tracelens.session import settle

SCALE = 1_000_000_000
_COUNTS = "lang string, source string, term string, n long, docs long"
_FOUND = "lang string, source string, part string, item string, value long"


class _Tally:
    """Counts of terms per group for one task; ``drain`` empties it once its vocabulary is large."""

    def __init__(self, merge_words: int = 2_000_000, most_terms: int = 1_000_000):
        self._merge_words, self._most_terms = merge_words, most_terms
        self._reset()

    def _reset(self) -> None:
        self._groups: dict[tuple[str, str], int] = {}
        self._terms: dict[bytes, int] = {}
        self._fresh: list[tuple[np.ndarray, np.ndarray]] = []
        self._fresh_words = 0
        self._sums = tuple(np.empty(0, np.int64) for _ in range(3))

    def add(self, group: tuple[str, str], pieces: Iterator[list[bytes]]) -> None:
        """Count the words of one document."""
        number = self._groups.setdefault(group, len(self._groups))
        terms, seen = self._terms, []
        for words in pieces:
            ids = np.fromiter((terms.setdefault(word, len(terms)) for word in words), np.int64, len(words))
            seen.append(np.unique(ids, return_counts=True))
        if len(seen) > 1:
            ids, place = np.unique(np.concatenate([ids for ids, _ in seen]), return_inverse=True)
            counts = np.zeros(len(ids), np.int64)
            np.add.at(counts, place, np.concatenate([counts for _, counts in seen]))
            seen = [(ids, counts)]
        for ids, counts in seen:
            self._fresh.append((ids + (number << 40), counts))
            self._fresh_words += len(ids)
        if self._fresh_words > self._merge_words:
            self._merge()

    def _merge(self) -> None:
        keys, counts, docs = self._sums
        fresh = np.concatenate([np.empty(0, np.int64), *[ids for ids, _ in self._fresh]])
        every, place = np.unique(np.concatenate([keys, fresh]), return_inverse=True)
        sums = np.zeros((2, len(every)), np.int64)
        np.add.at(sums[0], place, np.concatenate([counts, *[n for _, n in self._fresh]]))
        np.add.at(sums[1], place, np.concatenate([docs, np.ones(len(fresh), np.int64)]))
        self._sums, self._fresh, self._fresh_words = (every, *sums), [], 0

    def drain(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """All counts so far, if the table has grown large or this is the end."""
        if not last and len(self._terms) < self._most_terms:
            return
        self._merge()
        langs, sources = (pa.array([group[i] for group in self._groups], pa.string()) for i in (0, 1))
        terms = pa.array(list(self._terms), pa.binary()).cast(pa.string())
        for start in range(0, len(self._sums[0]), 100_000):
            keys, counts, docs = (column[start : start + 100_000] for column in self._sums)
            group, term = pa.array(keys >> 40), pa.array(keys & ((1 << 40) - 1))
            columns = [langs.take(group), sources.take(group), terms.take(term), pa.array(counts), pa.array(docs)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        self._reset()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split, tally = WordSplitter(digits=False), _Tally()
    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for group, text in zip(groups, text_bytes(batch.column("text"))):
            tally.add(group, split(text))
            yield from tally.drain()
    yield from tally.drain(last=True)


def _shares(counts: np.ndarray, smoothed: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 2) / smoothed)``, by long division three digits at a time, which fits 64 bits."""
    shares, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, smoothed)
        shares = shares * 1000 + digits
    return shares + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _Block:
    """The index of one block of a language's terms over all its sources.

    ``group``, ``term`` and ``counts`` are the postings; ``totals`` has the
    number of kept-term occurrences of every source and ``kept`` the number of
    kept terms in the whole language.
    """

    def __init__(self, group: np.ndarray, term: np.ndarray, counts: np.ndarray, totals: np.ndarray, kept: int):
        by_term = np.lexsort((group, term))
        self.group, self.term, self.counts = group[by_term], term[by_term], counts[by_term]
        smoothed = totals + 2 * kept
        self.share = _shares(self.counts, smoothed[self.group])
        self.absent = _shares(np.zeros_like(totals), smoothed)
        self.terms = int(self.term[-1]) + 1 if len(self.term) else 0
        self.starts = np.searchsorted(self.term, np.arange(self.terms + 1))
        self.by_group = np.argsort(self.group, kind="stable")
        self.bounds = np.searchsorted(self.group[self.by_group], np.arange(len(totals) + 1))
        self.all_share = _shares(np.add.reduceat(self.counts, self.starts[:-1]), totals.sum() + 2 * kept) if self.terms else None

    def distances(self, row: int) -> np.ndarray:
        """The distance of one source to every source over the terms of this block."""
        mine = self.by_group[self.bounds[row] : self.bounds[row + 1]]
        share, absent = self.share[mine], self.absent[row]
        neither = _distance(absent, self.absent)
        found = (self.terms - len(mine)) * neither
        # Terms of this source against peers that lack them: equal shares are taken once.
        values, times = np.unique(share, return_counts=True)
        for value, n in zip(values, times):
            found += n * _distance(value, self.absent)
        # Terms of the peers that this source lacks.
        np.add.at(found, self.group, _distance(absent, self.share) - neither[self.group])
        # Both corrections counted a term that the two have in common, so those entries are replaced.
        lengths = (self.starts[1:] - self.starts[:-1])[self.term[mine]]
        ends = np.cumsum(lengths)
        entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[self.term[mine]] - ends + lengths, lengths)
        peer, p, q = self.group[entry], np.repeat(share, lengths), self.share[entry]
        np.add.at(found, peer, _distance(p, q) - _distance(p, self.absent[peer]) - _distance(absent, q) + neither[peer])
        return found

    def typical(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Postings of the ``most`` terms by which each source exceeds its language furthest, and their values."""
        if not self.terms:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        usual = self.all_share[self.term]
        above = np.flatnonzero(self.share > usual)
        value = _distance(self.share[above], usual[above])
        order = np.lexsort((self.term[above], -value, self.group[above]))
        group = self.group[above][order]
        first = np.searchsorted(group, group)
        chosen = order[np.arange(len(order)) - first < most]
        return above[chosen], value[chosen]


def source_divergence(documents: DataFrame, least_docs: int = 10, most_terms: int = 10, block_rows: int = 400_000) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source within every language.

    ``part`` is ``pair`` for the distance to each other source of the language
    and ``term`` for the ``most_terms`` terms that set the source apart from
    its language. Terms are runs of letters (A-Z as a-z; every character
    beyond ASCII is one); a language keeps those found in at least
    ``least_docs`` of its documents. Ranks go from the largest value, ties by
    item. NULL in ``lang``, ``source`` or ``text`` counts as empty. A source
    without terms, or a language that keeps none, still has its pairs. Every
    row is a document, repeated ones too; further columns are ignored.

    Occurrences are counted in each task before the shuffle, so a source with
    most of the documents costs one row per task and term. Blocks hold about
    ``block_rows`` term and source pairs.
    """
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    term = Window.partitionBy("lang", "term")
    counted = (
        texts.mapInArrow(_count_terms, _COUNTS)
        .repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("docs", F.sum("docs").over(term))
        .where(F.col("docs") >= least_docs)
        .withColumn("leads", (F.col("source") == F.min("source").over(term)).cast("long"))
    )
    counted = settle(counted.select("lang", "source", "term", "n", "leads"))
    sums = settle(counted.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("leads").alias("kept"), F.count(F.lit(1)).alias("rows")))
    largest = sums.groupBy("lang").agg(F.sum("rows").alias("rows")).agg(F.max("rows")).first()[0] or 0
    blocks = -(-largest // block_rows) or 1

    language = Window.partitionBy("lang")
    peers = (
        texts.select("lang", "source")
        .distinct()
        .join(sums, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce(F.sum("kept").over(language), F.lit(0)).alias("kept"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    postings = counted.select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))

    def compare(postings: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
        peers = peers.sort_values("source", ignore_index=True)
        sources, lang = peers["source"].to_numpy(), peers["lang"].iloc[0]
        group = pd.Index(sources).get_indexer(postings["source"])
        numbers, terms = pd.factorize(postings["term"], sort=True)
        block = _Block(group, numbers, postings["n"].to_numpy(), peers["total"].to_numpy(), int(peers["kept"].iloc[0]))
        others = np.arange(len(sources))
        found = [pd.DataFrame({"source": sources[i], "part": "pair", "item": sources, "value": block.distances(i)})[others != i] for i in others]
        at, value = block.typical(most_terms)
        terms = np.asarray(terms, object)[block.term[at]]
        found.append(pd.DataFrame({"source": sources[block.group[at]], "part": "term", "item": terms, "value": value}))
        return pd.concat(found).assign(lang=lang)[["lang", "source", "part", "item", "value"]]

    found = postings.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block")).applyInPandas(compare, _FOUND)
    found = settle(found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = found.where("part = 'pair'").withColumn("rank", F.row_number().over(order))
    return ranked.unionByName(found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms))
