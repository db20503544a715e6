"""SimHash near-duplicates: fingerprints, and links between them found through a Gray-order hierarchical index.

A fingerprint has 64 bits; a bit is 1 if it is set in over half the hashes of
the text's word shingles. Texts whose fingerprints differ in few bits are near
copies.

The search for such fingerprints runs in cells. Two fingerprints that differ
in at most d bits agree on at least one of d + 1 disjoint sets of bits, so
each fingerprint goes to d + 1 cells, named by its bits in one set each. A
cell that is still too large is split in the same way over its remaining bits,
until every cell fits into one task; no pair is lost. Inside a cell the
fingerprints are sorted by Gray rank, where neighbours share long bit
patterns. Runs of neighbours become leaves, runs of leaves become upper nodes,
and each node keeps only the bits that all below it agree on and no node above
it has. A search adds up the differences on its way down and drops a whole
group as soon as they exceed d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.functions.components import connected_components
from tracelens.llm.forest import Forest
from tracelens.session import settle

BITS = 64
FANOUT = 32
_SHIFTS = np.arange(BITS, dtype=np.uint64)


def fingerprint_of(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 if it has no words.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case; a text of fewer than ``shingle`` words is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), (ends[size - 1 :] - 1).tolist())], np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += part.sum(axis=0, dtype=np.int64)
    value = np.bitwise_or.reduce(np.where(set_bits * 2 > len(hashes), np.uint64(1) << _SHIFTS, np.uint64(0)))
    return int(value.astype(np.int64))


def simhash(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint of a text column as a long (see ``fingerprint_of``)."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle, seed) for t in texts], dtype="int64")

    return fingerprints(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray sequence."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Hierarchical index over distinct fingerprints.

    ``levels[0]`` are the leaves (single fingerprints); a node on level k
    covers ``FANOUT`` nodes of level k - 1. Each node is a pattern and a mask
    of the bits it decides: those shared by everything below it, without those
    that a node above already decides.
    """

    def __init__(self, fingerprints: np.ndarray):
        self.order = np.argsort(gray_rank(fingerprints), kind="stable")
        shared = [(fingerprints[self.order], np.full(len(fingerprints), ~np.uint64(0)))]
        while len(shared[-1][0]) > FANOUT:
            patterns, masks = shared[-1]
            cuts = np.arange(0, len(patterns), FANOUT)
            agreed = ~(np.bitwise_or.reduceat(patterns, cuts) ^ np.bitwise_and.reduceat(patterns, cuts))
            shared.append((patterns[cuts], agreed & np.bitwise_and.reduceat(masks, cuts)))
        self.levels = []
        for k, (patterns, masks) in enumerate(shared):
            above = np.repeat(shared[k + 1][1], FANOUT)[: len(masks)] if k + 1 < len(shared) else np.uint64(0)
            self.levels.append((patterns, masks & ~above))

    def within(self, query: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of the query, number of the fingerprint) at most ``distance`` bits apart."""
        patterns, masks = self.levels[-1]
        who = np.repeat(np.arange(len(query)), len(patterns))
        node = np.tile(np.arange(len(patterns)), len(query))
        differences = np.zeros(len(who), np.uint8)
        for k in range(len(self.levels) - 1, -1, -1):
            patterns, masks = self.levels[k]
            differences = differences + np.bitwise_count((query[who] ^ patterns[node]) & masks[node])
            near = differences <= distance
            who, node, differences = who[near], node[near], differences[near]
            if k:
                below = len(self.levels[k - 1][0])
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < below
                who, differences = np.repeat(who, FANOUT)[inside], np.repeat(differences, FANOUT)[inside]
                node = node[inside]
        return who, self.order[node]


def _groups(fingerprints: np.ndarray, distance: int, block: int = 128) -> np.ndarray:
    """For each fingerprint of a cell the first one it reaches over links; links are used block by block, never kept."""
    index, forest = GrayIndex(fingerprints), Forest(len(fingerprints))
    for start in range(0, len(fingerprints), block):
        query, other = index.within(fingerprints[start : start + block], distance)
        forest.link(query + start, other)
    return forest.root


def _parts(mask: int, parts: int, width: int) -> list[int]:
    """``parts`` disjoint sets of up to ``width`` bits outside ``mask``, as masks that include it."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    width = max(1, min(width, len(free) // parts))
    return [mask | sum(1 << b for b in free[i * width : (i + 1) * width]) for i in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _cells(distinct: DataFrame, distance: int, cell_rows: int) -> DataFrame:
    """``(fingerprint, mask, bits)``: each fingerprint in the cells it must be searched in."""

    def split(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
        options = F.create_map(
            *[x for mask, below in masks.items() for x in (F.lit(_signed(mask)), F.array(*[F.lit(_signed(m)) for m in below]))]
        )
        return rows.select("fingerprint", F.explode(options[F.col("mask")]).alias("mask")).withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    rows = distinct.count()
    width = max(2, min(BITS // (distance + 1), int(np.ceil(np.log2(max(rows, 1) / 1000 + 1)))))
    masks = {0: _parts(0, distance + 1, width)}
    pending = split(distinct.withColumn("mask", F.lit(0).cast("long")), masks)
    done = None
    while True:
        sizes = pending.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("rows"))
        large = settle(sizes.where(F.col("rows") > cell_rows).select("mask", "bits"))
        if large.isEmpty():
            return pending if done is None else done.unionByName(pending)
        fits = pending.join(large, ["mask", "bits"], "left_anti").select("fingerprint", "mask", "bits")
        done = fits if done is None else done.unionByName(fits)
        crowded = [row["mask"] % (1 << BITS) for row in large.select("mask").distinct().collect()]
        masks = {m: _parts(m, distance + 1, BITS) for m in crowded}
        pending = settle(split(pending.join(large, ["mask", "bits"], "left_semi"), masks))


def fingerprint_links(distinct: DataFrame, distance: int, cell_rows: int = 32_768) -> DataFrame:
    """``(a, b)`` links that connect all fingerprints within ``distance`` bits of each other.

    The rows of ``distinct`` hold one ``fingerprint`` each, without repeats. A chain of links leads from any fingerprint
    to every one within the distance; the links are at most one per
    fingerprint and cell, not all pairs.
    """

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        fingerprints = np.sort(cell["fingerprint"].to_numpy())
        first = _groups(fingerprints.view(np.uint64), distance)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": fingerprints[linked], "b": fingerprints[first[linked]]})

    return _cells(distinct, distance, cell_rows).groupBy("mask", "bits").applyInPandas(search, "a long, b long")


def near_duplicate_components(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Adds ``group`` and ``component_id`` to ``(doc_id, fingerprint)`` rows, which may have more columns.

    Two rows are linked if their fingerprints differ in at most ``distance``
    bits. ``group`` is the smallest fingerprint reachable over links and
    ``component_id`` the smallest doc_id. Equal fingerprints are collapsed
    before the search, so thousands of copies cost one entry. Rows that share
    a doc_id are grouped each by its own fingerprint. Rows with a NULL doc_id
    take part but cannot name a component; a component of such rows alone has
    a NULL id. Existing columns with the names of the two new ones are replaced.
    """
    fingerprints = fingerprints.drop("group", "component_id")
    distinct = settle(fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    found = connected_components(fingerprint_links(distinct.select("fingerprint"), distance), "a", "b")
    grouped = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    named = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return fingerprints.join(grouped.drop("least").join(named, "group"), "fingerprint", "left")
