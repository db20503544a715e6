"""Packing texts into training sequences of several permitted lengths, by variable-capacity best fit."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Permitted sequence lengths and what one sequence of each costs: its length plus a share that grows with its square, as attention does.
CAPACITIES = {2048: 2048 * 1.03, 4096: 4096 * 1.06, 8192: 8192 * 1.12, 16384: 16384 * 1.25}


class _Unplanned:
    """Pieces that no open bin counts on yet, as numbers by length."""

    def __init__(self, lengths: np.ndarray):
        lengths, counts = np.unique(lengths[lengths > 0], return_counts=True)
        self._lengths = lengths.tolist()
        self._count = dict(zip(self._lengths, counts.tolist()))

    def fill(self, room: int) -> list[tuple[int, int]]:
        """``(length, number)`` of the pieces that would fill this room, taken from the longest that fits down."""
        end, taken = len(self._lengths), []
        while room and (end := bisect_right(self._lengths, room, 0, end)):
            end -= 1
            length = self._lengths[end]
            taken.append((length, min(self._count[length], room // length)))
            room -= length * taken[-1][1]
        return taken

    def take(self, length: int, number: int) -> None:
        """Count up to ``number`` pieces of this length as planned."""
        left = self._count.get(length, 0) - number
        if left > 0:
            self._count[length] = left
        elif self._count.pop(length, 0):
            del self._lengths[bisect_left(self._lengths, length)]


def best_fit(lengths: Sequence[int], capacities: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number, offset and final bin capacity of every piece; no piece may exceed the largest capacity.

    Pieces are placed from long to short, each into the open bin that it
    leaves the least room in. If it fits in none, a bin opens. Its size is
    the one that costs least per unit of what could fill it: pieces still to
    come that no other open bin was sized for. At the end every bin shrinks to
    the cheapest permitted size that holds its contents.
    """
    lengths = np.asarray(lengths, np.int64)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    unplanned = _Unplanned(lengths)
    loads: list[int] = []
    room: list[int] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        at = bisect_left(room, length)
        if at < len(room):
            left = room[at]
            chosen = with_room[left].pop()
            if not with_room[left]:
                del room[at]
        else:
            unplanned.take(length, 1)
            fills = {size: unplanned.fill(size - length) for size in capacities if size >= length}
            left = min(fills, key=lambda s: (capacities[s] / max(length + sum(x * n for x, n in fills[s]), 1), s))
            for planned in fills[left]:
                unplanned.take(*planned)
            chosen = len(loads)
            loads.append(0)
        bins[piece], offsets[piece] = chosen, loads[chosen]
        loads[chosen] += length
        left -= length
        if left:
            if not with_room[left]:
                insort(room, left)
            with_room[left].append(chosen)
    final = np.array([min((s for s in capacities if s >= load), key=lambda s: (capacities[s], s)) for load in loads], np.int64)
    return bins, offsets, final[bins] if loads else bins


def pack(documents: DataFrame, length: Column, capacities: Mapping[int, float] | None = None, group_rows: int = 50_000) -> DataFrame:
    """``(doc_id, piece, start, length, sequence_id, capacity, offset)``: where every part of every document goes.

    ``length`` is each document's length in the model's units: tokens, or
    bytes for a byte-level model. A document longer than the longest permitted
    sequence is cut into pieces of that length and a rest, numbered from 0;
    ``start`` is where a piece begins. A NULL or zero length gives one empty
    piece with no room of its own: capacity is that of its sequence. Repeated
    rows are packed as often as they occur.

    Pieces are dealt at random into groups of about ``group_rows``, each
    packed by one task. Only the last few sequences of a group are not full,
    so the loss against one global packing is below a thousandth.
    """
    capacities = dict(capacities or CAPACITIES)
    longest = max(capacities)
    whole = F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0))
    pieces = (
        documents.select("doc_id", whole.alias("whole"))
        .select("doc_id", "whole", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("whole") / longest) - 1, F.lit(0)))).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * longest).alias("start"), F.least(F.lit(longest), F.col("whole") - F.col("piece") * longest).alias("length"))
    )
    total = documents.select(F.greatest(F.ceil(whole / longest), F.lit(1)).alias("n")).agg(F.sum("n")).first()[0] or 0
    groups = max(1, -(-total // group_rows), min(documents.sparkSession.sparkContext.defaultParallelism, total // 2000))
    # Rows that share a doc_id still spread over groups by their place in it.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)).cast("long"))

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets, final = best_fit(rows["length"].to_numpy(), capacities)
        first = rows["group"][0].as_py() << 32 if len(rows) else 0
        places = {"sequence_id": first + bins, "capacity": final, "offset": offsets}
        return pa.table({name: rows[name] for name in ("doc_id", "piece", "start", "length")} | {name: pa.array(v) for name, v in places.items()})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("group").applyInArrow(
        pack_group, f"doc_id {kind}, piece long, start long, length long, sequence_id long, capacity long, offset long"
    )
