"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products inside them, one vector kept per group.

Vectors are only compared inside a cell. A vector lives in the cell of its
nearest centre and is shown as a guest to every cell whose border it is close
to, so that a near copy just across a border is still met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.components import connected_components
from tracelens.llm.forest import Forest
from tracelens.llm.sampling import bounded_sample
from tracelens.session import settle


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means on unit vectors; an empty cell keeps its last centre."""
    random = np.random.default_rng(5)
    centres = sample[random.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
    return centres


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    border: float = 4.0,
    max_cells: int = 16_384,
    flat_cells: int = 1024,
    sample_per_cell: int = 32,
    block_rows: int = 4096,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``(vec_id, embedding, label)``.

    Vectors link if their labels are equal and not NULL and their cosine, in
    double precision, is at least ``threshold``. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest vec_id reachable,
    and ``kept`` marks that one. Vectors that are NULL, empty, zero or hold
    NULL or non-finite components link with nothing; vectors of different
    length never link. Repeated rows are vectors of their own.

    * Equal vectors of a label are collapsed first and count through their
      number, so a large group of copies costs one entry.
    * The number of cells grows with the square root of the vectors up to
      ``max_cells`` (reached at 4 billion); centres are fitted on a sample of
      ``sample_per_cell`` rows a cell, and every vector is assigned. Over
      ``flat_cells`` they are fitted in two levels (see ``_centres``).
    * ``border`` is how far across a border guests are shown, in standard
      deviations of the displacement that a near copy has along one random
      direction. The square root of the vectors' length gives every pair.
    * A cell of more than ``block_rows`` rows is cut into blocks, and each pair
      of blocks is one task's work, so no task holds a whole hot cell.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    copies = (
        rows.where(F.col("embedding").isNotNull())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    distinct = settle(copies)
    count = distinct.count()
    cells = int(max(1, min(max_cells, np.sqrt(count) / 4)))
    placed = settle(_place(distinct, threshold, border, cells, flat_cells, sample_per_cell))
    links = settle(_links(placed, threshold, block_rows))
    direct = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    component = connected_components(links.where(F.col("root") != F.col("node")), "node", "root").withColumnRenamed("node", "at")
    named = (
        distinct.join(direct, "node", "left")
        .join(component, F.col("node") == F.col("at"), "left")
        .select("label", "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"),
    )


def _centres(vectors: DataFrame, total: int, cells: int, flat_cells: int, sample_per_cell: int) -> np.ndarray:
    """Centres of the cells of ``total`` vectors of one length.

    Many cells are fitted in two levels: a few wide ones first, then those
    inside each wide one, from a sample of its own and as a task of its own.
    """
    wide = cells if cells <= flat_cells else int(np.ceil(np.sqrt(cells)))
    sample = bounded_sample(vectors, ["node"], wide * sample_per_cell, total).select("embedding").collect()
    centres = fit_centres(_unit(np.array([row["embedding"] for row in sample])), wide)
    if wide == cells:
        return centres

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=(_unit(np.stack(batch["embedding"])) @ centres.T).argmax(axis=1))

    def refine(inside: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"centre": list(fit_centres(_unit(np.stack(inside["embedding"])), -(-cells // wide)))})

    share = min(1.0, cells * sample_per_cell / 4 / total)
    sample = vectors.where(F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int(share * (1 << 40))).select("embedding")
    refined = sample.mapInPandas(nearest, "embedding array<double>, cell int").groupBy("cell").applyInPandas(refine, "centre array<double>")
    return np.array([row["centre"] for row in refined.collect()])


def _place(distinct: DataFrame, threshold: float, border: float, cells: int, flat_cells: int, sample_per_cell: int) -> DataFrame:
    """Every vector in its home cell and, as a guest, in the cells whose border is near.

    Cells are fitted to the most common vector length; vectors of any other
    length share one cell per length.
    """
    common = distinct.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n, total = (common["n"], common["count"]) if common else (1, 0)
    centres = _centres(distinct.where(F.size("embedding") == n), total, cells, flat_cells, sample_per_cell) if total else np.ones((1, n))
    reach = min(border / np.sqrt(n), 1.0) * np.sqrt(max(0.0, 2 - 2 * threshold))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["embedding"].map(len)
            other = batch[sizes != n]
            yield other.assign(cell=-sizes[sizes != n], home=True)
            usual = batch[sizes == n]
            for start in range(0, len(usual), 1024):
                part = usual.iloc[start : start + 1024]
                near = _unit(np.stack(part["embedding"])) @ centres.T
                home = near.argmax(axis=1)
                homes, number = np.unique(home, return_inverse=True)
                between = np.sqrt(np.maximum(0.0, 2 - 2 * centres[homes] @ centres.T))[number]
                row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * between)
                yield part.iloc[row].assign(cell=cell, home=cell == home[row])

    label = distinct.schema["label"].dataType.simpleString()
    fields = f"node long, label {label}, embedding array<double>, copies long, cell int, home boolean"
    return distinct.select("node", "label", "embedding", "copies").mapInPandas(assign, fields)


def _links(placed: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """``(node, linked, root)``: rows each vector links to in one pair of blocks, and the first node of its group there."""
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    placed = placed.join(blocks, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    keys, values = ["label", "cell", "row", "column"], ["node", "embedding", "copies", "asks"]
    residents = placed.where("home").select("*", F.col("block").alias("row"), every.alias("column"), F.lit(True).alias("asks"))
    shown = placed.select("*", every.alias("row"), F.col("block").alias("column"), F.lit(False).alias("asks"))
    tiles = residents.select(keys + values).unionByName(shown.select(keys + values))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        nodes, number = np.unique(tile["node"].to_numpy(), return_inverse=True)
        asks = tile["asks"].to_numpy()
        linked, forest = np.zeros(len(nodes), np.int64), Forest(len(nodes))
        if asks.any():
            vectors, copies = _unit(np.stack(tile["embedding"])), tile["copies"].to_numpy()[~asks]
            left, right, matrix = number[asks], number[~asks], vectors[~asks].T
            for start in range(0, len(left), 256):
                own = left[start : start + 256]
                near = (vectors[asks][start : start + 256] @ matrix >= threshold) & (own[:, None] != right)
                linked[own] += near @ copies
                a, b = np.nonzero(near)
                forest.link(own[a], right[b])
        used = (linked > 0) | (forest.root != np.arange(len(nodes)))
        return pd.DataFrame({"node": nodes[used], "linked": linked[used], "root": nodes[forest.root[used]]})

    return tiles.groupBy(keys).applyInPandas(compare, "node long, linked long, root long")
