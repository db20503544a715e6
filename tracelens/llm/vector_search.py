"""Exact top-k search by inner product, with MaxScore pruning.

Vectors become integer weights of one term per component, stored term by
term. For a query, each term can add at most a known bound to any score of a
block. Terms are split by these bounds: the essential ones are summed for
every row of the block, the others are only looked up for rows that can still
reach the current k-th best score, and dropped rows are never completed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ImpactBlock:
    """Term-major weights of a block of rows, with the range of every term's weights."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.terms = ids[order], np.ascontiguousarray(weights[order].T)
        self.low, self.high = self.terms.min(axis=1), self.terms.max(axis=1)

    def top(self, query_id: int, query: np.ndarray, k: int, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's; ties go to the smaller id."""
        bound = np.maximum(query * self.low, query * self.high)
        spread = bound - np.minimum(query * self.low, query * self.high)
        order = np.argsort(-spread, kind="stable")
        rest = np.concatenate([np.cumsum(bound[order][::-1])[::-1], [0]])
        rows = np.flatnonzero(self.ids != query_id)
        # Essential terms carry two thirds of what can tell scores apart.
        known = np.cumsum(spread[order])
        essential = int(np.searchsorted(known, known[-1] * 2 / 3)) + 1
        used = order[:essential]
        partial = (query[used] @ self.terms[used])[rows]
        floor = -np.inf
        if len(rows) > k:
            # Completing the rows that lead so far gives the score to beat.
            lead = rows[np.argpartition(-partial, k - 1)[:k]]
            floor = (query @ self.terms[:, lead]).min()
        while essential < len(order):
            alive = partial + rest[essential] >= floor
            rows, partial = rows[alive], partial[alive]
            used = order[essential : essential + step]
            partial = partial + query[used] @ self.terms[np.ix_(used, rows)]
            essential += step
        best = np.lexsort((self.ids[rows], -partial))[:k]
        return self.ids[rows[best]], partial[best]


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: float = 256.0,
    query_block: int = 8192,
    row_block: int = 32_768,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` rows of highest integer inner product.

    Components become ``floor(scale * x)``. Queries are the rows of
    ``(vec_id, embedding)`` for which ``is_query`` holds; every row is a
    candidate, except those with the query's own vec_id. Ties go to the
    smaller vec_id. Vectors that are NULL, empty or hold NULL or non-finite
    components, and rows without vec_id, take no part; vectors of another
    length than the query's are no candidates for it. Repeated rows are
    candidates of their own, but ask once.

    Queries and rows are dealt into blocks and each pair of blocks is one
    task's work, so memory stays the same as the tables grow. The best rows of
    all blocks are merged per query.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).select(
        "vec_id", weights.alias("weights"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.size("embedding").alias("terms")
    )
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    workers = vectors.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-counts["rows"] // row_block), min(workers, counts["rows"] // 2048), 1)
    query_blocks = max(-(-counts["queries"] // query_block), 1)

    def deal(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("terms", deal(row_blocks, 1).alias("row_block"), each(query_blocks).alias("query_block"), F.lit(False).alias("asks"), "vec_id", "weights")
    asked = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("terms", "weights", "asks")).alias("query")).select("vec_id", "query.*")
    queries = asked.select("terms", each(row_blocks).alias("row_block"), deal(query_blocks, 2).alias("query_block"), "asks", "vec_id", "weights")

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        asks, out = tile["asks"].to_numpy(), []
        if asks.any() and not asks.all():
            ids, matrix = tile["vec_id"].to_numpy(), np.stack(tile["weights"])
            block = ImpactBlock(ids[~asks], matrix[~asks])
            for query_id, query in zip(ids[asks], matrix[asks]):
                found, scores = block.top(query_id, query, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (
        candidates.unionByName(queries)
        .groupBy("terms", "row_block", "query_block")
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
