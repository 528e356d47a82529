"""Exact top-k search by reading sorted lists in order, without random access.

Every block of candidates keeps one list per component, sorted by value. All
queries of a block read the lists from the end that suits the sign of their own
component, step by step. What has been read, together with the value each list
has come to, bounds every candidate's score from below and above. A query stops
reading when no other candidate can reach its k best; only those that still can
get their final scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 2_048
QUERIES_AT_ONCE = 128
# Shares of each list that are read before the bounds are compared.
STEPS = (0.5, 0.9)


class SortedLists:
    """A block's candidates as one sorted list per component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.sorted = np.sort(vectors, axis=0)

    def bounds(self, queries: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score after ``share`` of each list has been read."""
        last = len(self.sorted) - 1
        depth = min(int(share * len(self.sorted)), last)
        rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
        from_top, from_bottom = self.sorted[last - depth], self.sorted[depth]
        # A component that hasn't been read lies between the list's position and its far end.
        high = rising @ np.maximum(self.vectors, from_top).T + falling @ np.minimum(self.vectors, from_bottom).T
        low = (rising @ np.where(self.vectors >= from_top, self.vectors, self.sorted[0]).T
               + falling @ np.where(self.vectors <= from_bottom, self.vectors, self.sorted[last]).T)
        return low, high

    def best(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of each query's ``k`` best; ``own`` marks rows a query must not return.

        Rows stand in the order that decides ties. Scores are integers, which
        double precision holds exactly.
        """
        found: list = [None] * len(queries)
        reading = np.arange(len(queries))
        k_here = min(k, len(self.vectors))
        for share in (*STEPS, 1.0):
            if not len(reading):
                break
            low, high = self.bounds(queries[reading], share)
            low[own[reading]], high[own[reading]] = -np.inf, -np.inf
            least = np.partition(low, len(self.vectors) - k_here, axis=1)[:, -k_here]
            able = high >= least[:, None]
            # Reading on pays until few outsiders are left to resolve.
            ready = (able.sum(axis=1) <= 4 * k) | (share == 1.0)
            for at in np.flatnonzero(ready):
                query = reading[at]
                rows = np.flatnonzero(able[at] & ~own[query])
                scores = self.vectors[rows] @ queries[query]
                first = np.lexsort((rows, -scores))[:k]
                found[query] = rows[first], scores[first]
            reading = reading[~ready]
        return found


def integer_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector`` = floor(scale * x), without null, empty or non-finite vectors."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0))
            .where(usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
                    .alias("vector")))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables have ``vec_id`` and ``vector`` (integers as double, equally long
    throughout, as ``integer_vectors`` gives them). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``. Candidates with the query's own id
    are left out; ties go to the smaller ``vec_id``; a query with fewer
    candidates gets them all. Rows that repeat a query's id and vector are one
    query. Empty tables give an empty result. Queries meet candidates block by
    block, and each pair of blocks returns at most ``k`` rows a query.
    """
    blocks = max(1, -(-candidates.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        # Both tables need block numbers of one type: Spark sends an equal int and long to different tasks.
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            query_ids, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
            vectors, lists = _matrix(left), SortedLists(_matrix(right))
            for at in range(0, len(query_ids), QUERIES_AT_ONCE):
                some = query_ids[at:at + QUERIES_AT_ONCE]
                best = lists.best(vectors[at:at + QUERIES_AT_ONCE], some[:, None] == ids, k)
                for query, (rows, scores) in zip(some, best):
                    columns["query_id"].append(np.full(len(rows), query))
                    columns["vec_id"].append(ids[rows])
                    columns["score"].append(scores.astype(np.int64))
        return pa.table({name: np.concatenate(parts) if parts else np.empty(0, np.int64)
                         for name, parts in columns.items()})

    asked = dealt(queries.dropDuplicates(["vec_id", "vector"]), "query_block", query_blocks, "block", blocks)
    offered = dealt(candidates, "block", blocks, "query_block", query_blocks)
    best = (asked.groupBy("query_block", "block").cogroup(offered.groupBy("query_block", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
