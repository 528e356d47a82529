"""Exact k-means that skips most distances.

Every vector remembers its nearest and second-nearest centroid, how far the one is at most
and all others are at least. While the centroids move by less than the gap, nothing is
computed for it. Otherwise the search starts from the closer of the two and goes through that
centroid's neighbours from near to far; the ball in which a better one can lie shrinks with
every find. What is left is compared in integers, so ties and sums are exact.

Vectors are stored once, in blocks that are bucketed by number. A round writes only the
blocks' memory (16 bytes a vector), so it shuffles that and never the vectors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import run_folder

BLOCK_VECTORS = 4_096
BUCKET_VECTORS = 32_768
# Spark allows no more buckets than this; beyond it, buckets grow.
MOST_BUCKETS = 100_000
MEMORY = np.dtype([("first", "<i4"), ("second", "<i4"), ("upper", "<f4"), ("lower", "<f4")])
# Bounds are kept this much looser than computed, for rounding.
SLACK = 1e-6


class Clusters(NamedTuple):
    """``rows`` has ``vec_id``, ``cluster`` and ``distance`` (squared); ``centroids`` are integers."""
    rows: DataFrame
    centroids: list[list[int]]


def _squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    apart = vectors - others
    return np.einsum("...i,...i->...", apart, apart)


class Search:
    """The centroids of one round, with what is needed to find the nearest ones."""

    def __init__(self, centroids: list[list[int]], before: list[list[int]] | None = None):
        self.points = np.array(centroids, np.int64)
        self.moved = np.sqrt(_squared(self.points, np.array(before or centroids, np.int64)))
        self.gaps = np.sqrt(_squared(self.points[:, None], self.points[None]))
        np.fill_diagonal(self.gaps, np.inf)
        self.near_to_far = np.argsort(self.gaps, axis=1, kind="stable")[:, :-1]
        # The farthest that any other centroid has moved.
        order = np.argsort(self.moved)
        self.others_moved = np.full(len(order), self.moved[order[-1]])
        self.others_moved[order[-1]] = self.moved[order[-2]] if len(order) > 1 else 0

    def update(self, vectors: np.ndarray, memory: np.ndarray) -> np.ndarray:
        """What the vectors remember once they have their nearest centroid of this round."""
        memory = memory.copy()
        upper = (memory["upper"] + self.moved[memory["first"]]) * (1 + SLACK)
        lower = (memory["lower"] - self.others_moved[memory["first"]]) * (1 - SLACK)
        memory["upper"], memory["lower"] = upper, lower
        half = self.gaps.min(axis=1)[memory["first"]] / 2
        rows = np.flatnonzero(~(upper < np.maximum(lower, half) * (1 - SLACK)))
        if len(rows):
            memory[rows] = self._scan(vectors[rows], memory["first"][rows], memory["second"][rows])
        return memory

    def _scan(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        nearest, next_one = (_squared(vectors, self.points[of]) for of in (first, second))
        swap = (next_one < nearest) | ((next_one == nearest) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        nearest, next_one = np.where(swap, next_one, nearest), np.where(swap, nearest, next_one)
        start, known = first.copy(), second.copy()
        reach, limit = np.sqrt(nearest), np.sqrt(next_one)
        for centre in np.unique(start) if len(self.points) > 2 else []:
            rows = np.flatnonzero(start == centre)
            for other in self.near_to_far[centre]:
                # Whatever lies beyond this ball is farther off than the second-nearest.
                rows = rows[self.gaps[centre, other] <= (reach[rows] + limit[rows]) * (1 + SLACK)]
                if not len(rows):
                    break
                new = rows[known[rows] != other]
                distance = _squared(vectors[new], self.points[other])
                wins = (distance < nearest[new]) | ((distance == nearest[new]) & (other < first[new]))
                places = ~wins & (distance < next_one[new])
                best, runner_up = new[wins], new[places]
                next_one[best], second[best] = nearest[best], first[best]
                nearest[best], first[best] = distance[wins], other
                next_one[runner_up], second[runner_up] = distance[places], other
                limit[new] = np.sqrt(next_one[new])
        found = np.empty(len(first), MEMORY)
        found["first"], found["second"] = first, second
        found["upper"] = np.sqrt(nearest) * (1 + SLACK)
        found["lower"] = np.sqrt(next_one) * (1 - SLACK) if len(self.points) > 1 else np.inf
        return found


def integer_vectors(vectors: DataFrame, length: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector`` = floor(scale * x) of the vectors with exactly ``length`` finite components.

    Vectors with components too large for exact 64-bit distances are left out too.
    """
    largest = isqrt(2 ** 61 // length) - 1
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < largest))
    return (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") == length) & usable)
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
                    .alias("vector")))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in (batch.slice(at, BLOCK_VECTORS) for at in range(0, len(batch), BLOCK_VECTORS)):
            ends = pa.array([0, len(part)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(ends, part.column(0)),
                 pa.array([part.column(1).flatten().to_numpy().astype("<i4").tobytes()], pa.binary())], ["block", "ids", "vectors"])
            number += 1


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Number, ids, vectors and memory of every block; without a memory, nothing is known of its vectors."""
    for block, ids, packed, memory in zip(*(batch.column(i) for i in range(4))):
        vectors = np.frombuffer(packed.as_py(), "<i4").reshape(-1, width).astype(np.int64)
        known = np.zeros(len(vectors), MEMORY)
        if memory.is_valid:
            known = np.frombuffer(memory.as_py(), MEMORY)
        else:
            known["first"], known["second"], known["upper"], known["lower"] = -1, -1, np.inf, 0
        yield block.as_py(), ids.values, vectors, known


def _remembered(stored: DataFrame, memory: DataFrame | None) -> DataFrame:
    """The stored blocks with their memory, which alone is shuffled, to where the blocks are."""
    if memory is None:
        return stored.withColumn("memory", F.lit(None).cast("binary"))
    return stored.join(memory.where("block is not null").select("block", "memory").hint("shuffle_hash"), "block")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> Clusters:
    """Cluster ``vectors`` (``vec_id`` and equally long integer ``vector``, as ``integer_vectors`` gives them).

    Centroids start as the ``k`` vectors with the smallest SHA-256 of "seed:vec_id" (null ids last). Each round
    assigns every vector to the nearest centroid, or to the one with the smaller number if tied, and moves each
    centroid to the floor of its vectors' mean; one without vectors stays. Vectors are assigned once more at the
    end. With fewer than ``k`` vectors there is a cluster for each; an empty table has none. Rows that repeat
    an id count like any other.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "centroids")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(r.vector) for r in vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).select("vector").collect()]
    if not centroids:
        return Clusters(spark.createDataFrame([], "vec_id long, cluster int, distance long"), [])
    k, width = len(centroids), len(centroids[0])
    buckets = min(MOST_BUCKETS, max(1, -(-vectors.count() // BUCKET_VECTORS)))
    table = f"centroids_{uuid.uuid4().hex}"
    (vectors.select("vec_id", "vector").mapInArrow(_pack, "block long, ids array<long>, vectors binary")
     .repartition(buckets, "block").write.option("path", f"{folder}/vectors").bucketBy(buckets, "block").saveAsTable(table))
    stored, memory, before = spark.table(table), None, None
    counts, totals = [0] * k, [[0] * width for _ in range(k)]

    for turn in range(rounds):
        search = Search(centroids, before)

        def assign(batches, search=search):
            """Each block's new memory, then how this task's vectors have changed the sums of the clusters."""
            count, total = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
            for batch in batches:
                for block, _, rows, known in _blocks(batch, width):
                    found = _assigned(search, rows, known)
                    changed = np.flatnonzero(found["first"] != known["first"])
                    left = changed[known["first"][changed] >= 0]
                    for some, of, sign in ((changed, found, 1), (left, known, -1)):
                        np.add.at(count, of["first"][some], sign)
                        np.add.at(total, of["first"][some], sign * rows[some])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([found.tobytes()], pa.binary()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()),
                         pa.nulls(1, pa.list_(pa.int64()))], ["block", "memory", "cluster", "vectors", "total"])
            some = np.flatnonzero(count | total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(some), pa.int64()), pa.nulls(len(some), pa.binary()), pa.array(some, pa.int32()), pa.array(count[some]),
                 pa.array(total[some].tolist(), pa.list_(pa.int64()))], ["block", "memory", "cluster", "vectors", "total"])

        path = f"{folder}/round-{turn}"
        (_remembered(stored, memory).mapInArrow(assign, "block long, memory binary, cluster int, vectors long, total array<long>")
         .write.parquet(path))
        memory = spark.read.parquet(path)
        sums = (memory.where("cluster is not null")
                .select("cluster", F.posexplode(F.concat("total", F.array("vectors"))).alias("place", "total"))
                .groupBy("cluster", "place").agg(F.sum("total").alias("total")))
        for cluster, place, total in sums.collect():
            if place == width:
                counts[cluster] += total
            else:
                totals[cluster][place] += total
        before = centroids
        centroids = [[t // n for t in total] if n else old for total, n, old in zip(totals, counts, centroids)]

    last = Search(centroids, before)

    def measure(batches):
        for batch in batches:
            for _, ids, rows, known in _blocks(batch, width):
                cluster = _assigned(last, rows, known)["first"]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(cluster, pa.int32()), pa.array(_squared(rows, last.points[cluster]))], ["vec_id", "cluster", "distance"])

    path = f"{folder}/clusters"
    _remembered(stored, memory).mapInArrow(measure, "vec_id long, cluster int, distance long").write.parquet(path)
    spark.sql(f"DROP TABLE {table}")
    return Clusters(spark.read.parquet(path), centroids)


def _assigned(search: Search, vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    if len(known) and known["first"][0] < 0:
        known = known.copy()
        known["first"], known["second"] = 0, min(1, len(search.points) - 1)
    return search.update(vectors, known)
