"""Whitening of vectors, with covariances from variances of sums.

A covariance follows from three variances: var(a + b) = var(a) + var(b) + 2 cov(a, b).
So one pass adds up the squares of every dimension and of every sum of two
dimensions. Entries are integers that are centred first, so the sums are exact
and don't depend on how the rows are spread. The covariance matrix that they give
is as large as a vector is wide, squared, and is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
# Integers beyond this aren't exact in double precision any more.
LARGEST = 2.0 ** 52
BATCH_ENTRIES = 1 << 19
_SUMS = "place int, other int, total decimal(38,0)"


class Whitening(NamedTuple):
    """What is known of all vectors: each row of ``axes`` is a component, scaled to variance 1."""
    count: int
    centre: np.ndarray  # nearest integers to the means
    remainder: np.ndarray  # sums of what lies beyond the centre
    axes: np.ndarray
    explained: np.ndarray


def integer_vectors(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` = floor(1024 * x) + 100000, without unusable vectors.

    Null and empty vectors are left out, and those with null or non-finite entries
    or with one too large for an exact integer. If vectors differ in length, those of
    the commonest length stay (the greater, if tied).
    """
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < LARGEST))
    found = vectors.where(F.col(embedding).isNotNull() & (F.size(embedding) > 0) & usable)
    lengths = found.groupBy(F.size(embedding).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    commonest = lengths.first()
    return (found.where(F.size(embedding) == (commonest.length if commonest else 0))
            .select("vec_id", F.transform(scaled, lambda x: x + SHIFT).alias("vector")))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch, in parts of bounded size, with its vectors as a matrix."""
    for batch in batches:
        if not len(batch):
            continue
        column = batch.schema.get_field_index("vector")
        rows = max(1, BATCH_ENTRIES // len(batch.column(column)[0]))
        for part in (batch.slice(at, rows) for at in range(0, len(batch), rows)):
            yield part, part.column(column).flatten().to_numpy().reshape(len(part), -1)


def _exact(values: np.ndarray) -> np.ndarray:
    """``values``, as Python integers if the sum of their squares could exceed 64 bits."""
    largest = int(np.abs(values).max(initial=0))
    return values if 4 * largest * largest * max(values.size, 1) < 2 ** 63 else values.astype(object)


def _decimals(values: np.ndarray) -> pa.Array:
    """Integers of any size as Spark's widest decimals."""
    if values.dtype == object:
        return pa.array([Decimal(int(x)) for x in values], pa.decimal128(38, 0))
    return pa.array(values).cast(pa.decimal128(38, 0))


def _add_up(part: Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]]):
    """A task that sends on only the totals of what ``part`` gives of each matrix: (place, totals of its others)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, matrix in _matrices(batches):
            for place, found in part(matrix):
                totals[place] = totals.get(place, 0) + found.astype(object)
        for place, found in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([place] * len(found), pa.int32()), pa.array(range(place, place + len(found)), pa.int32()),
                 _decimals(found)], ["place", "other", "total"])
    return run


def _sums(vectors: DataFrame, part: Callable) -> dict[tuple[int, int], int]:
    found = vectors.select("vector").mapInArrow(_add_up(part), _SUMS).groupBy("place", "other").agg(F.sum("total").alias("total"))
    return {(r.place, r.other): int(r.total) for r in found.toLocalIterator()}


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn the ``components`` directions of greatest variance from all of ``vectors``; None if there are none.

    ``vectors`` has equally long ``vector`` arrays, as ``integer_vectors`` gives them. Directions
    without variance are left out.
    """
    def plain(matrix):
        # The sum of each dimension, and the number of rows behind them.
        yield 0, np.append(_exact(matrix).sum(axis=0), len(matrix))

    sums = [total for _, total in sorted(_sums(vectors, plain).items())]
    if not sums:
        return None
    *sums, count = sums
    centre = np.array([(2 * s + count) // (2 * count) for s in sums], np.int64)
    remainder = [s - count * int(c) for s, c in zip(sums, centre)]

    def squares(matrix):
        centred = _exact(matrix - centre)
        for i in range(centred.shape[1]):
            # The dimension itself, then its sum with every later one.
            both = centred[:, i:] + centred[:, i:i + 1]
            both[:, 0] = centred[:, i]
            yield i, (both * both).sum(axis=0)

    squared = _sums(vectors, squares)
    width = len(centre)
    spread = {(i, j): count * total - (remainder[i] + (remainder[j] if i != j else 0)) ** 2
              for (i, j), total in squared.items()}
    covariance = np.empty((width, width))
    for (i, j), variance in spread.items():
        value = 2 * variance if i == j else variance - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = value / (2 * count * count)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    real = values > 1e-12 * max(values[0], 0)
    return Whitening(count, centre, np.array(remainder, np.int64), (directions[:, real] / np.sqrt(values[real])).T,
                     values[real] / np.trace(covariance))


def _whitened(matrix: np.ndarray, fitted: Whitening) -> np.ndarray:
    return (matrix - fitted.centre - fitted.remainder / fitted.count) @ fitted.axes.T


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, measured on all of them."""
    size = len(fitted.axes)

    def products(batches):
        total = np.zeros((size, size + 1))
        for _, matrix in _matrices(batches):
            white = _whitened(matrix, fitted)
            total += np.column_stack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    found = (vectors.select("vector").mapInArrow(products, "place int, total double").groupBy("place")
             .agg((F.sum("total") / fitted.count).alias("mean")).orderBy("place").toArrow().column("mean").to_numpy())
    means = found.reshape(size, size + 1)
    return float(np.abs(means[:, :size] - np.outer(means[:, size], means[:, size]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector of ``integer_vectors`` along the ``components`` directions of greatest variance.

    Returns a row for each vector and component (from 1, by falling variance): ``vec_id``,
    ``component``, ``n`` (vectors), ``deviation`` (squared distance from the mean times n squared, an
    exact integer), ``whitened`` (mean 0, variance 1, uncorrelated), ``explained`` (the component's share
    of all variance) and ``identity_error`` (the same in all rows). Rows that repeat an id, or have a null
    one, count and return like any other. Vectors that are all equal have no component, so they
    give no rows; nor does an empty table.
    """
    shape = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
             "identity_error double")
    fitted = fit(vectors, components)
    if fitted is None or not len(fitted.axes):
        return vectors.sparkSession.createDataFrame([], shape)
    error = identity_error(vectors, fitted)

    def project(batches):
        for part, matrix in _matrices(batches):
            centred = _exact(matrix - fitted.centre)
            beyond = fitted.remainder if centred.dtype != object else fitted.remainder.astype(object)
            squares, crossed = ((centred * by).sum(axis=1) for by in (centred, beyond))
            white = _whitened(matrix, fitted)
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index("vec_id")),
                 _decimals(squares), _decimals(crossed),
                 pa.ListArray.from_arrays(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32), white.ravel())],
                ["vec_id", "squares", "crossed", "whitened"])

    # (n * x - sum) ** 2 over all dimensions, from values that are small because they are centred.
    whole = lambda value: F.lit(Decimal(value)).cast("decimal(38,0)")
    rest = sum(int(r) ** 2 for r in fitted.remainder)
    deviation = whole(fitted.count) * (whole(fitted.count) * F.col("squares") - 2 * F.col("crossed")) + whole(rest)
    rows = (vectors.select(F.col("vec_id").cast("long"), "vector")
            .mapInArrow(project, "vec_id long, squares decimal(38,0), crossed decimal(38,0), whitened array<double>")
            .select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")))
    explained = F.element_at(F.array(*map(F.lit, fitted.explained.tolist())), F.col("place") + 1)
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
                       "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
