"""Sending many small entries to hash buckets as few large binary rows.

A batch of documents yields thousands of fingerprints for each bucket. Packed
into one row per bucket and batch they cost Spark next to nothing a fingerprint,
and a bucket's task reads them back as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def scatter(bucket: np.ndarray, arrays: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per bucket that occurs: ``bucket`` and each array's entries as bytes."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(bucket))
    columns = [pa.array(found.astype(np.int32))]
    for values in arrays.values():
        values = values[order]
        columns.append(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()))
    yield pa.RecordBatch.from_arrays(columns, ["bucket", *arrays])


def gather(table: pa.Table, kinds: dict[str, np.dtype]) -> dict[str, np.ndarray]:
    """All entries of a bucket, in one array per column."""
    return {name: np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items()}
