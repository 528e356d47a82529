"""Dense 1..n numbering of rows in key order without a single-task sort.

A global ``row_number()`` window moves every row into one task. Here rows
are grouped into fixed-width buckets of the ordering key; per-bucket counts
form a small table whose running sum gives each bucket's offset, and rows
are numbered inside their bucket. Each bucket is one window partition, so
the work spreads over as many tasks as there are buckets, and the result
is deterministic because it depends only on the key values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import materialize

DEFAULT_BUCKET_WIDTH = 1 << 16


def dense_sequence(df: DataFrame, key: str, out: str, start: int = 1,
                   bucket_width: int = DEFAULT_BUCKET_WIDTH, by: list[str] | None = None,
                   tie_break: list[str] | None = None) -> DataFrame:
    """Add ``out`` = start, start+1, ... in ascending order of the numeric ``key``.

    With ``by`` the numbering restarts for each group of the ``by`` columns.
    ``tie_break`` columns order rows that share a key value.
    """
    by = by or []
    order = [key] + (tie_break or [])
    bucketed = df.withColumn("_bucket", F.floor(F.col(key) / F.lit(bucket_width)))
    counts = bucketed.groupBy(*by, "_bucket").count()
    # One row per non-empty bucket: a table bounded by key range / bucket width.
    offsets = counts.select(
        *by, "_bucket",
        (F.sum("count").over(Window.partitionBy(*[F.col(c) for c in by] or [F.lit(1)])
                             .orderBy("_bucket")) - F.col("count")).alias("_offset"))
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return (bucketed.join(F.broadcast(offsets), by + ["_bucket"])
            .withColumn(out, (F.lit(start) + F.col("_offset") + F.row_number().over(inner) - 1)
                        .cast("bigint"))
            .drop("_bucket", "_offset"))


def dense_sequence_by_text(df: DataFrame, key: str, out: str, path: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... in ascending order of the text column ``key``.

    Rows are written to ``path`` by ranges of the key; each range is then
    numbered on its own, after the rows of the ranges before it.
    """
    ranged = materialize(df.repartitionByRange(key).withColumn("_range", F.spark_partition_id()), path)
    counts = ranged.groupBy("_range").count()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("_range").orderBy(key)
    return (ranged.join(F.broadcast(offsets), "_range").withColumn(out, F.col("_offset") + F.row_number().over(inner))
            .drop("_range", "_offset"))
