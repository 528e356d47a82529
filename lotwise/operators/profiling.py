"""Profiles of listings and model targets: counts, quantiles, histograms.

Every profile is one or two aggregations over the whole table. Per-column
profiles unpivot the columns into (column, value) pairs first, so one
shuffle serves all columns, and partial aggregation runs before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def category_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact count of distinct non-null values per column, and their total."""
    counts = (_unpivot_text(df, columns).where(F.col("value").isNotNull()).distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    order = F.array(*[F.lit(c) for c in columns])
    full = (df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
            .join(counts, "column_name", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint")
                    .alias("distinct_values")))
    total = full.agg(F.lit("total").alias("column_name"),
                     F.sum("distinct_values").cast("bigint").alias("distinct_values"))
    return full.unionByName(total).orderBy(F.coalesce(F.array_position(order, F.col("column_name")),
                                                      F.lit(len(columns) + 1)))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, listing only columns that have some."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls"))
                      for c in df.columns])
    return counts.select(F.inline(pairs)).where(F.col("nulls") > 0)


SMALL_RANGE_ROWS = 50_000
RANGE_BUCKETS = 1024


def value_at_rank(values: DataFrame, rank: int, lo: float, hi: float, below: int = 0,
                  in_range: int | None = None) -> float:
    """The ``rank``-th smallest (0-based) of the non-null double column ``v``.

    The search narrows the value range instead of sorting all rows: counts,
    minima and maxima of 1,024 equal-width buckets locate the bucket that
    holds the rank, and the search repeats inside it. Once a range holds at
    most ``SMALL_RANGE_ROWS`` rows, its distinct values and their counts are
    read and walked. Only bucket summaries and that small range reach the
    driver; a value repeated by a third of all rows is one bucket entry.
    """
    v = F.col("v")
    while True:
        if lo == hi:
            return lo
        inside = values.where((v >= F.lit(lo)) & (v <= F.lit(hi)))
        if in_range is not None and in_range <= SMALL_RANGE_ROWS:
            seen = below
            for row in inside.groupBy("v").count().orderBy("v").collect():
                seen += row["count"]
                if seen > rank:
                    return row["v"]
            raise ValueError("rank beyond the values")
        width = (hi - lo) / RANGE_BUCKETS
        bucket = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(RANGE_BUCKETS - 1)).cast("int")
        summary = sorted(inside.groupBy(bucket.alias("b"))
                         .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                         .collect())
        for row in summary:
            if below + row["n"] > rank:
                lo, hi, in_range = row["lo"], row["hi"], row["n"]
                break
            below += row["n"]
        else:
            raise ValueError("rank beyond the values")


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> tuple[int, dict]:
    """Row count and exact quantiles, interpolated at position p * (n - 1) of the sorted values."""
    # The narrowing passes re-read one column; keep it instead of re-running its plan.
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull()).persist()
    n, lo, hi = values.agg(F.count(F.lit(1)), F.min("v"), F.max("v")).first()
    if not n:
        values.unpersist()
        return 0, {p: None for p in probs}
    cache: dict[int, float] = {}

    def at(rank: int) -> float:
        if rank not in cache:
            cache[rank] = value_at_rank(values, rank, lo, hi, in_range=n)
        return cache[rank]
    out = {}
    for p in probs:
        pos = p * (n - 1)
        k0 = int(pos // 1)
        k1 = min(k0 + 1, n - 1)
        a = at(k0)
        out[p] = a if k1 == k0 or pos == k0 else a + (pos - k0) * (at(k1) - a)
    values.unpersist()
    return n, out


def describe(df: DataFrame, column: str, name: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of a column.

    Moments come from one aggregation; the quartiles from ``exact_quantiles``,
    which never gathers all values of the column in one task.
    """
    v = F.col(column).cast("double")
    moments = df.agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                     F.min(v).alias("min"), F.max(v).alias("max")).first()
    _, q = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    return df.sparkSession.createDataFrame(
        [(name, moments["count"], moments["mean"], moments["std"], moments["min"], q[0.25], q[0.5], q[0.75],
          moments["max"])],
        "target string, count bigint, mean double, std double, min double, q25 double, q50 double, "
        "q75 double, max double")


def histogram(df: DataFrame, column: str, bins: int, cap: float | None = None,
              name: str | None = None) -> DataFrame:
    """Equal-width histogram from min to max, the last bin closed, empty bins included.

    A constant column puts every row in bin 1 of width 0. Only the minimum
    and maximum reach the driver; they become literals of the binning.
    """
    v = F.col(column).cast("double")
    if cap is not None:
        v = F.least(v, F.lit(float(cap)))
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    label = name or column
    schema = "column_name string, bin int, lower double, upper double, rows bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    if hi == lo:
        idx = F.lit(1)
    else:
        idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    counts = vals.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select(F.lit(label).alias("column_name"), "bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def class_balance(df: DataFrame, label: str = "fast_sale") -> DataFrame:
    """Rows and share of each class value present."""
    counts = df.groupBy(F.col(label).cast("int").alias(label)).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select(label, "rows", (F.col("rows") / total).alias("share"))


def threshold_sweep(df: DataFrame, thresholds: list[int] = (5, 7, 10, 14),
                    days: str = "days_to_sell") -> DataFrame:
    """Fast and slow counts for each day threshold, in one pass over the rows."""
    aggs = []
    for t in thresholds:
        aggs.append(F.count_if(F.col(days) <= t).alias(f"f{t}"))
    aggs.append(F.count(F.lit(1)).alias("n"))
    totals = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(t).cast("int").alias("threshold_days"),
                               F.col(f"f{t}").cast("bigint").alias("fast_rows"),
                               (F.col("n") - F.col(f"f{t}")).cast("bigint").alias("slow_rows"),
                               F.try_divide(F.col(f"f{t}"), F.col("n")).cast("double").alias("fast_share"))
                      for t in thresholds])
    return totals.select(F.inline(items))


def ecdf(df: DataFrame, column: str) -> DataFrame:
    """Empirical cumulative distribution: one row per distinct value.

    The running sum is over the distinct values only, a table bounded by
    the value range (days on sale), not by the row count.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col(column).isNotNull())
    running = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    return counts.select(
        column, F.sum("n").over(running).cast("bigint").alias("rows_at_or_below"),
        (F.sum("n").over(running) / F.sum("n").over(everything)).alias("share"))


def top_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The k most frequent non-null values per column; ties by value ascending."""
    counts = (_unpivot_text(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("column_name", "rank", "value", "rows"))


def two_sample_ks(df: DataFrame, value: str, sample: str) -> tuple[int, int, float | None]:
    """Sizes of samples 0 and 1 and the largest gap between their empirical CDFs.

    Counts are taken per distinct value (a table bounded by the value range),
    and both CDFs are evaluated at every distinct value of either sample.
    """
    counts = df.groupBy(value).agg(F.count_if(F.col(sample) == 0).alias("a"),
                                   F.count_if(F.col(sample) == 1).alias("b")).persist()
    try:
        n, m = counts.agg(F.sum("a"), F.sum("b")).first()
        n, m = int(n or 0), int(m or 0)
        if n == 0 or m == 0:
            return n, m, None
        running = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        gap = counts.select(F.abs(F.sum("a").over(running) / F.lit(n) - F.sum("b").over(running) / F.lit(m))
                            .alias("d")).agg(F.max("d")).first()[0]
        return n, m, float(gap)
    finally:
        counts.unpersist()
