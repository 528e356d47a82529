"""Mixing document sources to target weights by Sainte-Laguë apportionment.

The mix is counted in blocks of equally many words. Each source splits into
shards of bounded size; blocks go to the shards with the highest quotients
(target / 1, 3, 5, ...), which gives every shard an integer quota. A shard's
documents stand in a seeded order, and its quota takes blocks from the start of
that order, beginning again when the shard is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
# A source splits into shards of about this many words, up to a number of shards.
SHARD_WORDS = 1_000_000
MAX_SHARDS = 20_000
REPEAT_LIMIT = 2.0
# Seats around the proportional share that compete by quotient.
NEARBY_SEATS = 3


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: Column, limit: float = REPEAT_LIMIT) -> DataFrame:
    """Add ``target``: the words each source gives to a mix of ``total`` words.

    ``sources`` has one row per source with ``source_size`` and ``weight``. The
    total is shared by weight; no source gives more than ``limit`` times its
    size, and what it cannot give goes to the others by weight. With sources
    ordered by size per weight, the full ones come first, and all others share
    one level ``target / weight``: the highest that its own source can hold.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("_cap") / F.col("weight"), "source_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sources.withColumn("_cap", F.col("source_size") * F.lit(float(limit)))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_cap") / F.col("weight"),
                                               F.col("_level"))).over(everywhere))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))))
            .drop("_cap", "_level"))


def apportion(shards: DataFrame, block_words: int = BLOCK_WORDS, limit: float = REPEAT_LIMIT) -> DataFrame:
    """Add ``quota``: whole blocks of each shard, by highest quotients in its source.

    ``shards`` has ``source_rank``, ``shard``, ``shard_size``, ``source_size``
    and ``target``. Every shard is sure of the seats well below its proportional
    share; the seats around the share compete by ``share / (2 * seat - 1)``.
    """
    share = F.col("target") * F.col("shard_size") / F.greatest("source_size", F.lit(1)) / F.lit(block_words)
    based = (shards.withColumn("_share", share)
             .withColumn("_most", F.floor(F.col("shard_size") * F.lit(float(limit)) / block_words))
             .withColumn("_base", F.least("_most", F.greatest(F.floor("_share") - NEARBY_SEATS, F.lit(0)))))
    by_source = Window.partitionBy("source_rank")
    open_seats = F.round(F.col("target") / block_words) - F.sum("_base").over(by_source)
    seats = (based.withColumn("_open", open_seats)
             .withColumn("_seat", F.explode(F.sequence(F.lit(0), F.lit(2 * NEARBY_SEATS + 1))))
             .withColumn("_seat", F.col("_base") + F.col("_seat")))
    quotient = F.when((F.col("_seat") > F.col("_base")) & (F.col("_seat") <= F.col("_most")),
                      F.col("_share") / (2 * F.col("_seat") - 1))
    place = F.row_number().over(by_source.orderBy(F.desc_nulls_last("_quotient"), "shard"))
    won = F.col("_quotient").isNotNull() & (F.col("_place") <= F.col("_open"))
    return (seats.withColumn("_quotient", quotient).withColumn("_place", place)
            .groupBy("source_rank", "shard")
            .agg(F.max("shard_size").alias("shard_size"), (F.max("_base") + F.sum(won.cast("long"))).alias("quota")))


def mix_sources(docs: DataFrame, weights: list[float], *, share: float = 1.5, limit: float = REPEAT_LIMIT,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents with ``doc_id``, ``source`` and ``size``.

    ``size`` is the document's ``word_count``. The table is read several times,
    so pass a stored one without the texts.

    ``weights`` go to the sources in code-point order, null last, and repeat
    when there are more sources. The mix has ``share`` times all words. ``taken``
    counts the words the mix takes of a document, repeats included; it stays
    within ``limit`` times the document's size. The choice depends on the rows
    and the seed only, so reruns agree. Documents without words give nothing,
    repeated rows count as documents of their own, and an empty table stays
    empty. Input columns with the names of result columns are replaced.
    """
    docs = docs.drop("source_size", "target", "taken")
    sized = docs.withColumn("_place", F.xxhash64(F.lit(seed), "doc_id", "size"))
    # One row per source; sources are labels, far fewer than documents.
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    everywhere = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (totals.withColumn("source_rank", F.row_number().over(everywhere.orderBy(F.asc_nulls_last("source"))))
                .withColumn("weight", F.element_at(cycle, ((F.col("source_rank") - 1) % len(weights) + 1).cast("int")))
                .withColumn("_mix", F.sum("source_size").over(everywhere) * F.lit(float(share))))
    lookup = source_targets(weighted, F.col("_mix"), limit).select(
        F.col("source").alias("_source"), "source_rank", "source_size", "target",
        F.least(F.ceil(F.greatest("source_size", F.lit(1)) / shard_words), F.lit(MAX_SHARDS)).alias("_shards"))
    placed = (sized.join(broadcast_if_small(lookup), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_shard", F.pmod("_place", "_shards")))

    shards = placed.groupBy("source_rank", F.col("_shard").alias("shard")).agg(
        F.sum("size").alias("shard_size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"))
    quotas = apportion(shards, block_words, limit).select(
        F.col("source_rank").alias("_rank"), F.col("shard").alias("_quota_shard"), "shard_size",
        (F.col("quota") * block_words).alias("_words"))
    in_shard = Window.partitionBy("source_rank", "_shard").orderBy("_place", "size")
    before = F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laps = F.floor(F.col("_words") / F.greatest("shard_size", F.lit(1)))
    rest = F.col("_words") - laps * F.col("shard_size")
    part = F.least(F.col("size"), F.greatest(rest - F.col("_before"), F.lit(0)))
    return (placed.withColumn("_before", before)
            .join(broadcast_if_small(quotas),
                  (F.col("source_rank") == F.col("_rank")) & (F.col("_shard") == F.col("_quota_shard")))
            .select(*docs.columns, "source_size", "target", (laps * F.col("size") + part).cast("long").alias("taken")))
