"""From raw documents to packed training sequences, stage by stage.

Junk goes, one document of each group of near copies stays, passages that repeat
across documents stay once, sources are mixed to their target weights, and the
mix is packed into sequences. Every stage takes (spark, docs, folder of the
tables) and returns documents, the last one pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import mixing, packing, perplexity, repeats, shingle_join
from lotwise.llm.queries import SOURCE_WEIGHTS, word_vocabulary
from lotwise.session import broadcast_if_small, materialize, read_table, run_folder


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted ones.

    Rows with a null ``doc_id`` are judged like all others. Texts without words,
    null ones included, stay, as do all documents when none is trusted.
    """
    text_hash = F.xxhash64("text")
    judged = perplexity.classify_quality(docs.select("doc_id", "text", "lang", text_hash.alias("_hash")), read_table(spark, sf_dir, "labels"))
    rejected = materialize(judged.where("not kept").select(F.col("doc_id").alias("_id"), "_hash").distinct(), run_folder(spark, "rejected"))
    return docs.join(broadcast_if_small(rejected), (text_hash == F.col("_hash")) & docs.doc_id.eqNullSafe(F.col("_id")), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % the same.

    The one with the smallest ``doc_id`` stays. Rows with a null ``doc_id`` stay, as do those without words.
    """
    groups = shingle_join.join_similar(docs, words=5, percent=80)
    copies = materialize(groups.where("doc_id != component_id").select("doc_id").distinct(), run_folder(spark, "copies"))
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has.

    Null and blank texts and rows with a null ``doc_id`` stay as they are; a document with nothing else left goes.
    """
    changed = repeats.drop_repeats(docs)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; the last repeat may be a part of the text.

    Texts without words, null ones included, are never taken.
    """
    sized = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")),
                        run_folder(spark, "word-counts"))
    taken = (mixing.mix_sources(sized, SOURCE_WEIGHTS).where("taken > 0")
             .groupBy("doc_id").agg(F.max("size").alias("_size"), F.max("taken").alias("_taken")))
    turns = F.explode(F.sequence(F.lit(0), F.floor((F.col("_taken") - 1) / F.col("_size"))))
    turned = docs.join(taken, docs.doc_id.eqNullSafe(taken.doc_id)).drop(taken.doc_id).withColumn("_turn", turns)
    left = F.col("_taken") - F.col("_turn") * F.col("_size")
    part = F.regexp_extract("text", r"^([\x20\x09-\x0D]*)", 1)
    words = F.slice(F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"), F.lit(1), left.cast("int"))
    text = F.when(left >= F.col("_size"), F.col("text")).otherwise(F.concat(part, F.array_join(words, "")))
    return turned.withColumn("text", text).select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as sequences of related documents, with the tokens of every piece."""
    return packing.pack_documents(docs, word_vocabulary())


STAGES = [("quality", drop_junk), ("near copies", drop_near_copies), ("repeated passages", drop_repeated_passages),
          ("mix", mix_sources), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage before the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
