"""Corpus jobs over a folder of tables: ``documents``, ``embeddings``, ``pages`` and ``labels``.

Each function takes (spark, folder) and returns the result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm import centroids, languages, licenses, mixing, near_vectors, packing, perplexity, repeats, shingle_join, token_counts, topk
from lotwise.llm import url_rules, whitening
from lotwise.llm.texts import read_vocabulary
from lotwise.session import materialize, read_table, run_folder

WORD_VOCABULARY = "word_bpe_49k.json"
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def word_vocabulary(folder: str | None = None) -> str:
    """The word tokenizer's description from ``folder``, by default ``$TOKENIZER_DIR``."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of related documents: where each piece of each document lies."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), word_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector, against all vectors."""
    vectors = topk.integer_vectors(read_table(spark, sf_dir, "embeddings"))
    return topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), word_vocabulary())


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page with the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus takes of every document."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    stored = materialize(docs, run_folder(spark, "word-counts"))
    return mixing.mix_sources(stored, SOURCE_WEIGHTS).drop("source")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % the same."""
    return shingle_join.join_similar(read_table(spark, sf_dir, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents, and which document keeps them."""
    return repeats.repeated_passages(read_table(spark, sf_dir, "documents"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate vectors: links of each, its group, and the one that stays."""
    return near_vectors.link_vectors(read_table(spark, sf_dir, "embeddings"), cosine=0.9)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in the documents, with what gave it away."""
    return licenses.find_licenses(read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept."""
    return perplexity.classify_quality(read_table(spark, sf_dir, "documents").drop("n_chars"),
                                       read_table(spark, sf_dir, "labels"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector along the eight directions of greatest variance, scaled to variance 1."""
    vectors = whitening.integer_vectors(read_table(spark, sf_dir, "embeddings"))
    return whitening.whiten(vectors, 8).withColumn("deviation", F.col("deviation").try_cast("long"))


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's cluster of eight, its squared distance, and how tight the clusters are."""
    vectors = centroids.integer_vectors(read_table(spark, sf_dir, "embeddings"))
    found, centres = centroids.cluster_vectors(vectors, k=8, rounds=10)
    written = [(c, ",".join(map(str, centre))) for c, centre in enumerate(centres)]
    digests = spark.createDataFrame(written, "cluster int, centre string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.sum("cluster_inertia").over(Window.partitionBy())
    facts = (digests.join(sums, "cluster").withColumn("inertia", total)
             .select("cluster", "cluster_inertia", "inertia", F.sha2("centre", 256).alias("centroid_sha256")))
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths whose labels aren't held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.identify(docs, docs.where(~held_out).select("text", "lang", "doc_id"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
