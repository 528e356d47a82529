"""Exact token counts of whole texts without moving a word between executors.

Frequent words' tokens travel to every task as one compact table; all other
words are encoded where they turn up and remembered by the worker process. The
table and the caches only save work: any word gets the tokenizer's own result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import WordTokens, bytes_column, worker_tokens

# The table of frequent words is drawn from about this many documents.
SAMPLE_DOCUMENTS = 2_000
FREQUENT_WORDS = 32_768


def frequent_words(docs: DataFrame, vocabulary: str, *, words: int = FREQUENT_WORDS,
                   documents: int = SAMPLE_DOCUMENTS) -> dict[bytes, bytes]:
    """Token ids of the most frequent words of a random sample; at most ``words`` entries."""
    rows = docs.count()
    sample = docs.sample(min(1.0, documents / max(rows, 1)), seed=7)
    counts = (sample.select(F.explode(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")).alias("word"))
              .where("word != ''").groupBy("word").count().orderBy(F.desc("count"), "word").limit(words))
    tokens = WordTokens(vocabulary)
    return {word: tokens[word] for word in (row.word.encode() for row in counts.collect())}


def count_tokens(docs: DataFrame, vocabulary: str, *, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``vocabulary`` is a tokenizer's JSON description (``read_vocabulary``) that
    drops white space. No begin, end or other added tokens count; the strings of
    special tokens inside a text count as the tokenizer's defaults have it. A
    null text is empty: no bytes, no tokens. Repeated rows and null keys keep
    rows of their own; an empty table gives an empty result.
    """
    session = docs.sparkSession
    shared = session.sparkContext.broadcast((vocabulary, frequent_words(docs, vocabulary)))

    def count(batches):
        tokens = worker_tokens(*shared.value)
        size = tokens.type.itemsize
        for batch in batches:
            texts = bytes_column(batch, "text")
            counts = np.fromiter((len(ids) // size for ids in tokens.encode(texts)), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t or b"") for t in texts], pa.int64()), pa.array(counts),
                 pa.array(counts > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
