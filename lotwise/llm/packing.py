"""Packing documents into training sequences next to related documents.

Documents go to shards of bounded size. Each shard builds an inverted index of
its documents' tokens with BM25 weights; a seed document asks it for unused
neighbours, which greedily fill the seed's window. The document that reaches the
end of the window is cut there, and its rest is the seed of the next one, so
windows are full. A shard's last tokens become sequences whose lengths are
powers of two, which need no padding either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import WordTokens, bytes_column, release_tokens, text_bytes, worker_tokens

WINDOW = 4096
SHARD_BYTES = 8_000_000
QUERY_TERMS = 12
NEIGHBOURS = 64
# BM25's usual constants.
K1, B = 1.2, 0.75


class TokenIndex:
    """Postings of a shard: the documents of each token, with BM25 weights."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray):
        sizes = np.diff(ends, prepend=0)
        owner = np.repeat(np.arange(len(ends), dtype=np.uint64), sizes)
        pairs, times = np.unique(owner << np.uint64(32) | ids.astype(np.uint64), return_counts=True)
        doc, term = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        frequency = np.bincount(term)
        rarity = np.log1p((len(ends) - frequency + 0.5) / (frequency + 0.5))
        length = K1 * (1 - B + B * sizes / max(sizes.mean(), 1))
        weight = rarity[term] * times * (K1 + 1) / (times + length[doc])
        self.rows = np.searchsorted(doc, np.arange(len(ends) + 1))
        self.terms, self.weights = term, weight
        order = np.argsort(term, kind="stable")
        self.docs, self.scores = doc[order], weight[order]
        self.lists = np.concatenate([[0], np.cumsum(frequency)])
        self.common = frequency > max(len(ends) // 8, 16)
        self.single = frequency < 2

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share the seed's weightiest tokens, best first."""
        part = slice(self.rows[seed], self.rows[seed + 1])
        terms, weights = self.terms[part], self.weights[part]
        useful = ~(self.common[terms] | self.single[terms])
        terms, weights = terms[useful], weights[useful]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weights, QUERY_TERMS)[:QUERY_TERMS]]
        if not len(terms):
            return terms
        spans = [slice(self.lists[t], self.lists[t + 1]) for t in terms]
        found, at = np.unique(np.concatenate([self.docs[s] for s in spans]), return_inverse=True)
        scores = np.bincount(at, np.concatenate([self.scores[s] for s in spans]))
        free = ~used[found]
        found, scores = found[free], scores[free]
        return found[np.lexsort((found, -scores))[:NEIGHBOURS]]


def filling_order(ids: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """The order in which a shard's documents fill window after window."""
    index, sizes = TokenIndex(ids, ends), np.diff(ends, prepend=0)
    used, order, filled, next_free, seed = np.zeros(len(ends), bool), [], 0, 0, None
    while len(order) < len(ends):
        chosen = index.neighbours(seed, used) if seed is not None else ()
        if not len(chosen):
            while used[next_free]:
                next_free += 1
            chosen = (next_free,)
        for doc in chosen:
            used[doc] = True
            order.append(doc)
            seed, before = doc, filled // window
            filled += sizes[doc]
            if filled // window > before:
                break
    return np.array(order, np.int64)


def cut_points(total: int, window: int) -> np.ndarray:
    """Ends of the sequences of ``total`` tokens: full windows, then powers of two."""
    full = np.arange(1, total // window + 1) * window
    rest, bits = total % window, []
    while rest:
        bits.append(1 << (rest.bit_length() - 1))
        rest -= bits[-1]
    return np.concatenate([full, total - total % window + np.cumsum(bits, dtype=np.int64)]).astype(np.int64)


def pack_shard(shard: int, docs: pa.Table, kind: np.dtype, window: int) -> pa.Table:
    """The pieces of one shard's documents, sequence after sequence."""
    docs = docs.sort_by([("place", "ascending"), ("doc_id", "ascending")])
    texts = docs.column("ids").to_pylist()
    ids = np.frombuffer(b"".join(texts), kind)
    ends = np.cumsum([len(text) // kind.itemsize for text in texts])
    order = filling_order(ids, ends, window)
    sizes = np.diff(ends, prepend=0)[order]
    doc_ends, cuts = np.cumsum(sizes), cut_points(len(ids), window)
    bounds = np.union1d(doc_ends, cuts)
    begins = np.concatenate([[0], bounds[:-1]])
    which, sequence = np.searchsorted(doc_ends, begins, "right"), np.searchsorted(cuts, begins, "right")
    inside, lengths = begins - (doc_ends - sizes)[which], bounds - begins
    at, wide = (ends[order] - sizes)[which] + inside, ids.astype("<u4")
    return pa.table({
        "doc_id": docs.column("doc_id").take(pa.array(order[which])), "start": inside, "length": lengths,
        "doc_tokens": sizes[which], "sequence_id": (np.int64(shard) << 32) + sequence,
        "offset": begins - np.concatenate([[0], cuts])[sequence],
        "ids": pa.array([wide[a:b].tobytes() for a, b in zip(at, at + lengths)], pa.binary())})


def pack_documents(docs: DataFrame, vocabulary: str, *, end_id: int = 2, window: int = WINDOW,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Pack the tokens of every document into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit). Each document ends
    with ``end_id``; each token lies in exactly one piece. A null or empty text
    is that one token. Repeated rows are packed once each, and null keys are
    kept. An empty table gives no pieces. ``window`` must be a power of two for
    sequences to need no padding. The result depends on the rows only.
    """
    shards = max(1, round(text_bytes(docs) / shard_bytes))
    shared, kind = docs.sparkSession.sparkContext.broadcast(vocabulary), WordTokens(vocabulary).type

    def encode(batches):
        tokens = worker_tokens(shared.value)
        end = np.array([end_id], tokens.type).tobytes()
        for batch in batches:
            ids = [found + end for found in tokens.encode(bytes_column(batch, "text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.binary())], ["doc_id", "place", "ids"])

    def pack(key, group):
        release_tokens()
        return pack_shard(key[0].as_py(), group, kind, window)

    encoded = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("place"),
                          F.col("text").cast("binary").alias("text")).mapInArrow(
        encode, "doc_id long, place long, ids binary")
    return (encoded.groupBy(F.pmod("place", F.lit(shards)).alias("shard"))
            .applyInArrow(pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                                 "offset long, ids binary"))
