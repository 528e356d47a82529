"""Long passages that repeat across documents, found with a sparse suffix array.

Only suffixes at content-selected positions are kept: of every window of word
runs, the one with the smallest hash (its minimiser). Equal passages select equal
positions, so each long repeat keeps a suffix in all its documents. Sorting the
suffixes by their beginnings, and those by the words around them, puts equal passages
side by side, where neighbours are compared; from there a match is extended left and right on the documents' words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.scatter import gather, scatter
from lotwise.llm.texts import bytes_column, mix, run_hashes, text_bytes, word_hashes
from lotwise.session import broadcast_if_small, materialize, run_folder

BUCKET_BYTES = 8_000_000
MIN_WORDS = 50
DOCUMENTS_AT_ONCE = 1_000


def selected_positions(runs: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every ``window`` neighbouring runs."""
    if len(runs) <= window:
        return np.array([runs.argmin()]) if len(runs) else np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, window)
    return np.unique(np.arange(len(views)) + views.argmin(axis=1))


def _anchor_words(min_words: int) -> int:
    return min_words * 2 // 5


def _suffixes(words: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Beginning (as a hash), start and surroundings of the suffixes kept for a document.

    Suffixes start at the minimisers of runs of ``_anchor_words``. Every run of
    ``min_words`` words holds one, wherever it stands. The surroundings are hashes of all the runs of
    ``min_words`` words that hold this one, by how far before it they start; 0 where the text is too short.
    """
    k = _anchor_words(min_words)
    hashes = word_hashes(words)
    runs = mix(run_hashes(hashes, k))
    starts = selected_positions(runs, min_words - k + 1)
    whole = (mix(run_hashes(hashes, min_words)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    first = starts[:, None] - np.arange(min_words - k + 1)
    around = np.where((first >= 0) & (first < len(whole)), whole[np.clip(first, 0, len(whole) - 1)], np.uint32(0))
    return runs[starts], starts, around


def _neighbours(doc: np.ndarray, starts: np.ndarray, begins: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Every other document of each group with the same run of words beside the smallest: both and their shift."""
    order = np.lexsort((starts, doc, run, begins))
    doc, starts, begins, run = (x[order] for x in (doc, starts, begins, run))
    new = np.append(True, (begins[1:] != begins[:-1]) | (run[1:] != run[:-1])) if len(doc) else np.empty(0, bool)
    head = np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
    found = np.flatnonzero(doc != doc[head])
    return np.stack([doc[head][found], doc[found], (starts[found] - starts[head][found]).astype(np.int64)])


def _matches(docs: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """Document pairs ``a`` < ``b`` and ``shift`` (position in b minus position in a) whose suffixes begin alike."""
    kinds = {"begins": np.dtype(np.uint64), "starts": np.dtype(np.int32), "around": np.dtype(np.uint32), "owners": np.dtype(np.int32)}

    def enter(batches):
        for batch in batches:
            texts = bytes_column(batch, "text")
            ids, contents = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
                some = [t.split() if t else [] for t in texts[at:at + DOCUMENTS_AT_ONCE]]
                kept = [(i, *_suffixes(words, min_words)) for i, words in enumerate(some) if len(words) >= min_words]
                if not kept:
                    continue
                begins = np.concatenate([x[1] for x in kept])
                arrays = {"begins": begins, "starts": np.concatenate([x[2] for x in kept]).astype(np.int32),
                          "around": np.concatenate([x[3] for x in kept]),
                          "owners": np.repeat([x[0] for x in kept], [len(x[1]) for x in kept]).astype(np.int32)}
                part = slice(at, at + DOCUMENTS_AT_ONCE)
                for rows in scatter((begins % np.uint64(buckets)).astype(np.int64), arrays):
                    # Each row brings along the documents it mentions.
                    mentioned = [np.unique(np.frombuffer(o, np.int32), return_inverse=True)
                                 for o in rows.column(4).to_pylist()]
                    yield pa.RecordBatch.from_arrays([
                        rows.column(0), rows.column(1), rows.column(2), rows.column(3),
                        pa.array([m[1].astype(np.int32).tobytes() for m in mentioned], pa.binary()),
                        pa.array([ids[part][m[0]].tobytes() for m in mentioned], pa.binary()),
                        pa.array([contents[part][m[0]].tobytes() for m in mentioned], pa.binary())],
                        ["bucket", *kinds, "ids", "contents"])

    def compare(table):
        ids, contents = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("ids", "contents"))
        got = gather(table, kinds)
        sizes = [len(x) // 8 for x in table.column("ids").to_pylist()]
        entries = [len(x) // 4 for x in table.column("owners").to_pylist()]
        owner = got["owners"] + np.repeat(np.cumsum(sizes) - sizes, entries)
        # Copies of a text select the same suffixes; the smallest id stands for all.
        order = np.lexsort((ids, contents))
        first = np.append(True, np.diff(contents[order]) != 0) if len(order) else np.empty(0, bool)
        smallest = np.empty(len(ids), np.int64)
        smallest[order] = ids[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        doc, starts, begins = smallest[owner], got["starts"], got["begins"]
        around = got["around"].reshape(len(doc), -1) if len(doc) else np.empty((0, 1), np.uint32)
        order = np.argsort(begins, kind="stable")
        same = begins[order][1:] == begins[order][:-1]
        shared = order[np.append(False, same) | np.append(same, False)] if len(order) else order
        # What two documents have in common before and after the beginning decides which are neighbours.
        pairs = [_neighbours(doc[rows], starts[rows], begins[rows], around[rows, i])
                 for i in range(around.shape[1]) for rows in [shared[around[shared, i] > 0]]]
        found = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return pa.table({"a": found[0], "b": found[1], "shift": found[2]})

    return (docs.select("doc_id", "content", F.col("text").cast("binary").alias("text"))
            .mapInArrow(enter, "bucket int, begins binary, starts binary, around binary, owners binary, ids binary, contents binary")
            .groupBy("bucket").applyInArrow(compare, "a long, b long, shift long"))


def common_runs(left: np.ndarray, right: np.ndarray, shift: int, least: int) -> list[tuple[int, int]]:
    """Start in ``left`` and length of all runs of at least ``least`` equal words at this shift."""
    low, high = max(0, -shift), min(len(left), len(right) - shift)
    if high - low < least:
        return []
    unequal = np.flatnonzero(left[low:high] != right[low + shift:high + shift])
    edges = np.concatenate([[-1], unequal, [high - low]])
    sizes = np.diff(edges) - 1
    return [(int(low + edges[i] + 1), int(sizes[i])) for i in np.flatnonzero(sizes >= least)]


def _extend(pairs: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Every maximal common passage of each pair, as a span of either document."""
    def extend(batches):
        for batch in batches:
            rows = []
            for a, b, shifts, left, right in zip(*(batch.column(i).to_pylist() for i in range(5))):
                left, right = word_hashes(left.split()), word_hashes(right.split())
                for shift in shifts:
                    for start, size in common_runs(left, right, shift, least):
                        rows += [(a, a, start, start + size), (b, a, start + shift, start + shift + size)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "first_doc_id", "start", "end"])

    grouped = pairs.groupBy("a", "b").agg(F.collect_set("shift").alias("shifts"))
    return (grouped.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
            .select("a", "b", "shifts", "left", "right")
            .mapInArrow(extend, "doc_id long, first_doc_id long, start long, end long"))


def repeated_passages(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in more than one document.

    One row per passage and document: ``doc_id``, ``start`` and ``end`` (words),
    ``first_doc_id`` and ``kept``. The document with the smallest id keeps the
    passage (``kept``); in the others the row names a document that has it.
    Overlapping passages of a document that share ``kept`` are one row. An exact
    copy of a whole text is one passage from its first word to its last.

    Words are what stands between ASCII white space, compared with their case.
    Null, empty and short texts have no passages; repeats inside one document
    don't count. Rows with a null ``doc_id`` are left out, and rows that repeat
    an id are read as further texts of that document. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    docs = (docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("content")))
    buckets = max(16, round(text_bytes(docs) / BUCKET_BYTES))
    pairs = materialize(_matches(docs, min_words, buckets).distinct(), f"{folder}/pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = materialize(docs.join(broadcast_if_small(wanted), "doc_id", "left_semi")
                        .select("doc_id", F.col("text").cast("binary").alias("text")), f"{folder}/texts")
    spans = _extend(pairs, texts, min_words)

    sizes = docs.select("doc_id", "content", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("end"))
    sizes = materialize(sizes.where(F.col("end") >= min_words), f"{folder}/sizes")
    copied = sizes.groupBy("content").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("copies")).where("copies > 1")
    copies = (sizes.join(copied, "content")
              .select("doc_id", "first_doc_id", F.lit(0).cast("long").alias("start"), "end").distinct())

    # A document that many others repeat has the same span from each of them. Overlapping spans become one.
    marked = (spans.union(copies.select(*spans.columns)).withColumn("kept", F.col("doc_id") == F.col("first_doc_id"))
              .groupBy("doc_id", "kept", "start", "end").agg(F.min("first_doc_id").alias("first_doc_id")))
    inside = Window.partitionBy("doc_id", "kept").orderBy("start", "end")
    reach = F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return (marked.withColumn("_new", (F.col("start") > F.coalesce(reach, F.lit(-1))).cast("int"))
            .withColumn("_span", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "kept", "_span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", "start", "end", "first_doc_id", "kept"))


_WORD = re.compile(rb"[^\x20\x09-\x0D]+\s*")


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """A text without the words of these spans; all else stays as it is."""
    ends = [0, *(m.end() for m in _WORD.finditer(text))]
    ends[0] = len(text) - len(text.lstrip())
    kept, at = [text[:ends[0]]], 0
    for start, end in sorted(spans):
        kept.append(text[ends[at]:ends[max(start, at)]])
        at = max(at, end)
    return b"".join(kept) + text[ends[at]:]


def drop_repeats(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each repeated passage left only in the document that keeps it.

    Texts lose the passages that ``repeated_passages`` doesn't keep; documents
    that have no words left are dropped. Rows without such passages stay as they
    are, empty and null texts included.
    """
    spans = (repeated_passages(docs, min_words=min_words).where("not kept")
             .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    spans = materialize(spans, run_folder(docs.sparkSession, "passages"))

    @F.udf("binary", useArrow=True)
    def cut(text, passages):
        return None if passages is None else without_words(bytes(text), [(p["start"], p["end"]) for p in passages])

    joined = docs.join(broadcast_if_small(spans), docs.doc_id == F.col("_doc"), "left")
    # Else the filter below cuts every text a second time, in further worker processes.
    cut = cut.asNondeterministic()
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(
        cut(F.when(F.col("_spans").isNotNull(), F.col("text").cast("binary")), "_spans").cast("string"))
    return (joined.withColumn("text", text).where(F.col("_spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*docs.columns))
