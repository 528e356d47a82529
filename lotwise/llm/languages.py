"""Languages of texts, by cross-parsing.

A text is cut into the longest phrases that occur in sample text of a language. In its own
language phrases are long, so few are needed. Each phrase counts as many bits as it takes to
point into the sample, and the language with the fewest bits wins.

A suffix automaton of the sample accepts exactly its substrings. Its transitions fill a table
in which a failed match already leads to the start of the next phrase, so many texts are parsed
side by side, one symbol of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import broadcast_if_small

UNKNOWN = "und"
# The sample of a language: so many excerpts are drawn and used until there are so many bytes.
EXCERPTS, EXCERPT_CHARS, SAMPLE_BYTES = 512, 1_024, 65_536
# Longer phrases are cut, so that a passage which happens to stand in the sample counts like other text of the language.
LONGEST_PHRASE = 12
# A phrase ends where a piece of this many symbols does, so that long texts are parsed side by side too.
PIECE = 512
BATCH_BYTES = 1 << 22
# Counts as sample text of any language, so that one with hardly a sample can't win by cheap phrases.
LEAST_BYTES = 4_096

_MODEL = "lang string, size int, states int, sources binary, symbols binary, targets binary"


def _letters_only() -> np.ndarray:
    """What each byte counts as: letters and parts of them as themselves, all else as a space."""
    kept = np.full(256, ord(" "), np.uint8)
    kept[128:] = np.arange(128, 256)
    kept[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return kept


_KEPT = _letters_only()


def symbols(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of lower-case texts in a row, with one space for all that stands between words, and each one's length."""
    # Every text is followed by a space, which also keeps words of different texts apart.
    whole = _KEPT[np.frombuffer(b" ".join([*(t or b"" for t in texts), b""]), np.uint8)]
    keep = np.append(True, (whole[1:] != 32) | (whole[:-1] != 32)) if len(whole) else np.empty(0, bool)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    kept = np.append(0, np.cumsum(keep))[ends] if len(texts) else np.empty(0, np.int64)
    return whole[keep], np.diff(kept, prepend=0)


def automaton(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The suffix automaton of ``text``: sources, bytes and targets of its transitions, and its number of states.

    State 0 is the start; states that short strings reach come first.
    """
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        state, now = last, len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = now
            state = link[state]
        if state >= 0:
            target = following[state][symbol]
            if length[target] == length[state] + 1:
                link[now] = target
            else:
                # The target also ends longer strings; a copy stands for the shorter ones.
                copy = len(following)
                following.append(following[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[now] = copy
                while state >= 0 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
        last = now
    number = np.argsort(np.argsort(length, kind="stable"))
    sources = np.repeat(number, [len(f) for f in following])
    found = np.fromiter((s for f in following for s in f), np.uint8, len(sources))
    targets = np.fromiter((t for f in following for t in f.values()), np.int64, len(sources))
    return sources, found, number[targets] if len(targets) else targets, len(following)


class Parser(NamedTuple):
    """A language's automaton as one table of next positions; odd entries begin a phrase."""
    symbol: np.ndarray
    table: np.ndarray
    bits: float

    @classmethod
    def build(cls, row: dict) -> Parser:
        sources, targets = (np.frombuffer(row[name], np.int32) for name in ("sources", "targets"))
        found = np.frombuffer(row["symbols"], np.uint8)
        known = np.unique(found)
        width = len(known) + 1
        symbol = np.zeros(256, np.uint8)
        symbol[known] = np.arange(1, width)
        table = np.zeros((row["states"], width), np.int32)
        first = sources == 0
        table[:] = 1
        table[:, symbol[found[first]]] = 2 * width * targets[first] + 1
        rest = ~first
        table[sources[rest], symbol[found[rest]]] = 2 * width * targets[rest]
        return cls(symbol, table.ravel(), float(np.log2(row["size"] + LEAST_BYTES)))

    def phrases(self, columns: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Phrases of each column's text; row t holds the t-th symbols, of the first ``active[t]`` columns."""
        count, place, length = (np.zeros(columns.shape[1], np.int32) for _ in range(3))
        for row, n in zip(self.symbol[columns], active):
            found = self.table.take(place[:n] + row[:n])
            begins = found & 1
            count[:n] += begins
            found >>= 1
            length[:n] *= 1 - begins
            length[:n] += 1
            found *= length[:n] < LONGEST_PHRASE
            place[:n] = found
        return count


def _pieces(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as columns of at most ``PIECE`` symbols, long ones first; columns still running at each row; each column's text."""
    parts = -(-lengths // PIECE)
    owner = np.repeat(np.arange(len(lengths)), parts)
    size = np.full(len(owner), PIECE)
    ends = np.cumsum(parts) - 1
    size[ends[parts > 0]] = (lengths - (parts - 1) * PIECE)[parts > 0]
    grid = np.zeros((len(owner), PIECE), np.uint8)
    grid[np.arange(PIECE) < size[:, None]] = text
    order = np.argsort(-size, kind="stable")
    active = len(size) - np.searchsorted(np.sort(size), np.arange(PIECE), side="right")
    return np.ascontiguousarray(grid[order].T), active[active > 0], owner[order]


def learn(labelled: DataFrame) -> list[dict]:
    """A suffix automaton of sample text for every language in ``labelled``.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either, or without text, teach nothing. Of each language
    ``EXCERPTS`` rows are drawn by a hash, with up to ``EXCERPT_CHARS`` characters from a place drawn likewise, and
    equal excerpts count once. The result is about 2 MB a language.
    """
    rows = labelled.select("lang", "text", F.xxhash64(*labelled.columns).alias("draw")).where("lang is not null")
    # Some more than needed are drawn by their share first, so that one task can rank them.
    shares = rows.groupBy("lang").agg((4 * EXCERPTS / F.count("*")).alias("share"))
    drawn = rows.join(broadcast_if_small(shares), "lang").where((F.length("text") > 0) & (F.col("draw") / 2.0 ** 64 + 0.5 <= F.col("share")))
    place = F.pmod("draw", F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1) + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    excerpts = (drawn.select("lang", "draw", F.lower(F.substring("text", place.cast("int"), F.lit(EXCERPT_CHARS))).alias("excerpt"))
                .withColumn("rank", rank).where(F.col("rank") <= EXCERPTS)
                .groupBy("lang", "excerpt").agg(F.min("draw").alias("draw")))

    def build(table: pa.Table) -> pa.Table:
        text, _ = symbols([t.encode() for t in table.sort_by("draw").column("excerpt").to_pylist()])
        text = text[:SAMPLE_BYTES]
        sources, found, targets, states = automaton(text.tobytes())
        return pa.table({"lang": table.column("lang")[:1], "size": pa.array([len(text)], pa.int32()), "states": pa.array([states], pa.int32()),
                         "sources": pa.array([sources.astype(np.int32).tobytes()], pa.binary()),
                         "symbols": pa.array([found.tobytes()], pa.binary()),
                         "targets": pa.array([targets.astype(np.int32).tobytes()], pa.binary())})

    return excerpts.groupBy("lang").applyInArrow(build, _MODEL).orderBy("lang").toArrow().to_pylist()


_parsers: dict[str, list[Parser]] = {}


def _worker_parsers(key: str, models: list[dict]) -> list[Parser]:
    """This worker process's parsers, kept from task to task."""
    if key not in _parsers:
        _parsers.clear()
        _parsers[key] = [Parser.build(row) for row in models]
    return _parsers[key]


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, from its ``text`` alone.

    ``labelled`` teaches the languages, see ``learn``. The score is how much fewer bits the language needs than
    the next best, from 0 (none) to 1; it is 1 if there is only one language. Ties go to the language that sorts first.
    Texts that are null or have no letter are ``und``, with score 0, as are all if no language was learned.
    """
    models = learn(labelled)
    names = [row["lang"] for row in models]
    shared = docs.sparkSession.sparkContext.broadcast(models)
    key = f"{docs.sparkSession.sparkContext.applicationId}-{shared._jbroadcast.id()}"

    def answer(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The best language's number and its score for each text."""
        columns, active, owner = _pieces(*symbols(texts))
        bits = np.stack([np.bincount(owner, parser.phrases(columns, active), len(texts)) * parser.bits
                         for parser in _worker_parsers(key, shared.value)])
        best = bits.argmin(axis=0)
        if len(bits) == 1:
            return best, np.ones(len(texts))
        two = np.partition(bits, 1, axis=0)[:2]
        return best, 1 - two[0] / np.maximum(two[1], 1e-9)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            texts = batch.column(1).to_pylist()
            group = np.cumsum([len(t or b"") + 1 for t in texts]) // BATCH_BYTES
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
            found = [answer(texts[a:b]) for a, b in zip(edges, edges[1:])] if names else [
                (np.zeros(len(texts), int), np.zeros(len(texts)))]
            best, score = (np.concatenate(parts) for parts in zip(*found))
            absent = ~batch.column(2).to_numpy(zero_copy_only=False) if names else np.ones(len(texts), bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([UNKNOWN if no else names[b] for b, no in zip(best, absent)], pa.string()),
                 pa.array(np.where(absent, 0.0, score))], ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select("doc_id", F.lower("text").cast("binary").alias("text"), has_letter.alias("has_letter"))
            .mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"))
