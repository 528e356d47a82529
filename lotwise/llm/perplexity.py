"""Document quality as perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney trigram model. Every word that
trusted text uses a few times counts as itself, all others by their shape
(capitals, digits, symbols). Interpolation is written as corrections
that add up: a document's log-probability is the sum of one value for each of
its words, word pairs and triples. The corrections of the most used triples
travel to every task. All others stay in shards, which documents' remaining
n-grams join. A shard holds all triples that end in the same pair, as sorted
and compressed counts, so a word asks one shard for its pair and its triple at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import bytes_column, mix, release_tokens, text_bytes, word_hashes
from lotwise.session import broadcast_if_small, materialize, run_folder

# Words used less often in trusted text count by their shape.
LEAST_USES = 5
# The most used triples, whose corrections every task holds.
FREQUENT_NGRAMS = 1_048_576
# Text for each shard of the model, and the least number of shards.
SHARD_BYTES = 8 << 20
LEAST_SHARDS = 8
# Text whose n-grams a task sends off together.
BYTES_AT_ONCE = 4 << 20
# A word outside the vocabulary is one of about this many of its shape.
RARE_WORDS = 100_000
# Trusted documents, one in so many, that set the thresholds instead of training the model.
HELD_OUT = 5
START, END, SHAPES = 1, 2, 3
FIRST_WORD = SHAPES + 12
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))


def shape(word: bytes) -> int:
    """Id of a word's shape: capitals (none, first, all) and other signs (none, stop, digits, symbols)."""
    rest = word.translate(None, LETTERS)
    capitals = 2 if word.isupper() and len(word) > 2 else int(word[:1].isupper())
    signs = 0 if not rest else 1 if rest in (b".", b",") and word.endswith(rest) else 2 if rest.isdigit() else 3
    return SHAPES + 4 * capitals + signs


class WordIds(dict):
    """Ids of words: a vocabulary word's own, any other's shape.

    The vocabulary is held as sorted hashes, so it may grow with the corpus.
    Words met are remembered; beyond ``limit`` they are looked up anew.
    """

    def __init__(self, words: list[bytes], limit: int = 300_000):
        hashes = word_hashes(words)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.limit = hashes[order], (FIRST_WORD + order).astype(np.int32), limit

    def sequences(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Each text's ids between two start marks and an end mark."""
        split = [(text or b"").split() for text in texts]
        new = set().union(*split).difference(self)
        if len(self) + len(new) > self.limit:
            self.clear()
            new = set().union(*split)
        new = list(new)
        at, hit = _look_up(self.hashes, word_hashes(new))
        self.update((word, self.ids[i].item() if known else shape(word)) for word, i, known in zip(new, at.tolist(), hit.tolist()))
        return [np.array([START, START, *map(self.__getitem__, words), END], np.int64) for words in split]

    def sequence(self, text: bytes | None) -> np.ndarray:
        return self.sequences([text])[0]


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed by byte position, as small ones differ in few bytes."""
    planes = [np.ascontiguousarray(c, np.int64).view(np.uint8).reshape(-1, 8).T for c in columns]
    return zstandard.compress(np.concatenate(planes).tobytes(), 3)


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0]


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted ``keys`` begins."""
    changes = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(np.concatenate([np.ones(min(len(keys[0]), 1), bool), changes]))


def _order(pairs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The order by pair, then by word id, from two plain sorts: much faster than ``np.lexsort``."""
    order = np.argsort(pairs)
    place = np.zeros(len(pairs), np.int64)
    place[order[_starts(pairs[order])[1:]]] = 1
    place[order] = np.cumsum(place[order])
    return np.argsort(place << 32 | ids)


def _merge(pairs: np.ndarray, ids: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct combinations of pair and word id, and the sum of ``n`` for each."""
    order = _order(pairs, ids)
    keys = [pairs[order], ids[order]]
    first = _starts(*keys)
    return [k[first] for k in keys] + [np.add.reduceat(n[order], first) if len(first) else n]


def _deal(pairs: np.ndarray, shards: int, columns: list[np.ndarray]) -> tuple[list[int], list[bytes]]:
    """Rows dealt to shards by the hash of their pair, in one packed block for each shard."""
    # The narrowest type sorts fastest.
    shard = (mix(pairs.astype(np.uint64)) % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    parts = [part for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(part)]
    return [int(shard[part[0]]) for part in parts], [_pack(*[c[part] for c in columns]) for part in parts]


def _portions(batches) -> Iterator[tuple[list[int], list[bytes | None]]]:
    """Row numbers and texts of neighbouring documents, about ``BYTES_AT_ONCE`` at a time."""
    release_tokens()
    rows, texts, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column("_row").to_pylist(), bytes_column(batch, "text")):
            rows.append(row)
            texts.append(text)
            size += len(text or b"")
            if size >= BYTES_AT_ONCE:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def _triple_hashes(before: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """One number for each triple of a word and the pair after it."""
    return mix(mix(pairs.astype(np.uint64)) ^ before.astype(np.uint64)).view(np.int64)


def frequent_words(docs: DataFrame) -> list[bytes]:
    """All words that the texts use at least ``LEAST_USES`` times, most frequent first."""
    counts = (docs.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
              .groupBy("word").count().where(F.col("count") >= LEAST_USES).orderBy(F.desc("count"), "word"))
    return counts.select(F.col("word").cast("binary")).toArrow().column("word").to_pylist()


def count_ngrams(docs: DataFrame, words: list[bytes], shards: int) -> DataFrame:
    """The counts behind the model: a row of packed ``ngrams`` and ``pairs`` for each shard.

    ``ngrams`` holds every triple, sorted by its last pair, with its count and what
    follows its first pair: how often anything does, and how many words do once, twice
    and more often. A triple without first word (0) says this of the pair itself.
    ``pairs`` holds each pair with the number of words seen before it. ``triple_uses``
    and ``pair_uses`` tell how many of either were counted 1, 2, 3 and 4 times.
    """
    ids = WordIds(words)

    def count(batches):
        for _, texts in _portions(batches):
            found = [s for s in ids.sequences(texts) if len(s) > 3]
            if found:
                first = np.concatenate([s[:-2] << 32 | s[1:-1] for s in found])
                first, last, n = _merge(first, np.concatenate([s[2:] for s in found]), np.ones(len(first), np.int64))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, _deal(first, shards, [first, last, n]))), ["shard", "packed"])

    def follow(rows: pa.Table) -> pa.Table:
        """Join what follows each first pair to its triples and send them to the shard of their last pair."""
        release_tokens()
        first, last, n = np.concatenate([_unpack(p, 3) for p in rows.column("packed").to_pylist()], axis=1)
        first, last, n = _merge(first, last, n)
        at = _starts(first)
        facts = [np.add.reduceat(x.astype(np.int64), at) for x in (n, n == 1, n == 2, n > 2)]
        sizes, none = np.diff(np.append(at, len(n))), np.zeros(len(at), np.int64)
        pairs = np.concatenate([(first & 0xFFFFFFFF) << 32 | last, first[at]])
        columns = [pairs, np.concatenate([first >> 32, none]), np.concatenate([n, none]),
                   *[np.concatenate([np.repeat(f, sizes), f]) for f in facts]]
        order = _order(pairs, columns[1])
        return pa.table(dict(zip(["shard", "packed"], _deal(pairs[order], shards, [c[order] for c in columns]))),
                        pa.schema([("shard", pa.int64()), ("packed", pa.binary())]))

    def finish(rows: pa.Table) -> pa.Table:
        columns = np.concatenate([_unpack(p, 7) for p in rows.column("packed").to_pylist()], axis=1)
        columns = columns[:, _order(columns[0], columns[1])]
        pairs, seen = np.unique(columns[0][columns[1] > 0], return_counts=True)
        uses = [[int((n == i).sum()) for i in (1, 2, 3, 4)] for n in (columns[2], seen)]
        return pa.table({"shard": rows.column("shard")[:1], "ngrams": [_pack(*columns)], "pairs": [_pack(pairs, seen)],
                         "triple_uses": [uses[0]], "pair_uses": [uses[1]]})

    dealt = (docs.select(F.lit(0).cast("long").alias("_row"), F.col("text").cast("binary").alias("text"))
             .mapInArrow(count, "shard long, packed binary").groupBy("shard").applyInArrow(follow, "shard long, packed binary"))
    return dealt.groupBy("shard").applyInArrow(
        finish, "shard long, ngrams binary, pairs binary, triple_uses array<long>, pair_uses array<long>")


def discounts(uses: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = uses
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.array([0] + [min(max(i - (i + 1) * y * b / a, 0.1), i) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))])


def _word_facts(batches) -> Iterator[pa.RecordBatch]:
    """Per word what follows it in a shard's pairs, as for ``ngrams``, and how many words come ``before`` it."""
    for batch in batches:
        for packed in batch.column("pairs").to_pylist():
            pairs, n = _unpack(packed, 2)
            if not len(pairs):
                continue
            at = _starts(pairs >> 32)
            facts = [np.add.reduceat(x.astype(np.int64), at) for x in (n, n == 1, n == 2, n > 2)]
            last, before = np.unique(pairs & 0xFFFFFFFF, return_counts=True)
            for columns in ([pairs[at] >> 32, *facts, np.zeros(len(at), np.int64)], [last, *[np.zeros(len(last), np.int64)] * 4, before]):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "total", "once", "twice", "more", "before"])


def _corrections(ngrams: bytes, chance: np.ndarray, left: np.ndarray, totals: np.ndarray, pair_cuts: np.ndarray,
                 triple_cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """A shard's sorted pairs and their corrections; its triples as place of the pair and first word, their corrections and counts."""
    pairs, before, n, total, *follow = _unpack(ngrams, 7)
    at = _starts(pairs)
    place = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(pairs))))
    own = before == 0
    seen = np.bincount(place[~own], minlength=len(at))
    word, last = pairs[at] >> 32, pairs[at] & 0xFFFFFFFF
    spare = triple_cuts[1:] @ np.array(follow) / total
    lower = left[word] * chance[last]
    pair_chance = lower + (seen - pair_cuts[np.minimum(seen, 3)]) / np.maximum(totals[word], 1)
    by_pair = np.log(pair_chance / lower)
    by_pair[place[own]] += np.log(spare[own])
    by_triple = np.log1p((n - triple_cuts[np.minimum(n, 3)]) / total / (spare * pair_chance[place]))
    return pairs[at], by_pair, place << 32 | before, by_triple, n


def train(docs: DataFrame, words: list[bytes], shards: int = LEAST_SHARDS) -> tuple[np.ndarray, tuple, DataFrame, int]:
    """The model: corrections by word id, what turns counts into corrections, the counts by shard, and the number of shards."""
    counts = materialize(count_ngrams(docs, words, shards), run_folder(docs.sparkSession, "ngram-model"))
    uses = counts.agg(*[F.coalesce(F.sum(F.col(name)[i]), F.lit(0)) for name in ("pair_uses", "triple_uses") for i in range(4)]).first()
    pair_cuts, triple_cuts = discounts(uses[:4]), discounts(uses[4:])
    # Single words: at most as many rows as the vocabulary has ids.
    names = ["total", "once", "twice", "more", "before"]
    facts = (counts.select("pairs").mapInArrow(_word_facts, "id long, " + ", ".join(f"{name} long" for name in names))
             .groupBy("id").agg(*[F.sum(name).alias(name) for name in names]).toArrow())
    table = np.zeros((5, FIRST_WORD + len(words)))
    table[:, facts.column("id").to_numpy()] = [facts.column(name).to_numpy() for name in names]
    totals, before = table[0], table[4]
    share = np.maximum(before - 0.75, 0) / max(before.sum(), 1)
    chance = share + (1 - share.sum()) / len(share)
    left = np.where(totals > 0, pair_cuts[1:] @ table[1:4] / np.maximum(totals, 1), 1.0)
    by_word = np.log(chance) + np.log(left)
    by_word[START] = np.log(left[START])
    by_word[SHAPES:FIRST_WORD] -= np.log(RARE_WORDS)
    return by_word, (chance, left, totals, pair_cuts, triple_cuts), counts, shards


def _frequent(counts: DataFrame, rules) -> pa.Table:
    """The most used triples as sorted hashes, each with its own and its last pair's correction."""
    def repeated(batches):
        for batch in batches:
            for ngrams in batch.column("ngrams").to_pylist():
                pairs, by_pair, triples, by_triple, n = _corrections(ngrams, *rules.value)
                often = n > 1
                place, before = triples[often] >> 32, triples[often] & 0xFFFFFFFF
                yield pa.RecordBatch.from_arrays([pa.array(_triple_hashes(before, pairs[place])), pa.array(by_pair[place] + by_triple[often]),
                                                  pa.array(n[often])], ["gram", "value", "n"])

    found = counts.select("ngrams").mapInArrow(repeated, "gram long, value double, n long")
    return found.orderBy(F.desc("n"), "gram").limit(FREQUENT_NGRAMS).select("gram", "value").toArrow().sort_by("gram")


def log_probabilities(docs: DataFrame, words: list[bytes], by_word: np.ndarray, rules: tuple, counts: DataFrame, shards: int) -> DataFrame:
    """``docs`` without their texts, with ``words`` and ``log_probability`` (of the words and the end)."""
    context = docs.sparkSession.sparkContext
    rules = context.broadcast(rules)
    frequent = _frequent(counts, rules)
    shared = context.broadcast((WordIds(words), by_word, frequent.column("gram").to_numpy(), frequent.column("value").to_numpy()))
    names = ["shard", "first", "packed", "_row", "words", "part"]

    def score(batches) -> Iterator[pa.RecordBatch]:
        """A row per document with what the task knows, and rows of n-grams for the shards."""
        ids, by_word, known, value = shared.value
        for rows, texts in _portions(batches):
            found = ids.sequences(texts)
            owner = np.repeat(np.arange(len(found)), [len(s) - 1 for s in found])
            pairs = np.concatenate([s[:-1] << 32 | s[1:] for s in found])
            before = np.concatenate([np.append(0, s[:-2]) for s in found])
            grams = _triple_hashes(before, pairs)
            # Neighbours in order are found in memory that the last search has just read.
            order = np.argsort(grams)
            owner, pairs, before = owner[order], pairs[order], before[order]
            at, hit = _look_up(known, grams[order])
            sums = np.bincount(owner, by_word[pairs & 0xFFFFFFFF], len(found))
            if hit.any():
                sums += np.bincount(owner[hit], value[at[hit]], len(found))
            none = pa.nulls(len(found), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(rows) % shards), pa.nulls(len(found), pa.int64()), none, pa.array(rows, pa.int64()),
                 pa.array([len(s) - 3 for s in found], pa.int64()), pa.array(sums)], names)
            pairs, asked = pairs[~hit], before[~hit] << 32 | owner[~hit]
            order = np.argsort(pairs)
            to, packed = _deal(pairs[order], shards, [pairs[order], asked[order]])
            none = pa.nulls(len(to), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int64()), pa.array([rows[0]] * len(to), pa.int64()), pa.array(packed, pa.binary()),
                                              none, none, pa.nulls(len(to), pa.float64())], names)

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        """What a shard adds to each document, next to what the documents bring along."""
        release_tokens()
        asks = pc.is_valid(asked.column("packed"))
        answers = [asked.filter(pc.invert(asks)).select(["_row", "words", "part"])]
        asked = asked.filter(asks)
        if len(held) and len(asked):
            known, by_pair, triples, by_triple, _ = _corrections(held.column("ngrams")[0].as_py(), *rules.value)
            for first, packed in zip(asked.column("first").to_pylist(), asked.column("packed").to_pylist()):
                pairs, asks_of = _unpack(packed, 2)
                at, hit = _look_up(known, pairs)
                if not hit.any():
                    continue
                at, before, owner = at[hit], asks_of[hit] >> 32, asks_of[hit] & 0xFFFFFFFF
                where, full = _look_up(triples, at << 32 | before)
                parts = np.bincount(owner, by_pair[at] + np.where(full, by_triple[where], 0))
                rows = np.unique(owner)
                answers.append(pa.table({"_row": rows + first, "words": pa.nulls(len(rows), pa.int64()), "part": parts[rows]}))
        return pa.concat_tables(answers)

    keep = [c for c in docs.columns if c not in ("text", "_row")]
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    # Numbers belong to this reading of the table, so the rows are stored with them.
    rows = materialize(numbered.select("_row", *keep), run_folder(docs.sparkSession, "rows"))
    scored = numbered.select("_row", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "shard long, first long, packed binary, _row long, words long, part double")
    totals = (scored.groupBy("shard").cogroup(counts.select("shard", "ngrams").groupBy("shard"))
              .applyInArrow(look_up, "_row long, words long, part double")
              .groupBy("_row").agg(F.max("words").alias("words"), F.sum("part").alias("log_probability")))
    return rows.join(totals, "_row").drop("_row")


def _look_up(known: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each n-gram stands among the sorted known ones, and whether it does."""
    if not len(known):
        return np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return at, known[at] == grams


# A short text's score leans on its language's median as if it had so many more words.
LEAN_WORDS = 15
# Scores beyond the upper quartile by so many interquartile ranges are rejected.
FENCE = 3.0
# An interquartile range counts as at least this much, so that few examples don't set a narrow limit.
LEAST_RANGE = 0.25
# Languages with fewer trusted examples than this share the limit of all languages.
LEAST_EXAMPLES = 100


def classify_quality(docs: DataFrame, labels: DataFrame, *, held_out: int = HELD_OUT) -> DataFrame:
    """Judge every document by its perplexity under a model of the trusted ones.

    Trusted are the documents that ``labels`` (``doc_id``, ``quality``, ``toxic``)
    gives quality 1 and no toxicity. All of them take part: one in ``held_out``
    sets the thresholds, the others train the model. Returns ``docs`` without
    ``text``, with ``words``, ``perplexity`` (per word), ``score`` (its logarithm,
    steadied for short texts), ``limit`` and ``kept``.

    The limit is a language's upper quartile of trusted scores plus ``FENCE``
    interquartile ranges; a language with few trusted documents, null included,
    has the limit of all together. Texts without words have a null perplexity
    and are kept, as is everything when no document is trusted. Rows are judged
    one by one, so repeated rows and null keys keep their own result.
    """
    trusted_ids = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    trusted = docs.where("text is not null").join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(held_out))
    training = trusted.where(fold != 0).select("text")
    words = frequent_words(training)
    model = train(training, words, max(LEAST_SHARDS, text_bytes(docs) // SHARD_BYTES))
    kept = [c for c in docs.columns if c not in ("words", "perplexity", "score", "limit", "kept")]
    judged = log_probabilities(docs.select(*kept), words, *model)
    judged = materialize(judged, run_folder(docs.sparkSession, "log-probabilities")).withColumn(
        "_cost", F.when(F.col("words") > 0, -F.col("log_probability") / (F.col("words") + 1)))

    examples = judged.where("_cost is not null").join(
        broadcast_if_small(trusted_ids.where(fold == 0)), "doc_id", "left_semi")

    def per_language(rows: DataFrame, column: str, shares: list[float], name: str) -> DataFrame:
        """Quantiles by language, and in the row without language those of all."""
        found = F.percentile_approx(column, shares, 10_000).alias(name)
        own = rows.where("lang is not null").groupBy("lang").agg(found, F.count("*").alias("_n"))
        return own.where(F.col("_n") >= LEAST_EXAMPLES).drop("_n").unionByName(
            rows.agg(found).withColumn("lang", F.lit(None).cast("string")))

    def attach(rows: DataFrame, table: DataFrame, name: str) -> DataFrame:
        """Languages are labels: one small table for every task."""
        overall = table.where("lang is null").select(F.col(name).alias("_all"))
        own = table.where("lang is not null").withColumnRenamed("lang", "_lang")
        return (rows.join(broadcast_if_small(own), F.col("lang") == F.col("_lang"), "left").crossJoin(F.broadcast(overall))
                .withColumn(name, F.coalesce(name, "_all")).drop("_lang", "_all"))

    def steadied(rows: DataFrame) -> DataFrame:
        score = ((F.col("_cost") * (F.col("words") + 1) + LEAN_WORDS * F.element_at("_middle", 1))
                 / (F.col("words") + 1 + LEAN_WORDS))
        return attach(rows, middles, "_middle").withColumn("score", score).drop("_middle")

    middles = per_language(examples, "_cost", [0.5], "_middle")
    quartiles = per_language(steadied(examples), "score", [0.25, 0.75], "_quartiles")
    low, high = F.element_at("_quartiles", 1), F.element_at("_quartiles", 2)
    return (attach(steadied(judged), quartiles, "_quartiles")
            .withColumn("limit", high + FENCE * F.greatest(high - low, F.lit(LEAST_RANGE)))
            .withColumn("perplexity", F.exp("_cost"))
            .withColumn("kept", F.coalesce(F.col("score") <= F.col("limit"), F.lit(True)))
            .select(*[c for c in kept if c != "text"], "words", "perplexity", "score", "limit", "kept"))
