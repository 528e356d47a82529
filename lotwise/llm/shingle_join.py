"""Exact Jaccard similarity join of word shingles by partitioning their universe.

Similar sets differ in few shingles. Every size band hashes the universe of
shingles into more segments than its similar pairs can have differences, so such
a pair must agree in at least one segment. Documents are indexed by the subsets
their shingles form in each segment; in small sets some segments also get their
one-deletion neighbourhood, which tolerates a difference and so needs fewer
segments. A cost estimate settles the allocation per band. Documents that meet
in the index are compared exactly.
"""

from __future__ import annotations

from math import ceil, exp
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.scatter import gather, scatter
from lotwise.llm.texts import bytes_column, mix, shingles, text_bytes
from lotwise.session import broadcast_if_small, materialize, run_folder

BUCKET_BYTES = 16_000_000
DOCUMENTS_AT_ONCE = 2_000
# Index lists up to this size are compared pair by pair right away.
SHORT_LIST = 8
# Members of longer lists are compared in blocks of so many, dealt to at least so many buckets.
BLOCK_SETS = 1_000
BLOCK_BUCKETS = 200
# 64-bit parts of sketches that are compared in one step.
SLOTS_AT_ONCE = 1_000_000


class Band(NamedTuple):
    """How sets of ``low`` to ``high - 1`` shingles, and larger ones similar to them, are indexed."""

    low: int
    high: int
    segments: int
    deletion: int  # the first so many segments also index their one-deletion neighbourhood
    slack: int  # how much matching capacity a pair has beyond the one segment it needs


def allocate(low: int, high: int, percent: int, rows: int) -> Band:
    """The cheapest allocation that no similar pair of the band can slip through.

    A segment with the plain subset absorbs 1 difference, one with the deletion
    neighbourhood 2, so capacities must exceed the band's largest difference. An
    empty segment matches without an index entry. With ``slack`` more capacity
    than needed, only documents with more empty capacity than that must index
    their empty segments too. The cost counts index entries and, for those rare
    documents, the comparisons among them.
    """
    need = (high - 1) * (100 - percent) // percent + 1
    best = None
    for deletion in range(min(need, 3) + 1):
        for slack in range(13):
            plain = need + slack - 2 * deletion
            if plain < 0 or plain + deletion == 0:
                continue
            mean = low / (plain + deletion)
            empty = exp(-mean) * (plain + 2 * deletion * (1 + mean))
            term = tail = exp(-empty)
            for i in range(1, slack + 1):
                term *= empty / i
                tail += term
            rare = max(0.0, 1 - tail)
            cost = plain + deletion * (1 + mean) + rows * rare * rare * max(empty, slack + 1)
            if best is None or cost < best[0]:
                best = cost, Band(low, high, plain + deletion, deletion, slack)
    return best[1]


def size_bands(percent: int, rows: int, largest: int = 1 << 40) -> list[Band]:
    """Bands so wide that a similar pair's sizes lie in one band or in two neighbours."""
    bands, low = [], 1
    while low < largest:
        high = max(low + 1, ceil(low * max(1.4, 102 / percent)))
        bands.append(allocate(low, high, percent, rows))
        low = high
    return bands


def index_entries(items: np.ndarray, bands: list[Band], percent: int) -> np.ndarray:
    """A set's index entries, as 64-bit hashes."""
    if not len(items):
        return items
    own = next(i for i, band in enumerate(bands) if len(items) < band.high)
    # The smaller set of a pair decides on the band; this one may be the larger.
    schemes = [own] if own == 0 or len(items) * percent >= bands[own].low * 100 else [own - 1, own]
    found = []
    for number in schemes:
        band = bands[number]
        salt = np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        segment = (mix(items ^ salt) % np.uint64(band.segments)).astype(np.int64)
        # Sums of the halves stay below 2^53, so doubles hold them exactly.
        low, high = (items & np.uint64(0xFFFFFFFF)).astype(np.float64), (items >> np.uint64(32)).astype(np.float64)
        counts = np.bincount(segment, minlength=band.segments)
        lows = np.bincount(segment, low, band.segments)
        highs = np.bincount(segment, high, band.segments)

        def entries(at, lows, highs):
            subset = mix(lows.astype(np.uint64) ^ mix(highs.astype(np.uint64) + salt))
            return mix(subset + at.astype(np.uint64) * np.uint64(0xD1342543DE82EF95) + salt)

        at = np.arange(band.segments)
        empty = (counts[band.deletion:] == 0).sum() + 2 * (counts[:band.deletion] <= 1).sum()
        index_empty = empty > band.slack
        kept = (counts > 0) | index_empty
        found.append(entries(at[kept], lows[kept], highs[kept]))
        if band.deletion:
            inside = segment < band.deletion
            inside &= (counts[segment] > 1) | index_empty
            part = segment[inside]
            found.append(entries(part, lows[part] - low[inside], highs[part] - high[inside]))
    return np.concatenate(found)


def _set_key(items: np.ndarray) -> int:
    """One number for a whole set, equal for equal sets."""
    return int(mix(np.append(mix(items), np.uint64(len(items))).sum(keepdims=True)).view(np.int64)[0])


def _index(docs: DataFrame, words: int, percent: int, buckets: int, rows: int) -> DataFrame:
    """Pairs of set keys (``a`` < ``b``) that meet in a short index list or with its first
    member; longer lists also come whole, as rows with their ``list`` and member ``a``."""
    bands = size_bands(percent, rows)
    kinds = {"entries": np.dtype(np.uint32), "keys": np.dtype(np.int64), "counts": np.dtype(np.uint32)}

    def enter(batches):
        for batch in batches:
            texts = bytes_column(batch, "text")
            for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
                sets = {_set_key(s): s for s in (shingles(t, words) for t in texts[at:at + DOCUMENTS_AT_ONCE]) if len(s)}
                if not sets:
                    continue
                own = [index_entries(s, bands, percent) for s in sets.values()]
                entries = np.concatenate(own)
                bucket = (entries % np.uint64(buckets)).astype(np.int64)
                owner = np.repeat(np.arange(len(own)), [len(e) for e in own])
                # Runs of one owner's entries are stored as a key and a count.
                order = np.lexsort((owner, bucket))
                bucket, owner, entries = bucket[order], owner[order], entries[order]
                first = np.flatnonzero(np.append(True, (np.diff(bucket) != 0) | (np.diff(owner) != 0)))
                counts = np.diff(np.append(first, len(owner)))
                keys = np.fromiter(sets, np.int64, len(sets))[owner[first]]
                small = (entries >> np.uint64(32)).astype(np.uint32)
                starts = np.flatnonzero(np.append(True, np.diff(bucket[first]) != 0))
                ends, tops = np.append(starts[1:], len(first)), np.append(first, len(owner))
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[first[starts]].astype(np.int32)),
                    pa.array([small[tops[a]:tops[b]].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["bucket", "entries", "keys", "counts"])

    def meet(key, table):
        got = gather(table, kinds)
        keys, member = np.unique(got["keys"], return_inverse=True)
        member = np.repeat(member, got["counts"]).astype(np.uint64)
        met = np.unique(got["entries"].astype(np.uint64) << np.uint64(32) | member)
        entry, member = met >> np.uint64(32), (met & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, np.diff(entry) != 0)) if len(met) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(met)))
        place = np.arange(len(met)) - np.repeat(starts, sizes)
        size, start = np.repeat(sizes, sizes), np.repeat(starts, sizes)
        a, b = [member[start[place > 0]]], [member[place > 0]]
        for gap in range(1, SHORT_LIST):
            near = np.flatnonzero((place >= gap) & (size <= SHORT_LIST))
            a.append(member[near - gap])
            b.append(member[near])
        pairs = np.unique(np.concatenate(a).astype(np.uint64) << np.uint64(32) | np.concatenate(b).astype(np.uint64))
        long = np.flatnonzero(size > SHORT_LIST)
        names = mix(entry[long] + np.uint64((key[0].as_py() + 1) * 0x9E3779B97F4A7C15 % (1 << 64))).view(np.int64)
        return pa.table({
            "list": pa.array(np.concatenate([np.zeros(len(pairs), np.int64), names]),
                             mask=np.arange(len(pairs) + len(long)) < len(pairs)),
            "a": np.concatenate([keys[(pairs >> np.uint64(32)).astype(np.int64)], keys[member[long]]]),
            "b": np.concatenate([keys[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)], np.zeros(len(long), np.int64)])})

    return (docs.select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(enter, "bucket int, entries binary, keys binary, counts binary")
            .groupBy("bucket").applyInArrow(meet, "list long, a long, b long"))


def parity_sketch(items: np.ndarray) -> bytes:
    """One bit per hash slot, set where an odd number of items falls; about as many slots as items.

    Two sketches differ in no more slots than their sets differ in items. Slots
    are a power of two, so a longer sketch folds to a shorter one's length.
    """
    slots = 1 << max(8, (len(items) - 1).bit_length())
    odd = np.bincount((mix(items) & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """Items that two sets differ in at least, from their sketches."""
    x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def near_sketches(asked: list[bytes], held: list[bytes], limits: np.ndarray) -> np.ndarray:
    """Which sketch of ``asked`` differs from which of ``held`` in no more slots than ``limits`` says."""
    near = np.zeros(limits.shape, bool)
    rows, columns = np.array([len(x) for x in asked]), np.array([len(x) for x in held])
    for length in np.unique(rows):
        a = np.flatnonzero(rows == length)
        mine = np.frombuffer(b"".join(asked[i] for i in a), np.uint64).reshape(len(a), -1)
        for other in np.unique(columns):
            h = np.flatnonzero(columns == other)
            if not (limits[np.ix_(a, h)] >= 0).any():
                continue
            theirs = np.frombuffer(b"".join(held[i] for i in h), np.uint64).reshape(len(h), -1)
            width = min(length, other) // 8
            x = np.bitwise_xor.reduce(mine.reshape(len(a), -1, width), axis=1)
            y = np.bitwise_xor.reduce(theirs.reshape(len(h), -1, width), axis=1)
            step = max(1, SLOTS_AT_ONCE // y.size)
            for at in range(0, len(a), step):
                differ = np.bitwise_count(x[at:at + step, None] ^ y[None]).sum(axis=2, dtype=np.int64)
                near[np.ix_(a[at:at + step], h)] = differ <= limits[np.ix_(a[at:at + step], h)]
    return near


def _with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with the given columns of both their sets."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("key").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar enough by size and sketch."""
    def screen(batches):
        for batch in batches:
            columns = (batch.column(i).to_pylist() for i in range(2, 6))
            keep = [least_difference(x, y) * (100 + percent) <= (n + m) * (100 - percent) for n, m, x, y in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return (_with_sets(pairs, sets, "n", "sketch").where(fits).select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
            .mapInArrow(screen, "a long, b long"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, shingle by shingle."""
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(bytes_column(batch, "items_a"), bytes_column(batch, "items_b")):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(pairs, sets, "items").select("a", "b", "items_a", "items_b").mapInArrow(compare, "a long, b long")


def _outsiders(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the long lists that the links so far leave in different components.

    Each list has a ``main`` component, its most frequent. Lists with the same
    one are taken together.
    """
    labelled = (lists.join(groups, lists.key == groups.node, "left")
                .select("list", "key", F.coalesce("component", "key").alias("component")))
    mains = (labelled.groupBy("list", "component").count().groupBy("list")
             .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("parts"))
             .where("parts > 1").select("list", F.col("top.component").alias("main")))
    return labelled.join(mains, "list").select("main", "key", "component").distinct()


def _in_blocks(members: DataFrame, sets: DataFrame, column: str, compare, shape: str) -> DataFrame:
    """``compare`` every member outside its main component with all members, block by block.

    Both sides come in blocks, so no task's share grows with a list.
    It gets a block's columns ``main``, ``key``, ``n``, ``component`` and ``column``
    as a dictionary of arrays, those that ask after the first ``middle`` rows,
    and returns a list of rows.
    """
    members = materialize(members, run_folder(members.sparkSession, "list-members"))
    outside = F.count_if(F.col("component") != F.col("main"))
    blocks = members.groupBy("main").agg(
        F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"), F.ceil(F.greatest(outside, F.lit(1)) / BLOCK_SETS).alias("turns"),
        F.count("*").alias("all"), outside.alias("outside"))
    rows = blocks.agg(F.sum(F.col("all") * F.col("turns") + F.col("outside") * F.col("blocks"))).first()[0] or 0
    buckets = max(BLOCK_BUCKETS, rows // BLOCK_SETS)
    placed = members.join(blocks.drop("all", "outside"), "main").join(sets.select("key", "n", column), "key")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("key"), count)
    held = placed.withColumn("block", own("blocks")).withColumn("turn", every("turns")).withColumn("asks", F.lit(False))
    asked = (placed.where("component != main").withColumn("block", every("blocks")).withColumn("turn", own("turns"))
             .withColumn("asks", F.lit(True)))
    names = ["main", "key", "n", "component", column]
    width = shape.count(",") + 1

    def meet(table):
        table = table.sort_by([("main", "ascending"), ("block", "ascending"), ("turn", "ascending"), ("asks", "ascending"), ("key", "ascending")])
        main, block, turn, asks = (table.column(c).to_numpy() for c in ("main", "block", "turn", "asks"))
        starts = np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in (main, block, turn)], axis=0)))
        found = []
        for start, end in zip(starts, [*starts[1:], len(main)]):
            middle = int((~asks[start:end]).sum())
            if 0 < middle < end - start:
                part = table.slice(start, end - start)
                rows = {c: part.column(c).to_pylist() if c == column else part.column(c).to_numpy() for c in names}
                found += compare(rows, middle)
        rows = np.array(found, np.int64).reshape(-1, width)
        return pa.table({part.split()[0]: rows[:, i] for i, part in enumerate(shape.split(", "))})

    return (held.select(*names, "block", "turn", "asks").union(asked.select(*names, "block", "turn", "asks"))
            .groupBy(F.pmod(F.xxhash64("main", "block", "turn"), F.lit(buckets)).alias("bucket"))
            .applyInArrow(meet, shape))


def _near_outsiders(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members whose sketches allow that they are similar to one of another component."""
    def compare(rows, middle):
        sizes, own, sketches = rows["n"], rows["component"], rows["sketch"]
        n, m = sizes[middle:, None], sizes[None, :middle]
        possible = (np.minimum(n, m) * 100 >= np.maximum(n, m) * percent) & (own[middle:, None] != own[None, :middle])
        near = near_sketches(sketches[middle:], sketches[:middle],
                             np.where(possible, (n + m) * (100 - percent) // (100 + percent), -1))
        kept = np.flatnonzero(np.append(near.any(axis=0), near.any(axis=1)))
        return list(zip(rows["main"][kept], rows["key"][kept], own[kept]))

    return _in_blocks(members, sets, "sketch", compare, "main long, key long, component long").distinct()


def _unconnected(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of different components, one for each member and component in a block."""
    def compare(rows, middle):
        keys, sizes, own, items = rows["key"], rows["n"], rows["component"], rows["items"]
        held, found = np.frombuffer(b"".join(items[:middle]), np.uint64), []
        order = np.argsort(held)
        ranked, owner = held[order], np.repeat(np.arange(middle), sizes[:middle])[order]
        for row in range(middle, len(keys)):
            mine = np.frombuffer(items[row], np.uint64)
            low, high = np.searchsorted(ranked, mine, "left"), np.searchsorted(ranked, mine, "right")
            spans = high - low
            at = np.repeat(low - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
            shared = np.bincount(owner[at], minlength=middle)
            similar = (100 * shared >= percent * (len(mine) + sizes[:middle] - shared)) & (own[:middle] != own[row])
            _, first = np.unique(own[:middle][similar], return_index=True)
            found += [(keys[row], other) for other in keys[:middle][similar][first]]
        return found

    return _in_blocks(members, sets, "items", compare, "a long, b long")


def join_similar(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    ``doc_id`` reachable by links, itself included. The case of A-Z is ignored.
    A shorter text is one shingle; a null or empty one has none and links with
    nothing. Rows repeating a ``doc_id`` count as documents of their own that
    share the id; a null ``doc_id`` keeps its row, and alone has a null
    component. An empty table gives an empty result.

    Equal sets count as one throughout, however many documents have them. Index
    lists of many different sets are first compared with their first member;
    what these links leave unconnected is then compared block by block. Small
    sketches of the sets meet first, and only sets that may be similar follow
    them with all their shingles.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shingle-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def measure(batches):
        for batch in batches:
            sets = [shingles(t, words) for t in bytes_column(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "key", "sketch"])

    measured = materialize(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                           .mapInArrow(measure, "doc_id long, n_shingles long, key long, sketch binary"), f"{folder}/documents")
    buckets = max(16, round(text_bytes(docs) / BUCKET_BYTES))
    met = materialize(_index(docs, words, percent, buckets, measured.count()), f"{folder}/met")
    pairs = materialize(met.where("list is null").select("a", "b").distinct(), f"{folder}/pairs")
    lists = met.where("list is not null").select("list", F.col("a").alias("key"))

    # One document of each set that takes part lends its text.
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(lists.select("key")).distinct()
    sets = materialize(measured.where("key is not null and doc_id is not null")
                       .join(broadcast_if_small(wanted), "key", "left_semi").groupBy("key")
                       .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")),
                       f"{folder}/sets")

    def collect(batches):
        for batch in batches:
            found = [shingles(t, words) for t in bytes_column(batch, "text")]
            table = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["key", "n", "items"])
            yield table.filter(pa.array([len(s) > 0 and _set_key(s) == k for s, k in zip(found, batch.column(0).to_pylist())],
                                        pa.bool_()))

    def whole_sets(keys: DataFrame, name: str) -> DataFrame:
        lenders = sets.join(broadcast_if_small(keys.distinct()), "key", "left_semi").select("key", "doc_id")
        return materialize(docs.join(broadcast_if_small(lenders), "doc_id").select("key", F.col("text").cast("binary").alias("text"))
                           .mapInArrow(collect, "key long, n long, items binary"), f"{folder}/{name}")

    near = materialize(_near(pairs, sets, percent), f"{folder}/near")
    links = materialize(_similar(near, whole_sets(near.select(F.col("a").alias("key")).union(near.select("b")), "near-sets"),
                                 percent), f"{folder}/links")
    groups = connected_components(links)

    outsiders = materialize(_near_outsiders(_outsiders(lists, groups), sets, percent), f"{folder}/outsiders")
    if not outsiders.isEmpty():
        more = materialize(_unconnected(outsiders, whole_sets(outsiders.select("key"), "outsider-sets"), percent),
                           f"{folder}/more-links")
        if not more.isEmpty():
            groups = connected_components(links.union(more))

    # Components are named by their smallest document.
    named = measured.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    firsts = (named.join(groups, named.key == groups.node, "left")
              .select("key", "first", F.coalesce("component", "key").alias("component")))
    names = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    by_key = firsts.join(names, "component").select("key", "component_id")
    return (measured.join(by_key, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
