"""Near-duplicate vectors by NN-descent.

Every vector keeps a list of its nearest neighbours found so far. Random
hyperplanes give the first lists: vectors on the same side of all of them are
compared. Then neighbours of a common vector are compared with each other, round
after round. A list that is full of links may be too short for all of them, so
lists grow by the whole group of linked vectors: the group is known by its number,
and the places of the list are free for the nearest vectors outside it. Rounds
follow until no list is full of links. Then a sample is compared with all vectors;
while it shows too many missed links, they join their groups and the search goes on.
"""

from __future__ import annotations

from itertools import count as count_from
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.session import broadcast_if_small, materialize, run_folder

NEIGHBOURS = 6
TREES = 8
LEAF_VECTORS = 256
# Hash buckets of leaves, neighbourhoods and tiles hold about this many rows.
BUCKET_ROWS = 20_000
TILE_VECTORS = 1_024
AUDITED = 3_000
RECALL = 0.98


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), np.float64).reshape(len(texts), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``id``, ``copies`` and ``unit`` (binary, length 1) of every different usable vector."""
    def scale(batches):
        for batch in batches:
            rows = [np.array(v, np.float64) for v in batch.column(1).to_pylist()]
            lengths = [np.sqrt(v @ v) for v in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([(v / n).tobytes() for v, n in zip(rows, lengths)], pa.binary())], ["id", "unit"])

    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    nonzero = F.exists("embedding", lambda x: x != 0)
    return (vectors.where(F.col("vec_id").isNotNull() & usable & nonzero)
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInArrow(scale, "id long, unit binary"))


def _nearest(ids: np.ndarray, units: np.ndarray, components: np.ndarray, groups: np.ndarray, k: int) -> dict[str, np.ndarray]:
    """The ``k`` nearest of each vector in its group that are of other components; rows of a group stand together."""
    found = {"a": [], "b": [], "cosine": []}
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else []
    for start, end in zip(starts, [*starts[1:], len(groups)]):
        own, at, component = ids[start:end], units[start:end], components[start:end]
        keep = min(k, len(own) - 1)
        if keep < 1:
            continue
        cosines = at @ at.T
        cosines[component[:, None] == component] = -2
        best = np.argpartition(-cosines, keep - 1, axis=1)[:, :keep]
        values = np.take_along_axis(cosines, best, axis=1)
        real = values > -2
        found["a"].append(np.repeat(own, keep)[real.ravel()])
        found["b"].append(own[best][real])
        found["cosine"].append(values[real])
    return {name: np.concatenate(parts) if parts else np.empty(0, np.float64 if name == "cosine" else np.int64)
            for name, parts in found.items()}


def _compare_groups(rows: DataFrame, buckets: int, k: int) -> DataFrame:
    """Nearest neighbours inside each ``group``; rows have ``group``, ``id``, ``unit`` and ``component``."""
    def compare(table):
        table = table.sort_by([("group", "ascending"), ("id", "ascending")])
        return pa.table(_nearest(table.column("id").to_numpy(), _matrix(table.column("unit")),
                                 table.column("component").to_numpy(), table.column("group").to_numpy(), k))

    return (rows.groupBy(F.pmod(F.xxhash64("group"), F.lit(buckets)).alias("_bucket"))
            .applyInArrow(compare, "a long, b long, cosine double"))


def _shortened(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of everything found for each vector."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return found.distinct().withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def _leaves(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """``group``, ``id``, ``unit`` and ``component`` for each of ``TREES`` random partitions of the vectors."""
    planes = max(0, ceil(log2(max(count, 1) / LEAF_VECTORS)))

    def place(batches):
        for batch in batches:
            if not len(batch):
                continue
            units = _matrix(batch.column(1))
            for tree in range(TREES):
                normals = np.random.default_rng([seed, tree]).normal(size=(units.shape[1], planes))
                side = (units @ normals > 0) @ (1 << np.arange(planes, dtype=np.int64)) if planes else np.zeros(len(units), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(side * TREES + tree), *batch.columns], ["leaf", "id", "unit", "component"])

    placed = vectors.select("id", "unit", "component").mapInArrow(place, "leaf long, id long, unit binary, component long")
    # A leaf that holds far more than its share is dealt out at random to several groups.
    sizes = placed.groupBy("leaf").count().select("leaf", F.ceil(F.col("count") / (4 * LEAF_VECTORS)).alias("parts"))
    return (placed.join(broadcast_if_small(sizes), "leaf")
            .select(F.xxhash64("leaf", F.pmod(F.xxhash64("id", F.lit(seed)), "parts")).alias("group"), "id", "unit", "component"))


def _neighbourhoods(lists: DataFrame, k: int) -> DataFrame:
    """``group`` and ``id``: each vector with its neighbours and the nearest that have it as theirs."""
    backward = Window.partitionBy("group").orderBy(F.desc("cosine"), "id")
    reverse = (lists.select(F.col("b").alias("group"), F.col("a").alias("id"), "cosine")
               .withColumn("_rank", F.row_number().over(backward)).where(F.col("_rank") <= 2 * k).select("group", "id"))
    return lists.select(F.col("a").alias("group"), F.col("b").alias("id")).union(reverse).union(lists.select("a", "a"))


def _descend(members: DataFrame, vectors: DataFrame, buckets: int, k: int) -> DataFrame:
    """One round: compare all vectors of each neighbourhood."""
    placed = members.distinct().join(vectors.select("id", "unit", "component"), "id")
    return _compare_groups(placed.select("group", "id", "unit", "component"), buckets, k)


def _outside(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """The neighbours that are of another component than the vector itself."""
    of = lambda side: broadcast_if_small(vectors.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}")))
    return lists.join(of("a"), "a").join(of("b"), "b").where("of_a != of_b").select("a", "b", "cosine")


def _count_links(groups: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """``id`` and ``links`` of all members, each compared with its whole group, tile by tile."""
    members = groups.select(F.col("node").alias("id"), "component").join(vectors, "id")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE_VECTORS).alias("tiles"))
    placed = (members.join(broadcast_if_small(sizes), "component")
              .withColumn("tile", F.pmod(F.xxhash64("id"), "tiles")))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    rows = placed.withColumn("row", F.col("tile")).withColumn("column", other).withColumn("asks", F.lit(True))
    columns = placed.withColumn("column", F.col("tile")).withColumn("row", other).withColumn("asks", F.lit(False))

    def count(table):
        table = table.sort_by([("component", "ascending"), ("row", "ascending"), ("column", "ascending"), ("id", "ascending")])
        keys = np.stack([table.column(c).to_numpy() for c in ("component", "row", "column")])
        ids, copies, asks = (table.column(c).to_numpy() for c in ("id", "copies", "asks"))
        units, found = _matrix(table.column("unit")), np.zeros(len(ids), np.int64)
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            ask, hold = (start + np.flatnonzero(asks[start:end] == side) for side in (True, False))
            found[ask] = ((units[ask] @ units[hold].T >= least) & (ids[ask][:, None] != ids[hold])) @ copies[hold]
        return pa.table({"id": ids[asks], "links": found[asks]})

    bucket = F.pmod(F.xxhash64("component", "row", "column"), F.lit(max(16, ceil(vectors.count() / BUCKET_ROWS))))
    shape = ["component", "row", "column", "id", "copies", "asks", "unit"]
    return (rows.select(*shape).union(columns.select(*shape)).withColumn("bucket", bucket).groupBy("bucket")
            .applyInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")))


def _audit(vectors: DataFrame, count: int, least: float, seed: int) -> tuple[float, DataFrame]:
    """How well the components hold the links of a sample, which is compared with all vectors, and missed links.

    The share is the lowest of three: of links, of vectors with all their links
    inside, and the latter as a mean over components, where a large one counts
    no more than a small one.
    """
    share = F.lit(int(min(1.0, AUDITED / max(count, 1)) * 1_000_000))
    sample = (vectors.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < share)
              .select("id", "unit", "component").toArrow())
    asked, components = sample.column("id").to_numpy(), sample.column("component").to_numpy()
    shared = vectors.sparkSession.sparkContext.broadcast(
        (asked, components, _matrix(sample.column("unit")) if len(asked) else None))

    def compare(batches):
        """Links and held links of each asked vector, and one missed link to each other component."""
        asked, components, units = shared.value
        for batch in (whole.slice(at, TILE_VECTORS) for whole in batches for at in range(0, len(whole), TILE_VECTORS)):
            if units is None:
                continue
            own, component = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            row, asker = np.nonzero((_matrix(batch.column(1)) @ units.T >= least) & (own[:, None] != asked))
            held = component[row] == components[asker]
            links, kept = np.bincount(asker, minlength=len(asked)), np.bincount(asker[held], minlength=len(asked))
            some = np.flatnonzero(links)
            _, first = np.unique(np.stack([asker[~held], component[row[~held]]]), axis=1, return_index=True)
            none = np.zeros(len(first), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(some, asker[~held][first])), pa.array(np.append(asked[some], asked[asker[~held][first]])),
                 pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(own[row[~held][first]], pa.int64())]),
                 pa.array(np.append(links[some], none)), pa.array(np.append(kept[some], none))],
                ["place", "a", "b", "links", "held"])

    answers = materialize(vectors.select("id", "unit", "component").mapInArrow(
        compare, "place long, a long, b long, links long, held long"), run_folder(vectors.sparkSession, "audit"))
    missed = answers.where("b is not null").select("a", "b")
    found = answers.groupBy("place").agg(F.sum("links").alias("links"), F.sum("held").alias("held")).toArrow()
    if not found.num_rows:
        return 1.0, missed
    links, held = found.column("links").to_numpy(), found.column("held").to_numpy()
    _, component = np.unique(components[found.column("place").to_numpy()], return_inverse=True)
    whole = links == held
    return min(held.sum() / links.sum(), whole.mean(), (np.bincount(component, whole) / np.bincount(component)).mean()), missed


def _join_groups(classes: DataFrame, groups: DataFrame | None, links: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``classes`` with their ``component``, and the groups, after these links have joined them."""
    if groups is not None:
        links = links.union(groups.select("node", "component"))
    groups = connected_components(links)
    component = F.coalesce("component", "id").alias("component")
    return materialize(classes.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
                       .select("id", "unit", "copies", component), path), groups


def link_vectors(vectors: DataFrame, *, cosine: float = 0.9, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors (``embedding``) link when their cosine is at least ``cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable by links, and ``kept`` marks the row that has
    it. Null, empty and zero vectors and those with null or non-finite components
    link with nothing; so do rows with a null ``vec_id``, whose component is null.
    Rows that repeat an id are copies of that id's vector and count as links. An
    empty table gives an empty result.

    The search may miss links between groups; it goes on until no list is full
    of links and the audited share of links found reaches ``RECALL``. Each further
    turn joins at least two groups, so it ends.
    """
    folder = run_folder(vectors.sparkSession, "near-vectors")
    usable = materialize(unit_vectors(vectors), f"{folder}/vectors")
    # Equal vectors count as one throughout, however many rows have them.
    classes = materialize(usable.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                          .groupBy("id").agg(F.first("unit").alias("unit"), F.sum("copies").alias("copies")), f"{folder}/classes")
    count = classes.count()
    members, groups, lists, first = classes.withColumn("component", F.col("id")), None, None, None
    for turn in count_from():
        found = _compare_groups(_leaves(members, count, turn), max(16, ceil(TREES * count / BUCKET_ROWS)), neighbours)
        if lists is not None:
            found = found.union(_outside(lists, members))
        lists = materialize(_shortened(found, neighbours), f"{folder}/{turn}-leaves")
        near = _neighbourhoods(lists, neighbours)
        if first is not None:
            near = near.union(_neighbourhoods(first, neighbours))
        closer = _descend(near, members, max(16, ceil(3 * neighbours * count / BUCKET_ROWS)), neighbours)
        lists = materialize(_shortened(closer.union(lists), neighbours), f"{folder}/{turn}-descent")
        first = lists if first is None else first
        links = lists.where(F.col("cosine") >= cosine)
        full = not links.groupBy("a").count().where(F.col("count") >= neighbours).isEmpty()
        members, groups = _join_groups(classes, groups, links.select("a", "b"), f"{folder}/{turn}-members")
        if full:
            continue
        recall, missed = _audit(members, count, cosine, turn)
        if recall >= RECALL:
            break
        members, groups = _join_groups(classes, groups, missed, f"{folder}/{turn}-audited")
    links = _count_links(groups, classes, cosine)
    found = (classes.select("unit", "id", "copies").join(links, "id", "left")
             .join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
             .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    by_id = usable.join(found, "unit").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(by_id, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
