import hashlib

import numpy as np

from lotwise.llm import centroids
from lotwise.llm.centroids import MEMORY, Search, cluster_vectors, integer_vectors


def by_hand(rows, k=8, rounds=10):
    """Plain k-means in Python integers: all distances, every round."""
    x = {i: [int(np.floor(float(np.float32(c)) * 1024)) for c in v] for i, v in rows}
    middle = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: {i: min(range(len(middle)), key=lambda c: (apart(v, middle[c]), c)) for i, v in x.items()}
    for _ in range(rounds):
        of = assign()
        for c in range(len(middle)):
            own = [x[i] for i in x if of[i] == c]
            if own:
                middle[c] = [sum(column) // len(own) for column in zip(*own)]
    return {(i, c, apart(x[i], middle[c])) for i, c in assign().items()}, middle


def run(spark, rows, length, **how):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = cluster_vectors(integer_vectors(vectors, length), **how)
    return sorted(((r.vec_id, r.cluster, r.distance) for r in found.rows.collect()), key=str), found.centroids


def test_equals_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(centroids, "BUCKET_VECTORS", 250)
    rng = np.random.default_rng(2)
    spots = rng.normal(size=(12, 6))
    rows = [(i, (spots[rng.integers(12)] + 0.4 * rng.normal(size=6)).tolist()) for i in range(900)]
    found, middle = run(spark, rows, 6)
    expected, hand_middle = by_hand(rows)
    assert set(found) == expected and middle == hand_middle


def test_ties_go_to_the_smaller_number(spark):
    # Few different values, so that many vectors lie halfway between centroids.
    rows = [(i, [float(i % 3), float(i // 3 % 3)]) for i in range(60)]
    for k in (1, 2, 5, 20):
        found, middle = run(spark, rows, 2, k=k)
        expected, hand_middle = by_hand(rows, k)
        assert set(found) == expected and middle == hand_middle


def test_search_skips_vectors_whose_bounds_hold():
    points = [[0, 0], [1000, 0], [0, 1000]]
    vectors = np.array([[1, 2], [999, 3], [500, 499]])
    memory = np.zeros(3, MEMORY)
    memory["second"], memory["upper"] = 1, np.inf
    once = Search(points).update(vectors, memory)
    assert once["first"].tolist() == [0, 1, 0]
    seen = []
    again = Search([[1, 0], [1000, 0], [0, 1000]], points)
    scan = again._scan
    again._scan = lambda rows, *rest: seen.extend(rows.tolist()) or scan(rows, *rest)
    assert again.update(vectors, once)["first"].tolist() == [0, 1, 0]
    assert seen == [[500, 499]]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0]), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [nan, 1.0]),
            (7, [1.0, inf]), (8, [1.0, 2.0, 3.0]), (9, [1e30, 1.0])]
    found, middle = run(spark, rows, 2)
    assert [(i, d) for i, _, d in found] == [(1, 0), (1, 0), (None, 0)]
    assert middle == [[1024, 2048], [1024, 2048], [5120, 5120]]
    assert run(spark, [], 2) == ([], [])


def test_only_the_memory_is_shuffled(spark, tmp_path):
    vectors = spark.range(40).selectExpr("id as block", "array(id) as ids", "binary('x') as vectors")
    vectors.repartition(4, "block").write.option("path", f"{tmp_path}/blocks").bucketBy(4, "block").saveAsTable("centroid_blocks")
    vectors.selectExpr("block", "vectors as memory").write.parquet(f"{tmp_path}/memory")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = centroids._remembered(spark.table("centroid_blocks"), spark.read.parquet(f"{tmp_path}/memory"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 40 and plan.count("Exchange") == 1 and "Sort" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE centroid_blocks")
