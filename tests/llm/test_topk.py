import math

import numpy as np
import pytest

from lotwise.llm import topk


def brute_force(rows, k):
    usable = {i: [math.floor(64 * x) for x in v] for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in usable if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [16, 8192])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", block)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 3)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(120, 8)).round(3)
    vectors[40:70] = vectors[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(200, None), (201, [None] * 8), (202, [float("nan")] * 8), (203, [float("inf")] * 8), (None, rows[0][1])]
    frame = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = topk.top_k(frame.where("vec_id % 20 = 0"), frame, 20).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 20)


def test_all_blocks_meet_when_each_has_its_own_task(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.random.default_rng(6).normal(size=(120, 8)).round(3))]
    frame = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        found = topk.top_k(frame.where("vec_id % 20 = 0"), frame, 20).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sorted(map(tuple, found)) == brute_force(rows, 20)


def test_fewer_candidates_than_k_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (0, [1.0, 2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in topk.top_k(frame.where("vec_id = 0"), frame, 20).collect()] == [(0, 1, 1, 4)]
    assert topk.top_k(frame.limit(0), frame, 20).count() == topk.top_k(frame, frame.limit(0), 20).count() == 0
