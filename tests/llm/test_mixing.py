from collections import Counter

from pyspark.sql import functions as F

from lotwise.llm.mixing import mix_sources, word_count


def targets_by_hand(sizes, weights, total):
    """Share by weight, cap at twice the size, share the excess anew until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {s for s in sizes if not sizes[s]}
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        above = {s for s in sizes if s not in full and rest * weight[s] / free > 2 * sizes[s]}
        if not above:
            return {s: 2.0 * sizes[s] if s in full else rest * weight[s] / free for s in sizes}
        full |= above


def test_targets_and_shares(documents):
    rows = [(i, "w " * (i % 97 + 1), "en", s) for i, s in enumerate(
        ["hot"] * 300 + ["a"] * 60 + ["b"] * 40 + ["ä"] * 30 + ["Z"] * 50 + [None] * 20 + ["one"])]
    rows += [(5000, None, "en", "a"), (5001, "", None, "silent"), (3, "w w", "en", "a"), (None, "w\tw\nw", "en", "b")]
    docs = documents(rows).withColumn("size", word_count(F.col("text"))).drop("text")
    found = mix_sources(docs, [3.0, 1.0, 2.0], block_words=4, shard_words=3000).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    expected = targets_by_hand(sizes, [3, 1, 2], 1.5 * sum(sizes.values()))
    taken = Counter()
    for row in found:
        assert row.source_size == sizes[row.source] and abs(row.target - expected[row.source]) < 1e-6
        assert 0 <= row.taken <= 2 * row["size"]
        taken[row.source] += row.taken
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 4 * 8
    again = mix_sources(docs.repartition(5), [3.0, 1.0, 2.0], block_words=4, shard_words=3000).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))


def test_empty_table(documents):
    docs = documents([]).withColumn("size", word_count(F.col("text")))
    assert mix_sources(docs, [1.0]).count() == 0
