import random

import numpy as np
import pytest

from lotwise.llm import shingle_join
from lotwise.llm.shingle_join import (index_entries, join_similar, least_difference, near_sketches, parity_sketch,
                                      size_bands)


def sets_of(text, words):
    parts = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    n = min(words, len(parts))
    return {tuple(parts[i:i + n]) for i in range(len(parts) - n + 1)} if parts else set()


def by_hand(rows, words, percent):
    sets = [sets_of(text, words) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted((-1 if r[0] is None else r[0], len(s), -1 if smallest[g] is None else smallest[g])
                  for r, s, g in zip(rows, sets, group))


def variants(rng, count):
    """Invented texts of 1 to 400 words with edited copies of each other."""
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.7:
            words = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 4, 8])):
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = [str(rng.randrange(10 ** 6))] * rng.randrange(2) or ["x"]
        else:
            words = [str(rng.randrange(300)) for _ in range(int(10 ** rng.uniform(0, 2.6)))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("words,percent,short", [(4, 85, 8), (5, 80, 2)])
def test_equals_comparing_all_pairs(spark, monkeypatch, words, percent, short):
    monkeypatch.setattr(shingle_join, "SHORT_LIST", short)
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 5 * short)
    rng = random.Random(3)
    rows = list(enumerate(variants(rng, 250)))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "One TWO three"), (904, "one two\nthree"), (905, "É b"),
             (906, "é b"), (None, rows[0][1]), (3, rows[9][1]), (7, rows[7][1]), (907, "a b " * 20000)]
    found = join_similar(spark.createDataFrame(rows, "doc_id long, text string"), words=words, percent=percent).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == by_hand(rows, words, percent)


def test_similar_sets_always_meet_in_the_index():
    rng = np.random.default_rng(2)
    for rows in (10, 10 ** 9):
        bands = size_bands(85, rows, 5000)
        for _ in range(3000):
            size = int(10 ** rng.uniform(0, 3.3))
            items = rng.integers(0, 1 << 63, size * 2, dtype=np.uint64)
            gone = rng.integers(0, size * 15 // 100 + 1)
            new = rng.integers(0, size * 15 // 100 + 1)
            x, y = items[:size], np.concatenate([items[gone:size], items[size:size + new]])
            if (size - gone) * 100 >= 85 * (size + new):
                assert len(np.intersect1d(index_entries(x, bands, 85), index_entries(y, bands, 85)))


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(6)
    for size in (1, 3, 200, 256, 257, 5000):
        x = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for other in (x, x[size // 10:], np.append(x, x[:size // 2] + np.uint64(1)), x + np.uint64(7)):
            found = least_difference(parity_sketch(x), parity_sketch(other))
            assert found <= len(np.setxor1d(x, other))
            assert found >= len(np.setxor1d(x, other)) // 5


def test_sketches_compared_together_equal_one_by_one():
    rng = np.random.default_rng(4)
    items = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sketches = [parity_sketch(items[:size]) for size in (1, 250, 260, 300, 520, 1000, 3000)]
    limits = rng.integers(-1, 400, (len(sketches), len(sketches)))
    found = near_sketches(sketches, sketches, limits)
    assert found.tolist() == [[least_difference(x, y) <= limits[i, j] for j, y in enumerate(sketches)]
                              for i, x in enumerate(sketches)]


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_lists_are_compared_in_blocks_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 5)
    members = spark.createDataFrame([(1, key, 1 if key < 30 else key) for key in range(60)], "main long, key long, component long")
    sets = spark.createDataFrame([(key, 1, b"x") for key in range(60)], "key long, n long, items binary")
    blocks = shingle_join._in_blocks(members, sets, "items", lambda rows, middle: [(middle, len(rows["key"]) - middle)],
                                     "held long, asking long").collect()
    assert sum(held * asking for held, asking in blocks) == 60 * 30
    assert max(asking for _, asking in blocks) < 20
