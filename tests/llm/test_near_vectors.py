import numpy as np

from lotwise.llm import near_vectors
from lotwise.llm.near_vectors import link_vectors


def by_hand(rows, least=0.9):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = sorted(usable)
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    group = np.arange(len(ids))
    while True:
        new = np.array([min(group[i], *group[linked[i]]) if linked[i].any() else group[i] for i in range(len(ids))])
        if (new == group).all():
            break
        group = new
    found = {i: (i, int(linked[n].sum()), ids[group[n]], ids[group[n]] == i) for n, i in enumerate(ids)}
    return sorted(found.get(i, (i, 0, i, True)) for i, _ in rows)


def test_finds_the_links_of_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_VECTORS", 64)
    monkeypatch.setattr(near_vectors, "TILE_VECTORS", 50)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 16))
    vectors[100:220] = vectors[5] + 0.15 * rng.normal(size=(120, 16))
    vectors[300:400] = vectors[rng.integers(400, 900, 100)] + 0.2 * rng.normal(size=(100, 16))
    vectors[250:280] = vectors[7] * 2
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None] * 16), (1004, [float("nan")] * 16), (1005, [float("inf")] * 16)]
    expected = by_hand(rows)
    found = sorted(map(tuple, link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()))
    assert [r[0] for r in found] == [r[0] for r in expected]
    # Found links are true links; nearly all are found.
    assert all(f[1] <= e[1] and f[2] >= e[2] for f, e in zip(found, expected))
    assert sum(f == e for f, e in zip(found, expected)) >= 0.98 * len(rows)


def test_tight_groups_that_fill_each_others_lists_are_linked(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 32))
    one, other = np.eye(32)[0], 0.93 * np.eye(32)[0] + np.sqrt(1 - 0.93 ** 2) * np.eye(32)[1]
    vectors[:20] = one + 0.005 * rng.normal(size=(20, 32))
    vectors[20:40] = other + 0.005 * rng.normal(size=(20, 32))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == by_hand(rows)


def test_audit_sees_a_missed_pair_beside_a_large_group(spark):
    rng = np.random.default_rng(6)
    units = np.vstack([np.eye(8)[0] + 0.001 * rng.normal(size=(200, 8)), np.eye(8)[[1, 1]]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    rows = [(i, bytearray(v.tobytes()), 0 if i < 200 else i) for i, v in enumerate(units)]
    recall, missed = near_vectors._audit(spark.createDataFrame(rows, "id long, unit binary, component long"), 202, 0.9, 0)
    assert recall < 0.5
    assert sorted(map(tuple, missed.collect())) == [(200, 201), (201, 200)]


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [1.0, 0.1])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(tuple(r)[0] or 0 for r in found) == [0, 1, 1, 2]
    assert {tuple(r) for r in found} == {(None, 0, None, False), (1, 2, 1, True), (2, 2, 1, False)}
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
