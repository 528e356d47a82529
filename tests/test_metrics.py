import math
import random

from pyspark.sql import functions as F

from lotwise.operators import metrics, profiling
from lotwise.plans.modelling import ks_p_value


def test_auc_matches_pairwise_count(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9, None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "y int, p double")
    got = metrics.roc_auc(df, "y", "p", buckets=4).first()
    pos = [p for y, p in rows if y == 1 and p is not None]
    neg = [p for y, p in rows if y == 0 and p is not None]
    u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert got.positives == len(pos) and got.negatives == len(neg)
    assert abs(got.auc - u / (len(pos) * len(neg))) < 1e-12


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "y int, p double")
    assert metrics.roc_auc(df, "y", "p").first().auc is None


def test_regression_metrics(spark):
    rows = [(10.0, 12.0, "a"), (20.0, 18.0, "a"), (30.0, 33.0, "b"), (5.0, 5.0, "b")]
    df = spark.createDataFrame(rows, "y double, p double, g string")
    got = metrics.regression_metrics(df, "y", "p").first()
    ys = [r[0] for r in rows]
    m = sum(ys) / len(ys)
    sse = sum((y - p) ** 2 for y, p, _ in rows)
    assert abs(got.r2 - (1 - sse / sum((y - m) ** 2 for y in ys))) < 1e-9
    assert abs(got.mae - sum(abs(y - p) for y, p, _ in rows) / 4) < 1e-9
    assert abs(got.rmse - math.sqrt(sse / 4)) < 1e-9
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    assert metrics.regression_metrics(const, "y", "p").first().r2 is None


def test_classification_report(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 2 + [(0, 0)] * 4 + [(0, 1)]
    df = spark.createDataFrame(rows, "fast_sale int, predicted_class int")
    rep = {r.label: r for r in metrics.classification_report(df).collect()}
    assert abs(rep["1"].precision - 0.75) < 1e-12 and abs(rep["1"].recall - 0.6) < 1e-12
    assert abs(rep["0"].precision - 4 / 6) < 1e-12 and rep["0"].support == 5
    m = metrics.classification_metrics(df).first()
    assert abs(m.accuracy - 0.7) < 1e-12 and abs(m.f1 - 2 * 0.75 * 0.6 / 1.35) < 1e-12


def test_histogram_closed_last_bin_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (10.0,)], "v double")
    h = {r.bin: r.rows for r in profiling.histogram(df, "v", 4).collect()}
    assert h == {1: 1, 2: 0, 3: 1, 4: 2}
    c = profiling.histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 3).collect()
    assert {r.bin: r.rows for r in c} == {1: 2, 2: 0, 3: 0}


def test_ecdf_and_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 2, 4, 7]], "d int")
    e = [tuple(r) for r in profiling.ecdf(df, "d").orderBy("d").collect()]
    assert e == [(1, 1, 0.2), (2, 3, 0.6), (4, 4, 0.8), (7, 5, 1.0)]
    q = profiling.describe(df, "d", "d").first()
    assert q.q25 == 2.0 and q.q50 == 2.0 and q.q75 == 4.0


def test_two_sample_ks(spark):
    a = [1, 2, 3, 4, 5]
    b = [3, 4, 5, 6, 7, 8]
    df = spark.createDataFrame([(v, 0) for v in a] + [(v, 1) for v in b], "y int, s int")
    n, m, d = profiling.two_sample_ks(df, "y", "s")
    grid = sorted(set(a + b))
    expected = max(abs(sum(x <= g for x in a) / 5 - sum(x <= g for x in b) / 6) for g in grid)
    assert (n, m) == (5, 6) and abs(d - expected) < 1e-12
    assert 0.0 <= ks_p_value(d, n, m) <= 1.0
    assert ks_p_value(0.0, 10, 10) == 1.0
    assert ks_p_value(0.9, 200, 200) < 1e-6


def test_exact_quantiles_narrowing(spark, monkeypatch):
    import numpy as np
    monkeypatch.setattr(profiling, "SMALL_RANGE_ROWS", 20)
    rnd = random.Random(9)
    vals = [rnd.choice([1.0, 1.0, 1.0, 2.5]) if i % 3 == 0 else rnd.gauss(50, 20) for i in range(2000)]
    vals += [1e9]  # one far outlier puts most values in the first range bucket
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    n, q = profiling.exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0])
    assert n == len(vals)
    for p, got in q.items():
        assert abs(got - float(np.quantile(vals, p))) < 1e-9


def test_residual_summary(spark):
    rows = [(100.0, 0.0), (0.0, 50.0), (50000.0, 0.0), (10.0, 10.0)]
    df = spark.createDataFrame(rows, "price double, predicted double")
    out = metrics.residual_summary(df, bins=3).collect()
    summary = [r for r in out if r.kind == "summary"][0]
    res = [a - b for a, b in rows]
    mean = sum(res) / 4
    assert summary.rows == 4 and abs(summary.value - mean) < 1e-9
    assert abs(summary.spread - math.sqrt(sum((x - mean) ** 2 for x in res) / 4)) < 1e-9
    bins = {r.bin: (r.rows, r.value) for r in out if r.kind == "bin"}
    assert bins == {1: (1, -50.0), 2: (1, 0.0), 3: (1, 50.0)}


def test_r2_of_a_constant_target_is_null(spark):
    from lotwise.operators.metrics import regression_metrics
    rows = spark.createDataFrame([(0.1 + 1e8, 1.0)] * 7, "y double, p double")
    assert regression_metrics(rows, "y", "p").first().r2 is None
