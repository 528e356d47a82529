"""Models on planted signal: splits, folds, fit, save and reload."""

import json
import os
import random
import subprocess
import sys
from statistics import fmean, pstdev

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lotwise.operators import metrics, models, profiling
from lotwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lotwise.plans import modelling


def _rows(spark, n=1500, seed=4):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        year = rnd.randint(2005, 2024)
        km = rnd.randint(0, 300_000) if rnd.random() > 0.05 else None
        model = rnd.choice(["FORD F-150", "KIA SOUL", "BMW X5"])
        price = 1500.0 * (year - 2000) - 0.05 * (km or 150_000) + {"FORD F-150": 9000, "KIA SOUL": 0,
                                                                    "BMW X5": 15000}[model]
        price = max(price + rnd.gauss(0, 1500), 500.0)
        cats = {c: rnd.choice(["A", "B", None]) for c in CATEGORICAL_FEATURES}
        cats["base_model"] = model
        out.append((i + 1, km, year, rnd.uniform(0, 600), rnd.uniform(0, 600), *[cats[c] for c in CATEGORICAL_FEATURES],
                    price, rnd.randint(1, 30)))
    schema = ("listing_id long, kilometres long, year int, distance_from_edmonton_km double, "
              "distance_from_calgary_km double, " + ", ".join(f"{c} string" for c in CATEGORICAL_FEATURES)
              + ", price double, days_to_sell int")
    return spark.createDataFrame(out, schema).withColumn("fast_sale", (F.col("days_to_sell") <= 7).cast("int"))


def test_folds_and_holdout(spark):
    df = _rows(spark)
    folds = models.kfold_assign(df).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1
    strat = models.kfold_assign(df, by=["fast_sale"]).groupBy("fast_sale", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in strat if r["fast_sale"] == label]
        assert max(counts) - min(counts) <= 1
    again = models.kfold_assign(df.repartition(7))
    assert sorted(map(tuple, again.select("listing_id", "fold").collect())) == \
        sorted(map(tuple, models.kfold_assign(df).select("listing_id", "fold").collect()))
    split = models.holdout_split(df)
    share = split.where(F.col("split") == "test").count() / df.count()
    assert abs(share - 0.2) < 3 / (1500 ** 0.5)


def test_boosted_beats_baseline_and_reloads(spark, tmp_path):
    df = _rows(spark)
    split = models.holdout_split(df)
    train, test = split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")
    fitted = models.fit_price_model(train, "boosted")
    scored = models.predict_price(fitted, test)
    r2 = metrics.regression_metrics(scored, "price", "predicted_price").first().r2
    base = metrics.regression_metrics(models.mean_predictions(train, test), "price", "predicted_price").first().r2
    assert r2 > 0.8 and r2 > base
    fitted.model.write().overwrite().save(str(tmp_path / "m"))
    reloaded = models.FittedPrice(PipelineModel.load(str(tmp_path / "m")), "boosted")
    a = {r.listing_id: r.predicted_price for r in scored.collect()}
    b = {r.listing_id: r.predicted_price for r in models.predict_price(reloaded, test).collect()}
    assert a == b
    imp = dict(models.feature_importance(fitted))
    assert set(imp) == set(NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    assert abs(sum(imp.values()) - 1.0) < 1e-9
    assert max(imp, key=imp.get) in ("year", "base_model", "kilometres")


def test_categories_are_encoded_by_training_prices_alone(spark):
    rows = _rows(spark, 400)
    fitted = models.fit_price_model(rows, "boosted")
    known = rows.collect()
    overall = fmean(r.price for r in known)
    expected = {}
    for model in {r.base_model for r in known}:
        own = [r.price for r in known if r.base_model == model]
        expected[model] = (sum(own) + models.SMOOTHING * overall) / (len(own) + models.SMOOTHING)
    # Rows to score have other prices, and one an unseen model.
    held_out = rows.limit(50).withColumn("price", F.lit(1e9)).withColumn(
        "base_model", F.when(F.col("listing_id") == 1, "NEVER SEEN").otherwise(F.col("base_model")))
    for r in fitted.model.transform(held_out).select("base_model", "base_model_number").collect():
        assert abs(r.base_model_number - expected.get(r.base_model, overall)) < 1e-6
    # One number per feature, however many labels there are.
    assert fitted.model.stages[-1].numFeatures == len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES)


NEW_PROCESS = """
import json, sys
from pyspark.sql import SparkSession
from lotwise.operators import models
from lotwise.plans import modelling
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
modelling._fit_and_save = None
rows = spark.read.parquet(sys.argv[3])
sales = models.score_fast_sale(modelling.saved_fast_sale_model(spark, sys.argv[2]), rows)
prices = models.predict_price(modelling.saved_price_model(spark, sys.argv[2]), rows)
print("\\n" + json.dumps([{r.listing_id: r.probability for r in sales.collect()}, {r.listing_id: r.predicted_price for r in prices.collect()}]))
"""


def test_another_application_uses_the_saved_models(spark, data_root, tmp_path):
    from lotwise.plans import analytics, modelling
    from lotwise.session import scratch_root
    d = f"{data_root}/sf0.001"
    found = {(r.scope, r.metric): r.value for r in modelling.train_fast_sale_model(spark, d).collect()}
    assert len(found) == 21
    for metric in ("accuracy", "f1", "auc"):
        folds = [v for f in range(5) if (v := found[f"fold_{f}", metric]) is not None]
        assert all(0 <= v <= 1 for v in folds)
        assert found["cv_mean", metric] == fmean(folds) and found["cv_std", metric] == pstdev(folds)
    saved = modelling._saved_models(spark, d)
    assert {r.feature for r in saved.read("fast_sale_importance").collect()} == {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "price"}
    assert saved.read("fast_sale_report").count() == 4

    analytics.fast_sale_label(spark, d).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    here = [{str(r.listing_id): r.probability for r in models.score_fast_sale(modelling.saved_fast_sale_model(spark, d), rows).collect()},
            {str(r.listing_id): r.predicted_price for r in models.predict_price(modelling.saved_price_model(spark, d), rows).collect()}]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    answer = subprocess.run([sys.executable, "-c", NEW_PROCESS, scratch_root(spark), d, f"{tmp_path}/rows"], capture_output=True, text=True,
                            env=os.environ | {"PYTHONPATH": root}, timeout=300)
    assert answer.returncode == 0, answer.stderr[-2000:]
    assert json.loads(answer.stdout.strip().splitlines()[-1]) == here


def test_one_pass_numbers_the_labels_of_all_categories(spark):
    for pipeline in (models.forest_pipeline(models.DEFAULT, NUMERIC_FEATURES, CATEGORICAL_FEATURES),
                     models.boosted_pipeline(models.DEFAULT, NUMERIC_FEATURES, CATEGORICAL_FEATURES, "price")):
        assert [s.getInputCols() for s in pipeline.getStages() if type(s).__name__ == "StringIndexer"] == [CATEGORICAL_FEATURES]


def test_fit_encodes_each_row_once_for_the_learner(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        reads.add(1)
        return value

    rows = _rows(spark, 300).localCheckpoint()
    filled = models.imputation(models.training_medians(rows), NUMERIC_FEATURES, CATEGORICAL_FEATURES).transform(rows)
    pipe = models.boosted_pipeline(models.DEFAULT, NUMERIC_FEATURES, CATEGORICAL_FEATURES, "price", rounds=2)
    fitted = models.fit_pipeline(pipe, filled.withColumn("price", counted.asNondeterministic()("price")))
    # The encoder reads the prices for its means, then each row is encoded.
    assert reads.value == 2 * 300
    expected = pipe.fit(filled).transform(filled).select("listing_id", "prediction").collect()
    assert sorted(fitted.transform(filled).select("listing_id", "prediction").collect()) == sorted(expected)


def test_train_r2_is_that_of_the_training_predictions(spark):
    rows = _rows(spark, 300).localCheckpoint()
    for kind in ("forest", "boosted"):
        fitted = models.fit_price_model(rows, kind, rounds=2, train_metrics=True)
        scored = models.predict_price(fitted, rows)
        expected = metrics.regression_metrics(scored, "price", "predicted_price").first().r2
        assert abs(fitted.train_r2 - expected) < 1e-9


class _Reached(Exception):
    """Ends a job where its fits would begin."""


def _stored(rows):
    """Whether another pass over the rows only reads them: they are kept, or their plan neither joins nor sorts."""
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return rows.storageLevel.useMemory or ("Window" not in plan and "Join" not in plan)


def _fitted_rows(monkeypatch, function, job):
    """For each table that ``job`` hands to ``function`` of the models module, whether it is stored."""
    given = []

    def stop(rows, *args, **kwargs):
        given.extend(map(_stored, rows.values() if isinstance(rows, dict) else [rows]))
        raise _Reached

    monkeypatch.setattr(models, function, stop)
    with pytest.raises(_Reached):
        job()
    return given


def test_fits_read_stored_rows(spark, monkeypatch):
    rows = _rows(spark, 300).localCheckpoint()
    sales = rows.select("listing_id", F.date_add(F.lit("2024-01-01"), (F.col("listing_id") % 90).cast("int")).alias("sold_date"))
    monkeypatch.setattr(modelling.analytics, "price_training_set", lambda *_: rows.drop("days_to_sell", "fast_sale"))
    monkeypatch.setattr(modelling.analytics, "fast_sale_label", lambda *_: rows)
    monkeypatch.setattr(modelling.analytics, "days_to_sell", lambda *_: sales)
    for function, job, tables in [("cross_validate", modelling.learning_curve, 8), ("cross_validate", modelling.mean_baseline, 1),
                                  ("fit_fast_sale", modelling.fast_sale_classifier, 1),
                                  ("fit_price_model", modelling.drift_residual_bias, 1)]:
        assert _fitted_rows(monkeypatch, function, lambda: job(spark, "unused")) == [True] * tables


def test_target_encode_reads_the_training_rows_once(spark, monkeypatch):
    rows = _rows(spark, 300).drop("days_to_sell", "fast_sale").localCheckpoint()
    calls = []
    monkeypatch.setattr(modelling.analytics, "price_training_set", lambda *_: calls.append(1) or rows)
    encoded = modelling.target_encode(spark, "unused")
    assert len(calls) == 1 and encoded.count() == 300 * len(CATEGORICAL_FEATURES)
    assert "Window" not in encoded._jdf.queryExecution().optimizedPlan().toString()


def test_category_slots_are_numbered_once(spark, monkeypatch):
    rows = _rows(spark, 300).drop("days_to_sell", "fast_sale").localCheckpoint()
    requests = rows.select(F.col("listing_id").alias("request_id"),
                           *[F.col(t).alias(r) for r, t in modelling.REQUEST_FEATURES.items()])
    monkeypatch.setattr(modelling.analytics, "price_training_set", lambda *_: rows)
    monkeypatch.setattr(modelling, "read_table", lambda *_: requests)
    slots = modelling.one_hot_encode(spark, "unused")
    assert "Window" not in slots._jdf.queryExecution().optimizedPlan().toString()
    models_seen = slots.where("feature = 'base_model'").select("slot", "width").distinct().collect()
    assert sorted(map(tuple, models_seen)) == [(0, 3), (1, 3), (2, 3)]


def test_two_sample_gap_reads_the_rows_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(value):
        reads.add(1)
        return value

    years = spark.range(200).select((F.col("id") % 20).cast("int").alias("year"), (F.col("id") % 2).cast("int").alias("recent"))
    read = years.withColumn("year", counted.asNondeterministic()("year"))
    n, m, gap = profiling.two_sample_ks(read, "year", "recent")
    assert (n, m) == (100, 100) and abs(gap - 0.1) < 1e-9
    assert reads.value == 200
