"""Price and time-to-sell models with Spark MLlib.

Preprocessing and learners are pipeline stages, fitted on training rows
only, so every fold of a cross-validation refits its own imputation and
encoding. Splits and folds come from a seeded hash of the listing id:
they do not depend on partitioning and are reproducible for a seed.

Learner settings come in presets. ``FULL`` is the full training budget
(2,000 boosting rounds at rate 0.05, 200 trees of depth 20);
``DEFAULT`` is a smaller budget for routine runs and checks.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.ordering import dense_sequence
from lotwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lotwise.operators.metrics import classification_metrics, regression_metrics, roc_auc

SEED = 42
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Settings:
    boosted_rounds: int
    boosted_depth: int
    boosted_rate: float
    boosted_subsample: float
    forest_trees: int
    forest_depth: int
    forest_feature_share: str
    forest_min_leaf: int
    curve_rounds: int


FULL = Settings(boosted_rounds=2000, boosted_depth=8, boosted_rate=0.05, boosted_subsample=0.8,
                     forest_trees=200, forest_depth=20, forest_feature_share="0.3", forest_min_leaf=1,
                     curve_rounds=500)
DEFAULT = Settings(boosted_rounds=20, boosted_depth=5, boosted_rate=0.3, boosted_subsample=0.8,
                   forest_trees=20, forest_depth=10, forest_feature_share="0.3", forest_min_leaf=1,
                   curve_rounds=10)


# ---- splits -----------------------------------------------------------------

def _unit_hash(key: str, seed: int) -> F.Column:
    """A number in [0, 1) from a seeded hash of the key."""
    return (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))


def holdout_split(df: DataFrame, key: str = "listing_id", test_share: float = 0.2,
                  seed: int = SEED) -> DataFrame:
    """Adds ``split``: 'test' for about ``test_share`` of rows, else 'train'."""
    return df.withColumn("split", F.when(_unit_hash(key, seed) < test_share, F.lit("test"))
                         .otherwise(F.lit("train")))


def kfold_assign(df: DataFrame, k: int = 5, key: str = "listing_id", seed: int = SEED,
                 by: list[str] | None = None) -> DataFrame:
    """Adds ``fold`` in 0..k-1: rows ranked by a seeded hash, fold = rank mod k.

    With ``by`` (a class label) the ranking restarts per class, so every
    class is spread over the folds with counts differing by at most one.
    """
    hashed = df.withColumn("_h", F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 40)))
    ranked = dense_sequence(hashed, "_h", "_rank", start=0, bucket_width=1 << 30, by=by,
                            tie_break=[key])
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_h", "_rank")


# ---- preprocessing -------------------------------------------------------------

def training_medians(train: DataFrame, numeric: list[str] = NUMERIC_FEATURES) -> dict:
    """Exact median of each numeric column over the training rows."""
    from lotwise.operators.profiling import exact_quantiles
    return {c: exact_quantiles(train, c, [0.5])[1][0.5] for c in numeric}


def impute_with(df: DataFrame, medians: dict, numeric: list[str] = NUMERIC_FEATURES,
                categorical: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Numeric nulls take the given medians, categorical nulls 'UNKNOWN'."""
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c) for c in numeric}
    cols.update({c: F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in categorical})
    return df.select(*[cols.get(c, F.col(c)) for c in df.columns])


def impute(train: DataFrame, df: DataFrame, numeric: list[str] = NUMERIC_FEATURES,
           categorical: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Numeric nulls take the training median, categorical nulls 'UNKNOWN'.

    Medians are exact (the mean of the two middle values for an even count)
    and found by range narrowing, so no task holds a whole column.
    """
    return impute_with(df, training_medians(train, numeric), numeric, categorical)


def _indexer(categorical: list[str]) -> StringIndexer:
    """Numbers the labels of all columns in one pass over the rows."""
    return StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep",
                         stringOrderType="alphabetAsc")


def forest_pipeline(s: Settings, numeric: list[str], categorical: list[str],
                    label: str = "log_price", seed: int = SEED) -> Pipeline:
    """One-hot categories and a random forest on the log target."""
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                        outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep", dropLast=True)
    asm = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in categorical], outputCol="features",
                          handleInvalid="keep")
    rf = RandomForestRegressor(labelCol=label, featuresCol="features", numTrees=s.forest_trees,
                               maxDepth=min(s.forest_depth, 30), featureSubsetStrategy=s.forest_feature_share,
                               minInstancesPerNode=s.forest_min_leaf, seed=seed, maxMemoryInMB=1024)
    return Pipeline(stages=[_indexer(categorical), enc, asm, rf])


# A category's mean target leans on the overall mean as if it had so many more rows.
SMOOTHING = 20.0
SPLIT_BINS = 64


def boosted_pipeline(s: Settings, numeric: list[str], categorical: list[str], label: str,
                     classify: bool = False, seed: int = SEED, rounds: int | None = None) -> Pipeline:
    """Boosted trees (squared error or log-loss) over numbers and each category's smoothed mean target.

    The encoding is fitted with the model, on the training rows alone, and
    saved with it. A label unseen in training counts as the overall mean. Trees see one number per
    category, so their size doesn't grow with the number of labels.
    """
    encoder = TargetEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_mean" for c in categorical],
                            labelCol=label, targetType="binary" if classify else "continuous", smoothing=SMOOTHING,
                            handleInvalid="keep")
    # The encoder's outputs are still marked as categories; a sum is a plain number.
    plain = SQLTransformer(statement=f"SELECT *, {', '.join(f'`{c}_mean` + 0.0D AS `{c}_number`' for c in categorical)} FROM __THIS__")
    asm = VectorAssembler(inputCols=numeric + [f"{c}_number" for c in categorical], outputCol="features",
                          handleInvalid="keep")
    kwargs = dict(labelCol=label, featuresCol="features", maxIter=rounds or s.boosted_rounds,
                  maxDepth=s.boosted_depth, stepSize=s.boosted_rate, subsamplingRate=s.boosted_subsample,
                  maxBins=SPLIT_BINS, seed=seed, maxMemoryInMB=1024)
    learner = GBTClassifier(**kwargs) if classify else GBTRegressor(**kwargs)
    return Pipeline(stages=[_indexer(categorical), encoder, plain, asm, learner])


@contextmanager
def encoded_rows(pipe: Pipeline, rows: DataFrame, *keep: str) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """The pipeline's fitted encoders, and the rows as its learner takes them, with the columns ``keep``.

    A learner reads its rows several times before it grows a tree. Encoding a row
    costs more than reading it, so the encoded rows are kept meanwhile.
    """
    *encoders, learner = pipe.getStages()
    encoding = Pipeline(stages=encoders).fit(rows)
    columns = dict.fromkeys([learner.getFeaturesCol(), learner.getLabelCol(), *keep])
    encoded = encoding.transform(rows).select(*columns).persist()
    try:
        yield encoding, encoded
    finally:
        encoded.unpersist()


def fit_pipeline(pipe: Pipeline, rows: DataFrame) -> PipelineModel:
    """The same model as ``pipe.fit(rows)``, with every row encoded once for the learner."""
    with encoded_rows(pipe, rows) as (encoding, encoded):
        return PipelineModel([*encoding.stages, pipe.getStages()[-1].fit(encoded)])


@dataclass
class FittedPrice:
    """A fitted pipeline, imputation included, so the saved pipeline scores raw features on its own."""
    model: PipelineModel
    kind: str
    train_r2: float | None = None


def imputation(medians: dict, numeric: list[str], categorical: list[str]) -> SQLTransformer:
    """The same filling as ``impute_with``, as a pipeline stage that is saved with the model."""
    filled = [f"coalesce(cast(`{c}` AS double), cast({'NULL' if medians[c] is None else float(medians[c])!r} AS double))"
              f" AS `{c}`" for c in numeric]
    filled += [f"coalesce(cast(`{c}` AS string), '{UNKNOWN}') AS `{c}`" for c in categorical]
    names = ", ".join(f"`{c}`" for c in [*numeric, *categorical])
    return SQLTransformer(statement=f"SELECT * EXCEPT ({names}), {', '.join(filled)} FROM __THIS__")


def fit_price_model(train: DataFrame, kind: str, s: Settings = DEFAULT,
                    numeric: list[str] = NUMERIC_FEATURES,
                    categorical: list[str] = CATEGORICAL_FEATURES,
                    rounds: int | None = None, train_metrics: bool = False) -> FittedPrice:
    """Fit 'forest' (log price) or 'boosted' (raw price) on training rows.

    With ``train_metrics`` the result also has the model's r2 on those rows.
    """
    fill = imputation(training_medians(train, numeric), numeric, categorical)
    prepared = fill.transform(train).withColumn("log_price", F.log1p("price"))
    if kind == "forest":
        pipe = forest_pipeline(s, numeric, categorical)
    else:
        pipe = boosted_pipeline(s, numeric, categorical, "price", rounds=rounds)
    with encoded_rows(pipe, prepared, "price") as (encoding, encoded):
        learner = pipe.getStages()[-1].fit(encoded)
        fitted = FittedPrice(PipelineModel([fill, *encoding.stages, learner]), kind)
        if train_metrics:
            scored = learner.transform(encoded).select("price", _price_of(kind).alias("predicted_price"))
            fitted.train_r2 = regression_metrics(scored, "price", "predicted_price").first()["r2"]
    return fitted


def _price_of(kind: str) -> F.Column:
    """The learner's prediction on the original price scale."""
    return F.expm1("prediction") if kind == "forest" else F.col("prediction")


def predict_price(fitted: FittedPrice, df: DataFrame) -> DataFrame:
    """Adds ``predicted_price`` on the original price scale; features come back imputed."""
    out = fitted.model.transform(df)
    keep = [c for c in df.columns]
    return out.select(*[out[c] for c in keep], _price_of(fitted.kind).alias("predicted_price"))


def mean_predictions(train: DataFrame, df: DataFrame) -> DataFrame:
    mean = train.agg(F.avg("price")).first()[0]
    return df.withColumn("predicted_price", F.lit(mean).cast("double"))


def fit_days_model(train: DataFrame, s: Settings = DEFAULT) -> FittedPrice:
    numeric = NUMERIC_FEATURES + ["price"]
    fill = imputation(training_medians(train, numeric), numeric, CATEGORICAL_FEATURES)
    prepared = fill.transform(train)
    pipe = boosted_pipeline(s, numeric, CATEGORICAL_FEATURES, "days_to_sell")
    fitted = fit_pipeline(pipe, prepared.withColumn("days_to_sell", F.col("days_to_sell").cast("double")))
    return FittedPrice(PipelineModel([fill, *fitted.stages]), "days")


SALE_NUMBERS = [*NUMERIC_FEATURES, "price"]


def fit_fast_sale(train: DataFrame, s: Settings = DEFAULT) -> FittedPrice:
    numeric = SALE_NUMBERS
    fill = imputation(training_medians(train, numeric), numeric, CATEGORICAL_FEATURES)
    prepared = fill.transform(train)
    pipe = boosted_pipeline(s, numeric, CATEGORICAL_FEATURES, "fast_sale", classify=True)
    fitted = fit_pipeline(pipe, prepared.withColumn("fast_sale", F.col("fast_sale").cast("double")))
    return FittedPrice(PipelineModel([fill, *fitted.stages]), "fast")


def score_fast_sale(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``listing_id``, ``fast_sale``, the predicted class (1 above a probability of one half) and the probability."""
    probability = probability_of_one()
    return model.transform(df).select("listing_id", "fast_sale", (probability > 0.5).cast("int").alias("predicted_class"),
                                      probability.alias("probability"))


# ---- cross-validation ------------------------------------------------------------

def _fold_metrics(scored: DataFrame, model: str, fold: int) -> DataFrame:
    return regression_metrics(scored, "price", "predicted_price").select(
        F.lit(model).alias("model"), F.lit(fold).cast("int").alias("fold"), "r2", "mae", "rmse")


def cross_validate(folded: DataFrame | dict, models: list[str], s: Settings = DEFAULT, k: int = 5,
                   numeric: list[str] = NUMERIC_FEATURES, categorical: list[str] = CATEGORICAL_FEATURES,
                   rounds: int | None = None, train_metrics: bool = False,
                   parallelism: int = 8) -> DataFrame:
    """Metrics per model and fold, refitting preprocessing and model on the other folds.

    ``folded`` is one DataFrame with a ``fold`` column, or a dict of named
    ones (the result then has a ``group`` column). All (group, model, fold)
    fits are submitted concurrently from driver threads; each fit is itself
    a distributed MLlib job. Only metric rows are returned.
    """
    groups = folded if isinstance(folded, dict) else {None: folded}
    spark = next(iter(groups.values())).sparkSession

    def one(task):
        group, model, f = task
        data = groups[group]
        train = data.where(F.col("fold") != f)
        test = data.where(F.col("fold") == f)
        if model == "baseline":
            scored = mean_predictions(train, test)
            fitted = None
        else:
            fitted = fit_price_model(train, model, s, numeric, categorical, rounds, train_metrics)
            scored = predict_price(fitted, test)
        rows = [(group,) + tuple(r) for r in _fold_metrics(scored, model, f).collect()]
        if train_metrics:
            train_r2 = (regression_metrics(mean_predictions(train, train), "price", "predicted_price").first()["r2"]
                        if fitted is None else fitted.train_r2)
            return [r + (train_r2,) for r in rows]
        return rows

    tasks = [(g, m, f) for g in groups for m in models for f in range(k)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = [r for chunk in pool.map(one, tasks) for r in chunk]
    schema = "group string, model string, fold int, r2 double, mae double, rmse double"
    if train_metrics:
        schema += ", train_r2 double"
    out = spark.createDataFrame(results, schema)
    return out if isinstance(folded, dict) else out.drop("group")


def cross_validate_fast_sale(folded: DataFrame, s: Settings = DEFAULT, k: int = 5, parallelism: int = 5) -> list[dict]:
    """Accuracy, F1 of class 1 and AUC of every fold, by models fitted on the other folds."""
    def one(fold: int) -> dict:
        fitted = fit_fast_sale(folded.where(F.col("fold") != fold), s)
        scored = score_fast_sale(fitted.model, folded.where(F.col("fold") == fold)).persist()
        try:
            counted = classification_metrics(scored).first()
            return {"accuracy": counted.accuracy, "f1": counted.f1, "auc": roc_auc(scored).first().auc}
        finally:
            scored.unpersist()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one, range(k)))


def feature_importance(fitted: FittedPrice, numeric: list[str] = NUMERIC_FEATURES,
                       categorical: list[str] = CATEGORICAL_FEATURES) -> list[tuple[str, float]]:
    """Importance share of each source feature, slots summed back to their column."""
    learner = fitted.model.stages[-1]
    imp = learner.featureImportances.toArray()
    names = list(numeric) + list(categorical)
    if fitted.kind == "forest":
        enc_model = fitted.model.stages[-3]
        sizes = enc_model.categorySizes
        slots = list(numeric)
        for c, n in zip(categorical, sizes):
            slots += [c] * n
    else:
        slots = names
    totals = {n: 0.0 for n in names}
    for name, v in zip(slots, imp):
        totals[name] += float(v)
    total = sum(totals.values()) or 1.0
    return [(n, totals[n] / total) for n in names]


def probability_of_one(col: str = "probability") -> F.Column:
    return F.get(vector_to_array(F.col(col)), 1)
