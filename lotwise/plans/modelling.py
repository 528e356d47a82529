"""Training, evaluation, quoting and drift jobs over the loaded warehouse."""

from __future__ import annotations

import math
from statistics import fmean, pstdev

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import metrics, models, profiling
from lotwise.operators import enrichment as enr
from lotwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, unknown_flags
from lotwise.plans import analytics
from lotwise.plans.warehouse_store import WarehouseStore
from lotwise.session import broadcast_if_small, kept_folder, materialize, read_table, run_folder

SETTINGS = models.DEFAULT
RECENT_DAYS = 30


def _training(spark, data_dir) -> DataFrame:
    """Price training rows, written once per job so fits and folds re-read a plain table."""
    return materialize(analytics.price_training_set(spark, data_dir), run_folder(spark, "price_rows"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.holdout_split(_training(spark, data_dir)).select("listing_id", "split")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kfold_assign(_training(spark, data_dir)).select("listing_id", "fold")


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = analytics.fast_sale_label(spark, data_dir)
    return models.kfold_assign(labelled, by=["fast_sale"]).select("listing_id", "fold")


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _training(spark, data_dir)
    out = models.impute(train, train)
    return out.select("listing_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


REQUEST_FEATURES = {"base_model": "base_model", "trim": "trim", "city_name": "city_name",
                    "condition": "condition_label", "transmission": "transmission_type",
                    "drivetrain": "drivetrain_type", "body_style": "body_style", "colour": "colour",
                    "seats": "seats_count"}


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of each request's category among the sorted training categories, null if unseen."""
    train = _training(spark, data_dir)
    imputed = models.impute(train, train)
    pairs = F.array(*[F.struct(F.lit(t).alias("train_col"), F.col(t).alias("value"))
                      for t in REQUEST_FEATURES.values()])
    cats = imputed.select(F.inline(pairs)).distinct()
    # Category lists are per feature and bounded by its vocabulary.
    from pyspark.sql import Window
    numbered = materialize(cats.select("train_col", "value",
                                       (F.row_number().over(Window.partitionBy("train_col").orderBy("value")) - 1)
                                       .cast("int").alias("slot"),
                                       F.count(F.lit(1)).over(Window.partitionBy("train_col")).cast("int").alias("width")),
                           run_folder(spark, "category_slots"))
    widths = numbered.select("train_col", "width").distinct()
    req = read_table(spark, data_dir, "quote_requests")
    long = req.select("request_id", F.inline(F.array(*[
        F.struct(F.lit(r).alias("feature"), F.lit(t).alias("train_col"), F.col(r).cast("string").alias("value"))
        for r, t in REQUEST_FEATURES.items()])))
    return (long.join(broadcast_if_small(widths), "train_col", "left")
            .join(broadcast_if_small(numbered.drop("width")), ["train_col", "value"], "left")
            .select("request_id", "feature", "slot", F.coalesce("width", F.lit(0)).cast("int").alias("width")))


def target_encode(spark: SparkSession, data_dir: str, smoothing: float = 20.0) -> DataFrame:
    """Out-of-fold smoothed mean price of each categorical value, per row and feature.

    Per (feature, value) the fold statistics are summed once; a row's
    encoding uses the totals minus its own fold's share, so the encoding of
    every fold comes from one aggregation instead of one pass per fold.
    """
    train = _training(spark, data_dir)
    folded = materialize(models.kfold_assign(models.impute(train, train)), run_folder(spark, "folds"))
    long = folded.select("listing_id", "fold", "price", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES])))
    per_fold = long.groupBy("feature", "value", "fold").agg(F.sum("price").alias("s"), F.count(F.lit(1)).alias("n"))
    totals = per_fold.groupBy("feature", "value").agg(F.sum("s").alias("ts"), F.sum("n").alias("tn"))
    fold_totals = folded.groupBy("fold").agg(F.sum("price").alias("fs"), F.count(F.lit(1)).alias("fn"))
    all_s, all_n = folded.agg(F.sum("price"), F.count(F.lit(1))).first()
    stats = (per_fold.join(totals, ["feature", "value"]).join(fold_totals, "fold")
             .select("feature", "value", "fold",
                     (F.col("ts") - F.col("s")).alias("os"), (F.col("tn") - F.col("n")).alias("on"),
                     ((F.lit(all_s) - F.col("fs")) / (F.lit(all_n) - F.col("fn"))).alias("prior")))
    enc = (F.col("os") + F.lit(smoothing) * F.col("prior")) / (F.col("on") + F.lit(smoothing))
    stats = materialize(stats, run_folder(spark, "category_means"))
    return (long.join(broadcast_if_small(stats), ["feature", "value", "fold"], "left")
            .select("listing_id", "fold", "feature", "value", enc.alias("encoded")))


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    folded = materialize(models.kfold_assign(_training(spark, data_dir)), run_folder(spark, "folds"))
    return models.cross_validate(folded, ["baseline"]).select("fold", "r2", "mae", "rmse")


def _holdout(spark, data_dir):
    split = models.holdout_split(_training(spark, data_dir))
    return split.where(F.col("split") == "train").drop("split"), split.where(F.col("split") == "test").drop("split")


def forest_price_model(spark: SparkSession, data_dir: str, settings: models.Settings = SETTINGS) -> DataFrame:
    train, test = _holdout(spark, data_dir)
    fitted = models.fit_price_model(train, "forest", settings)
    return models.predict_price(fitted, test).select("listing_id", "price", "predicted_price")


def _saved_models(spark, data_dir) -> WarehouseStore:
    """Where the input folder's models are recorded, for later applications too."""
    return WarehouseStore(spark, kept_folder(spark, "models", data_dir))


def _fit_and_save(spark, data_dir, settings: models.Settings = SETTINGS) -> None:
    """Fit the boosted price model on the holdout training rows and save it.

    Quotes use the new model once it is written whole; a run that fails before
    leaves the old one in place.
    """
    train, _ = _holdout(spark, data_dir)
    folder = run_folder(spark, "price_model")
    models.fit_price_model(train, "boosted", settings).model.save(folder)
    _saved_models(spark, data_dir).replace("price_model", spark.createDataFrame([(folder,)], "folder string"))


def saved_price_model(spark: SparkSession, data_dir: str) -> models.FittedPrice:
    """The saved boosted price model; trained first if there is none yet."""
    if not _saved_models(spark, data_dir).exists("price_model"):
        _fit_and_save(spark, data_dir)
    folder = _saved_models(spark, data_dir).read("price_model").first().folder
    return models.FittedPrice(PipelineModel.load(folder), "boosted")


def boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = saved_price_model(spark, data_dir)
    _, test = _holdout(spark, data_dir)
    return models.predict_price(fitted, test).select("listing_id", "price", "predicted_price")


def value_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking price of every listing on the market against the saved model's market price."""
    active = (analytics.features(spark, data_dir).where(F.col("status_label").isin("ACTIVE", "ACTIVE_REPOST"))
              .withColumn("_model", F.col("base_model")).withColumn("_year", F.col("year")))
    asking, market = F.col("price_cad").cast("double"), F.round("predicted_price", 2)
    valued = models.predict_price(saved_price_model(spark, data_dir), active).select(
        "listing_id", F.col("_model").alias("base_model"), F.col("_year").alias("year"), asking.alias("asking_price"),
        market.alias("market_price"), (asking - market).alias("difference"))
    return materialize(valued, run_folder(spark, "valuations"))


def _labelled_split(spark, data_dir, stratified: bool):
    labelled = materialize(analytics.fast_sale_label(spark, data_dir), run_folder(spark, "sale_rows"))
    if stratified:
        folded = materialize(models.kfold_assign(labelled, by=["fast_sale"]), run_folder(spark, "sale_folds"))
        return folded.where(F.col("fold") != 0).drop("fold"), folded.where(F.col("fold") == 0).drop("fold")
    split = models.holdout_split(labelled)
    return split.where(F.col("split") == "train").drop("split"), split.where(F.col("split") == "test").drop("split")


def boosted_days_model(spark: SparkSession, data_dir: str, settings: models.Settings = SETTINGS) -> DataFrame:
    train, test = _labelled_split(spark, data_dir, stratified=False)
    fitted = models.fit_days_model(train, settings)
    scored = fitted.model.transform(test)
    return scored.select("listing_id", "days_to_sell", F.col("prediction").alias("predicted_days"))


def _fast_sale_scores(spark, data_dir, settings: models.Settings = SETTINGS) -> DataFrame:
    train, test = _labelled_split(spark, data_dir, stratified=True)
    return models.score_fast_sale(models.fit_fast_sale(train, settings).model, test)


def fast_sale_classifier(spark: SparkSession, data_dir: str, settings: models.Settings = SETTINGS) -> DataFrame:
    return _fast_sale_scores(spark, data_dir, settings)


def train_fast_sale_model(spark: SparkSession, data_dir: str, settings: models.Settings = SETTINGS) -> DataFrame:
    """Cross-validate the fast-sale classifier, then fit it on all sales and save it.

    The importance of all features and the per-class report on the training
    rows are written beside the model, as ``fast_sale_importance`` and ``fast_sale_report``.
    """
    labelled = analytics.fast_sale_label(spark, data_dir)
    folded = materialize(models.kfold_assign(labelled, by=["fast_sale"]), run_folder(spark, "sale_folds"))
    folds = models.cross_validate_fast_sale(folded, settings)
    rows = [(f"fold_{i}", metric, value) for i, fold in enumerate(folds) for metric, value in fold.items()]
    for metric in folds[0]:
        values = [fold[metric] for fold in folds if fold[metric] is not None]
        rows += [("cv_mean", metric, fmean(values) if values else None), ("cv_std", metric, pstdev(values) if values else None)]

    fitted, folder = models.fit_fast_sale(folded, settings), run_folder(spark, "fast_sale_model")
    fitted.model.save(folder)
    importance = models.feature_importance(fitted, models.SALE_NUMBERS)
    saved = _saved_models(spark, data_dir)
    with saved.batch():
        saved.replace("fast_sale_importance", spark.createDataFrame(importance, "feature string, importance double"))
        saved.replace("fast_sale_report", metrics.classification_report(models.score_fast_sale(fitted.model, folded)))
        saved.replace("fast_sale_model", spark.createDataFrame([(folder,)], "folder string"))
    return spark.createDataFrame(rows, "scope string, metric string, value double")


def saved_fast_sale_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The classifier that ``train_fast_sale_model`` saved last."""
    return PipelineModel.load(_saved_models(spark, data_dir).read("fast_sale_model").first().folder)


def cross_validate_price(spark: SparkSession, data_dir: str, settings: models.Settings = SETTINGS) -> DataFrame:
    folded = materialize(models.kfold_assign(_training(spark, data_dir)), run_folder(spark, "folds"))
    return models.cross_validate(folded, ["baseline", "forest", "boosted"], settings)


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fold_summary(cross_validate_price(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compare_models(fold_summary(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str, steps: int = 8, settings: models.Settings = SETTINGS) -> DataFrame:
    """Boosted-model train and validation r2 at growing training shares.

    Subsets are nested (a row in a smaller share is in every larger one);
    all shares and folds are fitted concurrently.
    """
    train = _training(spark, data_dir)
    shares = [round(0.1 + i * 0.9 / (steps - 1), 3) for i in range(steps)]
    u = F.pmod(F.xxhash64(F.col("listing_id"), F.lit(models.SEED + 1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    base = materialize(train.withColumn("_u", u), run_folder(spark, "curve_rows"))
    # Every fit reads its rows many times; written down, the folds are dealt once per share.
    groups = {str(share): materialize(models.kfold_assign(base.where(F.col("_u") < share).drop("_u")),
                                      run_folder(spark, "curve_folds")) for share in shares}
    res = models.cross_validate(groups, ["boosted"], settings, rounds=settings.curve_rounds,
                                train_metrics=True)
    agg = (res.groupBy("group").agg(F.avg("train_r2").alias("train_r2_mean"),
                                    F.stddev_pop("train_r2").alias("train_r2_std"),
                                    F.avg("r2").alias("valid_r2_mean"), F.stddev_pop("r2").alias("valid_r2_std")))
    counts = base.agg(*[F.count_if(F.col("_u") < sh).alias(f"n{i}") for i, sh in enumerate(shares)]).first()
    rows = {r["group"]: r for r in agg.collect()}
    out_rows = []
    for i, share in enumerate(shares):
        r = rows[str(share)]
        out_rows.append((float(share), int(counts[f"n{i}"]), r["train_r2_mean"], r["train_r2_std"],
                         r["valid_r2_mean"], r["valid_r2_std"]))
    out = spark.createDataFrame(out_rows, "train_share double, train_rows bigint, train_r2_mean double, "
                                          "train_r2_std double, valid_r2_mean double, valid_r2_std double")
    last = out_rows[-1]
    final_gap = last[2] - last[4] if last[2] is not None and last[4] is not None else None
    verdict = "minimal overfitting" if final_gap is not None and final_gap < 0.05 else "overfitting"
    return (out.withColumn("gap", F.col("train_r2_mean") - F.col("valid_r2_mean"))
            .withColumn("verdict", F.lit(verdict)))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = saved_price_model(spark, data_dir)
    imp = sorted(models.feature_importance(fitted), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(imp)],
                                 "feature string, importance double, rank int")


def train_price_model(spark: SparkSession, data_dir: str, settings: models.Settings = SETTINGS) -> DataFrame:
    """Cross-validation report, final boosted fit on the holdout training rows, saved model."""
    folded = materialize(models.kfold_assign(_training(spark, data_dir)), run_folder(spark, "folds"))
    cv = models.cross_validate(folded, ["baseline", "forest", "boosted"], settings)
    folder = run_folder(spark, "training_report")
    cv.write.mode("overwrite").parquet(f"{folder}/fold_metrics")
    summary = metrics.fold_summary(spark.read.parquet(f"{folder}/fold_metrics")).where(F.col("model") == "boosted")
    _fit_and_save(spark, data_dir, settings)
    _, test = _holdout(spark, data_dir)
    scored = models.predict_price(saved_price_model(spark, data_dir), test)
    hold = metrics.regression_metrics(scored, "price", "predicted_price")
    hold_long = hold.select(F.inline(F.array(*[
        F.struct(F.lit("holdout").alias("scope"), F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ["r2", "mae", "rmse"]])))
    cv_long = summary.select(F.inline(F.array(
        F.struct(F.lit("cv_mean").alias("scope"), F.col("metric"), F.col("mean").alias("value")),
        F.struct(F.lit("cv_std").alias("scope"), F.col("metric"), F.col("std").alias("value")))))
    return cv_long.unionByName(hold_long)


def feature_ablation(spark: SparkSession, data_dir: str, settings: models.Settings = SETTINGS) -> DataFrame:
    """Boosted cross-validation with and without the completeness score, same folds."""
    train = _training(spark, data_dir)
    flags = unknown_flags(analytics.features(spark, data_dir)).select("listing_id", "unknown_score")
    folded = materialize(models.kfold_assign(train.join(flags, "listing_id", "left")), run_folder(spark, "folds"))
    without = models.cross_validate(folded, ["boosted"], settings).withColumn("variant", F.lit("without"))
    with_ = models.cross_validate(folded, ["boosted"], settings,
                                  numeric=NUMERIC_FEATURES + ["unknown_score"]).withColumn("variant", F.lit("with"))
    summary = metrics.fold_summary(without.unionByName(with_), by="variant")
    base = summary.where(F.col("variant") == "without").select("metric", F.col("mean").alias("_base"))
    return (summary.join(base, "metric")
            .select("variant", "metric", "mean",
                    F.when(F.col("variant") == "with", F.col("mean") - F.col("_base")).alias("delta")))


# ---- quoting -------------------------------------------------------------

def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market price and hub distances for every quote request, or an error."""
    requests = read_table(spark, data_dir, "quote_requests")
    located = requests.withColumn("query", enr.alias_city(F.col("city_name")))
    # Distances are worked out once per place: a third of all requests may name the same city.
    places = enr.hub_distances(located.select("query").distinct(), read_table(spark, data_dir, "geocode_responses"),
                               read_table(spark, data_dir, "route_responses"), same_point_is_zero=False)
    places = materialize(places, run_folder(spark, "quoted_places"))
    dist = located.join(broadcast_if_small(places), "query", "left")
    err = (F.when(F.col("city_name").isNull(), F.lit("city required"))
           .when(~F.coalesce("_place_found", F.lit(False)), F.lit("city not found"))
           .when(F.col("distance_from_edmonton_km").isNull() | F.col("distance_from_calgary_km").isNull(),
                 F.lit("distance unavailable")))
    rows = dist.withColumn("error", err)
    feats = rows.select("request_id", "error", "year", "kilometres", "distance_from_edmonton_km",
                        "distance_from_calgary_km",
                        *[F.col(r).alias(t) for r, t in REQUEST_FEATURES.items() if r != t],
                        "base_model", "trim", "city_name", "body_style", "colour")
    scored = models.predict_price(saved_price_model(spark, data_dir), feats)
    quotes = scored.select(
        "request_id", F.when(F.col("error").isNull(), F.round("predicted_price", 2)).alias("predicted_price"),
        "distance_from_edmonton_km", "distance_from_calgary_km", "error")
    return materialize(quotes, run_folder(spark, "quotes"))


def pricing_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick-sale, balanced and maximum-profit asking prices for every priced quote."""
    from lotwise.operators.quoting import pricing_strategies as strategies
    return strategies(quote_prices(spark, data_dir))


def validate_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from lotwise.operators.quoting import validate_quote_requests as check
    return check(read_table(spark, data_dir, "quote_requests"), _training(spark, data_dir))


# ---- drift -------------------------------------------------------------------

def _recent_split(spark, data_dir):
    sales = analytics.days_to_sell(spark, data_dir)
    last = sales.agg(F.max("sold_date")).first()[0]
    is_recent = F.col("sold_date") >= F.date_sub(F.lit(last), RECENT_DAYS)
    train = _training(spark, data_dir)
    # Sales without a date are neither recent nor older.
    recent = train.join(sales.where(is_recent).select("listing_id"), "listing_id", "left_semi")
    older = train.join(sales.where(~is_recent).select("listing_id"), "listing_id", "left_semi")
    return older, recent


def _recent_scored(spark, data_dir):
    older, recent = _recent_split(spark, data_dir)
    # The fit reads these rows many times; kept meanwhile, they are joined once.
    older.persist()
    try:
        fitted = models.fit_price_model(older, "boosted", SETTINGS)
    finally:
        older.unpersist()
    return models.predict_price(fitted, recent)


def drift_residual_bias(spark: SparkSession, data_dir: str, limit: float = 2000.0) -> DataFrame:
    scored = _recent_scored(spark, data_dir)
    agg = scored.agg(F.count(F.lit(1)).alias("recent_rows"),
                     F.avg(F.col("price") - F.col("predicted_price")).alias("mean_residual"))
    return agg.withColumn("retrain", F.coalesce(F.abs("mean_residual") > limit, F.lit(False)))


def drift_recent_r2(spark: SparkSession, data_dir: str, floor: float = 0.70) -> DataFrame:
    m = metrics.regression_metrics(_recent_scored(spark, data_dir), "price", "predicted_price")
    return m.select(F.col("rows").alias("recent_rows"), "r2",
                    F.coalesce(F.col("r2") < floor, F.lit(False)).alias("retrain"))


def drift_unseen_models(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = analytics.features(spark, data_dir)
    active = feats.where(F.col("status_label").isin("ACTIVE", "ACTIVE_REPOST"))
    seen = _training(spark, data_dir).select("base_model").distinct()
    return active.join(broadcast_if_small(seen), "base_model", "left_anti").select("listing_id", "base_model")


def ks_p_value(statistic: float, n: int, m: int) -> float:
    """Asymptotic two-sided p-value of the two-sample Kolmogorov-Smirnov statistic."""
    en = n * m / (n + m)
    x = math.sqrt(en) * statistic
    if x <= 0:
        return 1.0
    if x < 1.0:
        # Small arguments: the theta-function form of the distribution converges fast.
        cdf = math.sqrt(2 * math.pi) / x * sum(
            math.exp(-((2 * j - 1) ** 2) * math.pi ** 2 / (8 * x * x)) for j in range(1, 51))
        return max(0.0, min(1.0, 1.0 - cdf))
    total = sum((-1) ** (j - 1) * math.exp(-2.0 * j * j * x * x) for j in range(1, 101))
    return max(0.0, min(1.0, 2.0 * total))


def drift_year_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    older, recent = _recent_split(spark, data_dir)
    both = (older.select("year", F.lit(0).alias("recent"))
            .unionByName(recent.select("year", F.lit(1).alias("recent"))))
    stat = profiling.two_sample_ks(both, "year", "recent")
    n, m, d = stat
    p = ks_p_value(d, n, m) if d is not None else None
    return spark.createDataFrame([(n, m, d, p, p is not None and p < 0.05)],
                                 "older_rows bigint, recent_rows bigint, statistic double, "
                                 "p_value double, retrain boolean")


def monitor_price_model(spark: SparkSession, data_dir: str, residual_limit: float = 2000.0,
                        r2_floor: float = 0.70, p_floor: float = 0.05) -> DataFrame:
    """The four drift signals of the price model; it is trained anew when one of them fires."""
    scored = materialize(_recent_scored(spark, data_dir), run_folder(spark, "recent_scores"))
    residual = scored.agg(F.avg(F.col("price") - F.col("predicted_price"))).first()[0]
    r2 = metrics.regression_metrics(scored, "price", "predicted_price").first()["r2"]
    unseen = float(drift_unseen_models(spark, data_dir).select("base_model").distinct().count())
    p_value = drift_year_ks(spark, data_dir).first()["p_value"]
    signals = [("mean_residual", residual, residual_limit, residual is not None and abs(residual) > residual_limit),
               ("recent_r2", r2, r2_floor, r2 is not None and r2 < r2_floor),
               ("unseen_models", unseen, 0.0, unseen > 0),
               ("year_shift", p_value, p_floor, p_value is not None and p_value < p_floor)]
    if any(fired for *_, fired in signals):
        train_price_model(spark, data_dir)
    return spark.createDataFrame(signals, "signal string, value double, threshold double, fired boolean")
