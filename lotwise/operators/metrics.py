"""Quality measures of price and fast-sale predictions.

Each measure is one grouped aggregation over scored rows, so it runs on
any number of rows with map-side partial sums. R squared needs the group
mean before the residual sum, so it uses the identity
SS_tot = sum(y^2) - n * mean(y)^2 inside the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import materialize, run_folder


def regression_metrics(scored: DataFrame, actual: str, predicted: str,
                       by: list[str] | None = None) -> DataFrame:
    """rows, r2, mae and rmse per group (or overall); r2 null when y is constant."""
    y, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = y - p
    grouped = scored.groupBy(*(by or []))
    agg = grouped.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"), F.var_pop(y).alias("_var"))
    ss_tot = F.col("_var") * F.col("rows")
    r2 = F.when(ss_tot > 0, 1 - F.col("_sse") / ss_tot)
    return agg.select(*(by or []), "rows", r2.alias("r2"),
                      (F.col("_sae") / F.col("rows")).alias("mae"),
                      F.sqrt(F.col("_sse") / F.col("rows")).alias("rmse"))


def _confusion(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    y, p = F.col(label).cast("int"), F.col(predicted).cast("int")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def _prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0)).cast("double")
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0)).cast("double")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return precision, recall, f1


def classification_metrics(scored: DataFrame, label: str = "fast_sale",
                           predicted: str = "predicted_class") -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive class."""
    c = _confusion(scored, label, predicted)
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return c.select("rows", ((F.col("tp") + F.col("tn")) / F.col("rows")).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def classification_report(scored: DataFrame, label: str = "fast_sale",
                          predicted: str = "predicted_class") -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means."""
    c = _confusion(scored, label, predicted)
    p1, r1, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    p0, r0, f0 = _prf(F.col("tn"), F.col("fn"), F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    n = F.col("rows")

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))
    w = lambda a, b: F.coalesce(F.try_divide(a * s0 + b * s1, n), F.lit(0.0))
    items = F.array(row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
                    row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
                    row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n))
    return c.select(F.inline(items))


def roc_auc(scored: DataFrame, label: str = "fast_sale", score: str = "probability",
            buckets: int = 1024) -> DataFrame:
    """Area under the ROC curve with ties worth one half (Mann-Whitney statistic).

    Rows are counted per distinct score, then each positive count is paired
    with the negatives of lower scores. The running count of negatives is
    computed in score-range buckets: bucket totals (at most ``buckets``
    numbers) give each bucket's offset, and a window inside each bucket
    finishes the count, so no single task sees every distinct score.
    """
    y = F.col(label).cast("int")
    s = F.col(score).cast("double")
    rows = scored.where(s.isNotNull())
    lo, hi = rows.agg(F.min(s), F.max(s)).first()
    spark = scored.sparkSession
    if lo is None:
        return spark.createDataFrame([(0, 0, None)], "positives bigint, negatives bigint, auc double")
    span = (hi - lo) or 1.0
    bucket = F.least(F.floor((F.col("s") - F.lit(lo)) / F.lit(span) * buckets), F.lit(buckets - 1))
    per_score = (rows.groupBy(s.alias("s")).agg(F.count_if(y == 1).alias("pos"),
                                                 F.count_if(y == 0).alias("neg"))
                 .withColumn("b", bucket.cast("int")))
    per_score = materialize(per_score, run_folder(spark, "scores"))
    totals = {r["b"]: r["neg"] for r in per_score.groupBy("b").agg(F.sum("neg").alias("neg")).collect()}
    offsets, run = [], 0
    for b in sorted(totals):
        offsets.append((b, run))
        run += totals[b]
    offset_df = spark.createDataFrame(offsets, "b int, neg_offset bigint")
    inside = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    pairs = (per_score.join(F.broadcast(offset_df), "b")
             .select("pos", "neg", (F.col("neg_offset") + F.coalesce(F.sum("neg").over(inside), F.lit(0)))
                     .alias("neg_below")))
    sums = pairs.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                     F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives") * F.col("negatives")))
    return sums.select(F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
                       F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
                       auc.cast("double").alias("auc"))


def fold_summary(fold_metrics: DataFrame, metrics: list[str] = ("r2", "mae", "rmse"),
                 by: str = "model") -> DataFrame:
    """Mean and population standard deviation of each metric over folds."""
    long = fold_metrics.select(by, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])))
    return long.groupBy(by, "metric").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))


def compare_models(summary: DataFrame) -> DataFrame:
    """Mean metrics per model, ranked by mean r2 and then by lower mean rmse."""
    wide = summary.groupBy("model").agg(
        F.max(F.when(F.col("metric") == "r2", F.col("mean"))).alias("mean_r2"),
        F.max(F.when(F.col("metric") == "mae", F.col("mean"))).alias("mean_mae"),
        F.max(F.when(F.col("metric") == "rmse", F.col("mean"))).alias("mean_rmse"))
    # One row per model, a handful of rows in total.
    order = Window.orderBy(F.col("mean_r2").desc_nulls_last(), F.col("mean_rmse").asc_nulls_last())
    return wide.withColumn("rank", F.row_number().over(order).cast("int"))


def residual_summary(scored: DataFrame, actual: str = "price", predicted: str = "predicted",
                     bins: int = 60, low: float = -40000.0, high: float = 40000.0) -> DataFrame:
    """Residual mean and population deviation, and a histogram of the residuals within [low, high].

    The histogram has ``bins`` equal-width bins spanning the kept residuals'
    minimum to maximum, the last bin closed; residuals outside are left out.
    """
    from lotwise.operators.profiling import histogram
    res = (F.col(actual) - F.col(predicted)).cast("double")
    r = scored.select(res.alias("r"))
    summary = r.agg(F.lit("summary").alias("kind"), F.lit(None).cast("int").alias("bin"),
                    F.count(F.lit(1)).alias("rows"), F.avg("r").alias("value"),
                    F.stddev_pop("r").alias("spread"))
    hist = histogram(r.where(F.col("r").between(low, high)), "r", bins).select(
        F.lit("bin").alias("kind"), "bin", "rows", F.col("lower").alias("value"),
        F.lit(None).cast("double").alias("spread"))
    return summary.unionByName(hist)


def subgroup_errors(scored: DataFrame, segments: list[str], actual: str = "price",
                    predicted: str = "predicted") -> DataFrame:
    """Rows, MAE and mean residual per segment value, ranked by MAE within each segment."""
    res = (F.col(actual) - F.col(predicted)).cast("double")
    long = scored.select(res.alias("r"), F.inline(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(s).cast("string").alias("value")) for s in segments])))
    agg = long.groupBy("segment", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg(F.abs("r")), 0).cast("bigint").alias("mae"),
        F.round(F.avg("r"), 0).cast("bigint").alias("mean_residual"))
    # One row per segment value: a few rows per segment column.
    order = Window.partitionBy("segment").orderBy(F.col("mae").desc(), F.col("value"))
    return agg.withColumn("rank", F.row_number().over(order).cast("int"))
