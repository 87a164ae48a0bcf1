"""Evaluation of scores and predictions.

Confusion tables are one aggregation.  Exact AUROC uses Spark ML's
evaluator without binning, which sorts the distinct scores across tasks.
Binned AUROC replaces the sort by at most `bins` quantile bins.
"""

from __future__ import annotations

from math import isfinite

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _auc_from_counts(counts: DataFrame) -> DataFrame:
    """AUROC from per-group counts: _pos, _neg and before__neg (negatives in
    earlier groups), groups in ascending score order; ties within a group
    count half."""
    pos = F.coalesce(F.sum("_pos"), F.lit(0))
    neg = F.coalesce(F.sum("_neg"), F.lit(0))
    wins = F.sum(F.col("_pos") * (F.col("before__neg") + F.col("_neg") / F.lit(2.0)))
    stats = counts.agg(pos.cast("bigint").alias("positives"), neg.cast("bigint").alias("negatives"), wins.alias("_wins"))
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return stats.select("positives", "negatives", auc.alias("auroc"))


def _score(name: str) -> Column:
    """The score as a number, with -0.0 as 0.0 so that the two tie."""
    number = F.col(name).cast("double")
    return F.when(number == 0, F.lit(0.0)).otherwise(number)


def auroc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: positives, negatives and the exact AUROC (ties count half).

    The area comes from Spark ML's evaluator with binning switched off
    (numBins=0): it groups rows by distinct score, sorts the scores across
    tasks and integrates the full ROC curve, so tied scores count half.
    One aggregation supplies the class counts; the area is null when either
    class is absent.  Rows with a null score are ignored.
    """
    valid = scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).select(
        _score(score).alias("_score"), F.col(label).cast("double").alias("_label")
    )
    counts = valid.agg(
        F.count_if(F.col("_label") == 1).alias("positives"), F.count_if(F.col("_label") == 0).alias("negatives")
    ).first()
    area = None
    if counts["positives"] > 0 and counts["negatives"] > 0:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
        )
        area = float(evaluator.evaluate(valid))
    return scored.sparkSession.createDataFrame(
        [(counts["positives"], counts["negatives"], area)], "positives bigint, negatives bigint, auroc double"
    )


def auroc_binned(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """One row: positives, negatives and AUROC over at most `bins` score bins.

    Bin edges are approximate quantiles, so bins hold similar numbers of
    rows; pairs inside one bin count half.  Only the bin edges (at most
    `bins` numbers) and the per-bin counts are small enough to gather.
    """
    valid = scored.where(F.col(score).isNotNull()).select(_score(score).alias("_score"), label)
    qs = [i / bins for i in range(1, bins)]
    edges = valid.agg(F.percentile_approx("_score", qs, 10 * bins)).first()[0] or []
    splits = [float("-inf"), *sorted({e for e in edges if isfinite(e)}), float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_score", outputCol="_bin", handleInvalid="keep").transform(valid)
    per_bin = binned.groupBy("_bin").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    # At most `bins` + 1 rows: a single ordered window is cheap here.
    earlier = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("before__neg", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)))
    return _auc_from_counts(ranked)


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, tp, fp, fn."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: precision, recall, accuracy; null where a denominator is 0."""
    c = confusion_counts(scored, label, prediction)
    tn, tp, fp, fn = (F.col(x).cast("double") for x in ("tn", "tp", "fp", "fn"))
    return c.select(
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
    )


def _class_table(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class c: n (true rows), correct, predicted.  One row per class.

    Rows are counted per (label, prediction) pair; each pair then adds its
    count to the true class and to the predicted class in one aggregation.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    pairs = scored.groupBy(y.alias("_y"), p.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    roles = F.explode(F.array(
        F.struct(F.col("_y").alias("_class"), F.col("_n").alias("n"),
                 F.when(F.col("_y") == F.col("_p"), F.col("_n")).otherwise(F.lit(0)).alias("correct"),
                 F.lit(0).cast("bigint").alias("predicted")),
        F.struct(F.col("_p").alias("_class"), F.lit(0).cast("bigint").alias("n"),
                 F.lit(0).cast("bigint").alias("correct"), F.col("_n").alias("predicted")),
    )).alias("_r")
    return pairs.select(roles).select("_r.*").groupBy("_class").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("correct").cast("bigint").alias("correct"),
        F.sum("predicted").cast("bigint").alias("predicted"),
    )


def weighted_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy, weighted_precision, weighted_recall.

    Weights are true class sizes; a class never predicted has precision 0,
    as in Spark's MulticlassClassificationEvaluator.
    """
    t = _class_table(scored, label, prediction)
    precision = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    total = F.sum("n").cast("double")
    return t.agg(
        F.try_divide(F.sum("correct").cast("double"), total).alias("accuracy"),
        F.try_divide(F.sum(F.col("n") * precision), total).alias("weighted_precision"),
        F.try_divide(F.sum("correct").cast("double"), total).alias("weighted_recall"),
    )


def per_class_metrics(scored: DataFrame, classes: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class of `classes` (class int, name): support, predicted, precision, recall.

    precision is null when the class is never predicted, recall when it has
    no rows.
    """
    t = _class_table(scored, label, prediction)
    named = classes.select(F.col("class").cast("int").alias("class"), "genre")
    joined = named.join(t, named["class"].cast("double") == t["_class"], "left")
    support = F.coalesce("n", F.lit(0)).cast("bigint")
    predicted = F.coalesce("predicted", F.lit(0)).cast("bigint")
    correct = F.coalesce("correct", F.lit(0)).cast("double")
    return joined.select(
        "class",
        "genre",
        support.alias("support"),
        predicted.alias("predicted"),
        F.try_divide(correct, predicted.cast("double")).alias("precision"),
        F.try_divide(correct, support.cast("double")).alias("recall"),
    )


def rating_error(
    scored: DataFrame, prediction: str = "prediction", actual: str = "play_count", rows: str | None = None
) -> DataFrame:
    """One row: test_rows, scored_rows, dropped_rows and RMSE over scored rows.

    Rows with a null prediction are the ones that could not be scored.  `rows`
    names a column that says how many equal ratings a row stands for.
    """
    times = F.col(rows) if rows else F.lit(1).cast("bigint")
    has = F.col(prediction).isNotNull()
    diff = F.col(prediction).cast("double") - F.col(actual).cast("double")
    return scored.agg(
        F.coalesce(F.sum(times), F.lit(0)).alias("test_rows"),
        F.coalesce(F.sum(F.when(has, times)), F.lit(0)).alias("scored_rows"),
        F.coalesce(F.sum(F.when(~has, times)), F.lit(0)).alias("dropped_rows"),
        F.sqrt(F.sum(F.when(has, times * diff * diff)) / F.sum(F.when(has, times))).alias("rmse"),
    )
