"""Choose a classifier's penalty and decision threshold by cross-validation.

Every training row is scored by a model that did not learn from its fold.  The threshold
with the highest F1 over these scores comes from running sums over the ordered scores,
so each score is tried and none is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.hashing import unit_hash
from playlens.operators.classification import binary_scores, fit_logistic
from playlens.operators.ordering import preceding_sums

FOLDS = 5


def held_out_scores(train: DataFrame, key: Column, penalties: Sequence[float], seed: str, folds: int = FOLDS) -> DataFrame:
    """penalty, label and score of each row, from models trained on the other folds.

    Rows that share a key share a fold.  A fold without rows is passed over.
    """
    dealt = train.withColumn("fold", F.floor(unit_hash(seed, key) * folds).cast("int"))
    scores = []
    for fold in range(folds):
        others, own = dealt.where(F.col("fold") != fold), dealt.where(F.col("fold") == fold)
        if own.first() is None:
            continue
        for penalty in penalties:
            scored = binary_scores(fit_logistic(others, reg=penalty), own, keep=("label",))
            scores.append(scored.select(F.lit(float(penalty)).alias("penalty"), "label", "score"))
    return reduce(DataFrame.union, scores)


def best_thresholds(scores: DataFrame) -> DataFrame:
    """For each penalty the threshold with the highest F1, and that F1.

    Rows with a score from the threshold on count as predicted.  Of equally good thresholds
    the highest is taken.
    """
    steps = scores.groupBy("penalty", (-F.col("score")).alias("below")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("hits")
    )
    positives = steps.groupBy("penalty").agg(F.sum("hits").alias("positives"))
    tried = preceding_sums(steps, ["below"], ["rows", "hits"], groups=["penalty"]).join(F.broadcast(positives), "penalty")
    predicted, right = F.col("before_rows") + F.col("rows"), F.col("before_hits") + F.col("hits")
    quality = tried.select("penalty", (-F.col("below")).alias("threshold"), (2 * right / (predicted + F.col("positives"))).alias("f1"))
    best = F.max(F.struct("f1", "threshold")).alias("best")
    return quality.groupBy("penalty").agg(best).select("penalty", "best.threshold", F.col("best.f1").alias("validation_f1"))
