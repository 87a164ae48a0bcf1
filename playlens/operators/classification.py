"""Genre classifiers on audio features with Spark ML.

Models train on Spark ML estimators (distributed gradient descent and tree
induction); only model parameters reach the driver.  Scores are taken from
the probability vector with `vector_to_array`, so results stay plain columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack `cols` into one unscaled vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def usual_length(df: DataFrame, values: str) -> int | None:
    """The most frequent length of an array column; of equally frequent ones the longer."""
    lengths = df.groupBy(F.size(values).alias("length")).count()
    row = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return row["length"] if row else None


def complete_vectors(df: DataFrame, values: str, length: int, out: str = "features") -> DataFrame:
    """Rows whose array has this length and no null, NaN or infinite entry, with it as a vector."""
    finite = F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return df.where((F.size(values) == length) & finite).withColumn(out, array_to_vector(F.col(values).cast("array<double>")))


def fit_pipeline(df: DataFrame, stages: Sequence) -> PipelineModel:
    """Fit stages (feature steps and an estimator) as one reusable transform."""
    return Pipeline(stages=list(stages)).fit(df)


def fit_logistic(train: DataFrame, label: str = "label", max_iter: int = 20, reg: float = 0.3) -> LogisticRegressionModel:
    """Binary logistic regression with an L2 penalty."""
    return LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg).fit(train)


def fit_random_forest(train: DataFrame, label: str = "label", trees: int = 100, depth: int = 4, bins: int = 32, seed: int = 5) -> Model:
    return RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, maxBins=bins, seed=seed
    ).fit(train)


def fit_decision_tree(train: DataFrame, label: str = "label", depth: int = 30, seed: int = 5) -> Model:
    """A deep tree; 30 is the deepest Spark supports."""
    return DecisionTreeClassifier(featuresCol="features", labelCol=label, maxDepth=depth, seed=seed).fit(train)


def fit_one_vs_rest(train: DataFrame, label: str = "label", max_iter: int = 10, tol: float = 1e-6, parallelism: int = 4) -> Model:
    """One unregularised logistic model with intercept per class."""
    base = LogisticRegression(maxIter=max_iter, tol=tol, fitIntercept=True, regParam=0.0)
    return OneVsRest(classifier=base, featuresCol="features", labelCol=label, parallelism=parallelism).fit(train)


def binary_scores(model: Model, df: DataFrame, keep: Sequence[str] = ("track_id", "label")) -> DataFrame:
    """keep columns, score = probability of class 1, prediction as int."""
    out = model.transform(df)
    return out.select(
        *keep,
        vector_to_array("probability")[1].alias("score"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def class_predictions(model: Model, df: DataFrame, keep: Sequence[str] = ("label",)) -> DataFrame:
    """keep columns and the predicted class as int."""
    return model.transform(df).select(*keep, F.col("prediction").cast("int").alias("prediction"))


def coefficients(model: LogisticRegressionModel, cols: Sequence[str]) -> list[tuple[str, float]]:
    """(term, weight) pairs on the original feature scale, intercept last."""
    weights = [float(w) for w in model.coefficients.toArray()]
    return [*zip(cols, weights), ("intercept", float(model.intercept))]


def fit_labeller(train: DataFrame, cols: Sequence[str], label: str, out: str = "predicted") -> PipelineModel:
    """One-vs-rest from plain columns to label text, as one unit that can be saved and loaded.

    It holds the index of the labels, the feature preparation and the models.  Rows to be
    labelled need the feature columns only.
    """
    index = StringIndexer(inputCol=label, outputCol="_index", stringOrderType="frequencyDesc")
    base = LogisticRegression(maxIter=10, tol=1e-6, fitIntercept=True, regParam=0.0)
    models = OneVsRest(classifier=base, featuresCol="_features", labelCol="_index", predictionCol="_class", parallelism=4)
    fitted = fit_pipeline(train, [index, VectorAssembler(inputCols=list(cols), outputCol="_features"), models])
    names = IndexToString(inputCol="_class", outputCol=out, labels=fitted.stages[0].labels)
    return PipelineModel([*fitted.stages, names])
