"""Electronic and multiclass genre classifiers on the five moments features.

Splits are hash splits on track_id (seed 5 at 75/25 for the Electronic
models, seed 100 at 70/30 for the multiclass model), so every run sees the
same test tracks however the data is partitioned.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.text import bare_track_id
from playlens.operators import classification, labels, metrics, tuning
from playlens.operators.sampling import split
from playlens.operators.tables import all_finite, cast_columns, drop_columns
from playlens.session import new_scratch_dir, scratch_root
from playlens.sources.tables import Tables

FEATURES = labels.MODEL_FEATURES


def complete_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled tracks with all five features (no null, NaN or infinity), with a features vector."""
    t = Tables(spark, data_dir)
    rows = labels.labelled_tracks(t.moments, t.genres).where(all_finite(FEATURES))
    return classification.assemble(rows.select("track_id", *FEATURES, "genre", "label"), FEATURES)


def electronic_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) for the Electronic models: test when u('5', track_id) >= 0.75."""
    return split(complete_labelled(spark, data_dir), F.col("track_id"), "5", 0.75)


def _logistic_scores(spark: SparkSession, data_dir: str):
    train, test = electronic_split(spark, data_dir)
    model = classification.fit_logistic(train)
    return model, train, classification.binary_scores(model, test)


def logistic_electronic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tracks scored by logistic regression (20 iterations, L2 0.3)."""
    return _logistic_scores(spark, data_dir)[2]


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted logistic-regression weights of the five features and the intercept."""
    train, _ = electronic_split(spark, data_dir)
    model = classification.fit_logistic(train)
    return spark.createDataFrame(classification.coefficients(model, FEATURES), "term string, weight double")


def random_forest_electronic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tracks scored by a random forest (100 trees, depth 4, 32 bins)."""
    train, test = electronic_split(spark, data_dir)
    return classification.binary_scores(classification.fit_random_forest(train), test)


def decision_tree_electronic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tracks scored by a decision tree of depth at most 30."""
    train, test = electronic_split(spark, data_dir)
    return classification.binary_scores(classification.fit_decision_tree(train), test)


def _first(df: DataFrame) -> dict:
    return df.first().asDict()


def electronic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression for Electronic and report its held-out quality."""
    train, test = electronic_split(spark, data_dir)
    train = train.cache()
    scored = None
    try:
        train_rows = train.count()
        model = classification.fit_logistic(train)
        scored = classification.binary_scores(model, test).cache()
        auc = _first(metrics.auroc(scored))
        quality = _first(metrics.binary_metrics(scored))
        row = (
            train_rows,
            auc["positives"] + auc["negatives"],
            auc["positives"],
            auc["auroc"],
            quality["accuracy"],
            quality["precision"],
            quality["recall"],
        )
    finally:
        train.unpersist()
        if scored is not None:
            scored.unpersist()
    schema = ("train_rows bigint, test_rows bigint, test_positives bigint, auroc double, "
              "accuracy double, precision double, recall double")
    return spark.createDataFrame([row], schema)


PENALTIES = (0.0, 0.01, 0.1, 0.3)


def tune_electronic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty and threshold of the Electronic classifier, chosen on the training rows alone.

    Electronic tracks are rare, so at a threshold of one half hardly any is found.  Each
    penalty gets the threshold with the best cross-validated F1.  Its model is then trained
    on all training rows and tested on the held-out ones, which have no part in the choice.
    """
    scratch_root(spark)
    train, test = (part.select("track_id", "features", "label").checkpoint() for part in electronic_split(spark, data_dir))
    found = tuning.best_thresholds(tuning.held_out_scores(train, F.col("track_id"), PENALTIES, seed="folds").checkpoint())
    choices = {row.penalty: row for row in found.collect()}
    chosen = max(choices.values(), key=lambda row: (row.validation_f1, -row.penalty)).penalty
    rows = []
    for penalty, choice in sorted(choices.items()):
        scored = classification.binary_scores(classification.fit_logistic(train, reg=penalty), test)
        counts = _first(metrics.confusion_counts(scored.withColumn("prediction", (F.col("score") >= choice.threshold).cast("int"))))
        tp, fp, fn = counts["tp"], counts["fp"], counts["fn"]
        rows.append((
            penalty, choice.threshold, choice.validation_f1, penalty == chosen, sum(counts.values()), tp + fn,
            tp / (tp + fp) if tp + fp else None,
            tp / (tp + fn) if tp + fn else None,
            2 * tp / (2 * tp + fp + fn) if tp + fp + fn else None,
        ))
    schema = ("penalty double, threshold double, validation_f1 double, chosen boolean, test_rows bigint, "
              "test_positives bigint, precision double, recall double, f1 double")
    return spark.createDataFrame(rows, schema)


def electronic_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression, random forest and decision tree on the same split."""
    train, test = electronic_split(spark, data_dir)
    train = train.cache()
    fits = {
        "logistic": classification.fit_logistic,
        "forest": classification.fit_random_forest,
        "tree": classification.fit_decision_tree,
    }
    rows = []
    try:
        for name, fit in fits.items():
            scored = classification.binary_scores(fit(train), test).cache()
            auc = _first(metrics.auroc(scored))
            quality = _first(metrics.weighted_metrics(scored))
            rows.append((
                name,
                auc["positives"] + auc["negatives"],
                auc["auroc"],
                quality["accuracy"],
                quality["weighted_precision"],
                quality["weighted_recall"],
            ))
            scored.unpersist()
    finally:
        train.unpersist()
    schema = "model string, test_rows bigint, auroc double, accuracy double, weighted_precision double, weighted_recall double"
    return spark.createDataFrame(rows, schema)


def genre_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, test, classes) for the multiclass model: test when u('100', track_id) >= 0.7."""
    rows = drop_columns(complete_labelled(spark, data_dir).where(F.col("genre").isNotNull()), ["label"])
    indexed = cast_columns(labels.class_index(rows, "genre", "class"), {"class": "int"})
    classes = indexed.select("class", "genre").distinct()
    train, test = split(indexed, F.col("track_id"), "100", 0.7)
    return train, test, classes


def _genre_predictions(spark: SparkSession, data_dir: str):
    """Fit one-vs-rest on the training split; return (train rows, test predictions, classes).

    The training rows are cached only while the binary models are fitted.
    """
    train, test, classes = genre_split(spark, data_dir)
    train = train.cache()
    try:
        train_rows = train.count()
        model = classification.fit_one_vs_rest(train, label="class")
    finally:
        train.unpersist()
    return train_rows, classification.class_predictions(model, test, keep=("class",)), classes


def genre_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-vs-rest genre classifier and report its held-out quality."""
    train_rows, scored, classes = _genre_predictions(spark, data_dir)
    scored = scored.cache()
    try:
        quality = _first(metrics.weighted_metrics(scored, label="class"))
        row = (
            classes.count(),
            train_rows,
            scored.count(),
            quality["accuracy"],
            quality["weighted_precision"],
            quality["weighted_recall"],
        )
    finally:
        scored.unpersist()
    schema = "classes bigint, train_rows bigint, test_rows bigint, accuracy double, weighted_precision double, weighted_recall double"
    return spark.createDataFrame([row], schema)


def genre_one_vs_rest_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, precision and recall per genre of the one-vs-rest classifier."""
    _, scored, classes = _genre_predictions(spark, data_dir)
    return metrics.per_class_metrics(scored, classes, label="class")


def write_genre_labeller(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Train the genre classifier on 70 % of the labelled tracks and save it whole.

    Returns the tracks (track_id) that it was trained on.  Nothing is saved without any.
    """
    train, _ = split(complete_labelled(spark, data_dir).where(F.col("genre").isNotNull()), F.col("track_id"), "100", 0.7)
    train = train.select("track_id", *FEATURES, "genre").cache()
    try:
        if train.first() is not None:
            classification.fit_labeller(train, FEATURES, "genre").save(path)
    finally:
        train.unpersist()
    return train.select("track_id").distinct()


def label_tracks(tracks: DataFrame, path: str) -> DataFrame:
    """track_id and the genre that the saved classifier gives each row; null without all features."""
    known = all_finite(FEATURES)
    # Incomplete rows are scored with zeros, since a vector can't have gaps, and get no genre.
    filled = tracks.withColumn("_complete", known).withColumns({c: F.when(known, F.col(c)).otherwise(0.0) for c in FEATURES})
    return PipelineModel.load(path).transform(filled).select("track_id", F.when(F.col("_complete"), F.col("predicted")).alias("genre"))


def label_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A genre for every track that the classifier was not trained on, from its saved copy."""
    path = new_scratch_dir(spark, "genre_labeller")
    trained = write_genre_labeller(spark, data_dir, path)
    rest = labels.clean_track_ids(Tables(spark, data_dir).moments, FEATURES).join(trained, "track_id", "left_anti")
    if trained.first() is None:
        return rest.select("track_id", F.lit(None).cast("string").alias("genre"))
    return label_tracks(rest, path)


def electronic_by_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the Electronic classifier on each audio feature set."""
    t = Tables(spark, data_dir)
    genres = labels.with_binary_label(t.genres.select("track_id", "genre"))
    vectors = t.vectors.withColumn("track_id", bare_track_id())
    rows = []
    for (name,) in vectors.select("feature_set").distinct().orderBy("feature_set").collect():
        own = vectors.where(F.col("feature_set") == name)
        length = classification.usual_length(own, "feature_values")
        labelled = classification.complete_vectors(own, "feature_values", length).join(genres, "track_id")
        train, test = split(labelled.select("track_id", "features", "label"), F.col("track_id"), "5", 0.75)
        train = train.cache()
        try:
            train_rows, test_rows, positives, area = train.count(), test.count(), test.where("label = 1").count(), None
            if train_rows and 0 < positives < test_rows:
                area = _first(metrics.auroc(classification.binary_scores(classification.fit_logistic(train), test)))["auroc"]
        finally:
            train.unpersist()
        if train_rows + test_rows:
            rows.append((name, length, train_rows, test_rows, positives, area))
    return spark.createDataFrame(
        rows, "feature_set string, features int, train_rows bigint, test_rows bigint, test_positives bigint, auroc double"
    )


def style_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-vs-rest style classifier and report its held-out quality."""
    t = Tables(spark, data_dir)
    styles = t.styles.where("style is not null").select("track_id", "style")
    rows = labels.attach_labels(labels.clean_track_ids(t.moments, FEATURES).where(all_finite(FEATURES)), styles)
    indexed = labels.class_index(rows, "style", "class")
    train, test = split(classification.assemble(indexed, FEATURES), F.col("track_id"), "100", 0.7)
    train = train.cache()
    scored = None
    try:
        train_rows, test_rows, classes = train.count(), test.count(), indexed.select("class").distinct().count()
        quality = {"accuracy": None, "weighted_precision": None, "weighted_recall": None}
        if train_rows and test_rows:
            model = classification.fit_one_vs_rest(train, label="class")
            scored = classification.class_predictions(model, test, keep=("class",)).cache()
            quality = _first(metrics.weighted_metrics(scored, label="class"))
    finally:
        train.unpersist()
        if scored is not None:
            scored.unpersist()
    row = (classes, train_rows, test_rows, quality["accuracy"], quality["weighted_precision"], quality["weighted_recall"])
    schema = "classes bigint, train_rows bigint, test_rows bigint, accuracy double, weighted_precision double, weighted_recall double"
    return spark.createDataFrame([row], schema)
