"""Jobs over the audio-feature catalog: attributes, features and labels."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from playlens.functions.text import bare_track_id, strip_spaces
from playlens.operators import labels, profiling
from playlens.operators.tables import distinct_values, label_counts
from playlens.plans.common import BARE_TRACK_SQL, LABELLED_SQL
from playlens.session import new_scratch_dir
from playlens.sources.attributes import (
    NUMERIC_WORDS,
    apply_attribute_schema,
    attribute_schema as schema_rows,
    attribute_struct,
)
from playlens.sources.tables import Tables

MOMENTS_SET = "methods_of_moments"
_MOMENTS = ", ".join(labels.MOMENT_COLUMNS)


def clean_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method-of-moments rows with bare track IDs."""
    return labels.clean_track_ids(Tables(spark, data_dir).moments)


CLEAN_TRACK_IDS_SQL = f"SELECT {BARE_TRACK_SQL} AS track_id, {_MOMENTS} FROM moments_features"


def merge_track_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-genre row with its track's styles."""
    t = Tables(spark, data_dir)
    return labels.merge_labels(t.genres, t.styles)


MERGE_TRACK_LABELS_SQL = """
SELECT g.track_id, g.genre, s.style FROM genre_labels g LEFT JOIN style_labels s ON g.track_id = s.track_id
"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments rows paired with the top-genre rows of the same track."""
    t = Tables(spark, data_dir)
    return labels.attach_labels(labels.clean_track_ids(t.moments), t.genres.select("track_id", "genre"))


ATTACH_LABELS_SQL = f"""
SELECT m.track_id, {", ".join("m." + c for c in labels.MOMENT_COLUMNS)}, g.genre
FROM (SELECT {BARE_TRACK_SQL} AS track_id, * FROM moments_features) m JOIN genre_labels g ON m.track_id = g.track_id
"""


def electronic_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-genre rows with label 1 for exactly 'Electronic', else 0."""
    return labels.with_binary_label(Tables(spark, data_dir).genres.select("track_id", "genre"))


ELECTRONIC_LABEL_SQL = """
SELECT track_id, genre, CAST(CASE WHEN genre = 'Electronic' THEN 1 ELSE 0 END AS INTEGER) AS label FROM genre_labels
"""


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labels.labelled_tracks(t.moments, t.genres)


def drop_unlabelled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows that have a genre, with the five model features."""
    return _labelled(spark, data_dir).where(F.col("genre").isNotNull()).select(
        "track_id", *labels.MODEL_FEATURES, "genre"
    )


DROP_UNLABELLED_TRACKS_SQL = f"""
SELECT track_id, sd1, sd5, a1, a2, a5, genre FROM ({LABELLED_SQL}) WHERE genre IS NOT NULL
"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per top-genre value (exact text, null as one group)."""
    return label_counts(Tables(spark, data_dir).genres, "genre", "tracks")


GENRE_COUNTS_SQL = "SELECT genre, count(*) AS tracks FROM genre_labels GROUP BY genre"


def style_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per style value (exact text, null as one group)."""
    return label_counts(Tables(spark, data_dir).styles, "style", "tracks")


STYLE_COUNTS_SQL = "SELECT style, count(*) AS tracks FROM style_labels GROUP BY style"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each value of the Electronic label."""
    return profiling.label_balance(_labelled(spark, data_dir)).select("label", "rows", "share")


CLASS_BALANCE_SQL = f"""
SELECT label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM ({LABELLED_SQL}) GROUP BY label
"""


def _finite_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.finite_rows(Tables(spark, data_dir).moments, labels.MOMENT_COLUMNS)


def moments_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of method-of-moments numbers."""
    return profiling.pearson_matrix(_finite_moments(spark, data_dir), labels.MOMENT_COLUMNS)


_FINITE_MOMENTS_SQL = "SELECT * FROM moments_features WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND isfinite({c})" for c in labels.MOMENT_COLUMNS
)
_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END" if a == b
       else f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END")
    + " AS corr FROM finite"
    for a in labels.MOMENT_COLUMNS
    for b in labels.MOMENT_COLUMNS
)
MOMENTS_CORRELATION_SQL = f"""
WITH finite AS ({_FINITE_MOMENTS_SQL})
SELECT col_a, col_b, CAST(corr AS DOUBLE) AS corr FROM ({_PAIRS_SQL})
"""


def moments_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every pair of method-of-moments numbers."""
    return profiling.spearman_matrix(_finite_moments(spark, data_dir), labels.MOMENT_COLUMNS)


_RANKED_SQL = ", ".join(
    f"(rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0) AS {c}"
    for c in labels.MOMENT_COLUMNS
)
MOMENTS_SPEARMAN_SQL = f"""
WITH finite AS (SELECT {_RANKED_SQL} FROM ({_FINITE_MOMENTS_SQL}))
SELECT col_a, col_b, CAST(corr AS DOUBLE) AS corr FROM ({_PAIRS_SQL})
"""


def prune_correlated_features(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Features kept or dropped by the greedy correlation walk (threshold 0.9)."""
    matrix = profiling.pearson_matrix(_finite_moments(spark, data_dir), labels.MOMENT_COLUMNS).collect()
    rows = profiling.prune_correlated(matrix, labels.MOMENT_COLUMNS, threshold)
    return spark.createDataFrame(rows, "feature string, position int, kept boolean, dropped_for string")


def _prune_sql(cols, threshold: float) -> str:
    """The greedy walk as one SELECT: each kept_j refers to the kept_i before it."""
    n = len(cols)

    def reaches(i: int, j: int) -> str:
        a, b = cols[min(i, j)], cols[max(i, j)]
        return (f"coalesce(CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
                f"THEN abs(corr({a}, {b})) >= {threshold} END, false)")

    kept = []
    for j in range(n):
        blockers = " OR ".join(f"(kept_{i} AND {reaches(i, j)})" for i in range(j)) or "false"
        kept.append(f"NOT ({blockers}) AS kept_{j}")
    dropped = []
    for j in range(n):
        whens = " ".join(f"WHEN kept_{i} AND {reaches(i, j)} THEN '{cols[i]}'" for i in range(j))
        dropped.append(f"CASE {whens} END AS dropped_{j}" if whens else f"CAST(NULL AS VARCHAR) AS dropped_{j}")
    rows = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({j + 1} AS INTEGER) AS position, kept_{j} AS kept, dropped_{j} AS dropped_for FROM walk"
        for j, c in enumerate(cols)
    )
    return f"WITH finite AS ({_FINITE_MOMENTS_SQL}), walk AS (SELECT {', '.join(kept + dropped)} FROM finite) {rows}"


PRUNE_CORRELATED_FEATURES_SQL = _prune_sql(labels.MOMENT_COLUMNS, 0.9)


def describe_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every position of every feature set."""
    values = Tables(spark, data_dir).vectors.select(
        "feature_set", F.posexplode("feature_values").alias("_pos", "_value")
    )
    v = F.col("_value").cast("double")
    usable = F.when(~F.isnan(v), v)
    stats = values.groupBy("feature_set", (F.col("_pos") + 1).cast("int").alias("position")).agg(
        F.count(usable).alias("n"),
        F.avg(usable).alias("mean"),
        F.stddev_samp(usable).alias("stddev"),
        F.min(usable).alias("min_value"),
        F.max(usable).alias("max_value"),
    )
    return stats


DESCRIBE_FEATURE_VECTORS_SQL = """
WITH v AS (SELECT feature_set, generate_subscripts(feature_values, 1) AS position,
                  CAST(unnest(feature_values) AS DOUBLE) AS value FROM feature_vectors),
u AS (SELECT feature_set, position, CASE WHEN NOT isnan(value) THEN value END AS value FROM v)
SELECT feature_set, CAST(position AS INTEGER) AS position, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM u GROUP BY 1, 2
"""


def _feature_track_sets(t: Tables) -> DataFrame:
    moments = t.moments.select(bare_track_id("raw_track_id").alias("track_id"), F.lit(MOMENTS_SET).alias("feature_set"))
    vectors = t.vectors.select(bare_track_id("raw_track_id").alias("track_id"), "feature_set")
    return moments.unionByName(vectors)


def track_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track: how many feature sets cover it, and whether it has labels."""
    t = Tables(spark, data_dir)
    sets = _feature_track_sets(t).groupBy("track_id").agg(F.count_distinct("feature_set").alias("feature_sets"))
    genre_ids = t.genres.select("track_id").distinct().withColumn("has_genre", F.lit(True))
    style_ids = t.styles.select("track_id").distinct().withColumn("has_style", F.lit(True))
    return (
        sets.join(genre_ids, "track_id", "left")
        .join(style_ids, "track_id", "left")
        .select(
            "track_id",
            "feature_sets",
            F.coalesce("has_genre", F.lit(False)).alias("has_genre"),
            F.coalesce("has_style", F.lit(False)).alias("has_style"),
        )
    )


_FEATURE_TRACK_SETS_SQL = f"""
SELECT {BARE_TRACK_SQL} AS track_id, 'methods_of_moments' AS feature_set FROM moments_features
UNION ALL SELECT {BARE_TRACK_SQL} AS track_id, feature_set FROM feature_vectors
"""
TRACK_FEATURE_COVERAGE_SQL = f"""
WITH s AS ({_FEATURE_TRACK_SETS_SQL})
SELECT track_id, count(DISTINCT feature_set) AS feature_sets,
       track_id IN (SELECT track_id FROM genre_labels) AS has_genre,
       track_id IN (SELECT track_id FROM style_labels) AS has_style
FROM s GROUP BY track_id
"""


def feature_set_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct tracks of every feature set that has rows."""
    return _feature_track_sets(Tables(spark, data_dir)).groupBy("feature_set").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("track_id").alias("tracks")
    )


FEATURE_SET_ROW_COUNTS_SQL = f"""
SELECT feature_set, count(*) AS rows, count(DISTINCT track_id) AS tracks FROM ({_FEATURE_TRACK_SETS_SQL}) GROUP BY 1
"""


def attribute_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, typed column list per feature file, flagging unknown type words."""
    return schema_rows(Tables(spark, data_dir).attributes)


ATTRIBUTE_SCHEMA_SQL = """
WITH t AS (SELECT feature_set, CAST(line_no AS INTEGER) AS position, trim(name, ' ') AS column_name,
                  CASE WHEN type IN ('real', 'NUMERIC') THEN 'double'
                       WHEN type IN ('string', 'STRING') THEN 'string' END AS data_type
           FROM audio_attributes)
SELECT *, bool_and(data_type IS NOT NULL) OVER (PARTITION BY feature_set) AS valid FROM t
"""


def distinct_attribute_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct declared column names (exact text)."""
    return distinct_values(Tables(spark, data_dir).attributes, ["name"])


DISTINCT_ATTRIBUTE_NAMES_SQL = "SELECT DISTINCT name FROM audio_attributes"


def name_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the other feature sets with its attribute name and position."""
    t = Tables(spark, data_dir)
    numeric_lines = (
        t.attributes.where(F.col("type").isin(*NUMERIC_WORDS))
        .groupBy("feature_set")
        .agg(F.count(F.lit(1)).alias("_numeric_lines"))
    )
    names = t.attributes.select(
        "feature_set", F.col("line_no").cast("int").alias("position"), strip_spaces("name").alias("name")
    )
    vectors = t.vectors.join(numeric_lines, "feature_set", "left").select(
        "feature_set",
        bare_track_id("raw_track_id").alias("track_id"),
        (F.size("feature_values") < F.coalesce("_numeric_lines", F.lit(0))).alias("short"),
        F.posexplode("feature_values").alias("_pos", "_value"),
    )
    values = vectors.select(
        "feature_set", "track_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_value").cast(DoubleType()).alias("value"), "short",
    )
    return values.join(names, ["feature_set", "position"], "left").select(
        "feature_set", "track_id", "position", "name", "value", "short"
    )


NAME_FEATURE_VALUES_SQL = f"""
WITH nl AS (SELECT feature_set, count(*) AS n FROM audio_attributes WHERE type IN ('real', 'NUMERIC') GROUP BY 1),
v AS (SELECT f.feature_set, {BARE_TRACK_SQL} AS track_id, len(f.feature_values) < coalesce(nl.n, 0) AS short,
             generate_subscripts(f.feature_values, 1) AS position, CAST(unnest(f.feature_values) AS DOUBLE) AS value
      FROM feature_vectors f LEFT JOIN nl ON f.feature_set = nl.feature_set)
SELECT v.feature_set, v.track_id, CAST(v.position AS INTEGER) AS position, trim(a.name, ' ') AS name, v.value, v.short
FROM v LEFT JOIN audio_attributes a ON a.feature_set = v.feature_set AND a.line_no = v.position
"""


def typed_moments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    """Moments rows checked and cast under the attribute schema, and that schema."""
    t = Tables(spark, data_dir)
    schema = attribute_struct(t.attributes, MOMENTS_SET)
    # The file's own column list (from its footer) is checked against the
    # attribute rows, so a reordered or renamed file is caught.
    as_stored = spark.read.parquet(t.path("moments_features"))
    return apply_attribute_schema(as_stored, schema), schema.fields


def load_moments_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments rows read under the attribute schema, with bare track IDs."""
    typed, fields = typed_moments(spark, data_dir)
    numbers = [f.name for f in fields if isinstance(f.dataType, DoubleType)]
    return typed.select(bare_track_id("raw_track_id").alias("track_id"), *numbers)


LOAD_MOMENTS_BY_ATTRIBUTES_SQL = CLEAN_TRACK_IDS_SQL


def audio_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every numeric moments column."""
    typed, fields = typed_moments(spark, data_dir)
    numeric = [(f.metadata["line_no"], f.name) for f in fields if isinstance(f.dataType, DoubleType)]
    return profiling.describe_columns(typed, [n for _, n in numeric], [p for p, _ in numeric])


AUDIO_FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS position, count({c}) AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) AS min_value, max({c}) AS max_value "
    "FROM moments_features"
    for i, c in enumerate(labels.MOMENT_COLUMNS, start=1)
)


def build_labelled_tracks_frame(t: Tables) -> DataFrame:
    """Moments joined to genre and style labels, five features and the label."""
    merged = labels.merge_labels(t.genres, t.styles)
    joined = labels.attach_labels(labels.clean_track_ids(t.moments, labels.MODEL_FEATURES), merged)
    return labels.with_binary_label(joined).select("track_id", *labels.MODEL_FEATURES, "genre", "style", "label")


def build_labelled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled training table under the scratch folder and read it back."""
    path = new_scratch_dir(spark, "labelled_tracks")
    build_labelled_tracks_frame(Tables(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


BUILD_LABELLED_TRACKS_SQL = f"""
SELECT m.track_id, m.sd1, m.sd5, m.a1, m.a2, m.a5, g.genre, s.style,
       CAST(CASE WHEN g.genre = 'Electronic' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM (SELECT {BARE_TRACK_SQL} AS track_id, * FROM moments_features) m
JOIN genre_labels g ON m.track_id = g.track_id
LEFT JOIN style_labels s ON g.track_id = s.track_id
"""


def index_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with a genre and its class index (most frequent first)."""
    named = _labelled(spark, data_dir).where(F.col("genre").isNotNull())
    return labels.class_index(named, "genre", "genre_index").select("track_id", "genre", "genre_index")


_GENRE_INDEX_SQL = f"""
SELECT genre, CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS INTEGER) AS genre_index
FROM ({LABELLED_SQL}) WHERE genre IS NOT NULL GROUP BY genre
"""
INDEX_GENRES_SQL = f"""
SELECT l.track_id, l.genre, i.genre_index FROM ({LABELLED_SQL}) l JOIN ({_GENRE_INDEX_SQL}) i ON l.genre = i.genre
"""


def assembled(df: DataFrame, cols=labels.MODEL_FEATURES, out: str = "features") -> DataFrame:
    """Pack `cols` into one unscaled ML vector column; NaN values stay."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete labelled row as (track_id, label, five-feature array)."""
    complete = labels.drop_incomplete(_labelled(spark, data_dir), labels.MODEL_FEATURES)
    return assembled(complete).select("track_id", "label", vector_to_array("features", "float64").alias("features"))


ASSEMBLE_FEATURES_SQL = f"""
SELECT track_id, label, [sd1, sd5, a1, a2, a5] AS features FROM ({LABELLED_SQL})
WHERE sd1 IS NOT NULL AND sd5 IS NOT NULL AND a1 IS NOT NULL AND a2 IS NOT NULL AND a5 IS NOT NULL
"""


def write_genre_conflicts(genres: DataFrame, resolved: DataFrame, path: str) -> None:
    """Write all label rows of the tracks whose genres conflict."""
    conflicts = resolved.where("status = 'conflict'").select("track_id")
    genres.join(conflicts, "track_id", "left_semi").write.mode("errorifexists").parquet(path)


def resolve_track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed genre per track; tracks with conflicting genres go to a quarantine table."""
    genres = Tables(spark, data_dir).genres
    resolved = labels.agreed_labels(genres, "genre")
    write_genre_conflicts(genres, resolved, new_scratch_dir(spark, "genre_conflicts"))
    return resolved


RESOLVE_TRACK_GENRES_SQL = """
WITH f AS (SELECT track_id, genre, nullif(lower(trim(replace(genre, '_', ' '), ' ')), '') AS form FROM genre_labels),
s AS (SELECT form, genre FROM f WHERE form IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, genre) = 1),
t AS (SELECT track_id, count(DISTINCT form) AS forms, min(form) AS form FROM f GROUP BY 1)
SELECT track_id, CASE WHEN forms = 1 THEN genre END AS genre,
       CASE forms WHEN 0 THEN 'missing' WHEN 1 THEN 'agreed' ELSE 'conflict' END AS status
FROM t LEFT JOIN s USING (form)
"""
