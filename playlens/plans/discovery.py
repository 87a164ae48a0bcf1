"""Jobs that find what belongs together: tracks that sound alike, songs with the same listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.cleaning import clean_plays
from playlens.operators.companions import played_together
from playlens.operators.labels import MODEL_FEATURES, clean_track_ids
from playlens.operators.light_listeners import songs_from_companions
from playlens.operators.neighbours import nearest_rows, standardised
from playlens.operators.recommendation import frequent_ratings
from playlens.operators.tables import all_finite
from playlens.plans.common import BARE_TRACK_SQL, COUNT_SQL, SONG_CUT_SQL
from playlens.plans.recommendation import ALS_HOLDOUT_SPLIT_SQL, ratings_with_split
from playlens.sources.tables import Tables


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tracks that sound most like each track, by five audio features."""
    rows = clean_track_ids(Tables(spark, data_dir).moments, MODEL_FEATURES).where(all_finite(MODEL_FEATURES)).distinct()
    tracks = rows.groupBy("track_id").agg(*(F.avg(c).alias(c) for c in MODEL_FEATURES))
    return nearest_rows(standardised(tracks, MODEL_FEATURES), "track_id").withColumnRenamed("neighbour", "similar_track_id")


SIMILAR_TRACKS_SQL = f"""
WITH r AS (SELECT DISTINCT {BARE_TRACK_SQL} AS track_id, sd1 + 0 AS sd1, sd5 + 0 AS sd5, a1 + 0 AS a1, a2 + 0 AS a2, a5 + 0 AS a5
           FROM moments_features
           WHERE isfinite(sd1) AND isfinite(sd5) AND isfinite(a1) AND isfinite(a2) AND isfinite(a5)),
t AS (SELECT track_id, avg(sd1) AS sd1, avg(sd5) AS sd5, avg(a1) AS a1, avg(a2) AS a2, avg(a5) AS a5 FROM r GROUP BY 1),
s AS (SELECT nullif(stddev_samp(sd1), 0) AS sd1, nullif(stddev_samp(sd5), 0) AS sd5, nullif(stddev_samp(a1), 0) AS a1,
             nullif(stddev_samp(a2), 0) AS a2, nullif(stddev_samp(a5), 0) AS a5 FROM t),
p AS (SELECT track_id, [coalesce(t.sd1 / s.sd1, 0), coalesce(t.sd5 / s.sd5, 0), coalesce(t.a1 / s.a1, 0),
                        coalesce(t.a2 / s.a2, 0), coalesce(t.a5 / s.a5, 0)] AS v FROM t, s),
d AS (SELECT x.track_id, y.track_id AS similar_track_id, list_distance(x.v, y.v) AS distance
      FROM p x JOIN p y ON x.track_id <> y.track_id),
n AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY distance, similar_track_id) AS rank FROM d)
SELECT track_id, CAST(rank AS INTEGER) AS rank, similar_track_id, distance FROM n WHERE rank <= 10
"""


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs that share most of each song's frequent listeners."""
    t = Tables(spark, data_dir)
    return played_together(frequent_ratings(t.triplets, t.mismatches))


# Frequent ratings: valid counts above 8 of songs that passed the match check.
FREQUENT_RATINGS_SQL = f"""
SELECT DISTINCT user_id, song_id FROM (SELECT user_id, song_id, {COUNT_SQL} AS play_count FROM listen_triplets) v
WHERE play_count > 8 AND song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sid_mismatches m WHERE {SONG_CUT_SQL} = v.song_id)
"""

SONGS_PLAYED_TOGETHER_SQL = f"""
WITH r AS ({FREQUENT_RATINGS_SQL}),
n AS (SELECT song_id, count(*) AS listeners FROM r GROUP BY 1),
c AS (SELECT x.song_id, y.song_id AS similar_song_id, count(*) AS common
      FROM r x JOIN r y ON x.user_id = y.user_id AND x.song_id <> y.song_id GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT c.*, common / (a.listeners + b.listeners - common) AS similarity
      FROM c JOIN n a ON a.song_id = c.song_id JOIN n b ON b.song_id = c.similar_song_id),
k AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, common DESC, similar_song_id) AS rank FROM s)
SELECT song_id, CAST(rank AS INTEGER) AS rank, similar_song_id, common, similarity FROM k WHERE rank <= 10
"""


def songs_for_light_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs for every user without a rating that the recommender learns from."""
    t = Tables(spark, data_dir)
    plays = clean_plays(t.triplets, t.mismatches).where("song_id is not null and user_id is not null")
    recommended = ratings_with_split(spark, data_dir).where("split = 'train'").select("user_id")
    light = plays.select("user_id").distinct().join(recommended, "user_id", "left_anti")
    return songs_from_companions(plays, light, songs_played_together(spark, data_dir))


SONGS_FOR_LIGHT_LISTENERS_SQL = f"""
WITH v AS (SELECT user_id, song_id, {COUNT_SQL} AS n FROM listen_triplets WHERE song_id IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT * FROM v WHERE n >= 1 AND NOT EXISTS (SELECT 1 FROM sid_mismatches m WHERE {SONG_CUT_SQL} = v.song_id)),
trained AS (SELECT DISTINCT user_id FROM ({ALS_HOLDOUT_SPLIT_SQL}) WHERE split = 'train'),
u AS (SELECT DISTINCT user_id FROM p WHERE user_id NOT IN (SELECT user_id FROM trained)),
o AS (SELECT DISTINCT user_id, song_id FROM p SEMI JOIN u USING (user_id)),
s AS (SELECT song_id, sum(n) AS plays FROM p GROUP BY 1),
t AS ({SONGS_PLAYED_TOGETHER_SQL}),
g AS (SELECT o.user_id, t.similar_song_id AS song_id, sum(11 - t.rank) AS points FROM o JOIN t ON t.song_id = o.song_id GROUP BY 1, 2),
c AS (SELECT u.user_id, s.song_id, s.plays, coalesce(g.points, 0) AS points FROM u CROSS JOIN s
      LEFT JOIN g ON g.user_id = u.user_id AND g.song_id = s.song_id
      ANTI JOIN o ON o.user_id = u.user_id AND o.song_id = s.song_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY points DESC, plays DESC, song_id) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, song_id, CAST(points AS BIGINT) AS points FROM r WHERE rank <= 10
"""
