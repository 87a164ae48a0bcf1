"""Charts, distinct listeners of date ranges, agreed genres and recommendation hits."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from playlens.operators import recommendation as recommender
from playlens.operators import reach
from playlens.operators.charts import weekly_chart
from playlens.operators.labels import agreed_labels
from playlens.plans import catalog, listening, recommendation
from playlens.sources.tables import Tables
from tests.compare import duckdb_rows, normalized

UTC = datetime.timezone.utc


def reports(spark, rows):
    made = [(user, song, count, datetime.datetime.fromisoformat(at).replace(tzinfo=UTC)) for user, song, count, at in rows]
    return spark.createDataFrame(made, "user_id string, song_id string, play_count long, logged_at timestamp")


def test_a_missed_week_breaks_the_previous_rank(spark):
    rows = [("u", "a", 5, "2026-01-05T00:00"), ("u", "b", 9, "2026-01-11T23:59"), ("u", "b", 1, "2026-01-12T00:00"),
            ("u", "a", 1, "2026-01-12T00:00"), ("u", "c", 3, "2026-01-19T00:00"), ("u", "b", 2, "2026-01-26T00:00"),
            ("u", None, 99, "2026-01-26T00:00")]
    chart = [(str(r[0]), *r[1:]) for r in weekly_chart(reports(spark, rows), size=1).sort("week").collect()]
    assert chart == [
        ("2026-01-05", 1, "b", 9, None, 1, 1), ("2026-01-12", 1, "a", 1, None, 1, 1),
        ("2026-01-19", 1, "c", 3, None, 1, 1), ("2026-01-26", 1, "b", 2, None, 1, 2),
    ]


def test_listeners_of_ranges_stay_within_five_per_cent(spark, sf001, odd):
    for folder in (sf001, odd):
        days = {}
        for r in Tables(spark, folder).triplets.select("user_id", F.unix_seconds("logged_at").alias("at")).collect():
            days.setdefault(r["at"] // 86400, set()).add(r.user_id)
        rows = listening.active_listeners(spark, folder).collect()
        assert len(rows) == 3 * len(days) == len({(r.last_day, r.days) for r in rows})
        for r in rows:
            last = (r.last_day - datetime.date(1970, 1, 1)).days
            exact = len(set().union(*(days.get(day, set()) for day in range(last - r.days + 1, last + 1))))
            assert r.listeners == pytest.approx(exact, rel=0.05)


def test_late_reports_and_repeats_merge_into_their_day(spark, workdir):
    first = reports(spark, [("u1", "s", 1, "2026-01-05T10:00"), ("u2", "s", 1, "2026-01-06T10:00")])
    late = reports(spark, [("u3", "s", 1, "2026-01-05T11:00"), ("u1", "s", 1, "2026-01-05T10:00")])
    for part in (first, late, late):
        reach.add_daily_listeners(part, f"{workdir}/days")
    found = {(str(r.last_day), r.days): r.listeners for r in reach.recent_listeners(spark, f"{workdir}/days", [1, 2]).collect()}
    assert found == {("2026-01-05", 1): 2, ("2026-01-05", 2): 2, ("2026-01-06", 1): 1, ("2026-01-06", 2): 3}
    assert reach.listeners_between(spark, f"{workdir}/days", "2026-01-06", "2026-02-01") == 1
    assert reach.listeners_between(spark, f"{workdir}/days", "2027-01-06", "2027-02-01") == 0


def test_conflicting_tracks_keep_all_their_labels(spark, workdir):
    rows = [("a", "Pop_Rock"), ("a", " pop rock"), ("b", "Jazz"), ("b", "Rap"), ("b", None), ("c", None), ("c", " _ "), ("d", "Pop_Rock")]
    genres = spark.createDataFrame(rows, "track_id string, genre string")
    resolved = agreed_labels(genres, "genre")
    assert sorted(map(tuple, resolved.collect())) == [
        ("a", "Pop_Rock", "agreed"), ("b", None, "conflict"), ("c", None, "missing"), ("d", "Pop_Rock", "agreed")
    ]
    catalog.write_genre_conflicts(genres, resolved, f"{workdir}/conflicts")
    assert sorted(r.genre or "" for r in spark.read.parquet(f"{workdir}/conflicts").collect()) == ["", "Jazz", "Rap"]


def test_hits_of_the_popular_list_are_exact(spark, sf001, odd):
    for folder in (sf001, odd):
        columns, expected = duckdb_rows(recommendation.POPULAR_HITS_SQL, folder)
        found = recommendation.recommendation_hits(spark, folder)
        assert found.columns == columns
        assert normalized(tuple(r) for r in found.where("method = 'popular'").collect()) == normalized(expected)
        model = found.where("method = 'model'").first()
        assert model.users == expected[0][1] and 0 <= model.hits <= 10 * model.users


def test_lists_leave_out_rated_songs_and_stay_full(spark, sf0001):
    model, _ = recommendation.fitted(spark, sf0001)
    rated = recommendation.ratings_with_split(spark, sf0001).where("split = 'train'").select("user_id", "song_id").distinct().cache()
    listed = model.recommend_new(rated, rated.select("user_id").distinct(), 10)
    own = {}
    for r in rated.collect():
        own.setdefault(r.user_id, set()).add(r.song_id)
    songs = set().union(*own.values())
    scores = {r.id: r.factors for r in model.factors().where("kind = 'song'").collect()}
    users = {r.id: r.factors for r in model.factors().where("kind = 'user'").collect()}
    found = {}
    for r in listed.sort("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append(r.song_id)
    for user, seen in own.items():
        score = lambda song: sum(x * y for x, y in zip(users[user], scores[song]))
        best = sorted(map(score, songs - seen), reverse=True)[:10]
        assert [score(song) for song in found.get(user, [])] == pytest.approx(best, abs=1e-3)
        assert not set(found.get(user, [])) & seen
