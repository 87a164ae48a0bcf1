"""Every job with a reference query returns the same rows as DuckDB does.

Run on the sf0.01 tables and on the odd tables (nulls, repeats, padded IDs).
"""

from __future__ import annotations

import pytest

from playlens.plans import catalog, cleaning, discovery, evaluation, inventory, listening, recommendation, sampling, streaming
from tests.compare import assert_same_rows

CASES = [
    (cleaning.read_triplets_typed, cleaning.READ_TRIPLETS_TYPED_SQL),
    (cleaning.quarantine_bad_triplets, cleaning.QUARANTINE_BAD_TRIPLETS_SQL),
    (cleaning.parse_check_lines, cleaning.PARSE_CHECK_LINES_SQL),
    (cleaning.remove_mismatched_songs, cleaning.REMOVE_MISMATCHED_SONGS_SQL),
    (cleaning.remove_mismatches_except_accepted, cleaning.REMOVE_MISMATCHES_EXCEPT_ACCEPTED_SQL),
    (cleaning.effective_mismatches, cleaning.EFFECTIVE_MISMATCHES_SQL),
    (cleaning.dedupe_triplets, cleaning.DEDUPE_TRIPLETS_SQL),
    (cleaning.filter_plays_above, cleaning.FILTER_PLAYS_ABOVE_SQL),
    (cleaning.clean_triplets, cleaning.CLEAN_TRIPLETS_SQL),
    (cleaning.mismatch_removal_summary, cleaning.MISMATCH_REMOVAL_SUMMARY_SQL),
    (cleaning.upsert_play_counts, cleaning.UPSERT_PLAY_COUNTS_SQL),
    (cleaning.export_clean_triplets_csv, cleaning.EXPORT_CLEAN_TRIPLETS_CSV_SQL),
    (listening.top_songs_after_cleaning, listening.TOP_SONGS_AFTER_CLEANING_SQL),
    (listening.top_songs, listening.TOP_SONGS_SQL),
    (listening.least_played_songs, listening.LEAST_PLAYED_SONGS_SQL),
    (listening.least_active_users, listening.LEAST_ACTIVE_USERS_SQL),
    (listening.song_play_totals, listening.SONG_PLAY_TOTALS_SQL),
    (listening.user_play_totals, listening.USER_PLAY_TOTALS_SQL),
    (listening.user_play_totals_above_5, listening.USER_PLAY_TOTALS_ABOVE_5_SQL),
    (listening.distinct_users_and_songs, listening.DISTINCT_USERS_AND_SONGS_SQL),
    (listening.songs_per_user, listening.SONGS_PER_USER_SQL),
    (listening.songs_of_user, listening.SONGS_OF_USER_SQL),
    (listening.broadest_listeners, listening.BROADEST_LISTENERS_SQL),
    (listening.largest_play_counts, listening.LARGEST_PLAY_COUNTS_SQL),
    (listening.smallest_play_counts, listening.SMALLEST_PLAY_COUNTS_SQL),
    (listening.popularity_distribution, listening.POPULARITY_DISTRIBUTION_SQL),
    (listening.user_activity_distribution, listening.USER_ACTIVITY_DISTRIBUTION_SQL),
    (listening.preview_triplets, listening.PREVIEW_TRIPLETS_SQL),
    (listening.daily_song_plays, listening.DAILY_SONG_PLAYS_SQL),
    (listening.listening_profile, listening.LISTENING_PROFILE_SQL),
    (catalog.clean_track_ids, catalog.CLEAN_TRACK_IDS_SQL),
    (catalog.merge_track_labels, catalog.MERGE_TRACK_LABELS_SQL),
    (catalog.attach_labels, catalog.ATTACH_LABELS_SQL),
    (catalog.electronic_label, catalog.ELECTRONIC_LABEL_SQL),
    (catalog.drop_unlabelled_tracks, catalog.DROP_UNLABELLED_TRACKS_SQL),
    (catalog.genre_counts, catalog.GENRE_COUNTS_SQL),
    (catalog.style_counts, catalog.STYLE_COUNTS_SQL),
    (catalog.class_balance, catalog.CLASS_BALANCE_SQL),
    (catalog.moments_correlation, catalog.MOMENTS_CORRELATION_SQL),
    (catalog.moments_spearman, catalog.MOMENTS_SPEARMAN_SQL),
    (catalog.prune_correlated_features, catalog.PRUNE_CORRELATED_FEATURES_SQL),
    (catalog.describe_feature_vectors, catalog.DESCRIBE_FEATURE_VECTORS_SQL),
    (catalog.track_feature_coverage, catalog.TRACK_FEATURE_COVERAGE_SQL),
    (catalog.feature_set_row_counts, catalog.FEATURE_SET_ROW_COUNTS_SQL),
    (catalog.attribute_schema, catalog.ATTRIBUTE_SCHEMA_SQL),
    (catalog.distinct_attribute_names, catalog.DISTINCT_ATTRIBUTE_NAMES_SQL),
    (catalog.name_feature_values, catalog.NAME_FEATURE_VALUES_SQL),
    (catalog.load_moments_by_attributes, catalog.LOAD_MOMENTS_BY_ATTRIBUTES_SQL),
    (catalog.audio_feature_profile, catalog.AUDIO_FEATURE_PROFILE_SQL),
    (catalog.build_labelled_tracks, catalog.BUILD_LABELLED_TRACKS_SQL),
    (catalog.index_genres, catalog.INDEX_GENRES_SQL),
    (catalog.assemble_features, catalog.ASSEMBLE_FEATURES_SQL),
    (inventory.dataset_line_counts, inventory.DATASET_LINE_COUNTS_SQL),
    (evaluation.auroc_exact, evaluation.AUROC_EXACT_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.binary_metrics, evaluation.BINARY_METRICS_SQL),
    (evaluation.weighted_metrics, evaluation.WEIGHTED_METRICS_SQL),
    (evaluation.per_class_metrics, evaluation.PER_CLASS_METRICS_SQL),
    (evaluation.rating_error, evaluation.RATING_ERROR_SQL),
    (sampling.stratified_sample, sampling.STRATIFIED_SAMPLE_SQL),
    (sampling.train_test_split, sampling.TRAIN_TEST_SPLIT_SQL),
    (listening.weekly_song_chart, listening.WEEKLY_SONG_CHART_SQL),
    (catalog.resolve_track_genres, catalog.RESOLVE_TRACK_GENRES_SQL),
    (cleaning.mismatch_review_queue, cleaning.MISMATCH_REVIEW_QUEUE_SQL),
    (discovery.songs_for_light_listeners, discovery.SONGS_FOR_LIGHT_LISTENERS_SQL),
    (discovery.similar_tracks, discovery.SIMILAR_TRACKS_SQL),
    (discovery.songs_played_together, discovery.SONGS_PLAYED_TOGETHER_SQL),
    (recommendation.als_holdout_split, recommendation.ALS_HOLDOUT_SPLIT_SQL),
    (streaming.stream_clean_triplets, cleaning.CLEAN_TRIPLETS_SQL),
    (streaming.stream_song_play_totals, streaming.STREAM_SONG_PLAY_TOTALS_SQL),
    (streaming.stream_user_play_totals, streaming.STREAM_USER_PLAY_TOTALS_SQL),
    (streaming.stream_upsert_play_counts, cleaning.UPSERT_PLAY_COUNTS_SQL),
    (streaming.stream_daily_song_plays, listening.DAILY_SONG_PLAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_on_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
