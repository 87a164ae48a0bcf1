"""The command line lists and runs jobs."""

from __future__ import annotations

import os

from playlens.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    for expected in ("top_songs_after_cleaning", "clean_triplets", "moments_spearman", "song_recommendations",
                     "stream_song_play_totals", "dataset_sizes", "prune_correlated_features"):
        assert expected in names
    assert "electronic_split" not in names


def test_run_a_job_to_parquet(spark, sf0001, workdir, capsys):
    out = os.path.join(workdir, "top")
    assert main(["top_songs", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert main(["--list"]) == 0
    assert "top_songs:" in capsys.readouterr().out
