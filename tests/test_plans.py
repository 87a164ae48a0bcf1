"""Physical plans: pushdown, pruning, no Python in hot paths, no cartesian products."""

from __future__ import annotations

from playlens.plans import catalog, cleaning, listening


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_songs_prune_columns_and_use_top_k(spark, sf001):
    plan = physical(listening.top_songs_after_cleaning(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<song_id:string,play_count:string>" in plan
    assert "PushedFilters: [IsNotNull(song_id)]" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_single_user_filter_reaches_the_scan(spark, sf001):
    plan = physical(listening.songs_of_user(spark, sf001, user="someone"))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,someone)]" in plan


def test_cleaning_stays_in_the_jvm(spark, sf001):
    for df in (cleaning.clean_triplets_frame(spark, sf001), cleaning.mismatch_removal_summary(spark, sf001),
               catalog.moments_correlation(spark, sf001)):
        plan = physical(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan
