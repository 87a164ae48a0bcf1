"""The scratch folder comes from spark.checkpoint.dir."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from playlens.session import new_scratch_dir, scratch_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


def fake_session(conf, checkpoint_dir=None, master="local[2]"):
    context = SimpleNamespace(
        getConf=lambda: _Conf(conf),
        getCheckpointDir=lambda: checkpoint_dir,
        setCheckpointDir=lambda path: None,
        master=master,
    )
    return SimpleNamespace(sparkContext=context)


def test_configured_folder_wins():
    spark = fake_session({"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert scratch_root(spark) == "hdfs:///shared/ckpt"
    assert new_scratch_dir(spark, "job").startswith("hdfs:///shared/ckpt/job-")


def test_cluster_without_a_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(fake_session({}, master="yarn"))


def test_local_run_gets_a_local_folder():
    assert scratch_root(fake_session({})).startswith("/")
