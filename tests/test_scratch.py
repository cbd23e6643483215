"""Scratch directory tests. Sessions are stubbed because a process has only one SparkContext."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from stockscope.sources import scratch
from stockscope.sources.files import Folder


def session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_uses_configured_checkpoint_dir(master):
    spark = session(master, {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert scratch.new_scratch_dir(spark, "staged").startswith(
        "hdfs:///scratch/staged-"
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session("yarn", {}))


def test_local_mode_creates_and_reuses_temp_checkpoint_dir():
    spark = session("local[2]", {})
    checkpoint_dir = scratch.get_checkpoint_dir(spark)
    assert os.path.isdir(checkpoint_dir)
    assert scratch.get_checkpoint_dir(spark) == checkpoint_dir


def test_removes_only_scratch_dirs_from_current_run(spark, tmp_path):
    scratch_dir = Folder(spark, scratch.new_scratch_dir(spark, "staged"))
    scratch_dir.make("rows")
    scratch.remove_scratch_dir(spark, scratch_dir.path)
    scratch.remove_scratch_dir(spark, str(tmp_path))
    assert not scratch_dir.has("") and tmp_path.exists()
