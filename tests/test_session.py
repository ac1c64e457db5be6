"""Tests for resolving the shared checkpoint directory."""

from unittest.mock import Mock

import pytest

from thermcast.session import CHECKPOINT_DIR_KEY, get_shared_dir


def make_mock_session(master, configured_dir=None, current_dir=None):
    context = Mock(master=master, getCheckpointDir=lambda: current_dir)
    return Mock(sparkContext=context, conf={CHECKPOINT_DIR_KEY: configured_dir})


@pytest.mark.parametrize(
    "in_use, switches",
    [(None, True), ("file:/elsewhere/1", True), ("hdfs://host/shared/1", False)],
)
def test_uses_configured_checkpoint_dir(in_use, switches):
    spark = make_mock_session("yarn", "hdfs:///shared/", in_use)
    assert get_shared_dir(spark) == "hdfs:///shared"
    assert spark.sparkContext.setCheckpointDir.called == switches


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_session(master))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_dir(make_mock_session("local[4]")).startswith(str(tmp_path))
