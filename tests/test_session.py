"""The shared checkpoint folder: taken from the session, never a driver-local one on a cluster."""

from __future__ import annotations

import pytest

from ledgerfeed.session import ensure_checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder


class _Session:
    """Stands in for a SparkSession: only the settings the function reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_is_used_as_is():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert ensure_checkpoint_dir(session) == "hdfs://shared/ckpt"
    assert session.sparkContext.checkpoint == "hdfs://shared/ckpt"


def test_cluster_session_without_a_folder_is_refused():
    with pytest.raises(ValueError):
        ensure_checkpoint_dir(_Session("spark://master:7077"))


def test_local_session_without_a_folder_gets_a_fresh_one():
    session = _Session("local[2]")
    folder = ensure_checkpoint_dir(session)
    assert folder and session.conf.get("spark.checkpoint.dir") == folder
    assert ensure_checkpoint_dir(session) == folder
