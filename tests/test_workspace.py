"""Where jobs put their files: the shared folder, never a local one on a cluster."""

import os
from types import SimpleNamespace

import pytest

from shoplens.sources.workspace import new_work_dir, shared_dir


class FakeConf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


def fake_session(master, settings):
    # A stand-in for a session: only the settings and the master URL are read.
    checkpoints = []
    context = SimpleNamespace(master=master, setCheckpointDir=checkpoints.append)
    return SimpleNamespace(conf=FakeConf(settings), sparkContext=context), checkpoints


def test_configured_folder_is_used():
    session, _ = fake_session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/"})
    assert shared_dir(session) == "hdfs://nn/shared"
    first, second = new_work_dir(session, "report"), new_work_dir(session, "report")
    assert first.startswith("hdfs://nn/shared/shoplens/report-") and first != second


def test_cluster_without_shared_folder_is_refused():
    session, _ = fake_session("spark://cluster:7077", {})
    with pytest.raises(ValueError):
        shared_dir(session)


def test_local_session_gets_its_own_folder():
    session, checkpoints = fake_session("local[2]", {})
    folder = shared_dir(session)
    assert os.path.isdir(folder)
    assert session.conf.get("spark.checkpoint.dir") == folder and checkpoints == [folder]
