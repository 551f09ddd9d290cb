"""Where the shared work folder comes from."""

from __future__ import annotations

import pytest

from keytally.session import checkpoint_root, job_folder, work_folder


class StubConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class StubContext:
    def __init__(self, master, current=None, conf=None):
        self.master = master
        self._dir = current
        self._conf = StubConf(conf or {})

    def getCheckpointDir(self):
        return self._dir

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self._dir = path


class StubSession:
    def __init__(self, context, conf=None):
        self.sparkContext = context
        self.conf = StubConf(conf or {})


def test_uses_the_folder_the_session_has():
    s = StubSession(StubContext("yarn", current="hdfs://shared/ck"))
    assert checkpoint_root(s) == "hdfs://shared/ck"


def test_reads_the_configured_folder():
    s = StubSession(StubContext("yarn"), {"spark.checkpoint.dir": "s3a://bucket/ck"})
    assert checkpoint_root(s) == "s3a://bucket/ck"


def test_cluster_without_a_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(StubSession(StubContext("yarn")))


def test_local_master_falls_back_to_a_temporary_folder():
    s = StubSession(StubContext("local[4]"))
    root = checkpoint_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root
    a, b = work_folder(s, "x"), work_folder(s, "x")
    assert a != b and a.startswith(root)


def test_jobs_find_their_folder_again():
    first = StubSession(StubContext("yarn", current="hdfs://ck/run-1"), {"spark.checkpoint.dir": "hdfs://ck"})
    second = StubSession(StubContext("yarn", current="hdfs://ck/run-2"), {"spark.checkpoint.dir": "hdfs://ck"})
    folder = job_folder(first, "upsert", "/data")
    assert folder == job_folder(second, "upsert", "/data") and folder.startswith("hdfs://ck/jobs/upsert-")
    assert folder != job_folder(first, "upsert", "/other")
