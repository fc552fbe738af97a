"""Where jobs keep their stored data: the shared checkpoint folder."""

import pytest

from feedline.sources.tables import shared_dir


class StubContext:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = "file:" + path


class StubConf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class StubSession:
    def __init__(self, master, context_dir=None, conf_dir=None):
        self.sparkContext = StubContext(master, context_dir)
        self.conf = StubConf(conf_dir)


def test_uses_the_session_folder():
    assert shared_dir(StubSession("yarn", context_dir="hdfs:/shared/ckpt")) == "hdfs:/shared/ckpt"


def test_adopts_the_configured_folder():
    session = StubSession("yarn", conf_dir="/shared/ckpt")
    assert shared_dir(session) == "file:/shared/ckpt"


def test_local_mode_without_setting_gets_a_fresh_folder():
    session = StubSession("local[4]")
    assert shared_dir(session).startswith("file:") and "feedline-local-" in shared_dir(session)


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(StubSession("spark://host:7077"))
