"""Where outputs and checkpoints go, for sessions with and without settings."""

from __future__ import annotations

from tracklab import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return self.conf

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, sql_conf, core_conf=None):
        self.conf = _Conf(sql_conf)
        self.sparkContext = _Context(core_conf or {})


def test_configured_checkpoint_folder_is_used():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert session.checkpoint_dir(s) == "hdfs:///shared/ckpt"
    assert session.output_root(s) == "hdfs:///shared/ckpt/tracklab-output"


def test_output_setting_wins():
    s = _Session({"spark.checkpoint.dir": "/c", session.OUTPUT_DIR_CONF: "s3a://bucket/out/"})
    assert session.output_root(s) == "s3a://bucket/out"


def test_warehouse_fallback_when_nothing_is_named():
    s = _Session({"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    assert session.checkpoint_dir(s) == "hdfs:///warehouse/tracklab-checkpoints"
    assert s.sparkContext.dir == "hdfs:///warehouse/tracklab-checkpoints"
