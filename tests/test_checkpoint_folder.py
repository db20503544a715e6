"""Where intermediate results go."""

from types import SimpleNamespace

import pytest

from tracelens.session import checkpoint_root


def _session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda root: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)), sparkContext=context)


def test_only_local_sessions_may_leave_the_folder_unset():
    warehouse = {"spark.sql.warehouse.dir": "/data/warehouse"}
    shared = warehouse | {"spark.checkpoint.dir": "hdfs://shared/checkpoints"}
    assert checkpoint_root(_session("local[8]", warehouse)) == "/data/warehouse/_tracelens_checkpoints"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        assert checkpoint_root(_session(master, shared)) == "hdfs://shared/checkpoints"
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            checkpoint_root(_session(master, warehouse))
