"""Where jobs keep intermediate tables."""

from types import SimpleNamespace

import pytest

from contrail.session import shared_dir


def test_cluster_jobs_need_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, getConf=lambda: {})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))
