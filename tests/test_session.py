from types import SimpleNamespace

import pytest

from strata.session import ensure_checkpoint_dir, path_exists, run_dir


def test_run_folders_are_new_and_exist(spark):
    first, second = run_dir(spark, "session_test"), run_dir(spark, "session_test")
    assert first != second and path_exists(spark, first) and path_exists(spark, second)


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=dict)
    with pytest.raises(RuntimeError):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context))
