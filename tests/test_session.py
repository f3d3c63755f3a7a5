from types import SimpleNamespace

import pytest

from tallyloom.session import materialize, run_concurrently, get_shared_dir


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession whose config is read-only, like that of a running session."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=SimpleNamespace(get=conf.get), sparkContext=sc)


def test_shared_dir_is_read_from_session_config():
    assert (
        get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}))


def test_local_session_reuses_temp_dir():
    session = make_fake_session("local[2]", {})
    assert get_shared_dir(session) == get_shared_dir(session)


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_concurrent_steps_inherit_job_group_and_propagate_exceptions(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(
            spark, {"step": lambda: sc.getLocalProperty("spark.jobGroup.id")}
        )
        assert job_groups == {"step": "nightly"}
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"good": lambda: 1, "bad": lambda: 1 / 0})
