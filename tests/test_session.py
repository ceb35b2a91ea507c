"""Tests for scratch and checkpoint directories, disk persistence and concurrent actions."""

import time
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from skyrisk.session import (
    kept_on_disk,
    new_scratch_path,
    get_shared_folder,
    run_concurrently,
)


def fake_session(master: str, **settings: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "job")
    second = new_scratch_path(session, "job")
    assert first != second and first.startswith("hdfs:///shared/job-")


def test_cluster_mode_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session("yarn"))


def test_local_mode_creates_and_reuses_temp_dir():
    session = fake_session("local[4]")
    assert Path(get_shared_folder(session)).is_dir()
    assert get_shared_folder(session) == get_shared_folder(session)


def test_kept_on_disk_coalesces_small_output_and_restores_session_state(
    spark, tmp_path
):
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = spark.conf.get(conf_key)
    with kept_on_disk(spark.range(100).repartition("id")) as df:
        assert df.storageLevel == StorageLevel.DISK_ONLY
        df.write.json(str(tmp_path / "rows"))
    assert len(list(tmp_path.glob("rows/part-*"))) == 1
    assert (
        df.storageLevel == StorageLevel.NONE
        and spark.conf.get(conf_key) == original_value
    )


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)
    owners = []

    def record_owner() -> None:
        barrier.wait()
        owners.append(context.getLocalProperty("owner"))

    context.setLocalProperty("owner", "caller")
    try:
        run_concurrently(spark, record_owner, record_owner)
    finally:
        context.setLocalProperty("owner", None)
    assert owners == ["caller", "caller"]


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
