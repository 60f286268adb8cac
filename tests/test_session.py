"""Tests for session helpers, including the shared checkpoint directory and concurrent actions."""

import time
from unittest import mock

import pytest

from tracesift.session import (
    alongside,
    materialize,
    new_scratch_path,
    overridden,
    get_checkpoint_dir,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = make_mock_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/tracesift/job-"
    )
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/"
    )


def test_checkpoint_dir_defaults_to_temp_dir_only_in_local_mode():
    assert "tracesift-" in get_checkpoint_dir(make_mock_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))


def test_overridden_settings_are_restored(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.tracesift.taskRows": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.tracesift.taskRows", None) is None


def test_concurrent_action_error_is_raised_after_all_actions_finish(spark):
    completed = []

    def run_slow_action() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError), alongside(
        spark, lambda: 1 / 0, run_slow_action
    ):
        completed.append("block")
    assert completed == ["block", "slow"]


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(5)
    for _ in range(7):
        df = materialize(df.join(df.selectExpr("id", "1 AS other"), "id").select("id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 64
    assert sorted(row.id for row in df.collect()) == list(range(5))
