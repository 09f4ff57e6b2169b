from pathlib import Path
from unittest.mock import Mock, call

import pytest

from pedalcast import runtime
from pedalcast.errors import PedalcastError


def make_fake_cluster_session(configured_dir, current_checkpoint_dir=None):
    """Return a mock cluster SparkSession with a placeholder master URL."""
    session = Mock()
    session.sparkContext.master = "spark://cluster.example:7077"
    session.sparkContext.getCheckpointDir.return_value = current_checkpoint_dir
    session.conf.get.return_value = configured_dir
    return session


@pytest.mark.parametrize(
    ("in_use", "switches"),
    [(None, True), ("hdfs://name/shared-old/1", True), ("hdfs://name/shared/1", False)],
)
def test_scratch_paths_and_checkpoints_use_configured_dir(in_use, switches):
    session = make_fake_cluster_session("hdfs:///shared/", in_use)
    assert runtime.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    expected = [call("hdfs:///shared")] if switches else []
    assert session.sparkContext.setCheckpointDir.call_args_list == expected


def test_cluster_session_never_falls_back_to_local_dir():
    with pytest.raises(PedalcastError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_cluster_session(None))


def test_reliable_checkpoint_uses_shared_dir_and_prevents_recomputation(spark):
    def list_checkpoint_files():
        return set(Path(runtime.get_shared_dir(spark)).glob("*/rdd-*/part-*"))

    files_before = list_checkpoint_files()
    checkpointed_df = runtime.checkpoint_reliably(
        spark.range(9).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert list_checkpoint_files() - files_before
    assert (
        checkpointed_df.select("*").collect() == checkpointed_df.select("*").collect()
    )


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert runtime.run_concurrently(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
