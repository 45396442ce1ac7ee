from types import SimpleNamespace

import pytest

from linemill import workspace
from linemill.storage import absolute_path, glob


def unconfigured_session(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize("earlier", [None, "file:/tmp/elsewhere"])
def test_temp_paths_and_checkpoints_use_configured_folder(earlier):
    session = unconfigured_session("yarn")
    session.sparkContext.setCheckpointDir(earlier)
    session.conf[workspace.CHECKPOINT_SETTING] = "hdfs://cluster/shared/"
    first_path, second_path = (
        workspace.new_temp_path(session, "job") for _ in range(2)
    )
    assert (
        first_path.startswith("hdfs://cluster/shared/linemill/job-")
        and first_path != second_path
    )
    assert session.sparkContext.getCheckpointDir() == "hdfs://cluster/shared"


def test_checkpoint_is_written_to_shared_folder(spark):
    workspace.get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    existing_checkpoints = set(glob(spark, f"{checkpoint_dir}/rdd-*"))
    checkpointed_df = workspace.checkpoint(spark.range(5))
    assert len(set(glob(spark, f"{checkpoint_dir}/rdd-*")) - existing_checkpoints) == 1
    assert checkpoint_dir.startswith(
        absolute_path(spark, workspace.get_shared_folder(spark))
    )
    assert checkpointed_df.count() == 5


def test_checkpoint_dir_is_required_outside_local_mode():
    local_session = unconfigured_session("local[2]")
    assert workspace.get_shared_folder(local_session) == workspace.get_shared_folder(
        local_session
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(unconfigured_session("yarn"))
