from pathlib import Path
from types import SimpleNamespace

import pytest

from pricelens import workspace


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession with no checkpoint directory set."""
    registered_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=registered_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf=conf, registered=registered_dirs
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_fake_session(master, {}))


def test_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_path(session, "output").startswith(
        "hdfs:///shared/output-"
    )
    assert session.registered == ["hdfs:///shared/"]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
