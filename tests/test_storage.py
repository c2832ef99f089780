from types import SimpleNamespace

import pytest

from tabwright import storage
from tabwright.concurrency import map_concurrently


def make_fake_cluster_session(conf):
    """Return a stub of a SparkSession on YARN, since the tests have no real cluster."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_session_requires_configured_checkpoint_dir():
    assert (
        storage.get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_fake_cluster_session({}))


def test_scratch_path_defaults_to_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.new_scratch_path(
        spark, "output"
    )


def test_only_small_results_are_materialised_on_driver(spark):
    assert storage.materialise(spark.range(storage.MAX_LOCAL_ROWS)).isLocal()
    large_df = storage.materialise(spark.range(storage.MAX_LOCAL_ROWS + 1))
    assert not large_df.isLocal() and large_df.count() == storage.MAX_LOCAL_ROWS + 1
    assert not storage.materialise(
        spark.range(2).selectExpr(f"repeat('x', {storage.PIN_BYTES // 2 + 1})")
    ).isLocal()


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.job.description", "outer")
    try:
        assert map_concurrently(
            spark, sc.getLocalProperty, ["spark.job.description"] * 2
        ) == ["outer", "outer"]
    finally:
        sc.setLocalProperty("spark.job.description", None)
