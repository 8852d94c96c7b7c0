from types import SimpleNamespace

import pytest

from tablelens.runtime import (
    map_concurrently,
    new_scratch_path,
    get_shared_dir,
    repartition_small_scan,
)


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000, 1, parallelism + 1)
    assert (
        repartition_small_scan(df) is df
        and repartition_small_scan(df.coalesce(1)).rdd.getNumPartitions() == parallelism
    )


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    try:
        results = map_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("owner")), range(20)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(n, "test") for n in range(20)]


def test_map_concurrently_propagates_first_exception(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda n: spark.range(10 // n).count(), range(50), at_once=2
        )
