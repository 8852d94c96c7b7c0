import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablelens.runtime import build_session
from tablelens.sources.store import Store
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tablelens-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    return awkward.write_dirty_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in awkward.CORRUPTORS_BY_TABLE:
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{name}.parquet").slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Run the test against both the sample tables and a smaller copy with dirty data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def on_a_larger_cluster(spark, monkeypatch):
    """Yield a function that simulates a 64-core cluster for the rest of the test."""
    conf_keys = (
        "spark.sql.leafNodeDefaultParallelism",
        "spark.sql.files.minPartitionNum",
    )

    def override_parallelism():
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 64)
        for key in conf_keys:
            spark.conf.set(key, 64)

    yield override_parallelism
    for key in conf_keys:
        spark.conf.unset(key)


class CrashingStore(Store):
    """A store that fails after writing a table in the second micro-batch, before the stream commits the batch."""

    def write(self, name, df, version=None):
        stored_df = super().write(name, df, version)
        if version == 1:
            raise RuntimeError("simulated crash")
        return stored_df
