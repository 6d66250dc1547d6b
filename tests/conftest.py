import os
from pathlib import Path

import pytest

from tests import edge_cases
from tests.helpers import write_tables
from tillhouse.session import session_builder
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Disable the JVM's optimising JIT compiler: it is CPU-heavy and does not speed up thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = (
        session_builder("tillhouse-tests")
        .master("local[*]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def edge_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edge"), **edge_cases.generate_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "edge"])
def folder(request):
    """Return the source directory, parametrized over the sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def store(spark):
    return TableStore.fresh(spark)


@pytest.fixture
def named_store(spark):
    return TableStore.fresh(spark, in_catalog=True)


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space
