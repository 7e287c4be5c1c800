from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from sluiceway.session import build_session
from sluiceway.sources import catalog
from sluiceway.streaming.runs import StreamRunConfig
from tests.helpers import write_inputs
from tests.odd_inputs import build_edge_case_inputs

# Test jobs are too short to benefit from the JVM's C2 JIT compiler.
FAST_STARTUP_JVM_OPTIONS = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        # Results must not depend on the session time zone, so use one that is far from UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
        "spark.driver.memory": "4g",
        # Share Spark's codegen cache across tests and streaming queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    # Allow one retry, since failed tasks are also retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def standard_dir(tables_dir) -> str:
    return str(tables_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), build_edge_case_inputs())


@pytest.fixture(params=["standard", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def namespace(spark, tmp_path) -> str:
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_namespace(spark, name, str(tmp_path / "tables"))
    return name


@pytest.fixture
def run(spark, tmp_path) -> StreamRunConfig:
    return StreamRunConfig(spark, str(tmp_path / "checkpoint"))
