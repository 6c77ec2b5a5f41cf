"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from basketwood import limits
from basketwood.session import build_session
from tests.awkward_rows import write_edge_case_tables
from tests.support import TIGHT_LIMITS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    """Return a directory with the small tables plus hand-written edge cases for every format."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_tables), output_dir)
    return str(output_dir)


@pytest.fixture
def set_limit(spark):
    """Override a size limit for the duration of one test."""
    overridden_keys = []

    def override(limit: limits.Limit, value: int) -> None:
        overridden_keys.append(limit.key)
        spark.conf.set(limit.key, value)

    yield override
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(set_limit):
    """Lower the size limits so that small inputs exercise the large-input code paths."""
    for limit, value in TIGHT_LIMITS.items():
        set_limit(limit, value)
