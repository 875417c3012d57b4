"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfmark.operators import skew
from shelfmark.session import build_session
from tests.support import awkward
from tests.support.tables import write_tables

_SPARK_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a large UTC offset to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Allow one retry per task, because some tests inject task failures.
    session = build_session("local[*, 2]", _SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_keys_count_as_hot() -> Iterator[None]:
    """Lower the salting threshold so hot keys in the synthetic tables take the same code path as at scale."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SALT", 25)
        yield


@pytest.fixture(scope="session")
def supplied_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(spark)
    )


@pytest.fixture(scope="module", params=["supplied_dir", "awkward_dir"])
def input_dir(request) -> str:
    """Parametrize tests over the supplied tables and the synthetic edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
