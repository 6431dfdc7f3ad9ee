import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from feedwarden.session import start_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.log.level": "ERROR",
            # Results must not depend on the session time zone. This one has a DST gap at 02:00-03:00 on 9 March 2025.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    yield session
    session.stop()


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
