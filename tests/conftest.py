from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from creditflow.session import build_session
from tests.hostile_archive import write_adversarial_archive
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Disable the JVM's optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def override_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tables_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir: str) -> str:
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(tables_dir: str) -> str:
    return f"{tables_dir}/sf0.1"


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("hostile")
    write_adversarial_archive(folder, seed=7)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run the test against both the realistic sample archive and the adversarial archive of edge cases."""
    return request.getfixturevalue(request.param)
