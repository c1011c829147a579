import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfwright.runtime import files
from shelfwright.session import start_session
from tests.support.awkward import EdgeCaseDataGenerator
from tests.support.rows import write_tables
from tests.support.stopping import Stopper

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
    # Keep small inputs split across several partitions, as large ones would be.
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
    "spark.default.parallelism": "3",
    # Use a time zone with DST, since results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # Reduce compilation and plan description overhead, which dominates small jobs.
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    checkpoint_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    session = start_session("tests", TEST_SETTINGS | checkpoint_settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def adaptive_spark(spark) -> SparkSession:
    """Return a session with adaptive query execution (AQE) enabled, as on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "true")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseDataGenerator(seed=1).rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def add_rows(tmp_path) -> Callable[..., str]:
    """Provide a function that adds rows to this test's input tables and returns their directory."""
    return partial(write_tables, tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def stopper() -> Iterator[Stopper]:
    injector = Stopper(files.create_empty)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_empty", injector.create_empty)
        yield injector
