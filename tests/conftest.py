import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import override_max_group_rows, setting
from tickframe.session import build_session
from tickframe.sources.lake import Lake

# The suite runs thousands of tiny queries: skip the optimizing JIT compiler and preallocate heap to avoid resizing.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-Xms3g",
    # Without its native library, Hadoop forks a chmod process for every local file.
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test in one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the generated tables in {scale}/.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated input tables with 20,000 quotes."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of generated input tables with 2,000 quotes."""
    return get_test_data_dir("sf0.001")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def cut_groups(spark: SparkSession) -> Iterator[None]:
    """Treat every group of more than 40 rows as too large for one task."""
    with override_max_group_rows(spark, 40):
        yield


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that have outgrown the broadcast threshold."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
