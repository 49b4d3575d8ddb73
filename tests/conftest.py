import os
from pathlib import Path

import pytest

from tests.support import arrow_table, write_landing
from watchmill.sources.landing import Landing
from watchmill.sources.store import Store
from watchmill.toolkit.session import build_session

# Tests are too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path of the smallest sample landing directory."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture(scope="session")
def landing_of(spark, tmp_path_factory):
    """Return a factory that builds a landing zone from rows per table; see ``write_landing``."""
    return lambda **rows: Landing(
        spark, write_landing(tmp_path_factory.mktemp("landing"), rows)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
