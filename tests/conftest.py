import os
from pathlib import Path

import pytest

from tests import awkward
from viewrank.session import build_session
from viewrank.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def spark_session(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        # Executors in containers often default to ASCII, which must not corrupt IDs.
        "-Dfile.encoding=US-ASCII",
        "-XX:+UseParallelGC",
        f"-Dderby.system.home={spark_dir}",
    ]
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # Half-hour UTC offset and DST transitions within the test data; neither may affect results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("viewrank tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spark(spark_session):
    with scratch_scope():
        yield spark_session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to realistic sample tables of a few thousand rows each."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Path to small tables of edge cases."""
    return awkward.write_input_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return awkward.write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward_tables", "empty_tables"])
def inputs(request) -> str:
    """Input directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def at(tmp_path):
    """Return a function that resolves a name to a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)
