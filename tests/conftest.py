import logging
import os
from pathlib import Path

import pytest

from peakrisk.schemas import INPUT_SCHEMAS
from peakrisk.session import create_local_session
from peakrisk.storage import Location
from tests.awkward import make_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Some tests use accented file names, which the JVM can only read in a Unicode locale.
    os.environ["LC_ALL"] = "C.UTF-8"
    spark_conf = {
        "spark.driver.memory": "4g",
        # Tests run many short queries, which the JVM's optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
    )


@pytest.fixture
def source(tmp_path):
    """Provide a function that writes rows to input tables and returns their directory. Repeated calls append files."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def root(spark, output) -> Location:
    return Location(spark, output)


@pytest.fixture
def reported(caplog):
    """Provide a function that returns the latest metrics logged for a stage."""
    caplog.set_level(logging.INFO, "peakrisk")
    return lambda stage: [
        record.figures
        for record in caplog.records
        if getattr(record, "stage", None) == stage
    ][-1]
