import os
from pathlib import Path

import pytest

from tests.samples import make_arrow_table, make_edge_case_tables, write_tables
from tillwise.schemas import to_ddl
from tillwise.session import create_local_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose any expression that treats timezone-naive timestamps as local time.
    session = create_local_session(
        8, settings={"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from row dictionaries and schema fields."""
    return lambda rows, fields: spark.createDataFrame(
        make_arrow_table(rows, fields), to_ddl(fields)
    )
