import os
from pathlib import Path

import pytest

from quotemill.session import get_local_session
from tests.odd_tables import write_edge_case_tables
from tests.support import DataSet, write_files

# Synthetic CSV exports for the tests.
HEADER = '"Date","Price","Open","High","Low","Vol.","Change %"\n'
EXPORTS = {
    "Gold/a.csv": f"\ufeff{HEADER}"
    '"01/08/2024","2,030.00","2,050.00","2,055.00","2,020.00","1.5M","-0.98%"\n'
    '"01/05/2024","2,050.00","2,040.00","2,060.00","2,035.00","12.5K","0.49%"\n'
    '"01/05/2024","1.00","1.00","1.00","1.00","1K","0.00%"\n',
    "Gold/b.CSV": f"{HEADER}"
    '"01/09/2024","2,040.00","2,030.00","2,045.00","2,025.00","","0.49%"\n'
    '"01/08/2024","2.00","2.00","2.00","2.00","2K","0.00%"\n'
    '"bad","3.00","3.00","3.00","3.00","3K","0.00%"\n'
    '"02/30/2024","4.00","4.00","4.00","4.00","4K","0.00%"\n',
    "US Coffee/a.csv": "Vol.,Date,Price\r\n20K,01/08/2024,182\r\n\r\n-,1/4/2024,185",
    **dict.fromkeys(
        ["stray.csv", "Gold/notes.txt", "Gold/old/c.csv"], "Date,Price\n1/1/2020,1\n"
    ),
}


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01",
        help="comma-separated folders of TEST_DATA_DIR to query",
    )


def pytest_generate_tests(metafunc):
    names = metafunc.config.getoption("data_sets", "sf0.01").split(",")
    for fixture, params in (("data_set", names), ("tables", [*names, "odd rows"])):
        if fixture in metafunc.fixturenames:
            metafunc.parametrize(fixture, params, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=4)
    session.sparkContext.setLogLevel("OFF")
    return session


def load_shared_data_set(name: str) -> DataSet:
    return DataSet(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture
def data_set(request):
    """Provide each realistic data set selected with ``--data-sets``."""
    return load_shared_data_set(request.param)


@pytest.fixture
def tables(request, odd_tables):
    """Provide each ``data_set``, followed by the edge-case tables."""
    return (
        odd_tables
        if request.param == "odd rows"
        else load_shared_data_set(request.param)
    )


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return DataSet(write_edge_case_tables(tmp_path_factory.mktemp("odd_tables")))


@pytest.fixture
def downloads(tmp_path):
    return write_files(tmp_path / "downloads", EXPORTS)


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them on teardown."""
    original_conf = {}

    def set_option(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)
