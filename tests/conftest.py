"""Shared fixtures: a local Spark session and the datasets used to check jobs against expected results."""

import os
from pathlib import Path

import pytest

from rollvault import build_session
from tests.support import cipher
from tests.support.awkward import make_edge_case_tables
from tests.support.campus import make_campus_tables
from tests.support.tables import Dataset

EDGE_CASES = "awkward"


def pytest_addoption(parser):
    help_text = f"comma-separated folders of TEST_DATA_DIR, or {EDGE_CASES}[seed] for generated tables"
    parser.addoption("--datasets", help=help_text)


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        default_names = (
            EDGE_CASES
            if metafunc.definition.get_closest_marker("slow")
            else f"{EDGE_CASES},sf0.01"
        )
        names = metafunc.config.getoption("datasets", None) or default_names
        metafunc.parametrize("data", names.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one that observes daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("ROLLVAULT_KEY", cipher.TABLE_KEY.decode())
        monkeypatch.setenv("ROLLVAULT_NEW_KEY", cipher.NEW_KEY.decode())
        monkeypatch.setenv("ROLLVAULT_SECRET", cipher.SECRET.decode())
        session = build_session("local[*]", spark_conf)
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configure(spark):
    """Override Spark config options for one test and restore them afterwards."""
    previous_values = []

    def set_option(name, value):
        previous_values.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, value)

    yield set_option
    for name, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def open_dataset(tmp_path_factory):
    cache = {}

    def get_dataset(name):
        if name not in cache and name.startswith(EDGE_CASES):
            tables = make_edge_case_tables(seed=int(name.removeprefix(EDGE_CASES) or 0))
            cache[name] = Dataset.write(tmp_path_factory.mktemp(name), tables)
        elif name not in cache:
            cache[name] = Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)
        return cache[name]

    return get_dataset


@pytest.fixture
def data(request, open_dataset):
    """Provide each dataset listed in ``--datasets`` as a test parameter."""
    return open_dataset(request.param)


@pytest.fixture
def awkward(open_dataset):
    """Return a small generated dataset of edge-case rows."""
    return open_dataset(EDGE_CASES)


@pytest.fixture
def campus(tmp_path_factory):
    """Return a factory that writes a small, clean campus dataset with optional table overrides."""

    def write_dataset(**overrides):
        return Dataset.write(
            tmp_path_factory.mktemp("campus"), make_campus_tables() | overrides
        )

    return write_dataset


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")
