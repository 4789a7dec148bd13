import os

import pytest

from fitloom.runtime.frames import create_local_dataframe
from fitloom.runtime.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the job tests on this folder under TEST_DATA_DIR in place of made-up tables",
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "job(name): the job whose default run the test checks"
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    fast_startup_settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings | fast_startup_settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of every Arrow table collected during the test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes
