"""Shared fixtures for the Spark session and input tables."""

import pytest

from reeltally.session import build_session, configured
from reeltally.sources.tables import SCHEMAS
from tests.helpers import FORCE_LARGE_SCALE_CONF, sample_dir, write_table
from tests.odd_tables import edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large UTC offset to expose reliance on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in edge_case_tables().items():
        for part in range(3):
            write_table(folder, name, rows[part::3])
    return str(folder)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, FORCE_LARGE_SCALE_CONF):
        yield


@pytest.fixture
def odd_as_if_huge(odd, as_if_huge):
    return odd


@pytest.fixture(params=["sample", "odd_as_if_huge", "empty"])
def data_dir(request):
    """Parametrize over realistic data, edge cases on large-group code paths, and empty tables."""
    return request.getfixturevalue(request.param)
