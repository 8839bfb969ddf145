"""Fixtures for the shared local SparkSession and the input data of end-to-end query tests."""

import pytest

from tests import awkward_tables
from tests.support import data_folder
from worktrail.operators.skew import MIN_HEAVY_ROWS_SETTING
from worktrail.session import get_or_create_session

# Thousands of small queries would fill the JVM's default code cache.
JAVA_OPTIONS = "-XX:ReservedCodeCacheSize=768m -XX:MetaspaceSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large UTC offset and DST expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def heavy_groups(spark):
    """Lower the skew threshold so that even small groups are split across tasks."""
    spark.conf.set(MIN_HEAVY_ROWS_SETTING, "12")
    yield
    spark.conf.unset(MIN_HEAVY_ROWS_SETTING)


@pytest.fixture(params=["whole_groups", "split_groups"])
def either_route(request):
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "split_groups":
        request.getfixturevalue("heavy_groups")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


def _folder(request) -> str:
    if request.param == "sample":
        return data_folder("sf0.001")
    request.getfixturevalue("heavy_groups")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_folder(request):
    """Parametrize over the realistic sample, skewed edge-case and empty datasets."""
    return _folder(request)


@pytest.fixture(params=["awkward", "empty"])
def odd_folder(request):
    """Like ``any_folder``, but with only the edge-case and empty datasets."""
    return _folder(request)
