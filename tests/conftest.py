import os
from pathlib import Path

import pytest

from nightload.session import create_session
from tests.support import SKEW_SPLIT_CONF, settings, write_staging
from tests.unruly import generate_edge_case_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with implicit cross joins disabled and a DST time zone to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={temp_dir / 'derby.log'}"
    session = create_session(
        "nightload-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a staging folder with realistic extracts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory) -> str:
    """Return a staging folder with dirty data and edge cases."""
    return write_staging(
        tmp_path_factory.mktemp("unruly"), **generate_edge_case_extracts(seed=1)
    )


@pytest.fixture
def splitting(spark):
    """Lower the hot-key thresholds so that small tables exercise the skew-handling code paths."""
    with settings(spark, SKEW_SPLIT_CONF):
        yield


@pytest.fixture(params=["plain", "split"])
def both_paths(request):
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "split":
        request.getfixturevalue("splitting")
