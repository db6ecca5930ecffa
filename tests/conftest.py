import pytest

from newsloom.session import build_session
from tests.support import Desk, get_sample_dir


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the JVM charset or session time zone. This zone has a DST change in the sample.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("newsloom tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def desk(spark, tmp_path):
    """Return a test harness with empty tables."""
    return Desk(spark, tmp_path)


@pytest.fixture
def sample(spark, tmp_path):
    """Return a test harness backed by the sample tables."""
    return Desk(spark, tmp_path / "sample", get_sample_dir())


@pytest.fixture
def large(spark, tmp_path):
    """Return a test harness backed by ten times the sample data, for statistical assertions."""
    return Desk(spark, tmp_path / "large", get_sample_dir("sf0.1"))
