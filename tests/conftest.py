from __future__ import annotations

import uuid

import pytest

from keepline.operators.ordered import SLICE_ROWS
from keepline.session import build_session, settings
from keepline.sources.lake import create_database
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The shared session runs thousands of jobs and doesn't need their UI history.
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
        "spark.sql.ui.retainedExecutions": "20",
        # Some tests trigger executor loss far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that even small inputs span many slices."""
    with settings(spark, {SLICE_ROWS: "7"}):
        yield


@pytest.fixture
def database(spark, tmp_path):
    name = f"db_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "database"))
    return name


@pytest.fixture(scope="session")
def odd(spark):
    """Return the edge-case tables as lists of records."""
    return odd_tables.build_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
