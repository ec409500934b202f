"""Shared pytest fixtures: a local SparkSession and common test datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from platebook.plans.build import build_star
from platebook.runtime.session import build_session, override_sql_settings
from tests.awkward_data import write_edge_case_tables
from tests.small_market import SMALL_MARKET, SMALL_MARKET_YEARS
from tests.support import feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use four cores and retry a failed task once.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_market(spark):
    return build_star(feed(spark, SMALL_MARKET), SMALL_MARKET_YEARS)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(
            override_sql_settings(spark, settings)
        )


@pytest.fixture
def as_if_large(session_settings):
    """Disable auto-broadcast and partition coalescing so small inputs are planned like large ones."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
