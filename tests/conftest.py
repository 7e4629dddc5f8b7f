"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import pytest

from cartmood.session import get_session
from tests.awkward_shop import make_edge_case_tables, make_skewed_tables
from tests.support import get_test_data_dir, create_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark):
    """Return a session that mimics large-table plans: no auto-broadcast or partition coalescing."""
    return create_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def crowded_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("crowded"), make_skewed_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
