"""Shared fixtures for the Spark session, site directories and test warehouses."""

from __future__ import annotations

import os

import pytest

from sunledger.plans.site import Site
from sunledger.session import get_session
from tests.odd_warehouse import generate_edge_case_tables
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "8g",
            # The suite compiles thousands of small plans.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def site(tmp_path) -> Site:
    return Site.under(str(tmp_path))


@pytest.fixture(scope="session")
def warehouses(tmp_path_factory) -> dict[str, str]:
    """Return warehouse paths for two sizes of sample data, edge-case data and empty tables."""
    data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{data_dir}/sf0.001",
        "medium": f"{data_dir}/sf0.01",
        "odd": write_warehouse(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_warehouse(tmp_path_factory.mktemp("empty"), {}),
    }
