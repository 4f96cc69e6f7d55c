"""Tests that check every warehouse query against its DuckDB reference SQL and expected schema, and on empty input."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sunledger.layout import SOLAR_MEASURES, WEATHER_MEASURES
from sunledger.queries.listing import discover_queries
from sunledger.sources.tables import double_columns_ddl
from tests.sql_support import assert_same_rows, run_sql

QUERIES = discover_queries()
_EXPECTED_COLUMNS_TEXT = (
    Path(__file__)
    .with_name("query_columns.txt")
    .read_text()
    .format(
        solar=double_columns_ddl(SOLAR_MEASURES),
        weather=double_columns_ddl(WEATHER_MEASURES),
        month="station string, file_year int, file_month int",
    )
)
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in _EXPECTED_COLUMNS_TEXT.splitlines()
)


def _get_sql_statement(query_name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_sql_statement(name)]
# Single-step queries share their code with the job queries, so the edge-case ("odd") warehouse is enough for them.
JOB_QUERIES = [
    name for name, query in QUERIES.items() if not query.__module__.endswith(".steps")
]


@pytest.fixture(scope="module")
def results(request, spark, warehouses):
    """Yield a result future for each selected case. Cases run concurrently because each mostly waits on Spark."""

    def run_query(name: str, warehouse: str):
        result_df = QUERIES[name](spark, warehouses[warehouse])
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
        return result_df.toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["warehouse"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("warehouse", "name"),
    [("odd", name) for name in QUERIES_WITH_SQL]
    + [("small", name) for name in QUERIES_WITH_SQL if name in JOB_QUERIES],
)
def test_query_matches_reference_sql(results, warehouses, warehouse, name):
    expected = run_sql(_get_sql_statement(name), warehouses[warehouse])
    assert (
        expected.num_rows or warehouse != "odd"
    ), "the awkward rows should exercise every query"
    assert_same_rows(results.pop((name, warehouse)).result(), expected)


@pytest.mark.parametrize(
    ("warehouse", "name"), [("empty", name) for name in JOB_QUERIES]
)
def test_empty_input_returns_no_rows(results, warehouse, name):
    assert results.pop((name, warehouse)).result().num_rows == 0


def test_every_query_is_covered_by_a_schema_check():
    assert set(EXPECTED_COLUMNS) == set(QUERIES) == {*QUERIES_WITH_SQL, *JOB_QUERIES}
