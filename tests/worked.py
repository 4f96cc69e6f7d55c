"""Helpers for running queries on small datasets with hand-computed expected results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from sunledger.queries.listing import discover_queries
from tests.support import collect_sorted_rows, write_warehouse


class QueryCase(NamedTuple):
    """A query test case: input warehouse ``tables`` and the ``expected`` sorted rows for the selected ``columns``."""

    tables: Mapping[str, Sequence]
    columns: str
    expected: Sequence[tuple]
    where: str = "true"


def approx(value: float):
    return pytest.approx(value, rel=1e-4, abs=1e-6)


def run_cases(
    spark, tmp_path_factory: pytest.TempPathFactory, cases: Mapping[str, QueryCase]
) -> dict[str, Future]:
    """Run each case and return a future of its sorted rows, keyed by query name.

    Queries run concurrently because each thread spends most of its time waiting on Spark.
    """

    def run_query(name: str, warehouse_dir: str) -> list[tuple]:
        return collect_sorted_rows(
            discover_queries()[name](spark, warehouse_dir).where(cases[name].where),
            *cases[name].columns.split(),
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                run_query,
                name,
                write_warehouse(tmp_path_factory.mktemp(name), case.tables),
            )
            for name, case in cases.items()
        }
