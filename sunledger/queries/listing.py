"""Discover warehouse queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sunledger.queries import (
    archives,
    coverage,
    feeds,
    loggers,
    quality,
    statistics,
    steps,
    streams,
    submissions,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    archives,
    feeds,
    loggers,
    submissions,
    coverage,
    quality,
    statistics,
    streams,
    steps,
)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation == "DataFrame"


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_query(function)
    }
