"""Helpers for building Spark SQL expression strings from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark substitutes ${...} variables before parsing.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})

INFINITY = "double('inf')"
NAN = "double('nan')"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def string_literal(text: str) -> str:
    return f"'{text.translate(_ESCAPES)}'"


def double(value: float) -> str:
    """Return a double literal that round-trips exactly, including infinities."""
    return f"double('{float(value)!r}')"


def nested_literal(value: object, sql_type: str) -> str:
    """Encode a nested value as a single expression that Spark constant-folds into a literal."""
    return f"from_json({string_literal(json.dumps(value))}, {string_literal(sql_type)})"


def comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def string_array(values: Iterable[str]) -> str:
    return f"array({comma_join(map(string_literal, values))})"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def over(
    partition_by: Iterable[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    order_clause = f" ORDER BY {order_by} {frame}" if order_by else ""
    return f"OVER (PARTITION BY {comma_join(partition_by)}{order_clause})"


def is_finite(value: str) -> str:
    """Check whether the value is finite. False for NaN, which Spark orders above infinity; null for null."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def nan_as_null(value: str) -> str:
    return f"nanvl({value}, double(NULL))"
