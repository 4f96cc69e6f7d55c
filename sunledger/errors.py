"""Errors raised by jobs that are set to fail fast on invalid input instead of reporting it."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 10


class InputError(ValueError):
    """Raised when input cannot be processed. The message includes examples of the invalid data."""


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise :class:`InputError` with sample rows if ``invalid_df`` is not empty."""
    sample_rows = invalid_df.take(MAX_ERROR_EXAMPLES)
    if sample_rows:
        formatted_rows = "; ".join(
            " ".join(str(value) for value in row) for row in sample_rows
        )
        raise InputError(f"{message}: {formatted_rows}")
