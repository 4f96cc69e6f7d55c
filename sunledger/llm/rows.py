"""Helpers for passing input columns through an operator and numbering the rows of very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import over


def wrap_columns(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the operator's working ``columns``.

    This prevents name collisions between input columns and working columns.
    """
    working_cols = {
        name: F.expr(column) if isinstance(column, str) else column
        for name, column in columns.items()
    }
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unwrap_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, which replace input columns of the same name."""
    replaced_names = {name.lower() for name in added_cols}
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *added_cols
    )


def numbered(
    df: DataFrame, keys: Sequence[str], bucket_sql: str, order_by: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within ``keys``, ordered by ``bucket_sql`` then ``order_by``.

    Buckets are numbered independently and only their row counts are combined, so keys may be
    arbitrarily skewed. Keys and buckets must not be null. ``df`` is read twice.
    """
    bucket_keys = [*keys, "lane"]
    bucketed_df = df.withColumn("lane", F.expr(bucket_sql))
    counts_df = bucketed_df.groupBy(bucket_keys).count()
    offsets_df = counts_df.selectExpr(
        *bucket_keys, f"sum(count) {over(keys, 'lane')} - count AS lane_start"
    )
    row_number = F.expr(f"lane_start + row_number() {over(bucket_keys, order_by)} - 1")
    return (
        bucketed_df.join(offsets_df, bucket_keys)
        .withColumn(output_col, row_number)
        .drop("lane", "lane_start")
    )
