"""Helpers for running DuckDB queries against a warehouse and comparing tables regardless of row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunledger.sources.tables import SCHEMAS

# Columns derived from sums, means or trigonometry are compared with a tolerance; all other doubles must match exactly.
COMPUTED_COLUMNS = {
    "hour_avg",
    "hour_std",
    "glo_wh",
    "dir_wh",
    "dif_wh",
    "plain_mean",
    "cycle_mean",
    "estimate",
    "upper_limit",
    "mean_ratio",
    "distance_km",
    "sum_ratio",
    "rms_difference",
    "diffuse_share",
    "variability",
}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).combine_chunks()


def _equality_mask(
    column_name: str, left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    if pa.types.is_floating(left.type):
        rtol, atol = (1e-9, 1e-7) if column_name in COMPUTED_COLUMNS else (0, 0)
        is_equal = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol, atol, equal_nan=True
        )
    else:
        is_equal = pc.equal(left, right).fill_null(True).to_numpy()
    return is_equal & pc.equal(left.is_null(), right.is_null()).to_numpy()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    schema = pa.schema(zip(actual.column_names, actual.schema.types))
    actual, expected = _sort_rows(actual), _sort_rows(expected.cast(schema))
    for column_name in actual.column_names:
        first_mismatch = np.flatnonzero(
            ~_equality_mask(column_name, actual[column_name], expected[column_name])
        )[:1]
        mismatched_rows = (
            table.take(first_mismatch).to_pylist() for table in (actual, expected)
        )
        assert not first_mismatch.size, "{}: {} != {}".format(
            column_name, *mismatched_rows
        )
