"""Reshaping helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from sunledger.functions.sql import comma_join


def with_columns_no_pushdown(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that downstream filters can use them without recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. Producing the columns from a generator blocks that predicate pushdown.
    """
    struct_fields = comma_join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({struct_fields})))")


def unpivot_measures(
    rows: DataFrame,
    id_columns: Sequence[str],
    measures: Iterable[str],
    label_column: str = "measure",
    **value_columns: Callable[[str], str],
) -> DataFrame:
    """Unpivot to one row per input row and measure. Each of ``value_columns`` maps a measure to a SQL expression."""
    structs = [
        f"struct('{measure}' AS {label_column},"
        f" {comma_join(f'{build_expr(measure)} AS {name}' for name, build_expr in value_columns.items())})"
        for measure in measures
    ]
    return rows.selectExpr(*id_columns, f"inline(array({comma_join(structs)}))")
