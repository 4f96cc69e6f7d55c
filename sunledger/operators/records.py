"""Format minute records: fill missing-value codes, round measures and render the two fixed-width lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import printing
from sunledger.functions.clock import MINUTE_OF_DAY, MINUTE_OF_MONTH, MINUTES_PER_DAY
from sunledger.functions.sql import double, comma_join, string_literal, nan_as_null
from sunledger.functions.text import right_align
from sunledger.layout import (
    DECIMAL_MEASURES,
    FIRST_LINE,
    MEASURES,
    MISSING_DECIMAL,
    MISSING_INTEGER,
    SECOND_LINE,
    Field,
    RecordLine,
)
from sunledger.operators.columns import with_columns_no_pushdown

_FIELDS = FIRST_LINE.fields + SECOND_LINE.fields


def _replace(
    rows: DataFrame, measures: list[str], build_expr: Callable[[str], str]
) -> DataFrame:
    return rows.withColumns(
        {m: F.expr(build_expr(m)) for m in measures if m in rows.columns}
    )


def fill_decimal_measures(minutes: DataFrame) -> DataFrame:
    """Replace null and NaN with -99.9 in the one-decimal measures. Absent columns are skipped."""
    return _replace(
        minutes,
        list(DECIMAL_MEASURES),
        lambda measure: f"coalesce({nan_as_null(measure)}, {double(MISSING_DECIMAL)})",
    )


def round_whole_measures(
    minutes: DataFrame, missing_code: int | None = None
) -> DataFrame:
    """Round the integer measures half to even, using ``missing_code`` where the result is not a valid BIGINT."""
    fallback = "NULL" if missing_code is None else missing_code
    return _replace(
        minutes,
        [measure for measure in MEASURES if measure not in DECIMAL_MEASURES],
        lambda measure: f"IF({printing.fits_long(measure)}, bigint(rint({measure})), {fallback})",
    )


def fill_missing_codes(minutes: DataFrame) -> DataFrame:
    """Convert measures to their archive values: fill in missing-value codes and round integer measures."""
    return round_whole_measures(fill_decimal_measures(minutes), MISSING_INTEGER)


def format_values_sql(fields: Sequence[Field]) -> str:
    """Return SQL for an array of the fields' values formatted as archive text, without padding.

    A single ``transform`` is three times as fast here as one expression per column, whose generated
    code is too large for the JVM to compile.
    """
    is_decimal = f"array({comma_join(str(field.decimal) for field in fields)})[index]"
    missing_code = f"IF({is_decimal}, '{MISSING_DECIMAL}', '{MISSING_INTEGER}')"
    formatted_value = f"coalesce({printing.format_archive_value('value', is_decimal)}, {missing_code})"
    return f"transform(array({comma_join(field.name for field in fields)}), (value, index) -> {formatted_value})"


def _format_line_sql(layout: RecordLine) -> str:
    padded = (
        right_align(f"texts[{_FIELDS.index(field)}]", field.width)
        for field in layout.fields
    )
    return f"concat(space({layout.indent}), {comma_join(padded)})"


def with_time_key(minutes: DataFrame) -> DataFrame:
    """Add day_of_month and minute_of_day, the time fields of an archive record."""
    return minutes.withColumns(
        {"day_of_month": F.expr("day(ts)"), "minute_of_day": F.expr(MINUTE_OF_DAY)}
    )


def with_record_lines(minutes: DataFrame) -> DataFrame:
    """Add first_line and second_line to rows that have ts and the 19 measures."""
    formatted = with_columns_no_pushdown(
        with_time_key(minutes), texts=format_values_sql(_FIELDS)
    )
    return formatted.selectExpr(
        *minutes.columns,
        f"{_format_line_sql(FIRST_LINE)} AS first_line",
        f"{_format_line_sql(SECOND_LINE)} AS second_line",
    )


def record_lines(minutes: DataFrame) -> DataFrame:
    """Return two rows per minute with station, ts, record_line, body_line_no (within a full body) and line."""
    lines = with_record_lines(minutes).selectExpr(
        "station", "ts", "posexplode(array(first_line, second_line)) AS (index, line)"
    )
    return lines.selectExpr(
        "station",
        "ts",
        "index + 1 AS record_line",
        f"2L * {MINUTE_OF_MONTH} + index + 1 AS body_line_no",
        "line",
    )


def empty_record_sql(minute_of_month: str) -> str:
    """Return SQL for the record of a minute without readings: both lines, each terminated by LF."""
    day_field, minute_field, *first_line_measures = FIRST_LINE.fields

    def format_missing_codes(fields) -> str:
        return "".join(field.missing_code.rjust(field.width) for field in fields)

    suffix = f"{format_missing_codes(first_line_measures)}\n{' ' * SECOND_LINE.indent}{format_missing_codes(SECOND_LINE.fields)}\n"
    return f"""concat(lpad(string({minute_of_month} DIV {MINUTES_PER_DAY} + 1), {day_field.width}, ' '),
                      lpad(string({minute_of_month} % {MINUTES_PER_DAY}), {minute_field.width}, ' '),
                      {string_literal(suffix)})"""
