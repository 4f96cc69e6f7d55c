"""Monthly CSV feed files: joining lines to their file's header, parsing them, and writing CSV lines.

Files differ in separator and in the set and order of their columns. Each line carries the indices
of the known columns in its file, so a single query plan handles any number of different headers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sunledger.functions import text
from sunledger.functions.names import parse_feed_name, feed_path
from sunledger.functions.sql import (
    NAN,
    any_of,
    exprs,
    finite_or_null,
    comma_join,
    string_literal,
    nan_as_null,
    string_array,
)
from sunledger.layout import DECIMAL_MEASURES, MEASURES, MONTH_KEY, WIND_MEASURES
from sunledger.operators.columns import with_columns_no_pushdown
from sunledger.operators.ordering import get_first_lines
from sunledger.operators.skew import skew_aware_join, rebalance_lines
from sunledger.workspace import checkpoint, stage_table

# Tokens treated as missing values, in addition to an empty field.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

FILE_KEY = ("feed", *MONTH_KEY)
NUMBER_COLUMNS = (*MEASURES, *WIND_MEASURES, "rain")
TEXT_COLUMNS = ("acronym", "day", "note")
KNOWN_COLUMNS = ("timestamp", *NUMBER_COLUMNS, *TEXT_COLUMNS)
# An unparseable value in any of these columns marks the line as bad.
STRICT_COLUMNS = ("timestamp", *MEASURES)
# Columns that a merged month takes from the minute grid. Solar columns with the same name get the suffix _sd.
GRID_COLUMNS = ("acronym", "year", "day", "min")

_IS_HEADER = "(line_no = first_line_no)"
_IS_DATA = (
    f"(NOT {_IS_HEADER} AND startswith({text.lstrip_whitespace('line')}, station))"
)
_HAS_EXTRA_FIELDS = "size(fields) > n_columns"
_MISSING_PATTERN = "|".join(map(re.escape, ("", *MISSING_TOKENS)))

# Map of a parsed row's raw text for every named column except the timestamp and the measures, keyed by the
# column's name in a merged month. Missing values are omitted; header rows keep every entry.
EXTRA_FIELDS_SQL = f"""map_filter(
    transform_values(further_places, (name, place) -> get(fields, place)),
    (name, field) -> {_IS_HEADER} OR coalesce(NOT {text.matches("field", _MISSING_PATTERN)}, false))"""

# A parsed row or header as normalized CSV: commas, the header's field count, empty missing values, standard timestamp.
STANDARD_LINE_SQL = text.format_csv_line(
    f"""IF({_IS_HEADER}, columns, transform(columns, (name, place) ->
        CASE WHEN place = places[0] THEN substring_index(string(ts), '.', 1)
             WHEN NOT {text.matches("get(fields, place)", _MISSING_PATTERN)} THEN fields[place] END))"""
)


@dataclass(frozen=True)
class Dialect:
    """Parsing options for non-standard CSV files.

    ``separator`` defaults to a semicolon if the header contains one, otherwise a comma. ``time_format``
    is a Spark datetime pattern; by default, timestamps are ``YYYY-MM-DD HH:MM:SS`` with a space or T.
    ``loose_times`` also accepts slashes in the date, omitted seconds, and a time zone (converted to UTC).
    """

    separator: str | None = None
    time_format: str | None = None
    loose_times: bool = False


STANDARD_DIALECT = Dialect()


def has_all_columns_sql(header_mask: str, columns: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether the bitmask ``header_mask`` includes all of ``columns``."""
    required_mask = sum(1 << KNOWN_COLUMNS.index(column) for column in columns)
    return f"(({header_mask} & {required_mask}) = {required_mask})"


def describe_feed_files(
    files: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Drop files that are not at a valid feed path, and add metadata parsed from the path and header.

    ``columns`` holds the header's names, ``places`` the index of each of ``KNOWN_COLUMNS`` among
    them (-1 if absent), and ``named`` is a bitmask of the known columns that are present.
    ``further_places`` maps every name that ``EXTRA_FIELDS_SQL`` reads to its first index.
    """
    separator = (
        string_literal(dialect.separator)
        if dialect.separator
        else "IF(contains(header, ';'), ';', ',')"
    )
    known_indices = f"transform({string_array(KNOWN_COLUMNS)}, name -> int(array_position(columns, name)) - 1)"
    has_name_conflict = (
        f"feed = 'SD' AND name IN ({comma_join(map(string_literal, GRID_COLUMNS))})"
    )
    merged_names = (
        f"transform(columns, name -> IF({has_name_conflict}, name || '_sd', name))"
    )
    extra_names = f"array_except({merged_names}, {string_array(('', *STRICT_COLUMNS))})"
    extra_indices = f"transform({extra_names}, own -> (own, int(array_position({merged_names}, own)) - 1))"
    header_mask = (
        "aggregate(reverse(places), 0, (bits, at) -> bits * 2 + int(at >= 0)) AS named"
    )
    return (
        with_columns_no_pushdown(files, **parse_feed_name("file_path"))
        .where(f"file_path = {feed_path('feed')}")
        .selectExpr("*", f"{text.strip_whitespace('first_line')} AS header")
        .selectExpr("*", f"{separator} AS separator")
        .selectExpr("*", f"{text.split_csv_line('header', 'separator')} AS columns")
        .selectExpr("*", "size(columns) AS n_columns", f"{known_indices} AS places")
        .selectExpr(
            "*", header_mask, f"map_from_entries({extra_indices}) AS further_places"
        )
    )


def feed_files(feed_lines: DataFrame, file_paths: DataFrame | None = None) -> DataFrame:
    """Return one metadata row per feed file in (file_path, line_no, line) rows, optionally only for ``file_paths``."""
    return describe_feed_files(get_first_lines(feed_lines, file_paths)).drop(
        "first_line"
    )


def with_headers(feed_lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Join lines to their file's header metadata, as when reading a CSV tree, optionally only for ``files``."""
    files = feed_files(feed_lines) if files is None else files
    return skew_aware_join(
        rebalance_lines(feed_lines), stage_table(files), ["file_path"], n_rows="n_lines"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the lines after the header that start with their file's station code (case-sensitive)."""
    return lines.where(_IS_DATA)


def get_dropped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither header nor data, each with the likely ``reason``."""
    stripped_line = text.strip_whitespace("line")
    station_code = (
        f"""upper(regexp_extract({stripped_line}, '^"?([A-Za-z]{{3}})', 1))"""
    )
    return lines.where(f"NOT {_IS_HEADER} AND NOT {_IS_DATA}").selectExpr(
        "file_path",
        "line_no",
        "line",
        f"""CASE WHEN {stripped_line} = '' THEN 'blank'
                 WHEN {stripped_line} = header THEN 'repeated_header'
                 WHEN {station_code} = station THEN 'misspelled_station'
                 ELSE 'other' END AS reason""",
    )


def _field_sql(column: str) -> str:
    return f"get(fields, places[{KNOWN_COLUMNS.index(column)}])"


def _is_present_sql(column: str) -> str:
    return f"coalesce(NOT {text.matches(_field_sql(column), _MISSING_PATTERN)}, false)"


def _parse_numbers_sql() -> str:
    """Return SQL that parses ``NUMBER_COLUMNS`` into one array, with NaN for unparseable fields.

    A single ``transform`` is twice as fast here as one expression per column, whose generated code
    is too large for the JVM to compile.
    """
    field = "get(fields, place)"
    decimal_indices = comma_join(
        str(NUMBER_COLUMNS.index(measure)) for measure in DECIMAL_MEASURES
    )
    is_infinity = f"index IN ({decimal_indices}) AND {text.matches(field, text.allow_whitespace('-?inf'))}"
    value = text.reading(
        field, _MISSING_PATTERN, otherwise=f"IF({is_infinity}, double({field}), {NAN})"
    )
    field_indices = f"slice(places, 2, {len(NUMBER_COLUMNS)})"
    return f"transform({field_indices}, (place, index) -> IF(place < 0, NULL, {value}))"


def _is_unparseable_sql(column: str) -> str:
    if column == "timestamp":
        return f"(ts IS NULL AND {_is_present_sql(column)})"
    return f"isnan(numbers[{NUMBER_COLUMNS.index(column)}])"


def _parse_timestamp_sql(dialect: Dialect) -> str:
    if dialect.time_format:
        return text.parse_formatted_timestamp(
            _field_sql("timestamp"), dialect.time_format
        )
    if dialect.loose_times:
        return text.parse_lenient_timestamp(_field_sql("timestamp"))
    return text.timestamp(_field_sql("timestamp"), separators=" T")


def _with_typed_columns(lines: DataFrame, dialect: Dialect) -> DataFrame:
    stripped_line = text.remove_trailing_char("line", "\r")
    split_lines = lines.selectExpr(
        "*", f"{text.split_csv_line(stripped_line, 'separator')} AS fields"
    )
    parsed = with_columns_no_pushdown(
        split_lines, ts=_parse_timestamp_sql(dialect), numbers=_parse_numbers_sql()
    )
    error_conditions = [_HAS_EXTRA_FIELDS, *map(_is_unparseable_sql, STRICT_COLUMNS)]
    return parsed.selectExpr(
        "*",
        *(
            f"{nan_as_null(f'numbers[{index}]')} AS {name}"
            for index, name in enumerate(NUMBER_COLUMNS)
        ),
        *(
            f"IF({_is_present_sql(name)}, {_field_sql(name)}, NULL) AS {name}"
            for name in TEXT_COLUMNS
        ),
        f"{any_of(error_conditions)} AS is_bad",
    )


def parse_data_lines(
    lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Parse the data lines, adding ts, the numeric and text columns, and ``is_bad``.

    A value is null if its column is absent or its field is missing or unparseable. A line is bad if it
    has more fields than the header, or an unparseable timestamp or measure.
    """
    return _with_typed_columns(data_lines(lines), dialect)


def other_fields(typed_columns: Sequence[str]) -> str:
    """Return SQL for a map from column name to raw text for a parsed row's columns not in ``typed_columns``."""
    names = f"array_except(columns, {string_array(typed_columns)})"
    values = f"transform({names}, name -> get(fields, int(array_position(columns, name)) - 1))"
    return f"map_from_arrays({names}, {values})"


def faults(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Return one row per unparseable field of a data line, or a single row for a line with too many fields."""
    parse_errors = comma_join(f"""IF({_is_unparseable_sql(column)},
               struct('{column}' AS column_name,
                      '{'bad_timestamp' if column == 'timestamp' else 'bad_number'}' AS problem,
                      {text.strip_whitespace(_field_sql(column))} AS field_text),
               NULL)""" for column in STRICT_COLUMNS)
    extra_fields_error = "struct('*' AS column_name, 'extra_fields' AS problem, string(NULL) AS field_text)"
    errors = f"IF({_HAS_EXTRA_FIELDS}, array({extra_fields_error}), array_compact(array({parse_errors})))"
    return (
        parse_data_lines(lines, dialect)
        .where("is_bad")
        .selectExpr("file_path", "line_no", f"inline({errors})")
    )


def _with_header_rows(
    lines: DataFrame, columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Parse the data lines and keep each header row, so that files without data are still represented."""
    return _with_typed_columns(
        lines.where(f"{_IS_HEADER} OR {_IS_DATA}"), dialect
    ).selectExpr(
        *FILE_KEY, "line_no", *columns, "named", f"{_IS_HEADER} AS is_header", "is_bad"
    )


def _aggregate_by_file(rows: DataFrame) -> DataFrame:
    files = rows.groupBy(*FILE_KEY).agg(
        *exprs(
            "max(named) AS named",
            "count_if(NOT is_header) AS data_lines",
            "count_if(NOT is_header AND is_bad) AS bad_lines",
        )
    )
    return files.selectExpr(
        "*",
        f"""CASE WHEN NOT {has_all_columns_sql('named', ['timestamp'])} THEN 'no_timestamp'
                 WHEN bad_lines > 0 THEN 'bad_line' END AS problem""",
    )


def summarize_feed_files(
    lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Return one row per feed file with named, data_lines, bad_lines and ``problem`` (null if readable)."""
    return _aggregate_by_file(_with_header_rows(lines, (), dialect))


@dataclass(frozen=True)
class ParsedFeeds:
    """Feed files parsed once, for jobs that need both a file's validation result and its rows."""

    files: DataFrame
    rows: DataFrame
    headers: DataFrame

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        columns: Sequence[str] = MEASURES,
        dialect: Dialect = STANDARD_DIALECT,
        **derived: str,
    ) -> ParsedFeeds:
        """Parse ``lines``, adding the ``derived`` SQL expressions as columns of both ``rows`` and ``headers``."""
        select_exprs = (
            "ts",
            *columns,
            *(f"{expression} AS {name}" for name, expression in derived.items()),
        )
        parsed = checkpoint(_with_header_rows(lines, select_exprs, dialect))
        rows = parsed.where("NOT is_header").select(
            *FILE_KEY, "line_no", "ts", *columns, *derived
        )
        return cls(
            _aggregate_by_file(parsed),
            rows,
            parsed.where("is_header").select(*FILE_KEY, "line_no", *derived),
        )

    @property
    def readable_files(self) -> DataFrame:
        return self.files.where("problem IS NULL")

    @property
    def rejected_files(self) -> DataFrame:
        """A report of the files that failed validation."""
        return self.files.where("problem IS NOT NULL").selectExpr(
            f"{feed_path('feed')} AS file_path", *FILE_KEY, "problem", "bad_lines"
        )

    def readable_rows(self) -> DataFrame:
        """Return the rows of the readable files. A single bad line rejects the whole file."""
        return skew_aware_join(
            self.rows, self.readable_files, FILE_KEY, how="semi", n_rows="data_lines"
        )


def render_csv_lines(
    rows: DataFrame,
    sort_columns: Sequence[str],
    feed_measures: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Render rows as lines of their monthly CSV files, returning file_name, line and ``sort_columns``.

    ``feed_measures`` maps each feed to its measures. Each file also gets a header line, whose null sort key
    puts it first. Timestamps are truncated to the second, null and non-finite values become empty fields,
    and numbers round-trip to the same double.
    """

    def line_by_feed_sql(build_line: Callable[[Sequence[str]], str]) -> str:
        cases = (
            f"WHEN '{feed}' THEN {build_line(measures)}"
            for feed, measures in feed_measures.items()
        )
        return f"CASE feed {' '.join(cases)} END AS line"

    def header_sql(measures: Sequence[str]) -> str:
        return string_literal(",".join(("acronym", "timestamp", *measures)))

    def record_sql(measures: Sequence[str]) -> str:
        values = comma_join(
            f"string({finite_or_null(measure)})" for measure in measures
        )
        return f"array_join(array(station, substring_index(string(ts), '.', 1), {values}), ',', '')"

    file_name = f"{feed_path('feed')} AS file_name"
    headers = (
        rows.select(*FILE_KEY)
        .distinct()
        .selectExpr(file_name, line_by_feed_sql(header_sql))
    )
    return rows.selectExpr(
        file_name, line_by_feed_sql(record_sql), *sort_columns
    ).unionByName(headers, allowMissingColumns=True)
