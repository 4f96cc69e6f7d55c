"""Parse archives: split header from body, validate lines, and extract typed minute records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sunledger.functions import text
from sunledger.functions.clock import MINUTES_PER_DAY, add_minutes
from sunledger.functions.sql import exprs, comma_join, string_literal, over
from sunledger.layout import (
    BODY_MARKER,
    FIRST_LINE,
    HEADER_WIDTH,
    MEASURE_FIELDS,
    SECOND_LINE,
    Field,
    RecordLine,
)
from sunledger.operators.columns import with_columns_no_pushdown
from sunledger.operators.ordering import with_position
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import stage_table

CHECKS = ("length", "character", "format")

_PAIRS_PER_BLOCK = 8192
_IS_FIRST_LINE = "(body_no % 2 = 1)"


def _header_month_sql() -> str:
    """Return SQL that parses tokens 2 and 3 (month, year) as the first day of that month, or null if invalid."""
    month, year = (
        text.integer(f"get({text.tokens('line')}, {index})") for index in (1, 2)
    )
    is_valid_month = f"{month} BETWEEN 1 AND 12 AND {year} BETWEEN 1000 AND 9999"
    return f"IF({is_valid_month}, make_date({year}, {month}, 1), NULL)"


@dataclass(frozen=True)
class Archives:
    """Archive files, split into header and body.

    ``files`` has file_name, n_lines, marker_at (the position of the line that ends the header) and
    header_month. ``lines`` has those columns joined onto each line, plus its ``position`` in the file
    and ``body_no``, the 1-based line number after the marker, which is null for header lines.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Archives:
        """Build from (file_name, line_no, line) rows. An existing ``position`` column saves a pass."""
        if "position" not in lines.columns:
            lines = with_position(lines, ["file_name"])
        aggregations = exprs(
            "count(*) AS n_lines",
            f"min(IF(line = '{BODY_MARKER}', position, NULL)) AS marker_at",
            f"min(IF(position = 2, {_header_month_sql()}, NULL)) AS header_month",
        )
        files = stage_table(lines.groupBy("file_name").agg(*aggregations))
        body_no = "IF(position > marker_at, position - marker_at, NULL) AS body_no"
        return cls(
            files.rows,
            skew_aware_join(lines, files, ["file_name"], n_rows="n_lines").selectExpr(
                "*", body_no
            ),
        )


def _integer_pattern(width: int) -> str:
    """Return a regex for a space-padded, optionally negative integer of exactly ``width`` characters."""
    if width == 1:
        return r"\d"
    return rf"(?: {_integer_pattern(width - 1)}|[-\d]\d{{{width - 1}}})"


def _field_pattern(field: Field) -> str:
    return (
        _integer_pattern(field.width - 2) + r"\.\d"
        if field.decimal
        else _integer_pattern(field.width)
    )


def _line_pattern(layout: RecordLine) -> str:
    return " " * layout.indent + "".join(map(_field_pattern, layout.fields))


def _first_invalid_field_sql(layout: RecordLine) -> str:
    """Return SQL for the start position of the first invalid field, or null if all fields are valid."""
    when_clauses = (
        f"WHEN NOT {text.matches(f'substr(line, {field.start}, {field.width})', _field_pattern(field))}"
        f" THEN {field.start}"
        for field in layout.fields
    )
    return f"CASE WHEN NOT startswith(line, space({layout.indent})) THEN 1 {' '.join(when_clauses)} END"


_IS_VALID_LINE = (
    f"IF({_IS_FIRST_LINE}, {text.matches('line', _line_pattern(FIRST_LINE))},"
    f" {text.matches('line', _line_pattern(SECOND_LINE))})"
)


def find_violations(archives: Archives) -> DataFrame:
    """Return one row per line and failed check: file_name, line_no, check_name and detail.

    The detail is the invalid line length, the position of the first illegal character, or the start
    of the first invalid field. If a file has no body marker or ends with an incomplete record, its
    last line fails the format check with detail 0.
    """
    is_truncated = (
        "(position = n_lines AND coalesce((n_lines - marker_at) % 2 = 1, true))"
    )
    is_valid = f"IF(body_no IS NULL, {text.matches('line', f'[ -~]{{0,{HEADER_WIDTH}}}')}, {_IS_VALID_LINE})"
    has_invalid_length = f"""IF(body_no IS NULL, length(line) > {HEADER_WIDTH},
                          length(line) != IF({_IS_FIRST_LINE}, {FIRST_LINE.length}, {SECOND_LINE.length}))"""
    invalid_field_start = f"""CASE WHEN {_IS_FIRST_LINE} THEN {_first_invalid_field_sql(FIRST_LINE)}
                      WHEN NOT {_IS_FIRST_LINE} THEN {_first_invalid_field_sql(SECOND_LINE)} END"""
    details = {
        "length": f"IF({has_invalid_length}, length(line), NULL)",
        "character": f"nullif(regexp_instr(line, {string_literal(text.NOT_PRINTABLE_ASCII)}), 0)",
        "format": f"coalesce({invalid_field_start}, IF({is_truncated}, 0, NULL))",
    }
    check_structs = comma_join(
        f"struct('{check}' AS check_name, {details[check]} AS detail)"
        for check in CHECKS
    )
    return archives.lines.where(f"{is_truncated} OR NOT {is_valid}").selectExpr(
        "file_name",
        "line_no",
        f"inline(filter(array({check_structs}), fault -> fault.detail IS NOT NULL))",
    )


def summarize_violations(archives: Archives, violations: DataFrame) -> DataFrame:
    """Return one row per archive with n_lines, the violation count for each check, and a passed flag."""
    error_counts = violations.groupBy("file_name").agg(
        *exprs(
            *(f"count_if(check_name = '{check}') AS {check}_errors" for check in CHECKS)
        )
    )
    return archives.files.join(error_counts, "file_name", "left").selectExpr(
        "file_name",
        "n_lines",
        *(f"coalesce({check}_errors, 0) AS {check}_errors" for check in CHECKS),
        "format_errors IS NULL AS passed",
    )


def pair_body_lines(archives: Archives) -> DataFrame:
    """Pair body lines by position, setting ``in_record`` when both lines of a pair are valid.

    The first line of each pair also carries its ``second_line``. Pairing does not resynchronize after a missing line.
    """
    window = over(["file_name", f"(body_no - 1) DIV {2 * _PAIRS_PER_BLOCK}"], "body_no")
    body_lines = archives.lines.where("body_no IS NOT NULL").selectExpr(
        "file_name",
        "line_no",
        "line",
        "body_no",
        "header_month",
        f"{_IS_VALID_LINE} AS sound",
    )
    is_other_line_valid = (
        f"IF({_IS_FIRST_LINE}, lead(sound, 1, false) {window}, lag(sound) {window})"
    )
    return body_lines.selectExpr(
        "*",
        f"lead(line) {window} AS second_line",
        f"sound AND {is_other_line_valid} AS in_record",
    )


def _parse_field_sql(field: Field) -> str:
    line_column = "line" if field in FIRST_LINE.fields else "second_line"
    sql_type = "DOUBLE" if field.decimal else "BIGINT"
    return (
        f"try_cast(substr({line_column}, {field.start}, {field.width}) AS {sql_type})"
    )


def parse_valid_records(paired_lines: DataFrame) -> DataFrame:
    """Parse each valid line pair into a typed row: file_name, line_no, header_month, ts and the 19 measures.

    Missing-value codes become null. ts is null if the day or minute is out of range for the header month.
    """
    day, minute = map(_parse_field_sql, FIRST_LINE.fields[:2])
    is_valid_time = f"""{day} BETWEEN 1 AND day(last_day(header_month))
                   AND {minute} BETWEEN 0 AND {MINUTES_PER_DAY - 1}"""
    ts = add_minutes(
        "CAST(header_month AS TIMESTAMP_NTZ)",
        f"({day} - 1) * {MINUTES_PER_DAY} + {minute}",
    )
    timestamped = with_columns_no_pushdown(
        paired_lines.where(f"in_record AND {_IS_FIRST_LINE}"),
        ts=f"IF({is_valid_time}, {ts}, NULL)",
    )
    return timestamped.selectExpr(
        "file_name",
        "line_no",
        "header_month",
        "ts",
        *(
            f"nullif({_parse_field_sql(f)}, {f.missing_code}) AS {f.name}"
            for f in MEASURE_FIELDS
        ),
    )


def get_rejected_body_lines(paired_lines: DataFrame) -> DataFrame:
    """Return body lines outside valid records, with the reason: malformed, or no valid line to pair with."""
    return paired_lines.where("NOT in_record").selectExpr(
        "file_name",
        "line_no",
        "line",
        "IF(sound, 'no_sound_partner', 'malformed') AS reason",
    )
