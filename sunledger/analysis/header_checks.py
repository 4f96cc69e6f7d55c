"""Validate every header field in templates and submitted archives.

Four kinds of violation are reported: a field that is blank, malformed or out of range; a section that
is missing, unknown, duplicated, out of order or of the wrong length; an invalid quantity or instrument
reference; and a header month that does not match the file name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.analysis.instruments import (
    ASSIGNMENTS,
    INSTRUMENTS,
    parse_assignments,
    parse_instruments,
    with_sections,
)
from sunledger.functions import text
from sunledger.functions.sql import (
    PRECEDING_ROWS_FRAME,
    nested_literal,
    exprs,
    over,
    string_array,
)
from sunledger.header_layout import DATE_PATTERN, NON_BLANK_PATTERN, SECTIONS, LineSpec
from sunledger.operators.archive_reading import Archives
from sunledger.operators.templates import template_lines

_FILE_KEY = ("source", "file_name")
_QUANTITIES_MARKER = "*U0001"
# Quantity codes at or above this value are weather quantities, which have no instrument assignment.
_FIRST_WEATHER_CODE = 21

_RULES_TYPE = """map<string, struct<rank: int, n_fixed: int, n_repeated: int, lines: array<struct<
    width: int,
    slots: array<struct<name: string, start: int, width: int, pattern: string, low: double, high: double>>
>>>>"""


def _iter_validated_fields(line_spec: LineSpec) -> Iterator[dict]:
    start = 1
    for field in line_spec:
        if field.pattern:
            yield {**field._asdict(), "start": start}
        start += field.width


def _build_rules_map() -> str:
    """Return the header layout as a SQL map literal from section marker to validation rules."""
    rules = {
        marker: {
            "rank": rank,
            "n_fixed": len(section.fixed),
            "n_repeated": len(section.repeated),
            "lines": [
                {
                    "width": sum(field.width for field in line),
                    "slots": list(_iter_validated_fields(line)),
                }
                for line in section.fixed + section.repeated
            ],
        }
        for rank, (marker, section) in enumerate(SECTIONS.items())
    }
    return nested_literal(rules, _RULES_TYPE)


def _select_violations(df: DataFrame, problem_expr: str, **overrides: str) -> DataFrame:
    """Select violating rows in the output schema. ``overrides`` replace the line-level column defaults."""
    defaults = {
        "line_no": "line_no",
        "section": "section",
        "field": "'*'",
        "problem": problem_expr,
        "found": "''",
    }
    selected = df.selectExpr(
        *_FILE_KEY,
        *(f"{value} AS {name}" for name, value in (defaults | overrides).items()),
    )
    return selected.where("problem IS NOT NULL")


def _find_line_violations(sections: DataFrame) -> DataFrame:
    line_index = """IF(section_line <= rules.n_fixed, section_line - 1,
                  rules.n_fixed + try_mod(section_line - 1 - rules.n_fixed, rules.n_repeated))"""
    lines = sections.selectExpr(
        "*",
        f"transform(array({_build_rules_map()}[section]), rules -> get(rules.lines, int({line_index})))[0] AS layout",
    )
    # One branch per pattern lets Spark compile each pattern once instead of once per field.
    patterns = sorted(
        {
            field.pattern
            for s in SECTIONS.values()
            for line in s.fixed + s.repeated
            for field in line
        }
        - {None}
    )
    field_text = "rpad(substr(line, slot.start, slot.width), slot.width, ' ')"
    pattern_cases = " ".join(
        f"WHEN r'{pattern}' THEN {text.matches(field_text, pattern)}"
        for pattern in patterns
    )
    parsed_date = text.parse_short_date(field_text)
    field_checks = f"""transform(coalesce(layout.slots, array()), slot -> struct(
        slot.name AS field,
        CASE WHEN NOT CASE slot.pattern {pattern_cases} END
             THEN IF(slot.pattern = r'{NON_BLANK_PATTERN}', 'blank', 'bad_format')
             WHEN slot.pattern = r'{DATE_PATTERN}' AND contains({field_text}, '/') AND {parsed_date} IS NULL THEN 'no_such_date'
             WHEN slot.low IS NULL THEN NULL
             WHEN double({field_text}) < slot.low OR double({field_text}) > slot.high
             THEN 'out_of_range' END AS problem,
        {field_text} AS found))"""
    illegal_char = f"regexp_substr(line, '{text.NOT_PRINTABLE_ASCII}')"
    line_checks = f"""array(
        struct('*' AS field, IF(length(line) > layout.width, 'too_long', NULL) AS problem,
               substr(line, layout.width + 1) AS found),
        struct('*' AS field, IF({illegal_char} IS NULL, NULL, 'illegal_character') AS problem,
               {illegal_char} AS found))"""
    violations_expr = f"inline(filter({field_checks} || {line_checks}, fault -> fault.problem IS NOT NULL))"
    return lines.selectExpr(*_FILE_KEY, "line_no", "section", violations_expr)


def _find_section_violations(sections: DataFrame) -> DataFrame:
    section_stats = sections.groupBy(
        *_FILE_KEY, "section", "is_repeat", F.expr("position - section_line")
    ).agg(*exprs("min(line_no) AS line_no", "max(section_line) AS n"))
    with_rules = section_stats.selectExpr(
        "*", f"{_build_rules_map()}[section] AS rules"
    ).selectExpr(
        *_FILE_KEY,
        "section",
        "is_repeat",
        "line_no",
        "n",
        "rules.rank",
        "rules.n_fixed",
        "rules.n_repeated",
    )
    # Only the first occurrence of each known section is checked for order, so window partitions stay small.
    order_window = over(
        [*_FILE_KEY, "IF(rank IS NULL OR is_repeat, line_no, NULL)"],
        "line_no",
        PRECEDING_ROWS_FRAME,
    )
    has_valid_length = "IF(n_repeated = 0, n = n_fixed, n > n_fixed AND (n - n_fixed) % n_repeated = 0)"
    problem_expr = f"""CASE WHEN section IS NULL THEN 'outside_section'
                       WHEN rank IS NULL THEN 'unknown_section'
                       WHEN is_repeat THEN 'repeated_section'
                       WHEN rank < max(rank) {order_window} THEN 'misplaced_section'
                       WHEN NOT {has_valid_length} THEN 'wrong_line_count' END"""
    return _select_violations(with_rules, problem_expr)


def _find_missing_sections(files: DataFrame, sections: DataFrame) -> DataFrame:
    required = tuple(marker for marker, section in SECTIONS.items() if section.required)
    expected = files.selectExpr(
        *_FILE_KEY, f"explode({string_array(required)}) AS section"
    )
    present = sections.where("section_line = 0 AND NOT is_repeat")
    return _select_violations(
        expected.join(present, [*_FILE_KEY, "section"], "anti"),
        "'missing_section'",
        line_no="0L",
    )


def _find_reference_violations(sections: DataFrame) -> DataFrame:
    """Check that each quantity and instrument is declared once and each radiation quantity is assigned."""
    quantity_codes = sections.where(
        f"section = '{_QUANTITIES_MARKER}' AND section_line > 1 AND NOT is_repeat"
    )
    quantity_codes = quantity_codes.selectExpr(
        "*", f"explode({text.tokens('line')}) AS token"
    )

    def select_references(
        df: DataFrame, field: str, code_expr: str, is_declaration: bool
    ) -> DataFrame:
        return df.selectExpr(
            *_FILE_KEY,
            "line_no",
            f"'{field}' AS field",
            f"{code_expr} AS code",
            f"{is_declaration} AS declares",
        )

    assignments = parse_assignments(sections, _FILE_KEY)
    references = [
        select_references(
            quantity_codes, "quantity", text.integer("token"), True
        ).where("code != -1"),
        select_references(
            parse_instruments(sections, _FILE_KEY),
            "instrument_number",
            "instrument_number",
            True,
        ),
        select_references(assignments, "quantity", "quantity", False),
        select_references(assignments, "instrument_number", "instrument_number", False),
    ]
    reference_counts = (
        reduce(DataFrame.union, references)
        .groupBy(*_FILE_KEY, "field", "code")
        .agg(
            *exprs(
                "count_if(declares) AS declared",
                "count_if(NOT declares) AS used",
                "coalesce(max(IF(declares, line_no, NULL)), min(line_no)) AS line_no",
            )
        )
    )
    return _select_violations(
        reference_counts,
        f"""CASE WHEN declared = 0 THEN 'not_declared' WHEN declared > 1 THEN 'declared_twice'
                 WHEN used = 0 AND field = 'quantity' AND code < {_FIRST_WEATHER_CODE}
                 THEN 'not_assigned' END""",
        section=f"""CASE WHEN declared = 0 THEN '{ASSIGNMENTS}'
                         WHEN field = 'quantity' THEN '{_QUANTITIES_MARKER}' ELSE '{INSTRUMENTS}' END""",
        field="field",
        found="string(code)",
    )


def _find_file_name_violations(archives: Archives) -> DataFrame:
    """Check that characters 4 to 7 of an archive's file name match its header month and year (MMYY)."""
    month_lines = archives.lines.where("position = 2").selectExpr(
        "'submitted' AS source", "*"
    )
    is_mismatch = "substr(file_name, 4, 4) != format_string('%02d%02d', month(header_month), year(header_month) % 100)"
    return _select_violations(
        month_lines.where("header_month IS NOT NULL"),
        f"IF({is_mismatch}, 'not_the_named_month', NULL)",
        section=f"'{_QUANTITIES_MARKER}'",
        found="left(string(header_month), 7)",
    )


def check_headers(archives: Archives, templates: DataFrame) -> DataFrame:
    """Return one row per header violation.

    The columns are source (submitted or template), file_name, line_no, section, field, problem and found
    (the offending text). field is ``*`` for line-level violations and line_no is 0 for file-level ones.
    """
    submitted_headers = archives.lines.where("body_no IS NULL").selectExpr(
        "'submitted' AS source", "file_name", "line_no", "position", "line"
    )
    template_headers = template_lines(templates).selectExpr(
        "'template'", "file_name", "line_no", "line_no", "line"
    )
    sections = with_sections(submitted_headers.union(template_headers), _FILE_KEY)
    files = archives.files.selectExpr("'submitted' AS source", "file_name").union(
        templates.selectExpr("'template'", "file_name")
    )
    violations = [
        _find_line_violations(sections),
        _find_section_violations(sections),
        _find_missing_sections(files, sections),
        _find_reference_violations(sections),
        _find_file_name_violations(archives),
    ]
    return reduce(DataFrame.union, violations)
