"""Validate manually written headers against the network's rule tables before submission.

``sections_df`` lists each marker with its opening_lines and block_lines. ``fields_df`` lists each field's position
in a section, its kind, limits and placeholders. Both are applied through joins, so rule changes need no code changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from sunledger.analysis.instruments import with_sections
from sunledger.functions import text
from sunledger.functions.sql import exprs, nan_as_null
from sunledger.layout import HEADER_WIDTH
from sunledger.operators.skew import skew_aware_join
from sunledger.operators.templates import template_lines

_NUMERIC_PATTERNS = {"integer": text.INTEGER, "decimal": rf"{text.INTEGER}\.\d++"}
_FIELD_TYPE_PATTERNS = {
    "text": "[ -~]*+",
    "flag": "[YN]",
    "date": r"\d\d/\d\d/\d\d",
} | _NUMERIC_PATTERNS


def _select_violations(df: DataFrame, problem_expr: str, **overrides: str) -> DataFrame:
    defaults = {
        "line_no": "line_no",
        "marker": "marker",
        "field_name": "'*'",
        "problem": problem_expr,
        "found": "''",
    }
    projected_df = df.selectExpr(
        "file_name",
        *(f"{value} AS {name}" for name, value in (defaults | overrides).items()),
    )
    return projected_df.where("problem IS NOT NULL")


def _summarize_sections(lines_df: DataFrame, sections_df: DataFrame) -> DataFrame:
    """Return one row per header section, with any ``problem`` that prevents its fields from being validated."""
    section_sizes_df = lines_df.groupBy(
        "file_name", "marker", "is_repeat", *exprs("line_no - section_line")
    ).agg(*exprs("min(line_no) AS line_no", "max(section_line) AS n"))
    has_whole_blocks = "n > opening_lines AND (n - opening_lines) % block_lines = 0"
    problem_expr = f"""CASE WHEN marker IS NULL THEN 'outside_section'
                       WHEN is_listed IS NULL THEN 'unknown_section'
                       WHEN is_repeat THEN 'repeated_section'
                       WHEN NOT IF(block_lines = 0, n = opening_lines, {has_whole_blocks}) THEN 'wrong_size' END AS problem"""
    rules_df = sections_df.selectExpr("*", "true AS is_listed")
    return skew_aware_join(
        section_sizes_df, rules_df, ["marker"], "left", ["file_name"]
    ).selectExpr("*", problem_expr)


def _find_field_violations(
    lines_df: DataFrame, summary_df: DataFrame, fields_df: DataFrame
) -> DataFrame:
    valid_sections_df = summary_df.where("problem IS NULL").select(
        "file_name", "marker", "opening_lines", "block_lines", "n"
    )
    block_layout_line = (
        "opening_lines + (section_line - opening_lines - 1) % block_lines + 1"
    )
    layout_lines_df = skew_aware_join(
        lines_df.where("NOT is_repeat"),
        valid_sections_df,
        ["file_name", "marker"],
        n_rows="n",
    ).selectExpr(
        "*",
        f"int(IF(section_line <= opening_lines, section_line, {block_layout_line})) AS layout_line",
    )
    field_values_df = skew_aware_join(
        layout_lines_df,
        fields_df,
        ["marker", "layout_line"],
        salt_by=["file_name", "line_no"],
    ).selectExpr(
        "*", "trim(substr(line, first_char, last_char - first_char + 1)) AS content"
    )
    format_cases = " ".join(
        f"WHEN '{kind}' THEN {text.matches('content', pattern)}"
        for kind, pattern in _FIELD_TYPE_PATTERNS.items()
    )
    is_out_of_range = f"double(content) < {nan_as_null('lower_limit')} OR double(content) > {nan_as_null('upper_limit')}"
    problem_expr = f"""CASE WHEN array_contains(placeholders, content) THEN NULL
                       WHEN content = '' THEN 'blank'
                       WHEN NOT CASE kind {format_cases} END THEN 'bad_format'
                       WHEN kind = 'date' AND {text.parse_short_date('content')} IS NULL THEN 'no_such_date'
                       WHEN kind IN {tuple(_NUMERIC_PATTERNS)} THEN IF({is_out_of_range}, 'out_of_range', NULL) END"""
    return _select_violations(
        field_values_df, problem_expr, field_name="field_name", found="content"
    )


def check_drafts(
    drafts_df: DataFrame, sections_df: DataFrame, fields_df: DataFrame
) -> DataFrame:
    """Validate drafts (file_name, header_text). Return a row per violation: line_no, marker, field_name, problem, found.

    Sections may appear in any order, and are reported if missing, unknown, duplicated or the wrong size.
    Fields are validated only in correctly sized sections, since one missing line would shift all the rest.
    A field that is not a placeholder is reported if blank, malformed, an invalid date or out of range.
    Overlong lines are also reported, as is a month on line 2 that does not match the file name.
    ``field_name`` is ``*`` for line-level violations, and ``line_no`` is 0 for header-level ones.
    """
    numbered_df = template_lines(
        drafts_df.selectExpr("file_name", "header_text AS template_text")
    )
    lines_df = with_sections(
        numbered_df.selectExpr("file_name", "line_no", "line_no AS position", "line"),
        ["file_name"],
    )
    lines_df = lines_df.withColumnRenamed("section", "marker")
    summary_df = _summarize_sections(lines_df, sections_df)

    markers = sections_df.selectExpr("collect_list(marker)").scalar()
    expected_df = drafts_df.withColumn("markers", markers).selectExpr(
        "file_name", "explode(markers) AS marker"
    )
    overlong_df = lines_df.where(f"length(line) > {HEADER_WIDTH}")
    month, year = (
        text.integer(f"get({text.tokens('line')}, {index})") for index in (1, 2)
    )
    is_month_mismatch = f"substr(file_name, 4, 4) != lpad({month}, 2, '0') || lpad({year} % 100, 2, '0')"
    violation_dfs = [
        _select_violations(summary_df, "problem"),
        _select_violations(
            expected_df.join(summary_df, ["file_name", "marker"], "anti"),
            "'missing_section'",
            line_no="0L",
        ),
        _find_field_violations(lines_df, summary_df, fields_df),
        _select_violations(
            overlong_df, "'too_long'", found=f"substr(line, {HEADER_WIDTH + 1})"
        ),
        _select_violations(
            lines_df.where(f"line_no = 2 AND {is_month_mismatch}"),
            "'not_the_named_month'",
            found="trim(line)",
        ),
    ]
    return reduce(DataFrame.union, violation_dfs)
