"""Parse archive header sections and build the instrument history from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunledger.functions import text
from sunledger.functions.sql import exprs, over
from sunledger.operators.archive_reading import Archives
from sunledger.operators.ordering import with_running_max
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import checkpoint

INSTRUMENTS, ASSIGNMENTS = "*U0008", "*U0009"
LINES_PER_INSTRUMENT = 10


def with_sections(header_lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``section``, ``section_line`` and ``is_repeat`` to header lines with a ``position`` column.

    A line starting with ``*`` begins a section, gives it its name and has section_line 0. A section
    is a repeat if its name occurs earlier in the file. A file with no data marker is treated as all
    header, so no step here assumes that headers are small.
    """
    section_start = (
        "IF(startswith(line, '*'), struct(position AS start, line AS section), NULL)"
    )
    forward_filled = with_running_max(header_lines, keys, section_start, "opening")
    section_lines = checkpoint(
        forward_filled.select(*header_lines.columns, "opening.*")
    )
    section_stats = section_lines.groupBy(*keys, "section").agg(
        *exprs("min(start) AS first_start", "count(*) AS n_lines")
    )
    return skew_aware_join(
        section_lines, section_stats, [*keys, "section"], how="left", n_rows="n_lines"
    ).selectExpr(
        *header_lines.columns,
        "section",
        "position - start AS section_line",
        "start > first_start AS is_repeat",
    )


def _get_token(index: int) -> str:
    return f"get({text.tokens('line')}, {index - 1})"


def parse_instruments(sections: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per instrument entry with its identifying line_no, number, serial and sensitivity."""
    entry_line = f"(section_line - 1) % {LINES_PER_INSTRUMENT} + 1"
    lines = sections.where(
        f"section = '{INSTRUMENTS}' AND NOT is_repeat AND {entry_line} IN (2, 6)"
    )
    instrument_number = text.integer(text.strip_whitespace("substr(line, 76, 5)"))
    instruments = lines.groupBy(
        *keys, *exprs(f"section_line DIV {LINES_PER_INSTRUMENT} AS entry")
    ).agg(
        *exprs(
            "min(line_no) AS line_no",
            f"max(IF({entry_line} = 2, {instrument_number}, NULL)) AS instrument_number",
            f"max(IF({entry_line} = 2, trim(substr(line, 48, 18)), NULL)) AS serial",
            f"max(IF({entry_line} = 6, {text.number(_get_token(4))}, NULL)) AS sensitivity",
        )
    )
    return instruments.where("instrument_number IS NOT NULL").drop("entry")


def parse_assignments(sections: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per header line that assigns a quantity to an instrument_number."""
    lines = sections.where(f"section = '{ASSIGNMENTS}' AND NOT is_repeat")
    return lines.selectExpr(
        *keys,
        "line_no",
        f"{text.integer(_get_token(4))} AS quantity",
        f"{text.integer(_get_token(5))} AS instrument_number",
    ).where("quantity IS NOT NULL AND instrument_number IS NOT NULL")


def build_instrument_history(archives: Archives) -> DataFrame:
    """Return the periods of unchanged instrument, serial and sensitivity per station and quantity."""
    file_key = ["file_name", "header_month"]
    headers = archives.lines.where("body_no IS NULL AND header_month IS NOT NULL")
    sections = with_sections(
        headers.select(*file_key, "line_no", "position", "line"), ["file_name"]
    )
    assignments = (
        parse_assignments(sections, file_key)
        .groupBy(*file_key, "quantity")
        .agg(*exprs("min_by(instrument_number, line_no) AS instrument_number"))
    )
    instruments = (
        parse_instruments(sections, ["file_name"])
        .groupBy("file_name", "instrument_number")
        .agg(
            *exprs(
                "min_by(serial, line_no) AS serial",
                "min_by(sensitivity, line_no) AS sensitivity",
            )
        )
    )
    monthly_setups = assignments.join(
        instruments, ["file_name", "instrument_number"], "left"
    ).selectExpr(
        "*",
        "upper(left(file_name, 3)) AS station",
        "struct(instrument_number, serial, sensitivity) AS setup",
    )
    window = over(["station", "quantity"], "header_month, file_name")
    with_period_no = monthly_setups.selectExpr(
        "*", f"NOT setup <=> lag(setup) {window} AS opens"
    ).selectExpr("*", f"int(count_if(opens) {window}) AS period_no")
    period_key = [
        "station",
        "quantity",
        "period_no",
        "instrument_number",
        "serial",
        "sensitivity",
    ]
    return with_period_no.groupBy(*period_key).agg(
        *exprs(
            "min(header_month) AS first_month",
            "max(header_month) AS last_month",
            "count(*) AS n_files",
        )
    )
