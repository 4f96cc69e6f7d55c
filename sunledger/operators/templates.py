"""Header templates: the hand-edited text at the start of each of a station's archives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions import text
from sunledger.functions.names import TEMPLATE_NAME
from sunledger.layout import BODY_MARKER, HEADER_WIDTH, MONTH_KEY
from sunledger.operators.columns import with_columns_no_pushdown
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import StagedTable, stage_table

SITE_MARKER = "*U0004"

# Fields of header line 2 (station number, month, year and version) and their minimum widths.
_STAMP_FIELDS = {
    "station_number": 3,
    "string(file_month)": 3,
    "string(file_year)": 5,
    "version": 3,
}


def _with_lines(templates: DataFrame) -> DataFrame:
    """Add lines, station_number, version and usable to rows with a template_text."""
    normalized = with_columns_no_pushdown(
        templates, text=r"replace(replace(template_text, '\r\n', '\n'), '\r', '\n')"
    )
    trimmed_text = text.remove_trailing_char("text", "\n")
    with_lines = with_columns_no_pushdown(
        normalized, lines=rf"IF(text = '', array(), split({trimmed_text}, '\n'))"
    )
    return (
        with_columns_no_pushdown(with_lines, stamp=text.tokens("get(lines, 1)"))
        .selectExpr(
            "*",
            f"{text.normalize_integer('get(stamp, 0)')} AS station_number",
            f"{text.normalize_integer('get(stamp, 3)')} AS version",
        )
        .selectExpr("*", "station_number IS NOT NULL AND version IS NOT NULL AS usable")
    )


def parse_templates(templates: DataFrame) -> DataFrame:
    """Parse (file_name, template_text) into template_name, lines, station_number, version and usable.

    Lines end at LF, CRLF or CR and are never trimmed. station_number and version are tokens 1 and 4
    of line 2, kept as strings; a template is usable if both are integers.
    """
    parsed = _with_lines(templates)
    return parsed.selectExpr(
        "file_name AS template_name", "lines", "station_number", "version", "usable"
    )


def template_lines(templates: DataFrame) -> DataFrame:
    """Explode every template into rows of (file_name, line_no, line)."""
    lines = parse_templates(templates).selectExpr(
        "template_name", "posexplode(lines) AS (index, line)"
    )
    return lines.selectExpr(
        "template_name AS file_name", "index + 1L AS line_no", "line"
    )


def with_template_name(jobs: DataFrame) -> DataFrame:
    return jobs.selectExpr("*", f"{TEMPLATE_NAME} AS template_name")


def with_header(jobs: DataFrame) -> DataFrame:
    """Replace each station-month's template_text (null if absent) with ``template_problem`` and ``header``.

    ``template_problem`` is no_template, bad_template or null. ``header`` is the template's lines with
    the month and year substituted into line 2, or null if there is a problem.
    """
    second_line_expr = " || ".join(
        text.right_align(value, width) for value, width in _STAMP_FIELDS.items()
    )
    return _with_lines(jobs).selectExpr(
        *(name for name in jobs.columns if name != "template_text"),
        "CASE WHEN template_text IS NULL THEN 'no_template'"
        " WHEN NOT usable THEN 'bad_template' END AS template_problem",
        f"IF(usable, transform(lines, (line, index) -> IF(index = 1, {second_line_expr}, line)), NULL) AS header",
    )


def with_template(jobs: DataFrame, templates: DataFrame) -> DataFrame:
    """Add template_name, join to ``templates`` (file_name, template_text) and apply :func:`with_header`."""
    template_texts = templates.selectExpr(
        "file_name AS template_name", "coalesce(template_text, '') AS template_text"
    )
    keyed_jobs = with_template_name(jobs)
    return with_header(
        keyed_jobs.join(template_texts, "template_name", "left").select(
            *keyed_jobs.columns, "template_text"
        )
    )


def header_lines(jobs: DataFrame) -> DataFrame:
    """Explode each job's ``header`` into one row per line, numbered from 1."""
    lines = jobs.selectExpr(
        *MONTH_KEY, "file_name", "posexplode(header) AS (index, line)"
    )
    return lines.selectExpr(*MONTH_KEY, "index + 1L AS line_no", "file_name", "line")


def check_templates(templates: DataFrame) -> DataFrame:
    """Count the errors in each template that would break a build or fail archive validation.

    Line 2 is excluded from the counts, because a build rewrites it.
    """

    def count_lines(condition: str) -> str:
        return (
            f"bigint(size(filter(lines, (line, index) -> index != 1 AND {condition})))"
        )

    marker_position = f"array_position(lines, '{BODY_MARKER}')"
    long_lines = count_lines(f"length(line) > {HEADER_WIDTH}")
    illegal_lines = count_lines(f"line RLIKE '{text.NOT_PRINTABLE_ASCII}'")
    metrics = parse_templates(templates).selectExpr(
        "template_name AS file_name",
        "bigint(size(lines)) AS n_lines",
        f"{long_lines} AS long_lines",
        f"{illegal_lines} AS illegal_lines",
        "usable",
        f"{marker_position} > 0 AND {marker_position} = size(lines) AS ends_with_marker",
    )
    return metrics.selectExpr(
        "*", "usable AND ends_with_marker AND long_lines + illegal_lines = 0 AS passed"
    )


def _section_sql(marker: str) -> str:
    """Return SQL for the ``lines`` after the first ``marker``, up to the next line starting with ``*``."""
    marker_position = f"int(array_position(lines, '{marker}'))"
    remaining_lines = f"IF({marker_position} > 0, slice(lines, {marker_position} + 1, size(lines)), array())"
    section_end_flags = f"array_append(transform({remaining_lines}, line -> startswith(line, '*')), true)"
    return f"slice({remaining_lines}, 1, int(array_position({section_end_flags}, true)) - 1)"


def _with_coordinates(templates: DataFrame) -> DataFrame:
    """Add the ``site`` section and the coordinates from its sixth line, stored as offsets from 90S, 180W."""
    coordinates_expr = f"transform(slice({text.tokens('get(site, 5)')}, 1, 3), t -> {text.number('t')})"
    with_site_section = with_columns_no_pushdown(
        parse_templates(templates), site=_section_sql(SITE_MARKER)
    )
    with_position = with_columns_no_pushdown(
        with_site_section, found=f"array_compact({coordinates_expr})"
    ).selectExpr("*", "IF(size(found) = 3, found, NULL) AS position")
    return with_position.selectExpr(
        "*",
        "position[0] - 90 AS latitude",
        "position[1] - 180 AS longitude",
        "position[2] AS altitude",
    )


def extract_site_coordinates(templates: DataFrame) -> StagedTable:
    """Return template_name, latitude and longitude for each template that has coordinates."""
    sites = _with_coordinates(templates).where("position IS NOT NULL")
    return stage_table(sites.select("template_name", "latitude", "longitude"))


def join_site_coordinates(
    df: DataFrame, sites: StagedTable, salt_by: str = "ts"
) -> DataFrame:
    """Add latitude and longitude from :func:`extract_site_coordinates`, dropping stations without them."""
    keyed_df = df.selectExpr("*", f"{TEMPLATE_NAME} AS template_name")
    return skew_aware_join(keyed_df, sites, ["template_name"], salt_by=[salt_by]).drop(
        "template_name"
    )


def station_sites(templates: DataFrame) -> DataFrame:
    """Return each station's number, coordinates and highest horizon point."""
    tokens = text.tokens("array_join(slice(site, 8, size(site)), ' ')")
    # Negate the azimuth so that array_max picks the highest elevation, breaking ties by lowest azimuth.
    pairs = """transform(angles, (azimuth, index) ->
                   IF(index % 2 = 0, struct(get(angles, index + 1) AS elevation, -azimuth AS turn), NULL))"""
    horizon = f"filter({pairs}, pair -> pair.elevation IS NOT NULL AND pair.turn BETWEEN -360 AND 0)"
    return (
        _with_coordinates(
            templates.where(text.matches("file_name", r"header_[a-z]{3}\.txt"))
        )
        .selectExpr(
            "*", f"transform({tokens}, t -> {text.integer('t', 'DOUBLE')}) AS angles"
        )
        .selectExpr("*", f"{horizon} AS horizon")
        .selectExpr(
            "upper(substr(template_name, 8, 3)) AS station",
            "try_cast(station_number AS BIGINT) AS station_number",
            "latitude",
            "longitude",
            "altitude",
            "size(horizon) AS horizon_points",
            "try_cast(array_max(horizon).elevation AS INT) AS max_elevation",
            "int(-array_max(horizon).turn) AS max_azimuth",
        )
    )
