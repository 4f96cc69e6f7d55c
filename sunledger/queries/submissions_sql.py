"""DuckDB SQL equivalents of the queries in :mod:`sunledger.queries.submissions`."""

from __future__ import annotations

from sunledger.layout import (
    DECIMAL_MEASURES,
    FIRST_LINE,
    MEASURE_FIELDS,
    SECOND_LINE,
    SOLAR_MEASURES,
    RecordLine,
)
from sunledger.queries import shared_sql as sql
from sunledger.queries.archives_sql import file_digests_sql
from sunledger.queries.shared_sql import (
    MONTH_KEY_COLUMNS,
    READINGS_CTES,
    TEMPLATE_CTES,
    format_each,
)


def _first_invalid_position_sql(layout: RecordLine) -> str:
    when_clauses = (
        f"""WHEN length(line) < {field.start + field.width - 1} OR NOT regexp_full_match(
                substr(line, {field.start}, {field.width}),
                ' *-?[0-9]+{"[.][0-9]" if field.decimal else ""}') THEN {field.start}"""
        for field in layout.fields
    )
    return f"CASE WHEN NOT starts_with(line, '{' ' * layout.indent}') THEN 1 {' '.join(when_clauses)} END"


def build_validation_ctes(lines_table: str) -> str:
    """Build the ``numbered``, ``assessed``, ``violations`` and ``verdicts`` CTEs over a table of archive lines."""
    return f"""
    numbered AS (
        SELECT *, min(place) FILTER (line = '*U0100') OVER (PARTITION BY file_name) AS marker,
               count(*) OVER (PARTITION BY file_name) AS n_lines
        FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
              FROM {lines_table})),
    assessed AS (
        SELECT *, CASE WHEN place > marker THEN 2 - (place - marker) % 2 ELSE 0 END AS kind,
               CASE kind WHEN 0 THEN length(line) > 80 WHEN 1 THEN length(line) != 54
                         ELSE length(line) != 74 END AS wrong_length,
               CASE kind WHEN 1 THEN {_first_invalid_position_sql(FIRST_LINE)} WHEN 2 THEN {_first_invalid_position_sql(SECOND_LINE)} END AS misfit
        FROM numbered),
    violations AS (
        SELECT file_name, line_no, 'length' AS check_name, length(line) AS detail
        FROM assessed WHERE wrong_length
        UNION ALL
        SELECT file_name, line_no, 'character', length(regexp_extract(line, '^[ -~]*')) + 1
        FROM assessed WHERE NOT regexp_full_match(line, '[ -~]*')
        UNION ALL
        SELECT file_name, line_no, 'format', coalesce(misfit, 0)
        FROM assessed WHERE misfit IS NOT NULL OR (place = n_lines AND (marker IS NULL OR kind = 1))),
    verdicts AS (
        SELECT file_name, n_lines,
               count(*) FILTER (check_name = 'length') AS length_errors,
               count(*) FILTER (check_name = 'character') AS character_errors,
               count(*) FILTER (check_name = 'format') AS format_errors,
               count(check_name) = 0 AS passed
        FROM (SELECT DISTINCT file_name, n_lines FROM numbered) LEFT JOIN violations USING (file_name)
        GROUP BY file_name, n_lines)"""


_PARSED_MEASURES = (
    f"""nullif(TRY_CAST(
            substr({"a" if field in FIRST_LINE.fields else "b"}.line, {field.start}, {field.width})
            AS {"DOUBLE" if field.decimal else "BIGINT"}), {field.missing_code}) AS {field.name}"""
    for field in MEASURE_FIELDS
)

_SUBMISSION_CTES = f"""
{build_validation_ctes("submitted_lines")},
header_months AS (
    SELECT file_name, TRY(make_date(y::INTEGER, m::INTEGER, 1)) AS header_month
    FROM (SELECT file_name, {sql.integer(sql.token("line", 2))} AS m, {sql.integer(sql.token("line", 3))} AS y
          FROM numbered WHERE place = 2)
    WHERE m BETWEEN 1 AND 12 AND y BETWEEN 1000 AND 9999),
sound AS (FROM assessed WHERE kind > 0 AND misfit IS NULL AND NOT wrong_length),
records AS (
    SELECT a.file_name, a.line_no,
           TRY_CAST(a.line[1:3] AS INTEGER) AS d, TRY_CAST(a.line[4:8] AS INTEGER) AS m,
           CASE WHEN d BETWEEN 1 AND day(last_day(header_month)) AND m BETWEEN 0 AND 1439
                THEN header_month + to_days(d - 1) + to_minutes(m) END AS ts,
           {format_each(_PARSED_MEASURES)}
    FROM sound a JOIN sound b ON a.file_name = b.file_name AND a.place + 1 = b.place
    LEFT JOIN header_months h ON h.file_name = a.file_name WHERE a.kind = 1)"""

CHECK_ARCHIVES = f"WITH {_SUBMISSION_CTES} FROM verdicts"

ARCHIVE_LINE_VIOLATIONS = f"WITH {_SUBMISSION_CTES} FROM violations"

PACKAGED_TEXTS = f"""
WITH {_SUBMISSION_CTES}
SELECT file_name || '.gz' AS gz_name, n_lines, n_bytes, sha256
FROM ({file_digests_sql("FROM submitted_lines")}) SEMI JOIN (FROM verdicts WHERE passed) USING (file_name)
WHERE regexp_full_match(file_name, '[a-z]{{3}}[0-9]{{4}}[.]dat')"""

PARSE_ARCHIVES = f"WITH {_SUBMISSION_CTES} SELECT * EXCLUDE (d, m) FROM records"

AUDIT_ARCHIVE_MINUTES = f"""
WITH {_SUBMISSION_CTES},
linked AS (
    SELECT file_name, line_no, ts,
           lag(ts) OVER (PARTITION BY file_name, ts IS NULL ORDER BY line_no) AS previous,
           row_number() OVER (PARTITION BY file_name, ts ORDER BY line_no) AS copy_no
    FROM records)
SELECT file_name, file_name[4:7] = strftime(header_month, '%m%y') AS name_matches,
       1440 * day(last_day(header_month)) AS expected_minutes,
       count(DISTINCT ts) AS present_minutes, expected_minutes - present_minutes AS absent_minutes,
       count(ts) FILTER (copy_no > 1) AS repeated, count(*) FILTER (ts < previous) AS backward,
       count(line_no) - count(ts) AS impossible
FROM header_months LEFT JOIN linked USING (file_name) GROUP BY file_name, header_month"""

_FORMATTED_VALUE = f"""CASE WHEN measure IN {DECIMAL_MEASURES} THEN {sql.printed("value", True)}
                    ELSE {sql.printed("value", False)} END"""

RECONCILE_ARCHIVES = f"""
WITH {_SUBMISSION_CTES}, {READINGS_CTES},
matches AS (
    SELECT DISTINCT {MONTH_KEY_COLUMNS}, file_name FROM solar_readings JOIN header_months
    ON file_name = {sql.ARCHIVE_FILE_NAME} AND header_month = make_date(file_year, file_month, 1)),
sent AS (
    FROM (SELECT file_name, ts, {format_each(SOLAR_MEASURES, "{0}::DOUBLE AS {0}")} FROM records WHERE ts IS NOT NULL
          QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, ts))
    UNPIVOT (a FOR measure IN ({format_each(SOLAR_MEASURES)}))),
stored AS (
    SELECT file_name, ts, measure, ({_FORMATTED_VALUE})::DOUBLE AS b
    FROM kept_values JOIN matches USING ({MONTH_KEY_COLUMNS}) WHERE isfinite(value))
SELECT file_name, measure, count(*) FILTER (a = b) AS n_equal, count(*) FILTER (a != b) AS n_different,
       count(a) FILTER (b IS NULL) AS n_only_archive, count(b) FILTER (a IS NULL) AS n_only_stored
FROM (SELECT file_name, unnest({list(SOLAR_MEASURES)}) AS measure FROM matches)
LEFT JOIN (FROM sent FULL JOIN stored USING (file_name, ts, measure)) USING (file_name, measure)
GROUP BY file_name, measure"""

UNSAFE_ARCHIVE_VALUES = f"""
WITH {READINGS_CTES},
fields(measure, width, code) AS (
    VALUES {format_each(str((field.name, field.width, field.missing_code)) for field in MEASURE_FIELDS)})
SELECT station, ts, measure, value AS reading, {_FORMATTED_VALUE} AS printed,
       CASE WHEN length(printed) > width THEN 'too_wide'
            WHEN printed = code THEN 'looks_missing' END AS problem
FROM kept_values JOIN fields USING (measure) WHERE isfinite(value) AND problem IS NOT NULL"""

SUBMISSION_BACKLOG = f"""
WITH {READINGS_CTES}, {TEMPLATE_CTES},
months AS (
    SELECT {MONTH_KEY_COLUMNS}, {sql.ARCHIVE_FILE_NAME} AS file_name, count(*) FILTER (feed = 'SD') AS solar_rows,
           count(*) FILTER (feed = 'MD') AS weather_rows
    FROM readings GROUP BY {MONTH_KEY_COLUMNS})
SELECT months.*, last_requested_at, CASE
    WHEN file_name IN (SELECT file_name FROM submitted_lines) THEN 'submitted'
    WHEN least(solar_rows, weather_rows) = 0 THEN 'missing_feed'
    WHEN usable IS NOT TRUE THEN 'no_template'
    WHEN last_requested_at IS NULL THEN 'not_requested' ELSE 'requested' END AS status
FROM months LEFT JOIN templates ON {sql.HAS_TEMPLATE}
LEFT JOIN (SELECT {MONTH_KEY_COLUMNS}, max(requested_at) AS last_requested_at FROM archive_requests GROUP BY ALL)
USING ({MONTH_KEY_COLUMNS})"""

CHECK_TEMPLATES = f"""
WITH {TEMPLATE_CTES}
SELECT template_name AS file_name, count(line) AS n_lines,
       count(*) FILTER (line_no != 2 AND length(line) > 80) AS long_lines,
       count(*) FILTER (line_no != 2 AND NOT regexp_full_match(line, '[ -~]*')) AS illegal_lines,
       usable, coalesce(min(line_no) FILTER (line = '*U0100') = count(line), false) AS ends_with_marker,
       usable AND ends_with_marker AND long_lines = 0 AND illegal_lines = 0 AS passed
FROM templates LEFT JOIN template_lines USING (template_name) GROUP BY template_name, usable"""

STATION_SITES = f"""
WITH {TEMPLATE_CTES},
angles AS (
    SELECT template_name, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM (SELECT template_name,
                 regexp_extract_all(string_agg(line, ' ' ORDER BY place), '[^[:space:]]+') AS tokens
          FROM site_lines WHERE place >= 8 GROUP BY template_name)),
points AS (
    SELECT a.template_name, {sql.integer("a.token")} AS azimuth, {sql.integer("e.token")} AS elevation
    FROM angles a JOIN angles e ON a.template_name = e.template_name AND e.place = a.place + 1
    WHERE a.place % 2 = 1 AND azimuth BETWEEN 0 AND 360 AND elevation IS NOT NULL)
SELECT upper(template_name[8:10]) AS station, TRY_CAST(station_number AS BIGINT) AS station_number,
       latitude, longitude, altitude, count(azimuth) AS horizon_points,
       max(elevation)::INTEGER AS max_elevation,
       first(azimuth ORDER BY elevation DESC, azimuth)::INTEGER AS max_azimuth
FROM templates LEFT JOIN sites USING (template_name) LEFT JOIN points USING (template_name)
WHERE regexp_full_match(template_name, 'header_[a-z]{{3}}[.]txt') GROUP BY ALL"""

INSTRUMENT_HISTORY = f"""
WITH {_SUBMISSION_CTES},
opened AS (
    SELECT *, max(place) FILTER (line LIKE '*%') OVER (PARTITION BY file_name ORDER BY place) AS star,
           min(place) FILTER (line = '*U0008') OVER (PARTITION BY file_name) AS instruments_at,
           min(place) FILTER (line = '*U0009') OVER (PARTITION BY file_name) AS assignments_at
    FROM assessed WHERE kind = 0),
instruments AS (
    SELECT a.file_name, {sql.integer(sql.strip("a.line[76:80]"))}::INTEGER AS instrument_number,
           trim(a.line[48:65], ' ') AS serial, {sql.number(sql.token("b.line", 4))} AS sensitivity
    FROM opened a
    LEFT JOIN opened b ON a.file_name = b.file_name AND b.place = a.place + 4 AND a.star = b.star
    WHERE a.star = a.instruments_at AND (a.place - a.star) % 10 = 2
    QUALIFY row_number() OVER (PARTITION BY a.file_name, instrument_number ORDER BY a.place) = 1),
assigned AS (
    SELECT file_name, {sql.integer(sql.token("line", 4))}::INTEGER AS quantity,
           {sql.integer(sql.token("line", 5))}::INTEGER AS instrument_number
    FROM opened WHERE star = assignments_at AND quantity + instrument_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, quantity ORDER BY place) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY station, quantity ORDER BY header_month, file_name) AS n,
           n - row_number() OVER (PARTITION BY station, quantity, instrument_number, serial, sensitivity
                                  ORDER BY header_month, file_name) AS island
    FROM (SELECT *, upper(file_name[1:3]) AS station
          FROM assigned JOIN header_months USING (file_name)
          LEFT JOIN instruments USING (file_name, instrument_number)))
SELECT station, quantity, row_number() OVER (PARTITION BY station, quantity ORDER BY min(n)) AS period_no,
       instrument_number, serial, sensitivity, min(header_month) AS first_month,
       max(header_month) AS last_month, count(*) AS n_files
FROM islands GROUP BY station, quantity, instrument_number, serial, sensitivity, island"""
