"""Common table expressions and helpers shared by the DuckDB reference SQL modules.

The SQL favours simplicity over performance, using whole-file windows, full grids and all-pairs joins.
"""

from __future__ import annotations

from collections.abc import Iterable

from sunledger.layout import (
    DECIMAL_MEASURES,
    MEASURES,
    SOLAR_MEASURES,
    WEATHER_MEASURES,
)


def format_each(
    names: Iterable[str], template: str = "{0}", separator: str = ", "
) -> str:
    """Substitute each name into ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("{0}", name) for name in names)


def strip(text: str, extra_chars: str = "") -> str:
    return f"regexp_replace({text}, '^[[:space:]{extra_chars}]+|[[:space:]{extra_chars}]+$', '', 'g')"


def token(text: str, position: int) -> str:
    return f"regexp_extract_all({text}, '[^[:space:]]+')[{position}]"


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS HUGEINT) END"


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def time(text: str, separators: str = " ") -> str:
    pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[{separators}]([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}"
    is_timestamp = f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {is_timestamp} THEN TRY_CAST({text} AS TIMESTAMP) END"


def printed(value: str, is_decimal: bool) -> str:
    if is_decimal:
        return f"CASE WHEN NOT isnan({value}) THEN printf('%.1f', {value}) ELSE '-99.9' END"
    integer_text = f"regexp_replace(printf('%.0f', {value}), '^-0$', '0')"
    return f"CASE WHEN isfinite({value}) THEN {integer_text} ELSE '-999' END"


def grid(months_table: str) -> str:
    """Build the ``grid`` CTE, which expands each row of ``months_table`` to one row per minute ``ts`` of its month."""
    month_start = "make_timestamp(file_year, file_month, 1, 0, 0, 0)"
    return f"""grid AS (
        SELECT *, unnest(range({month_start}, {month_start} + INTERVAL 1 MONTH, INTERVAL 1 MINUTE)) AS ts
        FROM {months_table})"""


MONTH_KEY_COLUMNS = "station, file_year, file_month"
NAN_TO_NULL = "CASE WHEN NOT isnan({0}) THEN {0} END"
ARCHIVE_FILE_NAME = (
    "printf('%s%02d%02d.dat', lower(station), file_month, file_year % 100)"
)
MINUTES_IN_MONTH = "1440 * day(last_day(make_date(file_year, file_month, 1)))"
MINUTE_OF_DAY = "(hour(ts) * 60 + minute(ts))"
IS_WHOLE_MINUTE = "ts = date_trunc('minute', ts)"
IS_IN_MONTH = "date_trunc('month', ts) = make_date(file_year, file_month, 1)"
IS_ON_GRID = f"{IS_WHOLE_MINUTE} AND {IS_IN_MONTH}"

_FORMATTED_MEASURES = [
    printed(measure, measure in DECIMAL_MEASURES) for measure in MEASURES
]
FIRST_LINE = f"printf('%3d%5d%7s%6s%5s%5s%7s%6s%5s%5s', day(ts), {MINUTE_OF_DAY}, {format_each(_FORMATTED_MEASURES[:8])})"
SECOND_LINE = f"printf('         %6s%6s%5s%5s%7s%6s%5s%5s%9s%6s%5s', {format_each(_FORMATTED_MEASURES[8:])})"


def record_lines_sql(
    minutes_table: str, passthrough_columns: str = "station, ts"
) -> str:
    """Build a query that formats each row of ``minutes_table`` as two fixed-width record lines."""
    return f"""
        SELECT {passthrough_columns}, record_line,
               2 * date_diff('minute', date_trunc('month', ts), ts) + record_line AS body_line_no,
               CASE record_line WHEN 1 THEN {FIRST_LINE} ELSE {SECOND_LINE} END AS line
        FROM {minutes_table}, (VALUES (1), (2)) AS parts(record_line)"""


VIOLATES_RULE = """NOT isnan(value) AND (NOT isnan(lower_limit) AND value < lower_limit
                                    OR NOT isnan(upper_limit) AND value > upper_limit)"""

# readings: union of the solar and weather tables. kept: deduplicated rows on the minute grid.
# kept_values: kept, unpivoted to one row per value. good: finite values that pass the quality rules.
# Deduplication keeps the first row using min(), because DuckDB's row_number() optimization drops
# the sign of -0.0.
READINGS_CTES = f"""
readings AS (
    SELECT 'SD' AS feed, * FROM solar_readings
    UNION ALL BY NAME SELECT 'MD' AS feed, * FROM weather_readings),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY feed, station, ts) AS n_copies FROM readings WHERE {IS_ON_GRID}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY feed, station, ts)),
kept_solar AS (SELECT * EXCLUDE ({format_each(WEATHER_MEASURES)}) FROM kept WHERE feed = 'SD'),
kept_weather AS (SELECT * EXCLUDE ({format_each(SOLAR_MEASURES)}) FROM kept WHERE feed = 'MD'),
measured AS (
    SELECT station, ts, {format_each(MEASURES)} FROM kept_solar FULL JOIN kept_weather USING (station, ts)),
kept_values AS (FROM kept UNPIVOT (value FOR measure IN ({format_each(MEASURES)}))),
good AS (
    SELECT * FROM kept_values v
    WHERE isfinite(value)
      AND NOT EXISTS (FROM quality_rules r WHERE r.measure = v.measure AND {VIOLATES_RULE})),
good_minutes AS (
    SELECT station, ts, {format_each(MEASURES, "max(value) FILTER (measure = '{0}') AS {0}")}
    FROM good GROUP BY station, ts)"""

IS_VALID_JOB = """regexp_full_match(station, '[A-Z]{3}')
            AND file_year BETWEEN 1000 AND 9999 AND file_month BETWEEN 1 AND 12"""

JOB_CTES = f"""
jobs AS (
    SELECT {MONTH_KEY_COLUMNS}, {ARCHIVE_FILE_NAME} AS file_name,
           max(request_id) AS last_request_id, max(requested_at) AS last_requested_at
    FROM archive_requests WHERE {IS_VALID_JOB} GROUP BY {MONTH_KEY_COLUMNS})"""

HAS_TEMPLATE = "template_name = 'header_' || lower(station) || '.txt'"

TEMPLATE_CTES = rf"""
template_texts AS (
    SELECT file_name AS template_name,
           string_split(regexp_replace(template_text, '\r\n?', chr(10), 'g'), chr(10)) AS parts
    FROM header_templates),
templates AS (
    SELECT template_name, CASE WHEN parts[-1] = '' THEN array_pop_back(parts) ELSE parts END AS lines,
           {integer(token("parts[2]", 1))} AS station_number,
           {integer(token("parts[2]", 4))} AS version,
           station_number IS NOT NULL AND version IS NOT NULL AS usable
    FROM template_texts),
template_lines AS (
    SELECT template_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM templates),
site_lines AS (
    SELECT template_name, line_no - marker_no AS place, line
    FROM (SELECT *, min(line_no) FILTER (line = '*U0004') OVER (PARTITION BY template_name) AS marker_no,
                 max(line_no) FILTER (line LIKE '*%')
                     OVER (PARTITION BY template_name ORDER BY line_no) AS star_no
          FROM template_lines)
    WHERE star_no = marker_no),
sites AS (
    FROM (SELECT template_name, {number(token("line", 1))} - 90 AS latitude,
                 {number(token("line", 2))} - 180 AS longitude, {number(token("line", 3))} AS altitude
          FROM site_lines WHERE place = 6)
    WHERE latitude + longitude + altitude IS NOT NULL)"""

HEADER_STAMP = "printf('%3s%3d%5d%3s', station_number::VARCHAR, file_month, file_year, version::VARCHAR)"


def feed_path_sql(feed: str) -> str:
    folder = f"""CASE {feed} WHEN 'SD' THEN 'Solarimetricos' WHEN 'MD' THEN 'Meteorologicos'
                             WHEN 'WD' THEN 'Anemometricos' END"""
    return f"""printf('%s/%s/%04d/%s_%04d_%02d_%s_formatado.csv',
                      station, {folder}, file_year, station, file_year, file_month, {feed})"""


def _split_csv_fields_sql(line: str) -> str:
    quoted_pattern = '"((?:[^"]|"")*)"?'
    raw_fields = f"""CASE separator WHEN ';' THEN regexp_extract_all(';' || {line}, ';((?:{quoted_pattern})?[^;]*)', 1)
                                 ELSE regexp_extract_all(',' || {line}, ',((?:{quoted_pattern})?[^,]*)', 1) END"""
    return f"""list_transform({raw_fields}, lambda f:
        replace(regexp_extract(f, '^{quoted_pattern}', 1), '""', '"') || regexp_replace(f, '^{quoted_pattern}', ''))"""


def _parse_csv_number_sql(column: str) -> str:
    text = strip(f"{column}_text")
    if column not in DECIMAL_MEASURES:
        return number(text)
    return f"CASE WHEN {text} IN ('inf', '-inf') THEN TRY_CAST({text} AS DOUBLE) ELSE {number(text)} END"


CSV_NUMERIC_COLUMNS = (*MEASURES, "ws_avg", "wd_avg", "rain")

# CSV field values that are treated as null.
_NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NaN', 'nan', '-NaN', '-nan',
               'null', 'NULL', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_FIELD_BY_NAME = "fields[list_position(names, '{0}')]"

# feed_files: one row per feed file. feed_rows: parsed, typed data lines. delivered: rows from readable
# files. delivered_kept: delivered rows on the minute grid, deduplicated by keeping the first occurrence.
FEED_CTES = rf"""
feed_names AS (
    SELECT file_path, min(line_no) AS header_no, {strip("arg_min(line, line_no)")} AS header,
           file_path[1:3] AS station, TRY_CAST(file_path[-24:-21] AS INTEGER) AS file_year,
           TRY_CAST(file_path[-19:-18] AS INTEGER) AS file_month, file_path[-16:-15] AS feed
    FROM feed_lines GROUP BY file_path),
feed_files AS (
    SELECT *, {_split_csv_fields_sql("header")} AS names
    FROM (SELECT *, CASE WHEN contains(header, ';') THEN ';' ELSE ',' END AS separator FROM feed_names)
    WHERE regexp_full_match(station, '[A-Z]{{3}}') AND file_month BETWEEN 1 AND 12
      AND file_path = {feed_path_sql("feed")}),
later_lines AS (
    SELECT *, starts_with({strip("line")}, station) AS is_data
    FROM feed_lines JOIN feed_files USING (file_path) WHERE line_no > header_no),
feed_texts AS MATERIALIZED (
    SELECT file_path, feed, {MONTH_KEY_COLUMNS}, line_no, len(fields) > len(names) AS has_extra,
           {format_each(("timestamp", *CSV_NUMERIC_COLUMNS, "acronym", "day", "note"),
                 f"CASE WHEN {_FIELD_BY_NAME} NOT IN {_NULL_TOKENS} THEN {_FIELD_BY_NAME} END AS {{0}}_text")}
    FROM (SELECT *, {_split_csv_fields_sql(r"regexp_replace(line, '\r$', '')")} AS fields
          FROM later_lines WHERE is_data)),
feed_rows AS MATERIALIZED (
    SELECT *, has_extra OR (timestamp_text IS NOT NULL AND ts IS NULL)
              OR {format_each(MEASURES, "({0}_text IS NOT NULL AND {0} IS NULL)", " OR ")} AS is_bad
    FROM (SELECT *, {time(strip("timestamp_text"), " T")} AS ts,
                 {format_each(f"{_parse_csv_number_sql(column)} AS {column}" for column in CSV_NUMERIC_COLUMNS)}
          FROM feed_texts)),
readable AS (
    FROM feed_files
    WHERE list_contains(names, 'timestamp')
      AND file_path NOT IN (SELECT file_path FROM feed_rows WHERE is_bad)),
delivered AS (FROM feed_rows SEMI JOIN readable USING (file_path)),
delivered_kept AS (
    FROM delivered WHERE {IS_ON_GRID}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_path, ts)),
file_pairs AS (
    SELECT {MONTH_KEY_COLUMNS}, sd.names AS sd_names, md.names AS md_names
    FROM readable sd JOIN readable md USING ({MONTH_KEY_COLUMNS}) WHERE sd.feed = 'SD' AND md.feed = 'MD'),
paired_minutes AS (
    SELECT p.station, ts, sd.acronym_text AS acronym_sd, sd.day_text AS day_sd,
           {format_each((*MEASURES, "rain"),
                 "CASE WHEN list_contains(sd_names, '{0}') THEN sd.{0} ELSE md.{0} END AS {0}")}
    FROM (FROM delivered_kept WHERE feed = 'SD') sd
    FULL JOIN (FROM delivered_kept WHERE feed = 'MD') md USING ({MONTH_KEY_COLUMNS}, ts)
    JOIN file_pairs p USING ({MONTH_KEY_COLUMNS}))"""


_MERGED_COLUMN_NAME = "CASE WHEN feed = 'SD' AND name IN ('acronym', 'year', 'day', 'min') THEN name || '_sd' ELSE name END"

# header_names: one row per header column. feed_cells: one row per data line and column, null if missing.
# further_names and further_cells: the extra columns (neither timestamp nor measure) and their non-null
# values, using the column names of the merged month.
# added_cells: the extra values included in the merge for months where both feed files are readable.
FEED_CELL_CTES = rf"""{FEED_CTES},
header_names AS (
    SELECT file_path, feed, {MONTH_KEY_COLUMNS}, header_no, generate_subscripts(names, 1) AS place, unnest(names) AS name
    FROM feed_files),
feed_cells AS (
    SELECT file_path, line_no, place, name, CASE WHEN fields[place] NOT IN {_NULL_TOKENS} THEN fields[place] END AS field
    FROM (SELECT file_path, line_no, {_split_csv_fields_sql(r"regexp_replace(line, '\r$', '')")} AS fields
          FROM later_lines WHERE is_data)
    JOIN header_names USING (file_path)),
further_names AS (
    SELECT file_path, feed, {MONTH_KEY_COLUMNS}, {_MERGED_COLUMN_NAME} AS column_name, min(place) AS place FROM header_names
    WHERE name NOT IN ('', 'timestamp', {format_each(MEASURES, "'{0}'")}) GROUP BY ALL),
further_cells AS (FROM feed_cells JOIN further_names USING (file_path, place) WHERE field IS NOT NULL),
added_cells AS (
    FROM further_cells c SEMI JOIN file_pairs USING ({MONTH_KEY_COLUMNS})
    WHERE feed = 'SD' OR feed = 'MD' AND column_name NOT IN ('acronym', 'year', 'day', 'min') AND NOT EXISTS (
        FROM further_names n WHERE n.feed = 'SD' AND n.column_name = c.column_name
         AND n.station = c.station AND n.file_year = c.file_year AND n.file_month = c.file_month))"""
