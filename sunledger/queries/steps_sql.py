"""DuckDB SQL equivalents of the queries in :mod:`sunledger.queries.steps`."""

from __future__ import annotations

from sunledger.layout import DECIMAL_MEASURES, MEASURES, SOLAR_MEASURES
from sunledger.queries import archives_sql, feeds_sql, loggers_sql, submissions_sql
from sunledger.queries import shared_sql as sql
from sunledger.queries.archives_sql import (
    STORED_READINGS_CTES,
    CSV_TREE_CTES,
    STORED_ARCHIVE_DIGESTS,
)
from sunledger.queries.loggers_sql import LOGGER_CTES
from sunledger.queries.shared_sql import (
    FEED_CTES,
    JOB_CTES,
    MONTH_KEY_COLUMNS,
    READINGS_CTES,
    TEMPLATE_CTES,
    format_each,
)

_INTEGER_MEASURES = [measure for measure in MEASURES if measure not in DECIMAL_MEASURES]
_ROUND_TO_INT = "TRY_CAST(printf('%.0f', {0}) AS BIGINT)"
_CONFLICTING_COLUMNS = ("acronym_sd", "year_sd", "day_sd", "min_sd")
_SERIALIZED_FIELDS = (
    "string_agg(column_name || '=' || field, chr(10) ORDER BY column_name)"
)
_STORED_MONTHS = f"(SELECT DISTINCT {MONTH_KEY_COLUMNS} FROM readings)"
_REQUESTED_GRID = f"{JOB_CTES}, {sql.grid('jobs')}"


def _check_failures_sql(check_name: str, detail_alias: str) -> str:
    return f"""SELECT file_name, line_no, detail AS {detail_alias}
               FROM ({submissions_sql.ARCHIVE_LINE_VIOLATIONS}) WHERE check_name = '{check_name}'"""


CATALOG_RAW_FILES = f"{LOGGER_CTES} FROM raw"

STATION_FROM_PATH = f"{LOGGER_CTES} SELECT file_id, station, status FROM raw"

STATION_FROM_PATH_LENIENT = f"""
SELECT file_id, lenient_station AS station FROM ({loggers_sql.COMPARE_STATION_RULES})"""

CLASSIFY_FEED = f"{LOGGER_CTES} SELECT file_id, feed FROM raw"

FLAG_HEADERLESS = f"""
{LOGGER_CTES}
SELECT file_id, header_no, header_no IS NULL AS is_headerless FROM raw LEFT JOIN headers USING (file_id)"""

NORMALIZE_RAW = f"{LOGGER_CTES} SELECT * EXCLUDE (n_garbled, ragged) FROM placed"

SPLIT_VALID_INVALID = f"""
{LOGGER_CTES}
SELECT file_id, line_no, count(fault) = 0 AS is_valid, string_agg(fault, ',' ORDER BY rank) AS reason
FROM placed LEFT JOIN faults USING (file_id, line_no) GROUP BY ALL"""

WRITE_MONTHLY_FEEDS = f"""
SELECT file_path, max(line_no) AS n_lines FROM ({feeds_sql.EXPORT_MONTHLY_FEEDS}) GROUP BY ALL"""

CONSOLIDATE_PARQUET = f"""
WITH {FEED_CTES}
SELECT feed, station, file_year, count(*) AS n_rows, count(*) FILTER (is_bad) AS n_bad,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM feed_rows GROUP BY ALL"""

SOURCE_PATHS = f"""
WITH {JOB_CTES}
SELECT {MONTH_KEY_COLUMNS}, {sql.feed_path_sql("'SD'")} AS sd_path, {sql.feed_path_sql("'MD'")} AS md_path FROM jobs"""

SCAN_LINES = f"""
WITH {FEED_CTES}
SELECT file_path, line_no, line, line_no = header_no AS is_header
FROM feed_lines JOIN feed_files USING (file_path)"""

FILTER_STATION_PREFIX = (
    f"WITH {FEED_CTES} SELECT file_path, line_no, line FROM later_lines WHERE is_data"
)

SCAN_STATION_CSV = f"""
WITH {sql.FEED_CELL_CTES}
SELECT file_path, line_no, ts, {format_each(sql.CSV_NUMERIC_COLUMNS)}, coalesce(spelled, '') AS further_fields
FROM feed_rows
LEFT JOIN (SELECT file_path, line_no, {_SERIALIZED_FIELDS} AS spelled FROM further_cells GROUP BY ALL)
USING (file_path, line_no)"""

PARSE_TIMESTAMP = f"""
WITH {FEED_CTES} SELECT file_path, line_no, ts, ({sql.IS_ON_GRID}) IS TRUE AS on_grid FROM feed_rows"""

SCAN_HEADER_TEMPLATES = f"""
WITH {TEMPLATE_CTES} SELECT template_name AS file_name, line_no, line FROM template_lines"""

MONTH_BOUNDS = f"""
WITH {READINGS_CTES}, {sql.grid(_STORED_MONTHS)}
SELECT {MONTH_KEY_COLUMNS}, min(ts) AS first_minute, max(ts) AS last_minute FROM grid GROUP BY ALL"""

MONTH_MINUTE_GRID = f"WITH {_REQUESTED_GRID} SELECT station, ts FROM grid"

CALENDAR_FIELDS = f"""
WITH {_REQUESTED_GRID}
SELECT station, ts, year(ts) AS grid_year, dayofyear(ts) AS day_of_year, {sql.MINUTE_OF_DAY} AS minute_of_day
FROM grid"""

DEDUP_KEEP_FIRST = f"""
WITH {READINGS_CTES}
SELECT feed, {MONTH_KEY_COLUMNS}, ts, line_no, {format_each(MEASURES)}, count(*) OVER copies AS n_copies
FROM readings WINDOW copies AS (PARTITION BY feed, {MONTH_KEY_COLUMNS}, ts) QUALIFY line_no = min(line_no) OVER copies"""

PROJECT_NEW_COLUMNS = f"""
WITH {sql.FEED_CELL_CTES}
SELECT {MONTH_KEY_COLUMNS}, line_no, ts, {format_each(MEASURES, "CASE WHEN NOT list_contains(sd_names, '{0}') THEN {0} END AS {0}")},
       coalesce(spelled, '') AS further_fields
FROM delivered JOIN file_pairs USING ({MONTH_KEY_COLUMNS})
LEFT JOIN (SELECT file_path, line_no, {_SERIALIZED_FIELDS} AS spelled FROM added_cells GROUP BY ALL)
USING (file_path, line_no)
WHERE feed = 'MD'"""

JOIN_GRID_SOLAR = f"""
WITH {READINGS_CTES}, {_REQUESTED_GRID}
SELECT station, ts, {format_each(SOLAR_MEASURES)} FROM grid LEFT JOIN kept_solar USING (station, ts)"""

JOIN_METEO = f"""
WITH {READINGS_CTES}, {_REQUESTED_GRID}
SELECT station, ts, {format_each(MEASURES)} FROM grid LEFT JOIN measured USING (station, ts)"""

ALIGN_MONTH = f"""
WITH {sql.FEED_CELL_CTES}, {sql.grid(f"(SELECT {MONTH_KEY_COLUMNS} FROM file_pairs)")},
further AS (
    SELECT station, ts, {format_each(_CONFLICTING_COLUMNS, "max(field) FILTER (column_name = '{0}') AS {0}")},
           {_SERIALIZED_FIELDS} FILTER (column_name NOT IN {_CONFLICTING_COLUMNS}) AS spelled
    FROM added_cells JOIN (SELECT file_path, line_no, ts FROM delivered_kept) USING (file_path, line_no)
    GROUP BY ALL)
SELECT station, ts, year(ts) AS grid_year, dayofyear(ts) AS day_of_year, {sql.MINUTE_OF_DAY} AS minute_of_day,
       {format_each(_CONFLICTING_COLUMNS, "further.{0}")}, {format_each(MEASURES)}, coalesce(spelled, '') AS further_fields
FROM grid LEFT JOIN paired_minutes USING (station, ts) LEFT JOIN further USING (station, ts)"""

FILL_FLOAT_SENTINEL = f"""
WITH {READINGS_CTES}
SELECT station, ts, {format_each(DECIMAL_MEASURES, "CASE WHEN NOT isnan({0}) THEN {0} ELSE -99.9 END AS {0}")}
FROM measured"""

ROUND_HALF_EVEN = f"""
WITH {READINGS_CTES} SELECT station, ts, {format_each(_INTEGER_MEASURES, _ROUND_TO_INT + " AS {0}")} FROM measured"""

FILL_INT_SENTINEL = f"""
WITH {READINGS_CTES}
SELECT station, ts, {format_each(_INTEGER_MEASURES, f"coalesce({_ROUND_TO_INT}, -999) AS {{0}}")} FROM measured"""

RECORD_TIME_KEY = f"""
WITH {READINGS_CTES}
SELECT station, ts, day(ts) AS day_of_month, {sql.MINUTE_OF_DAY} AS minute_of_day FROM measured"""

FORMAT_LINE1 = f"WITH {READINGS_CTES} SELECT station, ts, {sql.FIRST_LINE} AS first_line FROM measured"

FORMAT_LINE2 = f"WITH {READINGS_CTES} SELECT station, ts, {sql.SECOND_LINE} AS second_line FROM measured"

EXPLODE_RECORD_LINES = f"WITH {FEED_CTES} {sql.record_lines_sql('paired_minutes')}"

ARCHIVE_NAME = f"WITH {READINGS_CTES} SELECT *, {sql.ARCHIVE_FILE_NAME} AS file_name FROM {_STORED_MONTHS}"

JOIN_STATION_HEADER = f"""
WITH {JOB_CTES}, {TEMPLATE_CTES}
SELECT {MONTH_KEY_COLUMNS}, 'header_' || lower(station) || '.txt' AS template_name,
       CASE WHEN usable IS NULL THEN 'no_template' WHEN NOT usable THEN 'bad_template' END AS template_problem
FROM jobs LEFT JOIN templates ON {sql.HAS_TEMPLATE}"""

STAMP_HEADER = f"""
WITH {READINGS_CTES}, {TEMPLATE_CTES}
SELECT {MONTH_KEY_COLUMNS}, {sql.HEADER_STAMP} AS line FROM {_STORED_MONTHS} JOIN templates ON {sql.HAS_TEMPLATE} AND usable"""

ORDER_ARCHIVE_LINES = (
    f"{STORED_READINGS_CTES} {archives_sql.body_lines_sql('measured')}"
)

CONCAT_HEADER_BODY = f"{STORED_READINGS_CTES} {archives_sql.archives('measured')}"

WRITE_ARCHIVE = STORED_ARCHIVE_DIGESTS

WRITE_ARCHIVE_GZIP = f"SELECT * REPLACE (file_name || '.gz' AS file_name) FROM ({STORED_ARCHIVE_DIGESTS})"

BUILD_ARCHIVE = f"{CSV_TREE_CTES} {archives_sql.file_digests_sql(archives_sql.archives('paired_minutes'))}"

CHECK_LINE_LENGTH = _check_failures_sql("length", "n_characters")

CHECK_CHARACTERS = _check_failures_sql("character", "character_no")

CHECK_LINE_FORMAT = _check_failures_sql("format", "field_start")
