"""DuckDB reference queries for :mod:`sunledger.queries.archives`."""

from __future__ import annotations

from sunledger.layout import (
    DECIMAL_MEASURES,
    MEASURES,
    SOLAR_MEASURES,
    WEATHER_MEASURES,
)
from sunledger.queries import shared_sql as sql
from sunledger.queries.shared_sql import (
    FEED_CTES,
    JOB_CTES,
    MONTH_KEY_COLUMNS,
    READINGS_CTES,
    TEMPLATE_CTES,
    format_each,
)


def built_jobs_ctes(months_table: str) -> str:
    """Return the CTEs ``built`` (jobs in ``months_table`` that produce an archive) and ``grid`` (their minutes)."""
    return f"""
    built AS (
        SELECT jobs.* FROM jobs SEMI JOIN {months_table} USING ({MONTH_KEY_COLUMNS})
        JOIN templates ON {sql.HAS_TEMPLATE} AND usable
        QUALIFY last_request_id = max(last_request_id) OVER (PARTITION BY file_name)),
    {sql.grid("built")}"""


def _headers_sql(jobs_table: str) -> str:
    return f"""
        SELECT {MONTH_KEY_COLUMNS}, line_no, file_name, CASE line_no WHEN 2 THEN {sql.HEADER_STAMP} ELSE line END AS line
        FROM {jobs_table} JOIN templates ON {sql.HAS_TEMPLATE} AND usable
        JOIN template_lines USING (template_name)"""


def body_lines_sql(minutes_table: str) -> str:
    """Return a query for the numbered body lines of the built archives."""
    dense_subquery = f"(FROM grid LEFT JOIN {minutes_table} USING (station, ts))"
    return f"""
        SELECT file_name, n_header + body_line_no AS line_no, line
        FROM ({sql.record_lines_sql(dense_subquery, "file_name")})
        JOIN (SELECT file_name, count(*) AS n_header FROM ({_headers_sql("built")}) GROUP BY 1)
        USING (file_name)"""


def archives(minutes_table: str) -> str:
    """Return a query for all lines of the built archives."""
    return f"SELECT file_name, line_no, line FROM ({_headers_sql('built')}) UNION ALL {body_lines_sql(minutes_table)}"


def file_digests_sql(lines_query: str) -> str:
    """Return a query for the size and digest of each file in ``lines_query``."""
    return f"""
        SELECT file_name, count(*) AS n_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes,
               sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS sha256
        FROM ({lines_query}) GROUP BY file_name"""


CSV_TREE_CTES = f"""
WITH {FEED_CTES}, {JOB_CTES}, {TEMPLATE_CTES},
complete AS (FROM file_pairs WHERE list_has_all(sd_names || md_names, {list(MEASURES)})),
{built_jobs_ctes("complete")}"""

_STORED_MONTHS_CTE = f"stored AS (SELECT {MONTH_KEY_COLUMNS} FROM solar_readings INTERSECT SELECT {MONTH_KEY_COLUMNS} FROM weather_readings)"
STORED_READINGS_CTES = f"WITH {READINGS_CTES}, {JOB_CTES}, {TEMPLATE_CTES}, {_STORED_MONTHS_CTE}, {built_jobs_ctes('stored')}"

BUILD_ARCHIVES = f"{CSV_TREE_CTES} {archives('paired_minutes')}"

STORED_ARCHIVE_DIGESTS = (
    f"{STORED_READINGS_CTES} {file_digests_sql(archives('measured'))}"
)

VALIDATE_REQUESTS = f"""
WITH {FEED_CTES}, {TEMPLATE_CTES},
triples AS (
    SELECT max(request_id) AS last_request_id, {MONTH_KEY_COLUMNS}, count(DISTINCT request_id) AS n_requests,
           CASE WHEN {sql.IS_VALID_JOB} THEN {sql.feed_path_sql("'SD'")} END AS sd_path,
           CASE WHEN {sql.IS_VALID_JOB} THEN {sql.feed_path_sql("'MD'")} END AS md_path,
           CASE WHEN {sql.IS_VALID_JOB} THEN {sql.ARCHIVE_FILE_NAME} END AS file_name
    FROM archive_requests GROUP BY {MONTH_KEY_COLUMNS}),
inputs AS (
    SELECT file_path, names, file_path IN (SELECT file_path FROM feed_rows WHERE is_bad) AS is_bad
    FROM feed_files),
checked AS (
    SELECT triples.*, CASE
        WHEN file_name IS NULL THEN 'bad_arguments'
        WHEN sd.names IS NULL THEN 'missing_sd'
        WHEN md.names IS NULL THEN 'missing_md'
        WHEN NOT list_contains(list_intersect(sd.names, md.names), 'timestamp') THEN 'no_timestamp'
        WHEN sd.is_bad OR md.is_bad THEN 'bad_line'
        WHEN NOT list_has_all(sd.names || md.names, {list(MEASURES)}) THEN 'missing_measure'
        WHEN usable IS NULL THEN 'no_template'
        WHEN NOT usable THEN 'bad_template' END AS problem
    FROM triples LEFT JOIN inputs sd ON sd.file_path = sd_path
    LEFT JOIN inputs md ON md.file_path = md_path LEFT JOIN templates ON {sql.HAS_TEMPLATE})
SELECT last_request_id, {MONTH_KEY_COLUMNS}, n_requests,
       coalesce(problem, CASE WHEN EXISTS (
           FROM checked rival WHERE rival.problem IS NULL AND rival.file_name = checked.file_name
                                AND rival.last_request_id > checked.last_request_id)
           THEN 'superseded' ELSE 'ready' END) AS status,
       sd_path, md_path, file_name
FROM checked"""

STAMP_HEADERS = f"WITH {JOB_CTES}, {TEMPLATE_CTES} {_headers_sql('jobs')}"

ALIGN_FEED_FILES = f"""
WITH {FEED_CTES}, {JOB_CTES}, {sql.grid(f"(FROM jobs SEMI JOIN file_pairs USING ({MONTH_KEY_COLUMNS}))")}
SELECT station, ts, year(ts) AS grid_year, dayofyear(ts) AS day_of_year,
       {sql.MINUTE_OF_DAY} AS minute_of_day, acronym_sd, day_sd, {format_each(MEASURES)}, rain
FROM grid LEFT JOIN paired_minutes USING (station, ts)"""

DEDUP_SOLAR_READINGS = f"""
SELECT * EXCLUDE (received_at), count(*) OVER (PARTITION BY {MONTH_KEY_COLUMNS}, ts) AS n_copies
FROM solar_readings QUALIFY line_no = min(line_no) OVER (PARTITION BY {MONTH_KEY_COLUMNS}, ts)"""

_FILLED_MEASURE_EXPRS = (
    (
        f"CASE WHEN NOT isnan({measure}) THEN {measure} ELSE -99.9 END AS {measure}"
        if measure in DECIMAL_MEASURES
        else f"coalesce(TRY_CAST({sql.printed(measure, False)} AS BIGINT), -999) AS {measure}"
    )
    for measure in MEASURES
)

FILL_MINUTE_GRID = f"""
WITH {READINGS_CTES}, {JOB_CTES}, {_STORED_MONTHS_CTE}, {sql.grid(f"(FROM jobs SEMI JOIN stored USING ({MONTH_KEY_COLUMNS}))")}
SELECT station, ts, {format_each(_FILLED_MEASURE_EXPRS)} FROM grid LEFT JOIN measured USING (station, ts)"""

FORMAT_MINUTE_RECORDS = f"WITH {READINGS_CTES} {sql.record_lines_sql('measured')}"

REBUILD_LATE_MONTHS = f"""
{STORED_READINGS_CTES},
timely AS (
    FROM readings JOIN built USING ({MONTH_KEY_COLUMNS}) WHERE received_at <= last_requested_at AND {sql.IS_ON_GRID}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY feed, station, ts)),
timely_minutes AS (
    FROM (SELECT station, ts, {format_each(SOLAR_MEASURES)} FROM timely WHERE feed = 'SD')
    FULL JOIN (SELECT station, ts, {format_each(WEATHER_MEASURES)} FROM timely WHERE feed = 'MD') USING (station, ts)),
late AS (
    SELECT file_name, count(*) FILTER (received_at > last_requested_at) AS late_rows
    FROM readings JOIN built USING ({MONTH_KEY_COLUMNS}) GROUP BY file_name)
SELECT file_name, late_rows, late_rows > 0 AS rebuilt,
       earlier.sha256 AS first_sha256, fresh.sha256 AS final_sha256
FROM late JOIN ({file_digests_sql(archives("timely_minutes"))}) earlier USING (file_name)
JOIN ({file_digests_sql(archives("measured"))}) fresh USING (file_name)"""

CARRY_EXTRA_COLUMNS = f"""
WITH {sql.FEED_CELL_CTES}, {JOB_CTES}
SELECT station, ts, column_name, feed, field AS field_text
FROM added_cells JOIN (SELECT file_path, line_no, ts FROM delivered_kept) USING (file_path, line_no)
SEMI JOIN jobs USING ({MONTH_KEY_COLUMNS})"""
