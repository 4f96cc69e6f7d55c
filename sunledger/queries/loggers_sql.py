"""DuckDB reference SQL for the queries in :mod:`sunledger.queries.loggers`."""

from __future__ import annotations

from sunledger.layout import MEASURES, SOLAR_MEASURES, WEATHER_MEASURES
from sunledger.queries import archives_sql, submissions_sql
from sunledger.queries import shared_sql as sql
from sunledger.queries.shared_sql import (
    JOB_CTES,
    MONTH_KEY_COLUMNS,
    TEMPLATE_CTES,
    format_each,
)

_PIVOTED_MEASURES = format_each(
    MEASURES, "max(value) FILTER (standard_name = '{0}') AS {0}"
)

# raw: the file catalog. cells: one row per field. records: parsed, typed lines.
# valid: records that pass validation and can be written to a feed.
LOGGER_CTES = rf"""
WITH RECURSIVE
walk AS (
    SELECT file_id, list_filter(string_split(file_path, '/'), lambda s: s NOT IN ('', '.')) AS ahead,
           []::VARCHAR[] AS segments
    FROM logger_files
    UNION ALL
    SELECT file_id, ahead[2:],
           CASE ahead[1] WHEN '..' THEN array_pop_back(segments) ELSE segments || [ahead[1]] END
    FROM walk WHERE len(ahead) > 0),
paths AS (
    SELECT *, segments[list_position(list_transform(segments, lambda s:
               lower(s) IN ('coleta', 'historico', 'coleta_manual', 'garimpo')), true) + 1] AS candidate,
           CASE WHEN regexp_full_match(candidate, '[A-Za-z]{{3}}') THEN lower(candidate) END AS station
    FROM walk JOIN logger_files USING (file_id) WHERE len(ahead) = 0),
raw AS (
    SELECT file_id, file_path, modified_at, station,
           CASE WHEN contains(segments[-1], '_AMB') THEN 'MD'
                WHEN contains(segments[-1], '_RAD') THEN 'SD' ELSE 'INDEFINIDO' END AS feed,
           list_filter(segments, lambda s: regexp_full_match(s, '[0-9]{{4}}'))[-1]::INTEGER AS file_year,
           CASE WHEN station IS NOT NULL THEN 'ok'
                WHEN candidate IS NOT NULL THEN 'invalid_station' ELSE 'not_found' END AS status
    FROM paths WHERE ends_with(file_path, '.dat')),
cells AS MATERIALIZED (
    SELECT *, {sql.time("field")} AS ts, {sql.number("field")} AS value
    FROM (SELECT * REPLACE ({sql.strip("field", '"')} AS field)
          FROM (SELECT file_id, line_no, len(string_split(line, ',')) AS n_fields,
                       generate_subscripts(string_split(line, ','), 1) AS place,
                       unnest(string_split(line, ',')) AS field
                FROM logger_lines SEMI JOIN raw USING (file_id)))),
timed_lines AS (SELECT DISTINCT file_id, line_no FROM cells WHERE ts IS NOT NULL),
header_cells AS (
    SELECT file_id, line_no AS header_no, n_fields, place, lower(field) AS name, standard_name
    FROM cells LEFT JOIN column_aliases ON raw_name = lower(field)
    QUALIFY line_no = min(line_no) FILTER (standard_name = 'timestamp') OVER (PARTITION BY file_id)),
mapped AS (
    FROM header_cells WHERE standard_name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY file_id, standard_name)),
headers AS (FROM mapped WHERE standard_name = 'timestamp'),
record_times AS (
    SELECT file_id, line_no, station, feed, ts, cells.n_fields != headers.n_fields AS ragged
    FROM cells JOIN headers USING (file_id, place) JOIN raw USING (file_id)
    WHERE line_no > header_no AND ts IS NOT NULL),
record_cells AS (
    SELECT record_times.*, standard_name, value,
           standard_name != 'timestamp' AND value IS NULL AND upper(field) NOT IN ('', 'NAN') AS garbled
    FROM record_times JOIN cells USING (file_id, line_no) JOIN mapped USING (file_id, place)),
records AS (
    SELECT file_id, line_no, station, feed, ts, {_PIVOTED_MEASURES}, count(*) FILTER (garbled) AS n_garbled, ragged
    FROM record_cells GROUP BY ALL),
placed AS (FROM records WHERE station IS NOT NULL AND feed IN ('SD', 'MD')),
faults AS (
    SELECT file_id, line_no, list_position({list(MEASURES)}, standard_name) AS rank,
           CASE WHEN garbled THEN 'garbled:' ELSE 'out_of_range:' END || standard_name AS fault
    FROM record_cells
    WHERE (feed = 'MD') = (standard_name IN {WEATHER_MEASURES})
      AND (garbled OR EXISTS (FROM quality_rules WHERE measure = standard_name AND {sql.VIOLATES_RULE}))
    UNION ALL SELECT file_id, line_no, 0, 'ragged' FROM records WHERE ragged),
valid AS (
    SELECT * REPLACE (upper(station) AS station), year(ts) AS file_year, month(ts) AS file_month
    FROM placed ANTI JOIN faults USING (file_id, line_no))"""

CATALOG_LOGGER_FILES = f"{LOGGER_CTES} SELECT * EXCLUDE (modified_at) FROM raw"

FORMAT_LOGGER_FILES = f"""
{LOGGER_CTES}
SELECT {sql.feed_path_sql("feed")} AS file_path,
       1 + row_number() OVER (PARTITION BY feed, {MONTH_KEY_COLUMNS} ORDER BY ts, file_id, line_no) AS line_no, ts,
       {format_each(SOLAR_MEASURES, "CASE feed WHEN 'SD' THEN {0} END AS {0}")},
       {format_each(WEATHER_MEASURES, "CASE feed WHEN 'MD' THEN {0} END AS {0}")}
FROM valid"""

LOGGER_FILES_TO_ARCHIVES = f"""
{LOGGER_CTES}, {JOB_CTES}, {TEMPLATE_CTES},
firsts AS (
    FROM valid WHERE second(ts) = 0
    QUALIFY row_number() OVER (PARTITION BY station, feed, ts ORDER BY file_id, line_no) = 1),
logged_minutes AS (
    FROM (SELECT station, ts, {format_each(SOLAR_MEASURES)} FROM firsts WHERE feed = 'SD')
    FULL JOIN (SELECT station, ts, {format_each(WEATHER_MEASURES)} FROM firsts WHERE feed = 'MD') USING (station, ts)),
logged AS (SELECT {MONTH_KEY_COLUMNS} FROM valid GROUP BY ALL HAVING count(DISTINCT feed) = 2),
{archives_sql.built_jobs_ctes("logged")},
written AS MATERIALIZED ({archives_sql.archives("logged_minutes")}),
{submissions_sql.build_validation_ctes("written")}
SELECT file_name, count(*) FILTER (feed = 'SD') AS sd_minutes, count(*) FILTER (feed = 'MD') AS md_minutes,
       n_bytes, sha256, passed
FROM built LEFT JOIN firsts USING ({MONTH_KEY_COLUMNS}) JOIN verdicts USING (file_name)
JOIN ({archives_sql.file_digests_sql("FROM written")}) USING (file_name) GROUP BY ALL"""

NORMALIZE_LOGGER_FILES = f"{LOGGER_CTES} SELECT * EXCLUDE (feed) FROM records"

COMPARE_STATION_RULES = f"""
{LOGGER_CTES}
SELECT file_id, coalesce(segments[list_position(segments, 'coleta') + 1], 'desconhecido') AS lenient_station,
       station AS strict_station, coalesce(station = lower(lenient_station), false) AS agree
FROM paths"""

HEADERLESS_LOGGER_FILES = f"""
{LOGGER_CTES}
SELECT file_id, file_path, station, feed,
       (SELECT count(*) FROM logger_lines l WHERE l.file_id = raw.file_id) AS n_lines,
       (SELECT count(*) FROM timed_lines l WHERE l.file_id = raw.file_id) AS n_timed_lines,
       CASE WHEN file_id IN (SELECT file_id FROM logger_lines) THEN 'no_header' ELSE 'empty' END AS reason
FROM raw ANTI JOIN headers USING (file_id)"""

RECOVER_HEADERLESS_FILES = f"""
{LOGGER_CTES},
borrowed AS (
    SELECT c.file_id, line_no, min(d.file_id) AS donor_file_id, station, arg_min(ts, d.file_id) AS ts
    FROM (FROM cells JOIN raw USING (file_id) ANTI JOIN headers USING (file_id) WHERE ts IS NOT NULL) c
    JOIN (FROM headers JOIN raw USING (file_id)) d USING (station, n_fields, place) GROUP BY ALL)
SELECT b.file_id, b.line_no, donor_file_id, station, b.ts, {_PIVOTED_MEASURES}
FROM borrowed b JOIN cells c USING (file_id, line_no)
JOIN mapped m ON m.file_id = donor_file_id AND m.place = c.place GROUP BY ALL"""

UNMAPPED_LOGGER_COLUMNS = f"""
{LOGGER_CTES},
unknown AS (
    SELECT file_id, name, min(place) AS place FROM header_cells
    WHERE standard_name IS NULL AND name != '' GROUP BY ALL)
SELECT name AS raw_name, count(DISTINCT file_id) AS n_files, count(DISTINCT station) AS n_stations,
       count(value) AS n_values
FROM unknown JOIN raw USING (file_id)
LEFT JOIN (FROM cells SEMI JOIN record_times USING (file_id, line_no)) USING (file_id, place) GROUP BY name"""

CATALOG_ROLLUP = f"""
{LOGGER_CTES},
sized AS (
    SELECT coalesce(station, 'unknown') AS s, feed AS f, coalesce(printf('%04d', file_year), 'unknown') AS y,
           modified_at, (SELECT count(*) FROM logger_lines l WHERE l.file_id = raw.file_id) AS n
    FROM raw)
SELECT coalesce(s, '*') AS station, coalesce(f, '*') AS feed, coalesce(y, '*') AS file_year,
       count(*) AS n_files, count(*) FILTER (n = 0) AS n_empty, sum(n)::BIGINT AS n_lines,
       max(modified_at) AS last_modified
FROM sized GROUP BY ROLLUP (s, f, y) HAVING count(*) > 0"""

DUPLICATE_LOGGER_FILES = r"""
WITH texts AS (
    SELECT file_id, list(regexp_replace(line, '\r$', '') ORDER BY line_no) AS lines
    FROM logger_lines GROUP BY file_id)
SELECT file_id,
       first(file_id) OVER (PARTITION BY lines ORDER BY modified_at NULLS LAST, file_id) AS keep_file_id,
       count(*) OVER (PARTITION BY lines) AS n_copies, len(lines) AS n_lines
FROM texts JOIN logger_files USING (file_id) QUALIFY n_copies > 1"""

OVERLAPPING_LOGGER_FILES = f"""
{LOGGER_CTES},
periods AS (
    SELECT file_id, station, feed, min(ts) AS opens, max(ts) AS closes, list(DISTINCT ts) AS times
    FROM placed GROUP BY ALL)
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b, station, feed,
       greatest(a.opens, b.opens) AS overlap_start, least(a.closes, b.closes) AS overlap_end,
       len(list_intersect(a.times, b.times)) AS shared_times
FROM periods a JOIN periods b USING (station, feed)
WHERE a.file_id < b.file_id AND overlap_start <= overlap_end"""

LOGGER_FILE_FAMILIES = f"""
{LOGGER_CTES},
held AS (
    SELECT DISTINCT file_id, {sql.strip("line")} AS line
    FROM logger_lines SEMI JOIN timed_lines USING (file_id, line_no)),
links AS (SELECT DISTINCT a.file_id AS a, b.file_id AS b FROM held a JOIN held b USING (line)),
reached AS (FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
members AS (SELECT a AS file_id, min(b) AS family_id FROM reached GROUP BY a),
majority AS (
    SELECT family_id, station AS family_station FROM members JOIN raw USING (file_id)
    WHERE station IS NOT NULL GROUP BY family_id, station
    QUALIFY row_number() OVER (PARTITION BY family_id ORDER BY count(*) DESC, station) = 1)
SELECT file_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, family_station
FROM members LEFT JOIN majority USING (family_id)"""

FORMAT_WIND_FEEDS = f"""{LOGGER_CTES},
wind_places AS (
    SELECT file_id, name, min(place) AS place FROM header_cells WHERE name IN ('ws_avg', 'wd_avg') GROUP BY ALL),
wind_values AS (
    SELECT file_id, line_no, max(value) FILTER (name = 'ws_avg') AS ws_avg,
           max(value) FILTER (name = 'wd_avg') AS wd_avg,
           bool_or(value IS NULL AND lower(field) NOT IN ('', 'nan')) AS is_garbled
    FROM cells JOIN wind_places USING (file_id, place) GROUP BY ALL),
wind AS (
    SELECT file_id, line_no AS source_no, upper(station) AS station, year(ts) AS file_year,
           month(ts) AS file_month, ts, ws_avg, wd_avg
    FROM cells JOIN mapped USING (file_id, place, n_fields) JOIN wind_values USING (file_id, line_no)
    JOIN raw USING (file_id)
    WHERE standard_name = 'timestamp' AND line_no > header_no AND ts IS NOT NULL
      AND (is_garbled OR ws_avg < 0 OR wd_avg < 0 OR wd_avg > 360) IS NOT TRUE)
SELECT {sql.feed_path_sql("'WD'")} AS file_path,
       1 + row_number() OVER (PARTITION BY {MONTH_KEY_COLUMNS} ORDER BY ts, file_id, source_no) AS line_no, ts, ws_avg, wd_avg
FROM wind"""
