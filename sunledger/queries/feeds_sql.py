"""DuckDB reference queries for :mod:`sunledger.queries.feeds`."""

from __future__ import annotations

from sunledger.layout import MEASURES, SOLAR_MEASURES, WEATHER_MEASURES
from sunledger.queries import shared_sql as sql
from sunledger.queries.shared_sql import (
    FEED_CTES,
    MONTH_KEY_COLUMNS,
    NAN_TO_NULL,
    READINGS_CTES,
    format_each,
)

CONSOLIDATE_FEEDS = f"""
WITH {FEED_CTES}
SELECT feed, {MONTH_KEY_COLUMNS}, line_no, ts, {format_each(MEASURES)}, ws_avg, wd_avg, note_text AS note, is_bad
FROM feed_rows"""

EXPORT_MONTHLY_FEEDS = f"""
WITH {READINGS_CTES}
SELECT {sql.feed_path_sql("feed")} AS file_path,
       1 + row_number() OVER (PARTITION BY feed, {MONTH_KEY_COLUMNS} ORDER BY line_no) AS line_no,
       date_trunc('second', ts) AS ts, {format_each(MEASURES, "CASE WHEN isfinite({0}) THEN {0} END AS {0}")}
FROM readings WHERE regexp_full_match(station, '[A-Z][A-Z][A-Z]')"""

MERGE_REDELIVERED_MONTHS = f"""
WITH {FEED_CTES}
SELECT {MONTH_KEY_COLUMNS}, line_no, ts, {format_each(SOLAR_MEASURES)}, 'stored' AS origin
FROM solar_readings ANTI JOIN (FROM readable WHERE feed = 'SD') USING ({MONTH_KEY_COLUMNS})
UNION ALL
SELECT {MONTH_KEY_COLUMNS}, line_no, ts, {format_each(SOLAR_MEASURES)}, 'delivered' FROM delivered WHERE feed = 'SD'"""

UPSERT_WEATHER_MINUTES = f"""
WITH {READINGS_CTES}, {FEED_CTES},
stored AS (SELECT station, ts, line_no, {format_each(WEATHER_MEASURES, NAN_TO_NULL + " AS {0}")} FROM kept_weather)
SELECT station, ts,
       {format_each(WEATHER_MEASURES, "CASE WHEN d.line_no IS NULL THEN s.{0} ELSE d.{0} END AS {0}")},
       CASE WHEN s.line_no IS NULL THEN 'inserted' WHEN d.line_no IS NULL THEN 'retained'
            WHEN {format_each(WEATHER_MEASURES, "s.{0} IS DISTINCT FROM d.{0}", " OR ")} THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored s FULL JOIN (FROM delivered_kept WHERE feed = 'MD') d USING (station, ts)"""

DROPPED_FEED_LINES = f"""
WITH {FEED_CTES}
SELECT file_path, line_no, line, CASE
    WHEN bare = '' THEN 'blank' WHEN bare = header THEN 'repeated_header'
    WHEN code = station AND strlen(regexp_replace(bare, '^"', '')[1:3]) = 3 THEN 'misspelled_station'
    ELSE 'other' END AS reason
FROM (SELECT *, {sql.strip("line")} AS bare, upper(regexp_replace(bare, '^"', '')[1:3]) AS code
      FROM later_lines WHERE NOT is_data)"""

_BAD_NUMBER = f"""
    SELECT file_path, line_no, '{{0}}', 'bad_number', {sql.strip("{0}_text")}
    FROM feed_rows WHERE NOT has_extra AND {{0}}_text IS NOT NULL AND {{0}} IS NULL"""

BAD_FEED_LINES = f"""
WITH {FEED_CTES}
SELECT file_path, line_no, '*' AS column_name, 'extra_fields' AS problem, NULL AS field_text
FROM feed_rows WHERE has_extra
UNION ALL
SELECT file_path, line_no, 'timestamp', 'bad_timestamp', {sql.strip("timestamp_text")}
FROM feed_rows WHERE NOT has_extra AND timestamp_text IS NOT NULL AND ts IS NULL
UNION ALL {format_each(MEASURES, _BAD_NUMBER, " UNION ALL ")}"""


def _column_difference_sql(left: str, right: str) -> str:
    difference_expr = (
        f"list_sort(list_filter({left}, lambda name: NOT list_contains({right}, name)))"
    )
    return f"CASE WHEN earlier IS NOT NULL THEN coalesce(array_to_string({difference_expr}, ','), '') END"


FEED_HEADER_DRIFT = f"""
WITH {FEED_CTES},
headers AS (
    SELECT * REPLACE (list_filter(names, lambda name, i: list_position(names, name) = i) AS names)
    FROM feed_files),
linked AS (
    SELECT *, lag(file_path) OVER history AS previous_path, lag(names) OVER history AS earlier
    FROM headers WINDOW history AS (PARTITION BY station, feed ORDER BY file_year, file_month))
SELECT file_path, len(names) AS n_columns, previous_path,
       {_column_difference_sql("names", "earlier")} AS added, {_column_difference_sql("earlier", "names")} AS removed,
       list_filter(names, lambda name: list_contains(earlier, name))
           != list_filter(earlier, lambda name: list_contains(names, name)) AS reordered
FROM linked"""

REDELIVERY_DIFF = f"""
WITH {READINGS_CTES}, {FEED_CTES},
months AS (SELECT {MONTH_KEY_COLUMNS} FROM solar_readings INTERSECT SELECT {MONTH_KEY_COLUMNS} FROM readable WHERE feed = 'SD'),
stored AS (
    SELECT station, ts, line_no, {format_each(SOLAR_MEASURES, NAN_TO_NULL + " AS {0}")}
    FROM kept_solar SEMI JOIN months USING ({MONTH_KEY_COLUMNS})),
fresh AS (FROM delivered_kept SEMI JOIN months USING ({MONTH_KEY_COLUMNS}) WHERE feed = 'SD')
SELECT station, ts,
       CASE WHEN s.line_no IS NULL THEN 'added' WHEN d.line_no IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           {format_each(SOLAR_MEASURES, "CASE WHEN s.{0} IS DISTINCT FROM d.{0} THEN '{0}' END")}) END AS changed_measures
FROM stored s FULL JOIN fresh d USING (station, ts) WHERE changed_measures IS DISTINCT FROM ''"""

SHADOWED_WEATHER_VALUES = f"""
WITH {FEED_CTES},
long AS (
    FROM (SELECT feed, {MONTH_KEY_COLUMNS}, ts, {format_each(MEASURES)} FROM delivered_kept)
    UNPIVOT (value FOR measure IN ({format_each(MEASURES)})))
SELECT station, ts, measure, sd.value AS sd_value, md.value AS md_value,
       CASE WHEN sd.value IS NULL THEN 'lost' ELSE 'overridden' END AS effect
FROM (FROM long WHERE feed = 'MD') md JOIN file_pairs USING ({MONTH_KEY_COLUMNS})
LEFT JOIN (FROM long WHERE feed = 'SD') sd USING (station, ts, measure)
WHERE list_contains(sd_names, measure) AND sd.value IS DISTINCT FROM md.value"""

_LENIENT_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)[ T](\d\d:\d\d)(:\d\d)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$"
_LOCAL_TIMESTAMP_EXPR = "(replace(p.date, '/', '-') || ' ' || p.clock || coalesce(nullif(p.seconds, ''), ':00'))"

STANDARDIZE_FEED_FILES = f"""
WITH {sql.FEED_CELL_CTES},
loose_rows AS (
    SELECT file_path, line_no,
           {sql.time(_LOCAL_TIMESTAMP_EXPR)} - to_minutes(
               coalesce(60 * TRY_CAST(p.sign || p.hh AS INTEGER) + TRY_CAST(p.sign || p.mm AS INTEGER), 0)) AS utc,
           has_extra OR (timestamp_text IS NOT NULL AND (year(utc) BETWEEN 1 AND 9999) IS NOT TRUE)
               OR {format_each(MEASURES, "({0}_text IS NOT NULL AND {0} IS NULL)", " OR ")} AS is_bad
    FROM (SELECT *, regexp_extract({sql.strip("timestamp_text")}, '{_LENIENT_TIMESTAMP_PATTERN}',
                                   ['date', 'clock', 'seconds', 'sign', 'hh', 'mm']) AS p
          FROM feed_rows)),
written AS (
    SELECT file_path, header_no AS line_no, place, name AS field FROM header_names
    UNION ALL
    SELECT file_path, line_no, place,
           CASE WHEN place = list_position(names, 'timestamp') THEN utc::VARCHAR
                WHEN place = 1 THEN regexp_replace(field, '^[[:space:]]+', '') ELSE field END
    FROM feed_cells JOIN loose_rows USING (file_path, line_no) JOIN feed_files USING (file_path))
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY written.line_no) AS line_no,
       string_agg(CASE WHEN regexp_matches(field, '[,"]') THEN '"' || replace(field, '"', '""') || '"'
                       ELSE coalesce(field, '') END, ',' ORDER BY place) AS line
FROM written SEMI JOIN (FROM feed_files WHERE list_contains(names, 'timestamp')) USING (file_path)
ANTI JOIN (FROM loose_rows WHERE is_bad) USING (file_path)
GROUP BY file_path, written.line_no"""
