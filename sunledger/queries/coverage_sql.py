"""DuckDB reference queries for :mod:`sunledger.queries.coverage`."""

from __future__ import annotations

from sunledger.layout import MEASURES, SOLAR_MEASURES
from sunledger.queries import shared_sql as sql
from sunledger.queries.shared_sql import (
    MONTH_KEY_COLUMNS,
    NAN_TO_NULL,
    READINGS_CTES,
    format_each,
)

MONTHLY_COMPLETENESS = f"""
WITH {READINGS_CTES},
present AS (SELECT {MONTH_KEY_COLUMNS}, measure, count(*) AS n FROM kept_values WHERE isfinite(value) GROUP BY ALL),
passing AS (SELECT {MONTH_KEY_COLUMNS}, measure, count(*) AS n FROM good GROUP BY ALL)
SELECT {MONTH_KEY_COLUMNS}, measure, {sql.MINUTES_IN_MONTH} AS expected_minutes,
       coalesce(present.n, 0) AS present_minutes, coalesce(passing.n, 0) AS good_minutes,
       coalesce(passing.n, 0) / expected_minutes AS good_share
FROM (SELECT *, unnest({list(MEASURES)}) AS measure FROM (SELECT DISTINCT {MONTH_KEY_COLUMNS} FROM readings))
LEFT JOIN present USING ({MONTH_KEY_COLUMNS}, measure) LEFT JOIN passing USING ({MONTH_KEY_COLUMNS}, measure)"""

DAILY_AVAILABILITY = f"""
WITH {READINGS_CTES}, {sql.grid(f"(SELECT DISTINCT {MONTH_KEY_COLUMNS} FROM readings)")},
covered AS (
    SELECT station, ts, bool_or(feed = 'SD') AS sd, bool_or(feed = 'MD') AS md
    FROM kept_values WHERE isfinite(value) GROUP BY ALL)
SELECT station, ts::DATE AS obs_date, count(*) FILTER (sd AND md) AS both_minutes,
       count(*) FILTER (NOT md) AS solar_only, count(*) FILTER (NOT sd) AS weather_only,
       count(*) FILTER (sd IS NULL) AS neither
FROM grid LEFT JOIN covered USING (station, ts) GROUP BY ALL"""

OUTAGE_INTERVALS = f"""
WITH {READINGS_CTES}, {sql.grid(f"(SELECT DISTINCT {MONTH_KEY_COLUMNS} FROM solar_readings)")},
dark AS (
    SELECT station, ts, line_no, ts - to_minutes(row_number() OVER (PARTITION BY station ORDER BY ts)) AS run
    FROM grid LEFT JOIN kept_solar USING (station, ts) WHERE isfinite(glo_avg) IS NOT TRUE)
SELECT station, min(ts) AS first_minute, max(ts) AS last_minute, count(*) AS n_minutes,
       count(line_no) AS n_blank
FROM dark GROUP BY station, run"""

READING_LOSS_LEDGER = f"""
WITH {READINGS_CTES},
classed AS (
    SELECT feed, {MONTH_KEY_COLUMNS}, CASE
        WHEN ts IS NULL THEN 'no_time' WHEN NOT {sql.IS_IN_MONTH} THEN 'other_month'
        WHEN NOT {sql.IS_WHOLE_MINUTE} THEN 'off_minute'
        WHEN line_no > min(line_no) OVER (PARTITION BY feed, {MONTH_KEY_COLUMNS}, ts) THEN 'repeated'
        ELSE 'kept' END AS fate
    FROM readings)
SELECT feed, {MONTH_KEY_COLUMNS}, count(*) AS n_rows,
       {format_each(("no_time", "other_month", "off_minute", "repeated", "kept"),
             "count(*) FILTER (fate = '{0}') AS {0}")}
FROM classed GROUP BY ALL"""

APPROX_MINUTES_COVERED = f"""
SELECT ['station_year', 'station', 'year', 'all'][grouping(station, file_year) + 1] AS grouping_level,
       coalesce(station, '*') AS station, coalesce(file_year, 0) AS file_year, count(*) AS n_rows,
       count(DISTINCT minute) AS approx_minutes
FROM (SELECT *, (station, ts) AS minute FROM solar_readings WHERE {sql.IS_ON_GRID})
GROUP BY CUBE (station, file_year) HAVING count(*) > 0"""

DUPLICATE_CONFLICTS = f"""
WITH long AS (
    FROM (SELECT {MONTH_KEY_COLUMNS}, ts, line_no, {format_each(SOLAR_MEASURES, NAN_TO_NULL + " AS {0}")}
          FROM solar_readings WHERE ts IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR measure IN ({format_each(SOLAR_MEASURES)}))),
compared AS (
    SELECT *, count(*) OVER copies AS n_copies,
           first_value(value) OVER (copies ORDER BY line_no) AS first_value
    FROM long WINDOW copies AS (PARTITION BY {MONTH_KEY_COLUMNS}, ts, measure))
SELECT {MONTH_KEY_COLUMNS}, ts, measure, n_copies, first_value, line_no AS other_line_no, value AS other_value,
       first_value IS NULL AS value_lost
FROM compared WHERE value IS DISTINCT FROM first_value
QUALIFY line_no = min(line_no) OVER (PARTITION BY {MONTH_KEY_COLUMNS}, ts, measure)"""

MISFILED_READINGS = f"""
WITH {READINGS_CTES}
SELECT feed, {MONTH_KEY_COLUMNS}, line_no, ts, CASE
    WHEN NOT EXISTS (FROM readings p WHERE p.feed = r.feed AND p.station = r.station
                     AND p.file_year = year(r.ts) AND p.file_month = month(r.ts)) THEN 'no_file'
    WHEN EXISTS (FROM kept p WHERE p.feed = r.feed AND p.station = r.station AND p.ts = r.ts)
    THEN 'already_present' ELSE 'fills_gap' END AS status
FROM readings r WHERE {sql.IS_WHOLE_MINUTE} AND NOT {sql.IS_IN_MONTH}"""

FEED_TIMING_PROFILE = f"""
WITH {READINGS_CTES},
steps AS (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY feed, {MONTH_KEY_COLUMNS} ORDER BY ts)))
              // 1000000 AS step
    FROM (SELECT DISTINCT feed, {MONTH_KEY_COLUMNS}, ts FROM readings WHERE ts IS NOT NULL)),
usual AS (
    SELECT feed, {MONTH_KEY_COLUMNS}, first(step ORDER BY n DESC, step) AS usual_step, max(step) AS longest_step
    FROM (SELECT feed, {MONTH_KEY_COLUMNS}, step, count(*) AS n FROM steps WHERE step IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT feed, {MONTH_KEY_COLUMNS}, count(DISTINCT ts) AS n_times, usual_step, longest_step,
       count(*) FILTER (ts < previous) AS backward_jumps
FROM (SELECT *, lag(ts IGNORE NULLS) OVER (PARTITION BY feed, {MONTH_KEY_COLUMNS} ORDER BY line_no) AS previous
      FROM readings)
LEFT JOIN usual USING (feed, {MONTH_KEY_COLUMNS}) GROUP BY ALL"""

DELIVERY_DELAYS = f"""
WITH {READINGS_CTES},
files AS (
    SELECT feed, {MONTH_KEY_COLUMNS}, count(*) AS n_minutes,
           list_sort(list(floor((epoch_us(received_at) - epoch_us(ts)) / 1e6)::BIGINT)) AS delays,
           count(*) FILTER (received_at >= date_trunc('month', ts) + INTERVAL 1 MONTH) AS n_after_close,
           max(received_at) AS complete_at
    FROM kept GROUP BY ALL)
SELECT feed, {MONTH_KEY_COLUMNS}, n_minutes, delays[(n_minutes + 1) // 2] AS median_delay,
       delays[(99 * n_minutes + 99) // 100] AS p99_delay, delays[-1] AS max_delay, n_after_close, complete_at
FROM files"""
