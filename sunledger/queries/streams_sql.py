"""DuckDB batch SQL that reproduces the final results of :mod:`sunledger.queries.streams`."""

from __future__ import annotations

from sunledger.layout import MEASURES, SOLAR_MEASURES, SOLAR_MEANS, WEATHER_MEASURES
from sunledger.queries import shared_sql as sql
from sunledger.queries.archives_sql import STORED_ARCHIVE_DIGESTS
from sunledger.queries.shared_sql import (
    FEED_CTES,
    MONTH_KEY_COLUMNS,
    NAN_TO_NULL,
    READINGS_CTES,
    format_each,
)

STREAM_FEED_INGEST = f"""
WITH {FEED_CTES} SELECT feed, {MONTH_KEY_COLUMNS}, line_no, ts, {format_each(MEASURES)} FROM delivered WHERE feed != 'WD'"""

STREAM_DEDUP_READINGS = f"""
WITH {READINGS_CTES} SELECT station, ts, line_no, {format_each(WEATHER_MEASURES)}, n_copies FROM kept_weather"""

STREAM_JOIN_FEEDS = f"""
WITH {READINGS_CTES}
SELECT station, ts, s.line_no AS solar_line_no, {format_each(SOLAR_MEANS, NAN_TO_NULL + " AS {0}")},
       w.line_no AS weather_line_no, {format_each(WEATHER_MEASURES, NAN_TO_NULL + " AS {0}")}
FROM kept_solar s FULL JOIN kept_weather w USING (station, ts)"""

STREAM_HOURLY_QUALITY = f"""
WITH invalid AS (
    SELECT DISTINCT {MONTH_KEY_COLUMNS}, line_no, true AS is_invalid
    FROM (FROM solar_readings UNPIVOT (value FOR measure IN ({format_each(SOLAR_MEASURES)})))
    JOIN quality_rules USING (measure) WHERE {sql.VIOLATES_RULE})
SELECT station, date_trunc('hour', ts) AS hour_start, count(*) AS n_rows,
       count(*) FILTER ({format_each(SOLAR_MEASURES, "isnan({0}) IS NOT FALSE", " OR ")}) AS n_incomplete,
       count(is_invalid) AS n_invalid, 10 * n_invalid > n_rows AS alert
FROM solar_readings LEFT JOIN invalid USING ({MONTH_KEY_COLUMNS}, line_no) WHERE ts IS NOT NULL GROUP BY 1, 2"""

STREAM_REPORTING_SESSIONS = f"""
WITH linked AS (
    SELECT station, ts, date_diff('minute', lag(ts) OVER (PARTITION BY station ORDER BY ts), ts) AS step
    FROM solar_readings WHERE {sql.IS_ON_GRID})
SELECT station, min(ts) AS first_minute, max(ts) AS last_minute, count(*) AS n_rows
FROM (SELECT *, count(*) FILTER (step > 10) OVER (PARTITION BY station ORDER BY ts) AS session_no FROM linked)
GROUP BY station, session_no"""

STREAM_STATION_STATUS = f"""
WITH {READINGS_CTES},
newest AS (
    SELECT station, feed, ts AS latest_ts, {format_each(["coalesce(glo_avg, tp_sfc)"], NAN_TO_NULL)} AS latest_reading
    FROM kept QUALIFY ts = max(ts) OVER (PARTITION BY station, feed))
SELECT station, feed, count(*) AS n_rows, count(*) FILTER (received_at > ts + INTERVAL 24 HOURS) AS n_late,
       max(received_at) AS last_received_at, latest_ts, latest_reading
FROM readings LEFT JOIN newest USING (station, feed) GROUP BY ALL"""

STREAM_ARCHIVE_REFRESH = STORED_ARCHIVE_DIGESTS
