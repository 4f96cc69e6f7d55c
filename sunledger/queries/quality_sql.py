"""DuckDB reference SQL for the queries in :mod:`sunledger.queries.quality`."""

from __future__ import annotations

from sunledger.layout import MEASURES, SOLAR_MEANS
from sunledger.queries import shared_sql as sql
from sunledger.queries.shared_sql import (
    HAS_TEMPLATE,
    MINUTE_OF_DAY,
    MONTH_KEY_COLUMNS,
    READINGS_CTES,
    TEMPLATE_CTES,
    format_each,
)

_SOLAR_GEOMETRY_COLUMNS = f"""
    radians(360 * (dayofyear(ts) - 81) / 365) AS b, radians(23.45 * sin(b)) AS d,
    radians(({MINUTE_OF_DAY} + 9.87 * sin(2 * b) - 7.53 * cos(b) - 1.5 * sin(b)) / 4 + longitude - 180) AS h,
    greatest(0, sin(radians(latitude)) * sin(d) + cos(radians(latitude)) * cos(d) * cos(h)) AS mu"""

PREQUALIFY_READINGS = f"""
WITH {READINGS_CTES},
broken AS (
    SELECT feed, {MONTH_KEY_COLUMNS}, line_no, string_agg(rule_name, ',' ORDER BY rule_name) AS names
    FROM (FROM readings UNPIVOT (value FOR measure IN ({format_each(MEASURES)})))
    JOIN quality_rules USING (measure) WHERE {sql.VIOLATES_RULE} GROUP BY ALL)
SELECT feed, {MONTH_KEY_COLUMNS}, line_no, ts, coalesce(names, '') AS broken_rules,
       ts IS NOT NULL AND names IS NULL AS is_valid
FROM readings LEFT JOIN broken USING (feed, {MONTH_KEY_COLUMNS}, line_no)"""

SUN_LIMIT_FLAGS = f"""
WITH {READINGS_CTES}, {TEMPLATE_CTES}
SELECT station, ts, measure, value AS reading,
       CASE measure WHEN 'glo_avg' THEN 2041.5 * mu ^ 1.2 + 100
                    WHEN 'dif_avg' THEN 1292.95 * mu ^ 1.2 + 50 ELSE 1361 END AS upper_limit,
       CASE WHEN value < -4 THEN 'low' WHEN value > upper_limit THEN 'high' END AS flag
FROM (SELECT *, {_SOLAR_GEOMETRY_COLUMNS} FROM kept_values JOIN sites ON {HAS_TEMPLATE})
WHERE measure IN ('glo_avg', 'dir_avg', 'dif_avg') AND isfinite(value) AND flag IS NOT NULL"""

COMPONENT_CLOSURE = f"""
WITH {READINGS_CTES}, {TEMPLATE_CTES}
SELECT station, ts::DATE AS obs_date, count(*) AS n_tested,
       count(*) FILTER (glo_avg / total < 0.92 OR glo_avg / total > 1.08) AS n_failed,
       avg(glo_avg / total) AS mean_ratio
FROM (SELECT *, {_SOLAR_GEOMETRY_COLUMNS}, dif_avg + dir_avg * mu AS total FROM good_minutes JOIN sites ON {HAS_TEMPLATE})
WHERE glo_avg IS NOT NULL AND total > 50 GROUP BY ALL"""

NIGHT_VALUES = f"""
WITH {READINGS_CTES}, {TEMPLATE_CTES}
SELECT {MONTH_KEY_COLUMNS}, list(value) AS readings
FROM (SELECT *, (({MINUTE_OF_DAY} + 4 * longitude) % 1440 + 1440) % 1440 AS local_minute
      FROM good JOIN sites ON {HAS_TEMPLATE} WHERE measure = 'glo_avg')
WHERE local_minute >= 1200 OR local_minute < 240 GROUP BY ALL"""

NEIGHBOUR_COMPARISON = f"""
WITH {READINGS_CTES}, {TEMPLATE_CTES},
daylight AS (FROM good JOIN sites ON {HAS_TEMPLATE} WHERE measure = 'glo_avg' AND value > 50),
shared AS (
    SELECT a.station AS station_a, b.station AS station_b, a.value AS value_a, b.value AS value_b,
           2 * 6371 * asin(least(1, sqrt(abs(sin(radians(a.latitude - b.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(a.longitude - b.longitude) / 2) ^ 2)))) AS distance_km
    FROM daylight a JOIN daylight b ON a.ts = b.ts AND a.station < b.station)
SELECT station_a, station_b, distance_km, count(*) AS n_minutes, sum(value_a) / sum(value_b) AS sum_ratio,
       sqrt(avg((value_a - value_b) ^ 2)) AS rms_difference
FROM shared WHERE distance_km <= 50 GROUP BY ALL"""

STUCK_SENSORS = f"""
WITH {READINGS_CTES}
SELECT station, measure, min(ts) AS first_minute, max(ts) AS last_minute, count(*) AS n_minutes,
       value AS reading
FROM (SELECT *, row_number() OVER (PARTITION BY station, measure, value + 0 ORDER BY ts) AS place,
             ts - to_minutes(place) AS run
      FROM kept_values WHERE measure IN {SOLAR_MEANS} AND isfinite(value))
GROUP BY station, measure, value, run HAVING count(*) >= 10"""

WEATHER_SPIKES = f"""
WITH {READINGS_CTES}
SELECT station, measure, ts, value AS reading, lag(value) OVER series AS previous_reading,
       lead(value) OVER series AS next_reading
FROM good WHERE feed = 'MD' WINDOW series AS (PARTITION BY station, measure ORDER BY ts)
QUALIFY date_diff('minute', lag(ts) OVER series, ts) <= 10
    AND date_diff('minute', ts, lead(ts) OVER series) <= 10
    AND (value - previous_reading > 5 AND value - next_reading > 5
         OR previous_reading - value > 5 AND next_reading - value > 5)"""
