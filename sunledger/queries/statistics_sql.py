"""DuckDB reference SQL for the queries in :mod:`sunledger.queries.statistics`."""

from __future__ import annotations

from sunledger.layout import QUANTITIES, SOLAR_MEANS, WEATHER_MEASURES
from sunledger.queries.shared_sql import (
    HAS_TEMPLATE,
    MONTH_KEY_COLUMNS,
    NAN_TO_NULL,
    READINGS_CTES,
    TEMPLATE_CTES,
    format_each,
)

_HOURLY_STATS_TEMPLATE = """
    SELECT station, date_trunc('hour', ts) AS hour_start, '{0}' AS quantity, count(*) AS n_minutes,
           avg({0}_avg) AS hour_avg, sqrt(avg({0}_std ^ 2) + var_pop({0}_avg)) AS hour_std,
           min({0}_min) AS hour_min, max({0}_max) AS hour_max
    FROM good_minutes WHERE {0}_avg + {0}_std + {0}_min + {0}_max IS NOT NULL GROUP BY 1, 2"""

HOURLY_STATISTICS = f"WITH {READINGS_CTES} {format_each(QUANTITIES, _HOURLY_STATS_TEMPLATE, ' UNION ALL ')}"

DAILY_IRRADIATION = f"""
WITH {READINGS_CTES}
SELECT station, ts::DATE AS obs_date, {format_each(QUANTITIES[:3], "count({0}_avg) AS {0}_minutes")},
       {format_each(QUANTITIES[:3], "sum(({0}_avg + abs({0}_avg)) / 2) / 60 AS {0}_wh")},
       count(*) FILTER (dir_avg >= 120) AS sunshine_minutes
FROM (SELECT station, ts FROM kept_solar) LEFT JOIN good_minutes USING (station, ts) GROUP BY ALL"""

MONTHLY_MEANS = f"""
WITH {READINGS_CTES}
SELECT {MONTH_KEY_COLUMNS}, measure, count(*) AS n_minutes, count(DISTINCT hour(ts)) AS n_hours,
       avg(value) AS plain_mean, sum(value / in_hour) / count(DISTINCT hour(ts)) AS cycle_mean
FROM (SELECT *, count(*) OVER (PARTITION BY {MONTH_KEY_COLUMNS}, measure, hour(ts)) AS in_hour FROM good)
WHERE measure IN {SOLAR_MEANS + WEATHER_MEASURES} GROUP BY ALL"""

SOLAR_WITH_LATEST_WEATHER = f"""
WITH {READINGS_CTES},
matched AS (
    SELECT s.station, s.ts, glo_avg, CASE WHEN w.ts >= s.ts - INTERVAL 10 MINUTES THEN w.ts END AS weather_ts
    FROM kept_solar s ASOF LEFT JOIN kept_weather w ON s.station = w.station AND s.ts >= w.ts)
SELECT m.station, m.ts, {format_each(["glo_avg"], NAN_TO_NULL)} AS glo_avg, weather_ts,
       {format_each(WEATHER_MEASURES, NAN_TO_NULL + " AS {0}")}
FROM matched m LEFT JOIN kept_weather w ON w.station = m.station AND w.ts = weather_ts"""

INTERPOLATE_SHORT_GAPS = f"""
WITH {READINGS_CTES},
spans AS (
    SELECT *, lead(value) OVER series AS next_value, date_diff('minute', ts, lead(ts) OVER series) AS width
    FROM good WHERE measure IN {SOLAR_MEANS} WINDOW series AS (PARTITION BY station, measure ORDER BY ts))
SELECT station, measure, ts + to_minutes(step) AS ts, width - 1 AS gap_minutes,
       (value * (width - step) + next_value * step) / width AS estimate
FROM spans, range(1, 6) AS steps(step) WHERE width <= 6 AND step < width"""

LARGEST_RAMPS = f"""
WITH {READINGS_CTES},
ramps AS (
    SELECT b.station, b.ts, b.glo_avg - a.glo_avg AS ramp
    FROM good_minutes a JOIN good_minutes b ON a.station = b.station AND b.ts = a.ts + INTERVAL 1 MINUTE)
SELECT station, row_number() OVER (PARTITION BY station ORDER BY abs(ramp) DESC, ts) AS ramp_rank, ts, ramp
FROM ramps WHERE ramp IS NOT NULL QUALIFY ramp_rank <= 10"""

SORTED_GOOD_VALUES = f"""
WITH {READINGS_CTES}
SELECT station, measure, list(value ORDER BY value) AS readings
FROM good WHERE measure IN {SOLAR_MEANS} GROUP BY ALL"""

APPROX_FREQUENT_VALUES = f"""
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, reading) AS value_rank,
       reading, count(*) AS approx_count, (sum(count(*)) OVER (PARTITION BY measure))::BIGINT AS n_values
FROM (FROM solar_readings UNPIVOT (reading FOR measure IN ({format_each(SOLAR_MEANS)})))
WHERE isfinite(reading) AND abs(reading) > 5 GROUP BY measure, reading QUALIFY value_rank <= 10"""

RANKED_KEPT_ROWS = f"""
WITH {READINGS_CTES}
SELECT {MONTH_KEY_COLUMNS}, ts, line_no, glo_avg, count(*) OVER (PARTITION BY {MONTH_KEY_COLUMNS}) AS n_kept,
       row_number() OVER (PARTITION BY {MONTH_KEY_COLUMNS} ORDER BY ts) AS rank
FROM kept_solar"""

DIFFUSE_SAMPLES = f"""
WITH {READINGS_CTES}, {TEMPLATE_CTES}
SELECT station, ts, CASE WHEN dif_avg IS NULL THEN 'fill' WHEN hour(ts) % 4 = 0 THEN 'test'
                         ELSE 'train' END AS role, dif_avg AS actual
FROM good_minutes JOIN sites ON {HAS_TEMPLATE} WHERE glo_avg > 50 AND dir_avg IS NOT NULL"""

LONGWAVE_SAMPLES = f"""
WITH {READINGS_CTES}
SELECT station, list([lw_calc_avg, 1, 5.67e-8 * (tp_sfc + 273.15) ^ 4, humid_sfc]) AS samples
FROM good_minutes WHERE lw_calc_avg + tp_sfc + humid_sfc IS NOT NULL GROUP BY station HAVING count(*) >= 30"""

SKY_FEATURES = f"""
WITH {READINGS_CTES}
SELECT station, date_trunc('hour', ts) AS hour_start, sum(dif_avg) / sum(glo_avg) AS diffuse_share,
       10 * sum(glo_std) / sum(glo_avg) AS variability
FROM good_minutes WHERE glo_avg > 50 AND dif_avg + glo_std IS NOT NULL GROUP BY ALL HAVING count(*) >= 10"""
