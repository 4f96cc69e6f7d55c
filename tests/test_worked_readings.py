"""Test edge cases of the reports on stored readings against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import pytest

from tests.support import MINUTE, reading, request_row, template_row
from tests.worked import QueryCase, approx, run_cases

FEBRUARY = datetime(2020, 2, 1)
MARCH = datetime(2020, 3, 1)
SECOND = MINUTE / 60
RULES = [("bright", "glo_avg", -10.0, 1500.0), ("warm", "tp_sfc", None, 60.0)]


def at(minutes: float) -> datetime:
    """Return the timestamp offset by ``minutes`` from the end of February 2020, a leap year."""
    return MARCH + minutes * MINUTE


def build_reading_series(
    measure: str, values: dict[float, float | None], station: str = "KXT"
) -> list[dict]:
    return [
        reading(station, at(offset), line_no, **{measure: value})
        for line_no, (offset, value) in enumerate(values.items(), 1)
    ]


def build_february_reading(line_no: int, minutes: float | None, **columns) -> dict:
    return reading("KXT", at(-1), line_no, **columns) | {
        "ts": None if minutes is None else at(minutes)
    }


# One February file per feed. Covers duplicates, a missing value in the first duplicate, and
# timestamps that are excluded from archives (null, off-minute or outside the month).
DIRTY_TABLES = {
    "solar_readings": [
        build_february_reading(
            1,
            -3,
            glo_avg=nan,
            dir_avg=2.5,
            glo_std=0.25,
            received_at=at(-3) + 1.5 * SECOND,
        ),
        build_february_reading(2, -3, glo_avg=7.0, dir_avg=2.5, glo_std=0.25),
        build_february_reading(3, -1, glo_avg=1501.5, received_at=MARCH),
        build_february_reading(5, -2, glo_avg=inf, received_at=at(-2) - SECOND / 2),
        build_february_reading(6, -1, glo_avg=1501.5),
        build_february_reading(7, -1, glo_avg=4.0),
        build_february_reading(8, -1.5, glo_avg=9.0),
        build_february_reading(9, 0, glo_avg=9.0),
        build_february_reading(10, None),
        build_february_reading(11, None),
    ],
    "weather_readings": [
        build_february_reading(1, -3, press=900.5),
        build_february_reading(2, -2, tp_sfc=20.0),
        build_february_reading(3, -1),
    ],
    "archive_requests": [request_row(1, "KXT", 2020, 2)],
    "quality_rules": RULES,
}
# At the North Pole, solar elevation equals declination all day, so the sun is below the horizon until day 81.
POLE_TEMPLATES = [template_row("KXT", position=(90.0, 0.0))]

CASES = {
    "dedup_solar_readings": QueryCase(
        DIRTY_TABLES,
        "line_no ts n_copies",
        [
            (1, at(-3), 2),
            (3, at(-1), 3),
            (5, at(-2), 1),
            (8, at(-1.5), 1),
            (9, MARCH, 1),
            (10, None, 2),
        ],
    ),
    "fill_minute_grid": QueryCase(
        DIRTY_TABLES,
        "ts glo_avg dir_avg glo_std tp_sfc press",
        [
            (at(-4), -999, -999, -99.9, -99.9, -999),
            (at(-3), -999, 2, 0.25, -99.9, 900),
            (at(-2), -999, -999, -99.9, 20.0, -999),
            (at(-1), 1502, -999, -99.9, -99.9, -999),
        ],
        where="ts >= '2020-02-29 23:56:00'",
    ),
    "monthly_completeness": QueryCase(
        DIRTY_TABLES,
        "measure expected_minutes present_minutes good_minutes good_share",
        [
            ("dif_avg", 41760, 0, 0, 0),
            ("dir_avg", 41760, 1, 1, 1 / 41760),
            ("glo_avg", 41760, 1, 0, 0),
        ],
        where="measure IN ('glo_avg', 'dir_avg', 'dif_avg')",
    ),
    "daily_availability": QueryCase(
        DIRTY_TABLES,
        "obs_date both_minutes solar_only weather_only neither",
        [(date(2020, 2, 28), 0, 0, 0, 1440), (date(2020, 2, 29), 1, 1, 1, 1437)],
        where="obs_date >= '2020-02-28'",
    ),
    "reading_loss_ledger": QueryCase(
        DIRTY_TABLES,
        "feed n_rows no_time other_month off_minute repeated kept",
        [("MD", 3, 0, 0, 0, 0, 3), ("SD", 10, 2, 1, 1, 3, 3)],
    ),
    "approx_minutes_covered": QueryCase(
        {
            "solar_readings": DIRTY_TABLES["solar_readings"]
            + build_reading_series("glo_avg", {-3: 1.0}, "AAA")
        },
        "grouping_level station file_year n_rows approx_minutes",
        [
            ("all", "*", 0, 7, 4),
            ("station", "AAA", 0, 1, 1),
            ("station", "KXT", 0, 6, 3),
            ("station_year", "AAA", 2020, 1, 1),
            ("station_year", "KXT", 2020, 6, 3),
            ("year", "*", 2020, 7, 4),
        ],
    ),
    "duplicate_conflicts": QueryCase(
        DIRTY_TABLES,
        "ts measure n_copies first_value other_line_no other_value value_lost",
        [
            (at(-3), "glo_avg", 2, None, 2, 7.0, True),
            (at(-1), "glo_avg", 3, 1501.5, 7, 4.0, False),
        ],
    ),
    "feed_timing_profile": QueryCase(
        DIRTY_TABLES,
        "feed n_times usual_step longest_step backward_jumps",
        [("MD", 3, 60, 60, 0), ("SD", 5, 30, 60, 2)],
    ),
    "delivery_delays": QueryCase(
        DIRTY_TABLES,
        "n_minutes median_delay p99_delay max_delay n_after_close complete_at",
        [(3, 1, 60, 60, 1, MARCH)],
        where="feed = 'SD'",
    ),
    "misfiled_readings": QueryCase(
        {
            "solar_readings": [
                build_february_reading(1, 0),
                build_february_reading(2, 1),
                build_february_reading(3, 1.5),
                reading("KXT", MARCH, 1),
            ],
            "weather_readings": [
                build_february_reading(1, 0),
                build_february_reading(2, -1),
            ],
        },
        "feed line_no status",
        [("MD", 1, "no_file"), ("SD", 1, "already_present"), ("SD", 2, "fills_gap")],
    ),
    "outage_intervals": QueryCase(
        {
            "solar_readings": build_reading_series(
                "glo_avg", {-3: 1.0, -1: None, 0: inf, 2: 1.0, 4: 1.0, 61 * 1440: 1.0}
            )
        },
        "first_minute last_minute n_minutes n_blank",
        [
            (FEBRUARY, at(-4), 41757, 0),
            (at(-2), at(1), 4, 2),
            (at(3), at(3), 1, 0),
            (at(5), datetime(2020, 3, 31, 23, 59), 44635, 0),
            (datetime(2020, 5, 1, 0, 1), datetime(2020, 5, 31, 23, 59), 44639, 0),
        ],
    ),
    "unsafe_archive_values": QueryCase(
        {
            "solar_readings": build_reading_series(
                "glo_std", {0: 9999.94, 1: 9999.96, 2: -99.94, 3: inf}
            ),
            "weather_readings": build_reading_series(
                "press", {0: 99999.4, 1: 99999.5, 2: -998.5, 3: -998.6}
            ),
        },
        "measure reading printed problem",
        [
            ("glo_std", -99.94, "-99.9", "looks_missing"),
            ("glo_std", 9999.96, "10000.0", "too_wide"),
            ("press", -998.6, "-999", "looks_missing"),
            ("press", 99999.5, "100000", "too_wide"),
        ],
    ),
    "sun_limit_flags": QueryCase(
        {
            "header_templates": POLE_TEMPLATES,
            "solar_readings": [
                reading("KXT", at(0), 1, glo_avg=100.0, dif_avg=50.5, dir_avg=-4.0),
                reading("KXT", at(1), 2, glo_avg=-4.5, dif_avg=inf, dir_avg=1361.5),
                reading("AAA", at(1), 1, glo_avg=-50.0),
            ],
        },
        "measure reading upper_limit flag",
        [
            ("dif_avg", 50.5, 50, "high"),
            ("dir_avg", 1361.5, 1361, "high"),
            ("glo_avg", -4.5, 100, "low"),
        ],
    ),
    "component_closure": QueryCase(
        {
            "header_templates": POLE_TEMPLATES,
            "solar_readings": [
                *(
                    row | {"dir_avg": 9.0, "dif_avg": 100.0}
                    for row in build_reading_series("glo_avg", {0: 92, 1: 108, 2: 109})
                ),
                reading("KXT", at(9), 9, glo_avg=500.0, dir_avg=9.0, dif_avg=50.0),
                # On day 172 the solar elevation is 23.45 degrees, and its sine is 0.39795.
                reading(
                    "KXT",
                    datetime(2020, 6, 20),
                    1,
                    glo_avg=497.95,
                    dir_avg=1000.0,
                    dif_avg=100.0,
                ),
            ],
        },
        "obs_date n_tested n_failed mean_ratio",
        [(MARCH.date(), 3, 1, approx(1.03)), (date(2020, 6, 20), 1, 0, approx(1))],
    ),
    "neighbour_comparison": QueryCase(
        {
            # A degree of latitude is 111.195 km.
            "header_templates": [
                template_row(station, position=(latitude, 0.0))
                for station, latitude in {"AAA": 0, "BBB": 0.449, "CCC": -0.45}.items()
            ],
            "solar_readings": [
                *build_reading_series("glo_avg", {0: 101, 1: 207, 2: 50}, "AAA"),
                *build_reading_series("glo_avg", {0: 100, 1: 200, 2: 90}, "BBB"),
                *build_reading_series("glo_avg", {0: 100}, "CCC"),
            ],
        },
        "station_a station_b distance_km n_minutes sum_ratio rms_difference",
        [("AAA", "BBB", approx(49.9265), 2, approx(308 / 300), approx(5))],
    ),
    "stuck_sensors": QueryCase(
        {
            "solar_readings": build_reading_series(
                "glo_avg",
                dict.fromkeys(range(-5, 5), 7.0)
                | dict.fromkeys(range(5, 14), 8.0)
                | dict.fromkeys([*range(20, 25), *range(26, 32)], 9.0)
                | dict.fromkeys(range(40, 52), nan),
            )
        },
        "measure first_minute last_minute n_minutes reading",
        [("glo_avg", at(-5), at(4), 10, 7.0)],
    ),
    "weather_spikes": QueryCase(
        {
            "quality_rules": RULES,
            "weather_readings": build_reading_series(
                "tp_sfc",
                {
                    -10: 20,
                    0: 25.5,
                    1: 99,
                    10: 20,
                    11: 25,
                    12: 20,
                    13: 14,
                    14: 20,
                    25: 30,
                    26: 20,
                },
            ),
        },
        "ts reading previous_reading next_reading",
        [(at(0), 25.5, 20, 20), (at(13), 14, 20, 20)],
    ),
    "hourly_statistics": QueryCase(
        {
            "solar_readings": [
                reading(
                    "KXT",
                    at(0),
                    1,
                    glo_avg=10.0,
                    glo_std=3.0,
                    glo_min=5.0,
                    glo_max=11.0,
                ),
                reading(
                    "KXT",
                    at(30),
                    2,
                    glo_avg=90.0,
                    glo_std=None,
                    glo_min=0.0,
                    glo_max=99.0,
                ),
                reading(
                    "KXT",
                    at(59),
                    3,
                    glo_avg=18.0,
                    glo_std=3.0,
                    glo_min=9.0,
                    glo_max=30.0,
                ),
                reading(
                    "KXT", at(60), 4, glo_avg=1.0, glo_std=2.0, glo_min=0.0, glo_max=4.0
                ),
            ]
        },
        "hour_start quantity n_minutes hour_avg hour_std hour_min hour_max",
        [
            (at(0), "glo", 2, 14, approx(5), 5, 30),
            (at(60), "glo", 1, 1, approx(2), 0, 4),
        ],
    ),
    "daily_irradiation": QueryCase(
        {
            "solar_readings": build_reading_series(
                "dir_avg", {-1: nan, 0: -30.0, 1: 119.0, 2: 120.0, 1439: 361.0}
            )
        },
        "obs_date glo_minutes glo_wh dir_minutes dir_wh sunshine_minutes",
        [
            (date(2020, 2, 29), 0, None, 0, None, 0),
            (MARCH.date(), 0, None, 4, approx(10), 2),
        ],
    ),
    "monthly_means": QueryCase(
        {
            "quality_rules": RULES,
            "solar_readings": build_reading_series(
                "glo_avg", {0: 10, 1: 20, 1440: 30, 60: 100, 120: 1501}
            ),
        },
        "measure n_minutes n_hours plain_mean cycle_mean",
        [("glo_avg", 4, 2, approx(40), approx(60))],
    ),
    "solar_with_latest_weather": QueryCase(
        {
            "solar_readings": build_reading_series(
                "glo_avg", {-2: nan, -1: 1, 9: 2, 10: 3, 21: 4}
            ),
            "weather_readings": build_reading_series(
                "press", {-1: 900, 19: 901, 20: nan}
            ),
        },
        "ts glo_avg weather_ts press",
        [
            (at(-2), None, None, None),
            (at(-1), 1, at(-1), 900),
            (at(9), 2, at(-1), 900),
            (at(10), 3, None, None),
            (at(21), 4, at(20), None),
        ],
    ),
    "interpolate_short_gaps": QueryCase(
        {
            "quality_rules": RULES,
            "solar_readings": build_reading_series(
                "glo_avg", {-3: 0, 3: 60, 10: 0, 11: 1501, 12: 8}
            ),
        },
        "ts gap_minutes estimate",
        [
            *((at(step - 3), 5, approx(10 * step)) for step in range(1, 6)),
            (at(11), 1, approx(4)),
        ],
    ),
    "largest_ramps": QueryCase(
        {
            "solar_readings": build_reading_series(
                "glo_avg", {-1: 50, **{n: 5 * (n % 2) for n in range(12)}, 13: 900}
            )
        },
        "ramp_rank ts ramp",
        [(1, at(0), -50), (2, at(1), 5), (3, at(2), -5), (10, at(9), 5)],
        where="ramp_rank NOT BETWEEN 4 AND 9",
    ),
    "approx_frequent_values": QueryCase(
        {
            "solar_readings": build_reading_series(
                "glo_avg", dict(enumerate([5, 5, 5, inf, -9999, -9999, 5.5]))
            )
        },
        "measure value_rank reading approx_count n_values",
        [("glo_avg", 1, -9999, 2, 3), ("glo_avg", 2, 5.5, 1, 3)],
    ),
    "month_minute_grid": QueryCase(
        DIRTY_TABLES,
        "station ts",
        [("KXT", FEBRUARY), ("KXT", at(-1))],
        where="ts NOT BETWEEN '2020-02-01 00:01:00' AND '2020-02-29 23:58:00'",
    ),
    "calendar_fields": QueryCase(
        DIRTY_TABLES,
        "grid_year day_of_year minute_of_day",
        [(2020, 32, 0), (2020, 60, 1439)],
        where="ts NOT BETWEEN '2020-02-01 00:01:00' AND '2020-02-29 23:58:00'",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_cases(spark, tmp_path_factory, CASES)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name].expected
