"""Test the feed, logger file, template and archive jobs against hand-computed results.

The malformed records in the test data are synthetic.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from sunledger.errors import InputError
from sunledger.plans import build, intake
from sunledger.queries.loggers import headerless_logger_files
from sunledger.sources.trees import list_logger_files
from tests.support import (
    MINUTE,
    feed_path,
    reading,
    format_record_lines,
    request_row,
    collect_sorted_rows,
    table,
    read_visible_files,
    write_text,
    write_warehouse,
)
from tests.worked import QueryCase, approx, run_cases

T0, T1, T2, T3 = (datetime(2020, 4, 1) + step * MINUTE for step in range(4))
SD, MD, WD = (feed_path("KXT", 2020, 4, feed) for feed in ("SD", "MD", "WD"))
APRIL_REQUESTS = [request_row(1, "KXT", 2020, 4), request_row(2, "KXT", 2020, 4)]
HEADER = ["*U0001", " 99  4 2020  1", "*U0100"]
TEMPLATE_ROWS = [("header_kxt.txt", "*U0001\r+099 1 2019 1 old\r\né  \n*U0100\n")]
ALIASES = [("time", "timestamp"), ("temp", "tp_sfc")]


def numbered(files: dict) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def build_feed_tables(files: dict[str, list[str]], **tables) -> dict:
    return {"feed_lines": numbered(files), "archive_requests": APRIL_REQUESTS, **tables}


PAIRED_FEED_FILES = {
    SD: [
        "acronym,timestamp,day,glo_avg,tp_sfc,day_sd,,Rain,NA",
        f"KXTX,{T0},092,1.5,,x,y,a=b",
        f"KXT,{T0},9,9,9",
        f"KXT,{T1},,,20",
    ],
    MD: [
        "acronym;timestamp;tp_sfc;press;rain;min;NA",
        f'KXT;{T0};18;900;" 0;2";7;z',
        f"KXT;{T1};19;;0.5",
        f"KXT;{T2};;",
    ],
}
MALFORMED_LINES = [
    "acronym,timestamp,tp_sfc,press,rain",
    "KXT",
    f"KXT,{T0}Z,inf,inf,x",
    "KXT,x,x,x,x,x",
    'KXT,NA," 1,5 "',
]
REDELIVERED_LINES = [
    "acronym,timestamp,dir_avg,glo_avg",
    f"KXT,{T0},1,1.5",
    f"KXT,{T1},,2.50",
    f"KXT,{T1},9",
    f"KXT,{T3}",
]
SEPTEMBER_FEED_PATH = feed_path("KXT", 2020, 9, "MD")
SUBMITTED_LINES = [
    line
    for ts, value in ((T0, 2), (T0, 9), (T1, 3), (T2, 3))
    for line in format_record_lines(ts, {"glo_avg": value})
]
SITE_TEMPLATE_TEXT = "*U0001\n7\n*U0004\n\n\n\n\n\n80.5 140 250\n\n360 9 361 80 -1 -1\n10 9 0 2\n*U0007\n5 50"
LOGGER_PATHS = {
    1: "/d/coleta/KXT/2020/a_AMB.dat",
    2: "/d/Historico/kxt/b.dat",
    3: "/d/coleta/x/../kxt/2020/empty_AMB.dat",
    4: "/d/coleta/kxt1/copy.dat",
    5: "/d/notes.txt",
}
LOGGER_DOWNLOAD_LINES = [
    "preamble",
    '"TIME", Temp ,Batt,batt',
    f"{T0},1,12.5,x",
    f"{T1},2,NAN,3",
]
LOGGER_TABLES = {
    "column_aliases": ALIASES,
    "logger_files": [
        (file_id, path, {1: T1, 4: T0}.get(file_id))
        for file_id, path in LOGGER_PATHS.items()
    ],
    "logger_lines": numbered(
        {
            1: LOGGER_DOWNLOAD_LINES,
            2: [
                f"{T2},7,0,0",
                "",
                f"8,{T2},0,0",
                f"{T2},9",
                "2020-02-30 00:00:00,1,1,1",
            ],
            4: [f"{line}\r" for line in LOGGER_DOWNLOAD_LINES],
            5: LOGGER_DOWNLOAD_LINES,
        }
    ),
}
WIND_LINES = [
    "time,WS_avg,ws_avg,wd_avg",
    f"{T1},0,x,360",
    f"{T0},NAN,1,0",
    f"{T0},-0.1,1,1",
    f"{T0},1,1,360.5",
    f"{T0},x,1,1",
    f"{T0},1,1",
    "2020-05-01 00:00:30,2.5,1,",
]
STORED_TABLES = {
    "archive_requests": APRIL_REQUESTS,
    "header_templates": TEMPLATE_ROWS,
    "solar_readings": [
        reading("KXT", T1, 1, glo_avg=2.5),
        reading("KXT", T0, 2, glo_avg=1.5, glo_std=0.25),
    ],
    "weather_readings": [reading("KXT", T0, 1, tp_sfc=-0.04)],
}

CASES = {
    "stamp_headers": QueryCase(
        {
            "archive_requests": [*APRIL_REQUESTS, request_row(3, "AAA", 2020, 4)],
            "header_templates": TEMPLATE_ROWS,
        },
        "file_name line_no line",
        [
            ("kxt0420.dat", *line)
            for line in enumerate(["*U0001", " 99  4 2020  1", "é  ", "*U0100"], 1)
        ],
    ),
    "concat_header_body": QueryCase(
        STORED_TABLES,
        "line_no line",
        [
            (4, "*U0100"),
            (5, "  1    0      2   0.2 -999 -999   -999 -99.9 -999 -999"),
            (
                6,
                "           -999 -99.9 -999 -999   -999 -99.9 -999 -999     -0.0 -99.9 -999",
            ),
        ],
        where="line_no BETWEEN 4 AND 6",
    ),
    "order_archive_lines": QueryCase(
        STORED_TABLES,
        "line_no line",
        [
            (7, "  1    1      2 -99.9 -999 -999   -999 -99.9 -999 -999"),
            (86403, " 30 1439   -999 -99.9 -999 -999   -999 -99.9 -999 -999"),
            (
                86404,
                "           -999 -99.9 -999 -999   -999 -99.9 -999 -999    -99.9 -99.9 -999",
            ),
        ],
        where="line_no < 5 OR line_no = 7 OR line_no > 86402",
    ),
    "align_feed_files": QueryCase(
        build_feed_tables(PAIRED_FEED_FILES),
        "day_of_year minute_of_day acronym_sd day_sd glo_avg tp_sfc press rain",
        [
            (92, 0, "KXTX", "092", 1.5, None, 900, None),
            (92, 1, "KXT", None, None, 20, None, 0.5),
            (92, 2, *[None] * 6),
        ],
        where="ts < '2020-04-01 00:03:00'",
    ),
    "align_month": QueryCase(
        build_feed_tables(PAIRED_FEED_FILES),
        "minute_of_day acronym_sd day_sd min_sd press further_fields",
        [
            (0, "KXTX", "092", None, 900, "Rain=a=b\nrain= 0;2"),
            (1, "KXT", None, None, None, "rain=0.5"),
        ],
        where="ts < '2020-04-01 00:02:00'",
    ),
    "project_new_columns": QueryCase(
        build_feed_tables(PAIRED_FEED_FILES),
        "line_no tp_sfc press further_fields",
        [(2, None, 900, "rain= 0;2"), (3, None, None, "rain=0.5"), (4, None, None, "")],
    ),
    "carry_extra_columns": QueryCase(
        build_feed_tables(PAIRED_FEED_FILES),
        "ts column_name feed field_text",
        [
            (T0, "Rain", "SD", "a=b"),
            (T0, "acronym_sd", "SD", "KXTX"),
            (T0, "day_sd", "SD", "092"),
            (T0, "rain", "MD", " 0;2"),
            (T1, "acronym_sd", "SD", "KXT"),
            (T1, "rain", "MD", "0.5"),
        ],
    ),
    "shadowed_weather_values": QueryCase(
        build_feed_tables(PAIRED_FEED_FILES),
        "ts measure sd_value md_value effect",
        [(T0, "tp_sfc", None, 18, "lost"), (T1, "tp_sfc", 20, 19, "overridden")],
    ),
    "standardize_feed_files": QueryCase(
        build_feed_tables(
            {
                WD: [
                    ' acronym;"timestamp";note;timestamp\r',
                    '\tKXT;2020/04/01 00:01;"a,""b""";NA\r',
                    "units",
                    'KXT; 2020-04-01T00:00:30+00:30 ;"x;y";1/2',
                    "KXT;2020-04-30 22:00-03:30; NA ",
                    "KXT;2020-04-01 00:00:00Z",
                    "KXT;NaN",
                ],
                SD: ["acronym,timestamp", "KXT,2020/04/31 00:00"],
                MD: ["acronym,timestamp,press", "KXT,, "],
            }
        ),
        "file_path line_no line",
        [
            (WD, 1, "acronym,timestamp,note,timestamp"),
            (WD, 2, 'KXT,2020-04-01 00:01:00,"a,""b""",'),
            (WD, 3, "KXT,2020-03-31 23:30:30,x;y,1/2"),
            (WD, 4, "KXT,2020-05-01 01:30:00, NA ,"),
            (WD, 5, "KXT,2020-04-01 00:00:00,,"),
            (WD, 6, "KXT,,,"),
        ],
    ),
    "dropped_feed_lines": QueryCase(
        build_feed_tables(
            {
                MD: [
                    "acronym,x",
                    " \r",
                    "acronym,x\r",
                    "\tKXTX,1",
                    "kxt,1",
                    '"KXT",1',
                    "AAA,1",
                ],
                "x.csv": ["a", "b"],
            }
        ),
        "line_no line reason",
        [
            (2, " \r", "blank"),
            (3, "acronym,x\r", "repeated_header"),
            (5, "kxt,1", "misspelled_station"),
            (6, '"KXT",1', "misspelled_station"),
            (7, "AAA,1", "other"),
        ],
    ),
    "bad_feed_lines": QueryCase(
        build_feed_tables({MD: MALFORMED_LINES}),
        "line_no column_name problem field_text",
        [
            (3, "press", "bad_number", "inf"),
            (3, "timestamp", "bad_timestamp", "2020-04-01 00:00:00Z"),
            (4, "*", "extra_fields", None),
            (5, "tp_sfc", "bad_number", "1,5"),
        ],
    ),
    "feed_header_drift": QueryCase(
        build_feed_tables(
            {
                MD: ["a,b,c,a"],
                SEPTEMBER_FEED_PATH: ['"b";z;a;B'],
                feed_path("KXT", 2021, 1, "MD"): ["b,a"],
            }
        ),
        "previous_path n_columns added removed reordered",
        [
            (None, 3, None, None, None),
            (MD, 4, "B,z", "c", True),
            (SEPTEMBER_FEED_PATH, 2, "", "B,z", False),
        ],
    ),
    "redelivery_diff": QueryCase(
        build_feed_tables(
            {SD: REDELIVERED_LINES},
            solar_readings=[*STORED_TABLES["solar_readings"], reading("KXT", T2, 3)],
        ),
        "ts change_type changed_measures",
        [
            (T0, "changed", "glo_std,dir_avg"),
            (T2, "removed", None),
            (T3, "added", None),
        ],
    ),
    "compare_station_rules": QueryCase(
        LOGGER_TABLES,
        "file_id lenient_station strict_station agree",
        [
            (1, "KXT", "kxt", True),
            (2, "desconhecido", "kxt", False),
            (3, "kxt", "kxt", True),
            (4, "kxt1", None, False),
            (5, "desconhecido", None, False),
        ],
    ),
    "headerless_logger_files": QueryCase(
        LOGGER_TABLES,
        "file_id station feed n_lines n_timed_lines reason",
        [(2, "kxt", "INDEFINIDO", 5, 3, "no_header"), (3, "kxt", "MD", 0, 0, "empty")],
    ),
    "recover_headerless_files": QueryCase(
        LOGGER_TABLES, "file_id line_no donor_file_id ts tp_sfc", [(2, 1, 1, T2, 7)]
    ),
    "unmapped_logger_columns": QueryCase(
        LOGGER_TABLES, "raw_name n_files n_stations n_values", [("batt", 2, 1, 2)]
    ),
    "duplicate_logger_files": QueryCase(
        LOGGER_TABLES,
        "file_id keep_file_id n_copies n_lines",
        [(1, 4, 3, 4), (4, 4, 3, 4), (5, 4, 3, 4)],
    ),
    "catalog_rollup": QueryCase(
        LOGGER_TABLES,
        "station feed file_year n_files n_empty n_lines last_modified",
        [
            ("*", "*", "*", 4, 1, 13, T1),
            ("kxt", "*", "*", 3, 1, 9, T1),
            ("kxt", "INDEFINIDO", "*", 1, 0, 5, None),
            ("kxt", "INDEFINIDO", "unknown", 1, 0, 5, None),
            ("kxt", "MD", "*", 2, 1, 4, T1),
            ("kxt", "MD", "2020", 2, 1, 4, T1),
            ("unknown", "*", "*", 1, 0, 4, T0),
            ("unknown", "INDEFINIDO", "*", 1, 0, 4, T0),
            ("unknown", "INDEFINIDO", "unknown", 1, 0, 4, T0),
        ],
    ),
    "format_wind_feeds": QueryCase(
        LOGGER_TABLES
        | {
            "logger_lines": numbered(
                {
                    1: LOGGER_DOWNLOAD_LINES,
                    2: WIND_LINES,
                    3: ["time,wd_avg", f"{T0},5"],
                    4: WIND_LINES,
                }
            )
        },
        "file_path line_no ts ws_avg wd_avg",
        [
            (WD, 2, T0, None, 0),
            (WD, 3, T0, None, 5),
            (WD, 4, T1, 0, 360),
            (
                feed_path("KXT", 2020, 5, "WD"),
                2,
                datetime(2020, 5, 1, 0, 0, 30),
                2.5,
                None,
            ),
        ],
    ),
    "audit_archive_minutes": QueryCase(
        {
            "submitted_lines": numbered(
                {
                    "kxt0420.dat": [
                        *HEADER,
                        *(
                            line
                            for ts in (T1, T1, datetime(2020, 5, 31), T0)
                            for line in format_record_lines(ts, {})
                        ),
                        *(f"{line} " for line in format_record_lines(T2, {})),
                    ],
                    "kxt0520.dat": HEADER,
                    "kxt0620.dat": ["*U0001", " 99 13 2020  1"],
                }
            )
        },
        "file_name name_matches expected_minutes present_minutes absent_minutes repeated backward impossible",
        [
            ("kxt0420.dat", True, 43200, 2, 43198, 1, 1, 1),
            ("kxt0520.dat", False, 43200, 0, 43200, 0, 0, 0),
        ],
    ),
    "reconcile_archives": QueryCase(
        STORED_TABLES
        | {"submitted_lines": numbered({"kxt0420.dat": HEADER + SUBMITTED_LINES})},
        "measure n_equal n_different n_only_archive n_only_stored",
        [
            ("glo_avg", 1, 1, 1, 0),
            ("glo_max", 0, 0, 0, 0),
            ("glo_min", 0, 0, 0, 0),
            ("glo_std", 0, 0, 0, 1),
        ],
        where="measure LIKE 'glo%'",
    ),
    "submission_backlog": QueryCase(
        STORED_TABLES
        | {
            "submitted_lines": [("kxt0120.dat", 1, "")],
            "solar_readings": [
                reading("AAA", T0, 1),
                *(reading("KXT", T0.replace(month=month), 1) for month in (1, 2, 3, 4)),
            ],
            "weather_readings": [
                reading("AAA", T0, 1),
                *(
                    reading("KXT", T0.replace(month=month), line_no)
                    for month in (3, 4)
                    for line_no in (1, 2)
                ),
            ],
        },
        "file_name solar_rows weather_rows last_requested_at status",
        [
            ("aaa0420.dat", 1, 1, None, "no_template"),
            ("kxt0120.dat", 1, 0, None, "submitted"),
            ("kxt0220.dat", 1, 0, None, "missing_feed"),
            ("kxt0320.dat", 1, 2, None, "not_requested"),
            ("kxt0420.dat", 1, 2, datetime(2021, 1, 1, 0, 2), "requested"),
        ],
    ),
    "check_templates": QueryCase(
        {
            "header_templates": [
                ("a.txt", f"{'x' * 80}\n1\tx x 4 {'é' * 90}\r*U0100\r\n"),
                ("b.txt", f"{'x' * 81}\n1 2 3\n\t\n*U0100\n*U0100"),
                ("c.txt", ""),
            ]
        },
        "file_name n_lines long_lines illegal_lines usable ends_with_marker passed",
        [
            ("a.txt", 3, 0, 0, True, True, True),
            ("b.txt", 5, 1, 1, *[False] * 3),
            ("c.txt", 0, 0, 0, *[False] * 3),
        ],
    ),
    "check_draft_headers": QueryCase(
        {
            "header_sections": [("*A", 1, 0), ("*B", 0, 2)],
            "header_fields": [
                ("month", "*A", 1, 4, 6, "integer", 1, 12, None),
                ("gain", "*B", 1, 1, 5, "decimal", 0, float("nan"), ["-1.0"]),
                ("bought", "*B", 1, 7, 14, "date", None, None, ["XXX"]),
                ("in_use", "*B", 2, 1, 1, "flag", None, None, None),
                ("maker", "*B", 2, 3, 80, "text", None, None, None),
            ],
            "draft_headers": [
                (
                    "aaa0420.dat",
                    "*A\r\n 99  4 2020\r*B\n  0.0 02/29/20\nY Optics\n -1.0 XXX\nN x\n",
                ),
                (
                    "bbb0420.dat",
                    f"*A\n 99 13 2020\n*B\n -0.1 02/29/21\ny \n    1 xxx\nY é{'x' * 78}",
                ),
                ("ccc0420.dat", "note\n*B\nonly one\n*C\n*B"),
            ],
        },
        "file_name line_no field_name problem",
        [
            ("bbb0420.dat", 2, "*", "not_the_named_month"),
            ("bbb0420.dat", 2, "month", "out_of_range"),
            ("bbb0420.dat", 4, "bought", "no_such_date"),
            ("bbb0420.dat", 4, "gain", "out_of_range"),
            ("bbb0420.dat", 5, "in_use", "bad_format"),
            ("bbb0420.dat", 5, "maker", "blank"),
            ("bbb0420.dat", 6, "bought", "bad_format"),
            ("bbb0420.dat", 6, "gain", "bad_format"),
            ("bbb0420.dat", 7, "*", "too_long"),
            ("bbb0420.dat", 7, "maker", "bad_format"),
            ("ccc0420.dat", 0, "*", "missing_section"),
            ("ccc0420.dat", 1, "*", "outside_section"),
            ("ccc0420.dat", 2, "*", "wrong_size"),
            ("ccc0420.dat", 4, "*", "unknown_section"),
            ("ccc0420.dat", 5, "*", "repeated_section"),
        ],
    ),
    "station_sites": QueryCase(
        {
            "header_templates": [
                ("header_aaa.txt", SITE_TEMPLATE_TEXT),
                ("header_bbb.txt", "*U0001\n7.0"),
                ("header_CCC.txt", "*U0001\n7"),
            ]
        },
        "station station_number latitude longitude altitude horizon_points max_elevation max_azimuth",
        [
            ("AAA", 7, approx(-9.5), approx(-40), 250, 3, 9, 10),
            ("BBB", None, None, None, None, 0, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_cases(spark, tmp_path_factory, CASES)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name].expected


def test_headerless_file_raises_when_fail_is_enabled(spark, tmp_path):
    with pytest.raises(InputError, match="b.dat"):
        headerless_logger_files(
            spark, write_warehouse(tmp_path, LOGGER_TABLES), fail=True
        )
    valid_tables = LOGGER_TABLES | {"logger_files": LOGGER_TABLES["logger_files"][:1]}
    assert headerless_logger_files(
        spark, write_warehouse(tmp_path / "sound", valid_tables), fail=True
    ).isEmpty()


def test_merged_table_includes_extra_feed_columns(spark, site):
    for name, lines in PAIRED_FEED_FILES.items():
        write_text(site.feeds, name, lines)
    merged = (
        build.build_merged_table(spark, site, "KXT", 2020, 4)
        .toArrow()
        .sort_by("timestamp")
    )
    first_row = {
        name: value
        for name, value in merged.slice(0, 1).to_pylist()[0].items()
        if value is not None
    }
    assert merged.num_rows == 43200 and merged.column_names[24:] == [
        "acronym_sd",
        "day_sd",
        "Rain",
        "NA",
        "rain",
    ]
    assert first_row == {
        "timestamp": T0,
        "acronym": "KXT",
        "year": 2020,
        "day": 92,
        "min": 0,
        "glo_avg": 1.5,
        "press": 900,
        "acronym_sd": "KXTX",
        "day_sd": "092",
        "Rain": "a=b",
        "rain": " 0;2",
    }


def test_quarantines_invalid_wind_records_and_preserves_other_files(spark, site):
    for station in ("kxt", "aaa"):
        write_text(site.raw, f"coleta/{station}/a_RAD.dat", WIND_LINES[:-1])
    write_text(site.feeds, SD, ["earlier"])
    catalog = intake.write_catalog(list_logger_files(spark, site.raw), site)
    intake.format_wind_files(
        catalog, table(spark, "column_aliases", ALIASES), site, station="KXT"
    )
    assert read_visible_files(site.feeds) == {
        SD: b"earlier\n",
        WD: f"acronym,timestamp,ws_avg,wd_avg\nKXT,{T0},,0.0\nKXT,{T1},0.0,360.0\n".encode(),
    }
    reasons = ["out_of_range:ws_avg", "out_of_range:wd_avg", "garbled:ws_avg", "ragged"]
    quarantined_df = spark.read.parquet(f"{site.quarantine}/logger_records")
    assert collect_sorted_rows(quarantined_df, "line_no", "line", "reason") == list(
        zip(range(4, 8), WIND_LINES[3:], reasons)
    )
