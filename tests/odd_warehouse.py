"""Generators for a small test warehouse of edge cases. All names, values and data errors are synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from sunledger.layout import MEASURES, SOLAR_MEASURES, WEATHER_MEASURES
from tests.support import (
    MD_HEADER,
    MINUTE,
    SD_HEADER,
    feed_path,
    reading,
    format_record_lines,
    request_row,
    build_stamped_header,
    template_row,
    template_lines,
)

EDGE_CASE_VALUES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.04,
    0.05,
    0.25,
    0.35,
    0.45,
    0.5,
    1.5,
    2.5,
    -2.5,
    -99.9,
    -99.94,
    -998.6,
    -999.0,
    -9999.0,
    9999.96,
    123456.0,
    2.0**52 + 1,
    2.0**63,
    -3.4e38,
)

# Start times of windows that span a month boundary, a year boundary, a daylight-saving gap in the
# session time zone, a week boundary, and the end of a leap day.
WINDOW_STARTS = (
    datetime(2018, 10, 31, 23, 25),
    datetime(2018, 11, 3, 23, 40),
    datetime(2018, 11, 11, 23, 30),
    datetime(2018, 11, 20, 14, 40),
    datetime(2018, 12, 31, 23, 30),
    datetime(2020, 2, 29, 23, 10),
)


def _random_typical_value(rng: random.Random, measure: str) -> float:
    baseline = {"tp_sfc": 20, "humid_sfc": 60, "press": 950}.get(
        measure, 3 if "std" in measure else 300
    )
    return round(baseline + rng.uniform(-2, 2) + rng.choice([0] * 12 + [-9, 9]), 2)


def _random_measure_values(
    rng: random.Random, measures: Sequence[str], edge_case_rate: float = 0.06
) -> dict:
    return {
        m: (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < edge_case_rate
            else _random_typical_value(rng, m)
        )
        for m in measures
    }


def _generate_timestamps(
    rng: random.Random, start: datetime, step: int = 1
) -> Iterator[datetime]:
    """Yield timestamps over a 70-minute window, with random gaps and duplicates."""
    for offset in range(0, 70, step):
        yield from [start + offset * MINUTE] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])


def _generate_readings(
    rng: random.Random, measures: Sequence[str], step_by_station: dict[str, int]
) -> list[dict]:
    rows = []
    for (station, step), start in itertools.product(
        step_by_station.items(), WINDOW_STARTS
    ):
        for ts in _generate_timestamps(rng, start, step):
            row = reading(station, ts, 0, **_random_measure_values(rng, measures))
            delays = [timedelta(days=900), timedelta(seconds=-400.5)]
            row["received_at"] += rng.choice([timedelta(0)] * 9 + delays)
            bad_timestamps = [
                None,
                ts + timedelta(seconds=30),
                ts + timedelta(microseconds=1),
                *WINDOW_STARTS[:2],
            ]
            row["ts"] = rng.choice([*bad_timestamps, datetime(2000, 1, 1), *[ts] * 90])
            rows.append(row)
    for start, stuck_value in zip(
        WINDOW_STARTS, (7.5, 0.0, -9999.0, math.inf, 12.0, None)
    ):
        values = dict.fromkeys(measures, stuck_value)
        rows += [
            reading("STK", start + offset * MINUTE, 0, **values)
            for offset in range(22, 44)
            if offset != 24
        ]
    rows.append(
        reading(
            "AAA",
            datetime(1918, 11, 30, 23, 59),
            0,
            **_random_measure_values(rng, measures),
        )
    )
    for ts in (
        datetime(1, 1, 1),
        datetime(1000, 2, 28),
        datetime(9999, 12, 31, 23, 50),
    ):
        rows.append(reading("BBB", ts, 0, **_random_measure_values(rng, measures)))
        rows.append(reading("BBB", WINDOW_STARTS[0], 0) | {"ts": ts})
    rows.append(reading("NUL", datetime(2018, 11, 1), 0) | {"ts": None})
    rng.shuffle(rows)
    return [row | {"line_no": 37 * index - 500} for index, row in enumerate(rows)]


def _number_lines(
    key: object, lines: Sequence[str], start: int = 1, step: int = 1
) -> list[tuple]:
    return [(key, start + step * index, line) for index, line in enumerate(lines)]


def _generate_csv_lines(
    rng: random.Random, station: str, header: str, start: datetime
) -> list[str]:
    separator = ";" if ";" in header else ","

    def generate_field(column: str, ts: datetime) -> str:
        if column in MEASURES:
            edge_cases = ["", "NA", "#N/A N/A", "-1.#IND", "None", '""']
            edge_cases += ['"1.5"', " 2.5 ", "+.5", "3.", "1E2", "-0.04"]
            return (
                rng.choice(edge_cases)
                if rng.random() < 0.15
                else str(_random_typical_value(rng, column))
            )
        return rng.choice(
            {
                "acronym": [station] * 8 + [f"\t{station}", f"{station}X"],
                "timestamp": [
                    *[str(ts)] * 20,
                    ts.isoformat(),
                    f" {ts} ",
                    f'"{ts}"',
                    "",
                    "NaN",
                    f"{ts:%F %R}:30",
                ],
                "note": [
                    "",
                    "NA",
                    '"a, ""b""; c"',
                    "cúpula",
                    '"never closed, oh',
                    'say "so"',
                    f'"{"xy" * 9000}"',
                ],
            }.get(column.strip('"'), ["1", "07", "oops", ""])
        )

    lines = [
        separator.join(generate_field(column, ts) for column in header.split(separator))
        for ts in _generate_timestamps(rng, start)
    ]
    noise_lines = [
        "",
        "  \r",
        header,
        ",,W/m2",
        f"{station.lower()},x",
        f'"{station}",x',
        "ZZZ,1",
        station,
    ]
    return [header, *noise_lines, *lines, f"{station}{separator}{start + 80 * MINUTE}"]


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    november_ts = WINDOW_STARTS[1]
    reordered_header = ",".join(
        (
            "acronym",
            '"timestamp"',
            "day",
            *reversed(SOLAR_MEASURES),
            "glo_avg",
            "tp_sfc",
            "note",
        )
    )
    malformed_lines = [
        f"BAD,{november_ts},1,2,3,4",
        f"BAD,{november_ts}+03:00,1d,0x10,1e999",
        "BAD,2018-02-30 00:00:00,Infinity, NA ,inf",
        "BAD,2018-11-04 24:00:00, ,--,1.2.3",
        "BAD,2018-11-04,１,-inf,",
    ]
    files = {
        ("AAA", 2018, 11, "SD"): _generate_csv_lines(
            rng, "AAA", reordered_header, november_ts
        ),
        ("AAA", 2018, 11, "MD"): _generate_csv_lines(
            rng, "AAA", f"{MD_HEADER},rain,year", november_ts
        ),
        ("AAA", 2018, 11, "WD"): _generate_csv_lines(
            rng, "AAA", "acronym;timestamp;ws_avg;wd_avg;note", WINDOW_STARTS[2]
        ),
        ("AAA", 1918, 11, "SD"): [SD_HEADER],
        ("AAA", 1918, 11, "MD"): [MD_HEADER],
        ("AAA", 2018, 10, "SD"): [f" {SD_HEADER}\t"],
        ("AAA", 2019, 1, "MD"): [MD_HEADER, "AAA,2019-01-01 00:00:00,inf,-inf,1e30"],
        ("BBB", 2020, 2, "SD"): _generate_csv_lines(
            rng, "BBB", SD_HEADER.replace(",", ";"), WINDOW_STARTS[5]
        ),
        ("BBB", 2020, 2, "MD"): [
            f"{line}\r"
            for line in _generate_csv_lines(rng, "BBB", MD_HEADER, WINDOW_STARTS[5])
        ],
        ("BBB", 2018, 11, "SD"): [
            SD_HEADER.replace("timestamp", "Timestamp"),
            "BBB,whenever,1",
        ],
        ("BBB", 2018, 11, "MD"): [MD_HEADER],
        ("BBB", 2018, 12, "SD"): [SD_HEADER],
        ("BBB", 2018, 12, "MD"): ["acronym,timestamp,tp_sfc"],
        ("BBB", 2019, 3, "MD"): ["", "BBB"],
        ("STK", 2018, 10, "WD"): [
            "acronym;timestamp;a,b",
            "STK;2018/10/31 23:50-03:00;1,5",
            "STK;2018-10-31T23:50Z",
        ],
        ("STK", 2018, 10, "MD"): [MD_HEADER, "STK,2018-10-31 23:50:00,7.5,7.5,7.5"],
        ("BAD", 2018, 11, "SD"): [SD_HEADER],
        ("BAD", 2018, 11, "MD"): [MD_HEADER, *malformed_lines],
        **{(station, 2018, 11, "SD"): [SD_HEADER] for station in ("NUL", "NOT")},
        **{(station, 2018, 11, "MD"): [MD_HEADER] for station in ("NUL", "NOT")},
    }
    september_path = feed_path("AAA", 2018, 9, "SD")
    invalid_paths = [
        "",
        "AAA",
        "../up.csv",
        "/abs.csv",
        september_path.replace("_SD_", "_MD_"),
        f"{september_path}\n",
    ]
    invalid_paths += [feed_path("AAA", 2018, 13, "SD"), feed_path("aaa", 2018, 1, "SD")]
    rows = [
        row
        for path in invalid_paths
        for row in _number_lines(path, [SD_HEADER, "AAA,nonsense"])
    ]
    for key, lines in files.items():
        rows += _number_lines(
            feed_path(*key), lines, *((5, 700) if key[0] == "BBB" else (1, 1))
        )
    return rows


def _build_archive_requests() -> list[tuple]:
    station_months = [
        ("AAA", 1918, 11),
        ("AAA", 2018, 11),
        ("BBB", 2020, 2),
        ("AAA", 2018, 11),
        ("AAA", 2118, 11),
        ("AAA", 2018, 10),
        ("BBB", 2018, 11),
        ("BBB", 2018, 12),
        ("BAD", 2018, 11),
        ("NUL", 2018, 11),
        ("NOT", 2018, 11),
        ("aaa", 2018, 11),
        ("AAA\n", 2018, 11),
        (" AAA", 2018, 11),
        ("AAA", 18, 11),
        ("AAA", 2018, 13),
        ("AAA", None, 11),
        (None, None, None),
        (None, None, None),
    ]
    rows = [
        request_row(request_id, *station_month)
        for request_id, station_month in enumerate(station_months)
    ]
    return rows + rows[1:4]


def _build_header_templates() -> list[tuple]:
    def build_template(
        file_name: str, overrides: dict[int, str], line_ending: str = "\n"
    ) -> tuple[str, str]:
        lines = [
            overrides.get(line_no, line)
            for line_no, line in enumerate(template_lines(), 1)
        ]
        return file_name, "".join(line + line_ending for line in lines)

    return [
        template_row("AAA"),
        build_template(
            "header_bbb.txt",
            {2: "+0007\t1 2019 -0 edited", 23: "  81.200 140.100  250"},
            "\r\n",
        ),
        build_template(
            "header_ccc.txt",
            {23: " 179.9 359.9 1e2", 25: "5 x 7 9 361 80 9", 26: " 9 -1 -1 3"},
            "\r",
        ),
        build_template("header_nul.txt", {2: " ??  1 2019  1", 23: "81 140 high"}),
        build_template(
            "header_stk.txt",
            {2: f"{10**22} 1 2019 1", 14: "é" * 81, 15: "*U0100", 16: "*U0004"},
        ),
        build_template("header_a b.txt", {23: " 179.8 170.0 5"}),
        ("header_emp.txt", ""),
        ("header_one.txt", "\n"),
        ("header_bom.txt", "\ufeff*U0001\n1 2 3 4\x0b\n\u2028\n*U0100\n\n"),
        ("../_header*:.gz", "*U0100"),
    ]


def _generate_submitted_lines(
    rng: random.Random, solar_rows: list[dict]
) -> list[tuple]:
    november_rows = [
        row
        for row in solar_rows
        if row["station"] == "AAA" and row["ts"] and row["file_month"] == 11
    ]
    november_lines = [
        line for row in november_rows for line in format_record_lines(row["ts"], row)
    ]
    valid_lines = [
        line
        for ts in _generate_timestamps(rng, WINDOW_STARTS[3])
        for line in format_record_lines(ts, _random_measure_values(rng, MEASURES, 0))
    ]
    first, second = valid_lines[:2]
    malformed_lines = [
        first + " ",
        second,
        first,
        second + "\r",
        first[:20] + "x" + first[21:],
        second,
        first,
        "\t" + second[1:],
        first[:-1],
        second[:30] + "é" + second[31:],
        "",
        "😀" * 74,
        second,
        first,
        " 31" + first[3:],
        second,
        "  1 1440" + first[8:],
        second,
        " -1   -0" + first[8:],
        second,
        " 1 " + first[3:],
        second,
        *valid_lines[2:9],
    ]
    header_with_duplicates = build_stamped_header(2019, 3)
    header_with_duplicates[-1:-1] = [
        " 0 0 0 2 902 0",
        " 0 0 0 4 777 0",
        "no assignment",
        "*U0009",
        " 0 0 0 5 901 0",
    ]
    files = {
        "aaa1118.dat": build_stamped_header(2018, 11) + november_lines,
        "aaa1018.dat": build_stamped_header(2018, 10),
        "aaa1218.dat": build_stamped_header(2018, 12, serial="A 7") + valid_lines,
        "aaa0119.dat": build_stamped_header(2019, 1, sensitivity=math.nan),
        "aaa0319.dat": header_with_duplicates,
        "bbb1118.dat": build_stamped_header(2018, 11) + malformed_lines,
        "bbb0220.dat": build_stamped_header(1920, 2) + valid_lines,
        "bbb0200.dat": build_stamped_header(1000, 2) + valid_lines[:2],
        "bbb1218.dat": build_stamped_header(2018, 10)[:-1]
        + ["*U0100\r", *valid_lines[:4]],
        "ccc1118.dat": ["*U0100", *valid_lines[:4]],
        "ccc1218.dat": ["\ufeff*U0001", "1 13 2018", "x" * 81],
        "_odd/../name*.gz": build_stamped_header(2018, 11) + valid_lines[:2],
    }
    files_with_line_gaps = ("aaa1218.dat", "bbb1118.dat")
    return [
        row
        for file_name, lines in files.items()
        for row in _number_lines(
            file_name,
            lines,
            *((3, 1001) if file_name in files_with_line_gaps else (1, 1)),
        )
    ]


def _generate_logger_tables(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def generate_records(start: datetime, n_values: int) -> list[str]:
        edge_cases = [
            "",
            "NAN",
            '"nan"',
            "INF",
            "ERR",
            "1e999",
            "-9999",
            ' "4.5" ',
            "1,2",
        ]
        return [
            f'"{ts}",'
            + ",".join(
                rng.choice(edge_cases + [f"{rng.uniform(1, 50):.2f}"] * 90)
                for _ in range(n_values)
            )
            for ts in _generate_timestamps(rng, start)
        ]

    solar_header = [
        '"LOGGER","x"',
        ' "Time UTC" ,GHI,ghi,Mystery,mystery,,AirT\r',
        "TS,W/m2",
    ]
    weather_header = ["TIMESTAMP,AirT,PRESSÃO,Bateria Ção"]
    solar_lines = generate_records(WINDOW_STARTS[0], 6)
    weather_lines = generate_records(WINDOW_STARTS[0], 3)
    bad_timestamp_lines = [
        "2018-11-01 00:00:30,1,1,1",
        "2000-01-01 00:00:00,1,1,1",
        "2018-02-30 00:00:00,1,1,1",
    ]
    bad_timestamp_lines += [
        "0000-01-01 00:00:00,1,1,1",
        "0001-01-01 00:00:00,1,1,1",
        "9999-12-31 23:59:59,1,1,1",
    ]
    files = {
        **{
            f"/d/coleta/AAA/2018/A_RAD_{offset}.dat": solar_header
            + solar_lines[offset : offset + 12]
            for offset in range(0, 70, 10)
        },
        "/d/HISTORICO/./aaa//1999/0018/x/../A_RAD_AMB.dat": weather_header
        + weather_lines
        + weather_header,
        "/d/coleta/AAA/reset_AMB.dat": weather_header
        + bad_timestamp_lines
        + ["2018-11-01T00:01:00,1,1,1"],
        "/d/garimpo/bbb/copy_RAD.dat": [
            f"{line.removesuffix('\r')}\r" for line in solar_header + solar_lines[:12]
        ],
        "/d/garimpo/./bbb/copy_RAD.dat": solar_header + solar_lines[:12],
        "/d/garimpo/bbb/copy.txt": solar_header + solar_lines[:12],
        "/d/garimpo/bbb/swapped_RAD.dat": solar_header + solar_lines[11::-1],
        "/d/coleta_manual/aaa/headless_RAD.dat": solar_lines[20:30]
        + weather_lines[:3]
        + ["", "1,2018-11-01 00:00:00"],
        "/d/coleta/aaa/late_header_AMB.dat": [
            *weather_lines[:2],
            "x,timestamp",
            "2018-11-02 00:00:00,2018-11-03 00:00:00",
        ],
        "/d/coleta/aaa/untyped.dat": weather_header
        + generate_records(WINDOW_STARTS[3], 3),
        "/d/coleta/aaa/empty_RAD.dat": [],
        "/d/coleta/historico/aaa/x_RAD.dat": solar_header + solar_lines[60:],
        "/../../coleta/ação/_AMB/x.dat": ["noise"],
        "/d/coleta/../ccc/2018.dat": solar_lines[:1],
        "/d/coleta/.dat": [],
        "/d/coleta": [],
        "/d/coleta/ab1/x.DAT": [],
        "/d/coleta/www/mast.dat": [
            'TIMESTAMP,"WS_Avg",wd_avg,ws_avg',
            *weather_lines,
            *bad_timestamp_lines,
        ],
    }
    file_timestamps = itertools.cycle(
        [datetime(2019, 1, 2, 0, 0, 0, 123456), None, datetime(2019, 1, 1)]
    )
    logger_files = [
        (5 * index - 20 + index % 3, path, next(file_timestamps))
        for index, path in enumerate(files)
    ]
    logger_lines = [
        row
        for file_id, path, _ in logger_files
        for row in _number_lines(
            file_id, files[path], *((2, 3000) if "./bbb" in path else (1, 1))
        )
    ]
    return logger_files, logger_lines + _number_lines(
        999, solar_header + solar_lines[:12]
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    solar_rows = _generate_readings(
        rng, SOLAR_MEASURES, dict.fromkeys(["AAA", "BBB", "CCC", "a b", ""], 1)
    )
    logger_files, logger_lines = _generate_logger_tables(rng)
    aliases = dict.fromkeys(["timestamp", "time utc"], "timestamp")
    aliases |= {"ghi": "glo_avg", "airt": "tp_sfc", "pressão": "press"}
    rules = [(f"{measure}_range", measure, -20.0, 1500.0) for measure in MEASURES]
    rules += [
        ("Open", "glo_avg", math.nan, math.nan),
        ("Tight", "glo_avg", None, 310.0),
        ("é_cold", "tp_sfc", 2.5, math.nan),
        ("wind", "ws_avg", 0.0, 1.0),
    ]
    return {
        "solar_readings": solar_rows,
        "weather_readings": _generate_readings(
            rng, WEATHER_MEASURES, {"AAA": 1, "BBB": 10, "WWW": 1, "a b": 11}
        ),
        "feed_lines": _generate_feed_lines(rng),
        "archive_requests": _build_archive_requests(),
        "header_templates": _build_header_templates(),
        "submitted_lines": _generate_submitted_lines(rng, solar_rows),
        "logger_files": logger_files,
        "logger_lines": logger_lines,
        "column_aliases": list(aliases.items()),
        "quality_rules": rules,
    }
