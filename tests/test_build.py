"""Tests that build archives from a CSV tree on disk and compare them byte for byte with a Python reference writer."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from sunledger.errors import InputError
from sunledger.layout import SOLAR_MEASURES
from sunledger.operators.feeds import Dialect
from sunledger.plans import build
from tests.support import (
    MD_HEADER,
    SD_HEADER,
    build_archive_bytes,
    feed_path,
    request_row,
    collect_sorted_rows,
    table,
    template_lines,
    read_visible_files,
    write_text,
)

NOON = datetime(2020, 4, 1, 12)
MAY_START = datetime(2020, 5, 1)


def _solar_line(ts: object, value: object, station: str = "KXT") -> str:
    return ",".join([station, str(ts), *[str(value)] * len(SOLAR_MEASURES)])


def _write_input_files(
    site, station, year, month, solar=(SD_HEADER,), weather=(MD_HEADER,)
):
    for feed, lines in (("SD", solar), ("MD", weather)):
        if lines is not None:
            write_text(site.feeds, feed_path(station, year, month, feed), lines)
    write_text(site.templates, f"header_{station.lower()}.txt", template_lines())


def _write_april_and_may_inputs(site):
    april_solar = [
        f"{SD_HEADER},tp_sfc",
        ",,W/m2",
        _solar_line(NOON.replace(minute=5), 5.5) + ",",
        _solar_line(NOON, "") + ",21.25",
        _solar_line(NOON, 1) + ",1",
        _solar_line(NOON.replace(minute=1, second=30), 2),
        _solar_line(NOON.replace(minute=2), 3, station="kxt"),
        _solar_line(MAY_START, 4),
    ]
    april_weather = [
        MD_HEADER,
        f"KXT,{NOON},30,55,968.5",
        f"KXT,{NOON.replace(minute=5)},31,56,969.5",
    ]
    _write_input_files(site, "KXT", 2020, 4, april_solar, april_weather)
    may_weather = [
        "acronym;press;timestamp;humid_sfc;tp_sfc",
        f"KXT;900;{MAY_START};NA;9",
    ]
    _write_input_files(site, "KXT", 2020, 5, weather=may_weather)
    april_readings = {
        NOON: {"tp_sfc": 21.25, "humid_sfc": 55, "press": 968.5},
        NOON.replace(minute=5): dict.fromkeys(SOLAR_MEASURES, 5.5)
        | {"humid_sfc": 56, "press": 969.5},
    }
    return {
        "kxt0420.dat": build_archive_bytes(2020, 4, april_readings),
        "kxt0520.dat": build_archive_bytes(
            2020, 5, {MAY_START: {"press": 900, "tp_sfc": 9}}
        ),
    }


def test_batch_build_isolates_input_files_by_month(spark, site):
    expected = _write_april_and_may_inputs(site)
    _write_input_files(site, "LPY", 2020, 2)
    _write_input_files(
        site,
        "DST",
        2018,
        11,
        solar=[SD_HEADER, _solar_line("2018-11-04T00:30:00", 7, "DST")],
    )
    expected["lpy0220.dat"] = build_archive_bytes(2020, 2, {})
    expected["dst1118.dat"] = build_archive_bytes(
        2018, 11, {datetime(2018, 11, 4, 0, 30): dict.fromkeys(SOLAR_MEASURES, 7)}
    )

    months = [("KXT", 2020, 4), ("KXT", 2020, 5), ("LPY", 2020, 2), ("DST", 2018, 11)]
    requests_df = table(
        spark,
        "archive_requests",
        [request_row(i, *month) for i, month in enumerate(months)],
    )
    result = build.build_archives(requests_df, site)

    assert read_visible_files(site.archives) == expected
    assert collect_sorted_rows(result.written) == sorted(
        (name, len(data)) for name, data in expected.items()
    )
    assert ("kxt0420.dat", 2, 2) in collect_sorted_rows(result.coverage)


def test_single_build_matches_batch_output_and_overwrites_only_its_archive(spark, site):
    expected = _write_april_and_may_inputs(site)
    for name in expected:
        write_text(site.archives, name, ["earlier"])
    build.build_archive(spark, site, "KXT", 2020, 4)
    assert read_visible_files(site.archives) == expected | {"kxt0520.dat": b"earlier\n"}


def test_build_supports_custom_separator_and_time_format(spark, site):
    dialect = Dialect(separator="|", time_format="dd/MM/yyyy HH:mm")
    solar_header, weather_header = (
        header.replace(",", "|") for header in (SD_HEADER, MD_HEADER)
    )
    lines = [
        weather_header,
        'KXT|04/11/2018 00:30|"1.5"|2|3',
        "KXT| 05/11/2018 00:00|4",
        "KXT|NA|5",
        "KXT||6",
    ]
    _write_input_files(site, "KXT", 2018, 11, [solar_header], lines)
    build.build_archive(spark, site, "KXT", 2018, 11, dialect)
    expected_readings = {
        datetime(2018, 11, 4, 0, 30): {"tp_sfc": 1.5, "humid_sfc": 2, "press": 3},
        datetime(2018, 11, 5): {"tp_sfc": 4},
    }
    assert read_visible_files(site.archives) == {
        "kxt1118.dat": build_archive_bytes(2018, 11, expected_readings)
    }

    _write_input_files(
        site,
        "KXT",
        2018,
        11,
        [solar_header],
        [weather_header, "KXT|31/11/2018 00:00|1|2|3"],
    )
    with pytest.raises(InputError, match="bad_line"):
        build.build_archive(spark, site, "KXT", 2018, 11, dialect)


def test_invalid_requests_are_reported_and_write_no_archive(spark, site):
    _write_input_files(site, "NSD", 2020, 4, solar=None)
    _write_input_files(site, "NMD", 2020, 4, weather=[])
    _write_input_files(site, "NTS", 2020, 4, weather=["acronym,tp_sfc,humid_sfc,press"])
    _write_input_files(
        site, "BAD", 2020, 4, weather=[MD_HEADER, f"BAD,{NOON}-03:00,1,2,3"]
    )
    _write_input_files(site, "FEW", 2020, 4, weather=["acronym,timestamp,press"])
    for station, year in (("NOT", 2020), ("BRK", 2020), ("TWO", 1920), ("TWO", 2020)):
        _write_input_files(site, station, year, 4)
    Path(site.templates, "header_not.txt").unlink()
    write_text(site.templates, "header_brk.txt", ["*U0001", " 99  1 2019"])
    statuses = {
        ("NSD", 2020, 4): "missing_sd",
        ("NMD", 2020, 4): "missing_md",
        ("NTS", 2020, 4): "no_timestamp",
        ("BAD", 2020, 4): "bad_line",
        ("FEW", 2020, 4): "missing_measure",
        ("NOT", 2020, 4): "no_template",
        ("BRK", 2020, 4): "bad_template",
        ("TWO", 2020, 13): "bad_arguments",
        ("TWO", 2020, 4): "superseded",
        ("TWO", 1920, 4): "ready",
    }
    requests_df = table(
        spark,
        "archive_requests",
        [request_row(i, *month) for i, month in enumerate(statuses)],
    )
    expected = sorted((*month, status) for month, status in statuses.items())

    validation_df = build.validate_requests(requests_df, site)
    assert (
        collect_sorted_rows(
            validation_df, "station", "file_year", "file_month", "status"
        )
        == expected
    )
    with pytest.raises(InputError, match="NSD 2020 4 missing_sd"):
        build.build_archives(requests_df, site, strict=True)
    assert not read_visible_files(site.archives)

    result = build.build_archives(requests_df, site)
    assert collect_sorted_rows(result.refused) == [
        row for row in expected if row[-1] != "ready"
    ]
    assert read_visible_files(site.archives) == {
        "two0420.dat": build_archive_bytes(1920, 4, {})
    }
    assert spark.read.json(f"{site.reports}/refused_requests").count() == 2 * 9
