"""End-to-end CLI tests against a directory of logger files on disk."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from sunledger import cli
from sunledger.queries.listing import discover_queries
from tests.support import (
    MD_HEADER,
    build_archive_bytes,
    feed_path,
    request_row,
    collect_sorted_rows,
    template_lines,
    read_visible_files,
    write_text,
    write_warehouse,
)

LAST_MINUTE = datetime(2020, 4, 30, 23, 59)


@pytest.fixture
def run(spark, site, tmp_path):
    """Populate a site with synthetic logger files and return a function that runs a CLI command on it."""
    raw_files = {
        "coleta/KXT/2020/KXT_RAD_1.dat": [
            '"LOGGER","unit 1"',
            '"TIMESTAMP","GHI"\r',
            '"2020-05-01 00:00:00",2\r',
            f'"{LAST_MINUTE}",1.5\r',
            '"2020-04-30 23:58:00",9999\r',
            '"2020-04-30 23:57:00",ERR,1\r',
        ],
        "histórico antigo/historico/kxt/KXT_AMB.dat": [
            "Baro,timestamp",
            f"950,{LAST_MINUTE}",
        ],
        "garimpo/QRS/QRS_AMB.dat": ["Baro,timestamp", f"900,{LAST_MINUTE}"],
        "coleta/KXT/headless_RAD.dat": [f"{LAST_MINUTE},7"],
        "coleta/KXT/untyped.dat": [],
        "elsewhere/KXT_RAD.dat": ["timestamp"],
        "coleta/KXT/notes.txt": ["not a raw file"],
    }
    for name, lines in raw_files.items():
        write_text(site.raw, name, lines)
    write_text(site.templates, "header_kxt.txt", template_lines())
    config_tables = {
        "column_aliases": [
            ("timestamp", "timestamp"),
            ("ghi", "glo_avg"),
            ("baro", "press"),
        ],
        "quality_rules": [("too_bright", "glo_avg", None, 2000.0)],
        "archive_requests": [
            request_row(1, "KXT", 2020, 4),
            request_row(2, "KXT", 2020, 5),
        ],
    }
    write_warehouse(tmp_path / "warehouse", config_tables)
    return lambda *args: cli.main([*args, "--site", str(tmp_path)])


def test_chain_writes_output_of_every_stage(spark, site, run, caplog):
    assert run("chain") == 0
    assert f"1 finding(s) in {site.reports}/refused_requests" in caplog.text

    expected = build_archive_bytes(
        2020, 4, {LAST_MINUTE: {"glo_avg": 1.5, "press": 950}}
    )
    assert read_visible_files(site.archives) == {"kxt0420.dat": expected}
    assert (
        gzip.decompress(read_visible_files(site.uploads)["kxt0420.dat.gz"]) == expected
    )
    assert spark.read.json(f"{site.catalog}/logger_index").count() == 6
    assert len(read_visible_files(site.feeds)) == 4
    skipped_df = spark.read.json(f"{site.reports}/skipped_logger_files")
    assert collect_sorted_rows(skipped_df, "reason") == [
        ("no_feed",),
        ("no_header",),
        ("no_station",),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{site.quarantine}/logger_records"),
        "line_no",
        "reason",
        "line",
    ) == [
        (5, "out_of_range:glo_avg", '"2020-04-30 23:58:00",9999\r'),
        (6, "ragged,garbled:glo_avg", '"2020-04-30 23:57:00",ERR,1\r'),
    ]


def test_format_processes_only_selected_station(spark, site, run):
    assert run("catalog") == 0
    assert run("format", "--station", "QRS") == 0
    expected_csv = f"{MD_HEADER}\nQRS,{LAST_MINUTE},,,900.0\n"
    assert read_visible_files(site.feeds) == {
        feed_path("QRS", 2020, 4, "MD"): expected_csv.encode()
    }
    assert spark.read.json(f"{site.catalog}/logger_index").count() == 6


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["format", "--require-headers"], "headless_RAD.dat"),
        (["build", "KXT", "2020", "04"], "KXT 2020 4 missing_sd"),
        (["check"], "kxt0420.dat"),
        (["consolidate"], "No such folder"),
        (["catalog", "--raw-dir", "/no/such/disk"], "No such folder"),
    ],
)
def test_invalid_input_prints_error_and_exits_with_status_one(
    site, run, capsys, arguments, message
):
    write_text(site.archives, "kxt0420.dat", ["no marker"])
    assert run(*arguments) == 1
    assert message in capsys.readouterr().err
    assert not read_visible_files(site.feeds)


def test_check_fails_on_empty_archive(site, run, capsys):
    write_text(site.archives, "kxt0420.dat", [])
    assert run("check") == 1
    assert "Empty archives: kxt0420.dat" in capsys.readouterr().err


def test_query_writes_result_to_parquet(spark, run, tmp_path):
    assert run("query", "source_paths", "--output", str(tmp_path / "result")) == 0
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(result_df, "sd_path") == [
        (feed_path("KXT", 2020, month, "SD"),) for month in (4, 5)
    ]
    assert all(query.__doc__ for query in discover_queries().values())


def test_commands_handle_wind_files_loose_timestamps_and_extra_columns(
    site, run, capsys
):
    write_text(
        site.raw, "coleta/KXT/mast.dat", ["timestamp,ws_avg", f"{LAST_MINUTE},3"]
    )
    for feed in ("SD", "MD"):
        lines = [f"acronym;timestamp;{feed}_note", "KXT;2020/04/01 03:00+03:00;dew"]
        write_text(site.feeds, feed_path("KXT", 2020, 4, feed), lines)
    assert run("format-wind") == run("standardize", site.inbox) == 0
    assert run("standardize", site.feeds) == run("align", "KXT", "2020", "4") == 1
    assert {
        name.split("_")[3]: text.splitlines()[1]
        for name, text in read_visible_files(site.inbox).items()
    } == {
        "SD": b"KXT,2020-04-01 00:00:00,dew",
        "MD": b"KXT,2020-04-01 00:00:00,dew",
        "WD": b"KXT,2020-04-30 23:59:00,3.0,",
    }
    assert run("align", "KXT", "2020", "4", "--loose-times") == 0
    assert "|acronym_sd|SD_note|MD_note|" in capsys.readouterr().out
