"""Tests for archive validation, packaging and parsing, and for field-level header validation."""

from __future__ import annotations

import gzip
from datetime import datetime

from sunledger.analysis.header_checks import check_headers
from sunledger.operators.archive_reading import Archives
from sunledger.plans import submission
from sunledger.queries import submissions, submissions_sql
from sunledger.sources.trees import read_archives
from tests.sql_support import assert_same_rows, run_sql
from tests.support import (
    format_record_lines,
    collect_sorted_rows,
    build_stamped_header,
    table,
    template_lines,
    read_visible_files,
    write_text,
)

NOON = datetime(2020, 4, 1, 12)
VALID_ARCHIVE_LINES = build_stamped_header(2020, 4) + format_record_lines(
    NOON, {"glo_avg": 812.5, "tp_sfc": -3.25}
)


def _write_archives(site) -> bytes:
    """Write a valid archive, one with a field overflow and a CR, and a misnamed one; return the valid one's bytes."""
    first_line, second_line = format_record_lines(NOON, {"glo_min": 123456})
    write_text(
        site.archives,
        "kxt0520.dat",
        [*build_stamped_header(2020, 5), first_line, f"{second_line}\r"],
    )
    write_text(site.archives, "draft.dat", VALID_ARCHIVE_LINES)
    return write_text(site.archives, "kxt0420.dat", VALID_ARCHIVE_LINES).read_bytes()


def test_packaging_compresses_valid_archives_and_reports_rejected_ones(spark, site):
    valid_bytes = _write_archives(site)
    archives = read_archives(spark, site.archives)
    manifest_df = submission.package_archives(
        submission.check_archives(archives, site), site
    )

    uploads = read_visible_files(site.uploads)
    assert {
        file_name: gzip.decompress(data) for file_name, data in uploads.items()
    } == {"kxt0420.dat.gz": valid_bytes}
    assert collect_sorted_rows(manifest_df, "n_bytes", "gz_bytes") == [
        (len(valid_bytes), len(uploads["kxt0420.dat.gz"]))
    ]
    rejected_df = spark.read.json(f"{site.reports}/held_back_archives")
    reasons = dict(collect_sorted_rows(rejected_df, "file_name", "reason"))
    assert reasons == {"draft.dat": "bad_name", "kxt0520.dat": "failed_checks"}
    violations_df = spark.read.json(f"{site.reports}/archive_violations")
    assert collect_sorted_rows(violations_df, "line_no", "check_name", "detail") == [
        (61, "format", 27),
        (61, "length", 55),
        (62, "character", 75),
        (62, "length", 75),
    ]


def test_parsing_returns_valid_records_and_quarantines_malformed_body_lines(
    spark, site
):
    _write_archives(site)
    records_df = submission.parse_archives(read_archives(spark, site.archives), site)
    assert (
        collect_sorted_rows(records_df, "ts", "glo_avg", "tp_sfc", "press")
        == [(NOON, 812, -3.2, None)] * 2
    )
    quarantined_df = spark.read.parquet(f"{site.quarantine}/archive_lines")
    assert collect_sorted_rows(quarantined_df, "file_name", "line_no") == [
        ("kxt0520.dat", 61),
        ("kxt0520.dat", 62),
    ]


def test_warehouse_manifest_lists_valid_archives(spark, warehouses):
    manifest = submissions.package_archives(spark, warehouses["odd"]).toArrow()
    assert min(manifest["gz_bytes"].to_pylist()) > 0
    expected = run_sql(submissions_sql.PACKAGED_TEXTS, warehouses["odd"])
    assert_same_rows(manifest.drop_columns("gz_bytes"), expected)


def test_header_checks_detect_injected_errors_without_false_positives(spark):
    lines = template_lines()

    def replace_in_line(line_no: int, old: str, new: str) -> list[str]:
        assert old in lines[line_no - 1]
        return [
            *lines[: line_no - 1],
            lines[line_no - 1].replace(old, new),
            *lines[line_no:],
        ]

    # Deliberately corrupted copies of a synthetic template, each paired with its expected errors.
    cases = {
        "clean": (lines, []),
        "month": (
            replace_in_line(2, "  1 2019", " 13 2019"),
            [(2, "month", "out_of_range")],
        ),
        "latitude": (
            replace_in_line(23, "  81.000", "   81.00"),
            [(23, "latitude", "bad_format")],
        ),
        "flag": (replace_in_line(35, "Y", "?"), [(35, "observed_3", "bad_format")]),
        "date": (
            replace_in_line(52, "01/09/10", "1/09/10 "),
            [(52, "calibration_end", "bad_format")],
        ),
        "no_month": (
            replace_in_line(52, "01/09/10", "13/09/10"),
            [(52, "calibration_end", "no_such_date")],
        ),
        "no_day": (
            replace_in_line(52, "01/09/10", "02/31/10"),
            [(52, "calibration_end", "no_such_date")],
        ),
        "no_leap_day": (
            replace_in_line(52, "01/09/10", "02/29/10"),
            [(52, "calibration_end", "no_such_date")],
        ),
        "leap_day": (replace_in_line(52, "01/09/10", "02/29/12"), []),
        "no_contact": (
            [*lines[:5], "", "", "   ", *lines[8:]],
            [
                (6, "name", "blank"),
                (6, "telephone", "blank"),
                (7, "network_address", "blank"),
                (8, "address", "blank"),
            ],
        ),
        "accent": (
            replace_in_line(14, "station", "estação"),
            [(14, "*", "illegal_character")],
        ),
        "long": (replace_in_line(19, " 2", " 2 "), [(19, "*", "too_long")]),
        "lost_line": (lines[:11] + lines[12:], [(4, "*", "wrong_line_count")]),
        "no_marker": (lines[:-1], [(0, "*", "missing_section")]),
        "preamble": (["draft", *lines], [(1, "*", "outside_section")]),
        "unknown": (replace_in_line(13, "3", "X"), [(13, "*", "unknown_section")]),
        "twice": (lines[:16] + lines[12:], [(17, "*", "repeated_section")]),
        "moved": (
            lines[12:16] + lines[:12] + lines[16:],
            [(line_no, "*", "misplaced_section") for line_no in (5, 8)],
        ),
        "instrument": (
            replace_in_line(59, "902", "903"),
            [(59, "instrument_number", "not_declared")],
        ),
        "quantity": (
            replace_in_line(59, " 3 ", " 4 "),
            [(3, "quantity", "not_assigned"), (59, "quantity", "not_declared")],
        ),
    }
    template_rows = [
        (case_name, "\n".join(case_lines))
        for case_name, (case_lines, _) in cases.items()
    ]
    templates_df = table(spark, "header_templates", template_rows)
    file_names = ("kxt0420.dat", "kxt0999.dat")
    submitted_df = table(
        spark,
        "submitted_lines",
        [
            (file_name, 5000 * i, line)
            for file_name in file_names
            for i, line in enumerate(VALID_ARCHIVE_LINES)
        ],
    )
    cases["kxt0999.dat"] = VALID_ARCHIVE_LINES, [(5000, "*", "not_the_named_month")]

    findings_df = check_headers(Archives.from_lines(submitted_df), templates_df)
    actual = collect_sorted_rows(
        findings_df, "file_name", "line_no", "field", "problem"
    )
    assert actual == sorted(
        (case_name, *error)
        for case_name, (_, expected_errors) in cases.items()
        for error in expected_errors
    )
