"""Tests for backfilling archives from stored readings: resuming after a failure and refreshing late data."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from sunledger.operators.jobs import jobs_from_stored_files
from sunledger.operators.readings import union_feeds
from sunledger.plans import backfill
from sunledger.queries import archives, archives_sql
from sunledger.sources import named_files
from sunledger.workspace import stage_table
from tests.sql_support import assert_same_rows, run_sql
from tests.support import (
    build_archive_bytes,
    reading,
    request_row,
    collect_sorted_rows,
    table,
    template_row,
    read_visible_files,
)

MONTHS = (1, 2, 3)
EXPECTED_ARCHIVES = {
    f"kxt{month:02}20.dat": build_archive_bytes(
        2020, month, {datetime(2020, month, 9): {"glo_avg": month, "press": 9}}
    )
    for month in MONTHS
}


@pytest.fixture(scope="module")
def stored(spark):
    """Return jobs and three months of readings. In February, a row arrives after the request and supersedes another."""
    solar_rows = [
        reading("KXT", datetime(2020, month, 9), 5, glo_avg=month) for month in MONTHS
    ]
    solar_rows[1]["received_at"] = datetime(2022, 1, 1)
    solar_rows.append(reading("KXT", datetime(2020, 2, 9), 6, glo_avg=77))
    weather_rows = [
        reading("KXT", datetime(2020, month, 9), 1, press=9) for month in MONTHS
    ]
    readings_df = union_feeds(
        table(spark, "solar_readings", solar_rows),
        table(spark, "weather_readings", weather_rows),
    )
    requests_df = table(
        spark,
        "archive_requests",
        [request_row(month, "KXT", 2020, month) for month in range(1, 5)],
    )
    jobs_df = jobs_from_stored_files(
        requests_df,
        readings_df,
        table(spark, "header_templates", [template_row("KXT")]),
    )
    return stage_table(jobs_df).rows, readings_df


def _get_archive_mtimes(site) -> dict[str, int]:
    return {
        path.name: path.stat().st_mtime_ns for path in Path(site.archives).iterdir()
    }


def _get_modified_archives(mtimes_before: dict[str, int], site) -> set[str]:
    return {
        name
        for name, mtime in _get_archive_mtimes(site).items()
        if mtimes_before.get(name) != mtime
    }


def test_failed_backfill_resumes_without_rewriting_completed_files(
    spark, site, stored, monkeypatch
):
    # A single task writes the months in order, so a directory at the last output path makes it fail on that file.
    blocking_dir = Path(site.archives, "kxt0320.dat")
    blocking_dir.mkdir(parents=True)
    with monkeypatch.context() as patch, pytest.raises(PythonException):
        patch.setattr(named_files, "task_count", lambda *_: 1)
        backfill.backfill_archives(*stored, site)
    blocking_dir.rmdir()
    mtimes_before = _get_archive_mtimes(site)

    assert backfill.backfill_archives(*stored, site) == 1
    assert read_visible_files(site.archives) == EXPECTED_ARCHIVES
    assert _get_modified_archives(mtimes_before, site) == {"kxt0320.dat"}
    runs = collect_sorted_rows(backfill.read_ledger(spark, site), "file_name", "run_no")
    assert runs == [("kxt0120.dat", 1), ("kxt0220.dat", 1), ("kxt0320.dat", 2)]

    mtimes_before = _get_archive_mtimes(site)
    ledger_before = read_visible_files(site.datasets)
    assert backfill.backfill_archives(*stored, site) == 0
    assert (
        not _get_modified_archives(mtimes_before, site)
        and read_visible_files(site.datasets) == ledger_before
    )

    Path(site.archives, "kxt0120.dat").write_bytes(b"cut short")
    assert backfill.backfill_archives(*stored, site) == 1
    assert read_visible_files(site.archives) == EXPECTED_ARCHIVES


def test_refresh_overwrites_only_months_with_late_arriving_rows(site, stored):
    backfill.build_as_requested(*stored, site)
    archive_as_of_request = build_archive_bytes(
        2020, 2, {datetime(2020, 2, 9): {"glo_avg": 77, "press": 9}}
    )
    assert read_visible_files(site.archives) == EXPECTED_ARCHIVES | {
        "kxt0220.dat": archive_as_of_request
    }

    mtimes_before = _get_archive_mtimes(site)
    assert collect_sorted_rows(backfill.refresh_late_months(*stored, site)) == [
        ("kxt0220.dat", 1)
    ]
    assert read_visible_files(site.archives) == EXPECTED_ARCHIVES
    assert _get_modified_archives(mtimes_before, site) == {"kxt0220.dat"}


def test_resumed_backfill_matches_single_run(spark, warehouses):
    result = archives.resume_archive_backfill(spark, warehouses["small"]).toArrow()
    assert set(result["run_no"].to_pylist()) == {1, 2}
    expected = run_sql(archives_sql.STORED_ARCHIVE_DIGESTS, warehouses["small"])
    assert_same_rows(result.drop_columns("run_no"), expected)
