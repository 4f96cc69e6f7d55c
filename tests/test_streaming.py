"""Tests for streaming jobs: per-batch results, late-arriving data and recovery from a crash before commit."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from sunledger.operators.rules import Limits
from sunledger.streaming import archive_refresh, journal, readings
from sunledger.streaming.archive_refresh import ArchiveRefresh
from sunledger.streaming.feed_ingest import FeedIngest
from sunledger.streaming.runner import Inbox
from sunledger.streaming.sessions import build_reporting_sessions_table
from sunledger.streaming.status import StatusBoard
from sunledger.workspace import get_scratch_root
from tests.support import (
    MD_HEADER,
    MINUTE,
    build_archive_bytes,
    feed_path,
    reading,
    request_row,
    collect_sorted_rows,
    table,
    template_row,
    read_visible_files,
    write_text,
)

BEFORE_MONTH_END = datetime(2020, 4, 30, 23, 55)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


def _append_to_inbox(inbox: Inbox, solar=(), weather=()) -> None:
    for table_name, rows in (("solar_readings", solar), ("weather_readings", weather)):
        if rows:
            table(inbox.spark, table_name, rows).coalesce(1).write.mode(
                "append"
            ).parquet(inbox.path(table_name))


def _run_to_completion(job) -> None:
    job.start().awaitTermination()


def _crash_and_restart(job, handler_name: str) -> None:
    """Fail the next micro-batch after its writes but before its commit, then restart the job to replay it."""
    original_handler = getattr(type(job), handler_name)

    def handle_and_crash(*args):
        original_handler(*args)
        raise ConnectionError("stopped before the commit")

    expect_crash = pytest.raises(StreamingQueryException, match="before the commit")
    with pytest.MonkeyPatch.context() as patch, expect_crash:
        patch.setattr(type(job), handler_name, handle_and_crash)
        _run_to_completion(job)
    _run_to_completion(job)


def test_late_duplicate_with_lower_line_number_replaces_entire_row(inbox, site):
    job = readings.build_deduplicated_weather_table(inbox.weather, site.datasets)
    assert job.read().isEmpty()
    midnight_row = reading("KXT", BEFORE_MONTH_END + 5 * MINUTE, 1, press=1.0)
    _append_to_inbox(
        inbox, weather=[reading("KXT", BEFORE_MONTH_END, 8, press=900.0), midnight_row]
    )
    _run_to_completion(job)
    assert collect_sorted_rows(job.read(), "line_no", "press", "n_copies") == [
        (1, 1.0, 1),
        (8, 900.0, 1),
    ]
    next_day_files = read_visible_files(f"{site.datasets}/table/part=20200501")

    _append_to_inbox(
        inbox,
        weather=[reading("KXT", BEFORE_MONTH_END, 2, received_at=datetime(2030, 1, 1))],
    )
    _crash_and_restart(job, "update")
    assert collect_sorted_rows(job.read(), "line_no", "press", "n_copies") == [
        (1, 1.0, 1),
        (2, None, 2),
    ]
    assert (
        read_visible_files(f"{site.datasets}/table/part=20200501")
        == next_day_files
        != {}
    )


def test_late_row_rewrites_only_its_bucket_and_leaves_no_orphan_files(
    spark, inbox, site, monkeypatch
):
    job = readings.build_deduplicated_weather_table(
        inbox.weather, site.datasets, readings.MONTH_PARTITION_EXPR
    )
    _append_to_inbox(
        inbox,
        weather=[
            reading(station, BEFORE_MONTH_END, 8) for station in ("AAA", "BBB", "KXT")
        ],
    )
    _run_to_completion(job)
    scratch_dir = Path(urlparse(get_scratch_root(spark)).path)
    files_before = set(Path(site.datasets).rglob("*.parquet"))
    scratch_before = set(scratch_dir.iterdir())

    _append_to_inbox(inbox, weather=[reading("KXT", BEFORE_MONTH_END, 2)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(journal, "overwrite_partitions", None)
        _run_to_completion(job)
    _run_to_completion(job)
    assert collect_sorted_rows(job.read(), "station", "line_no", "n_copies") == [
        ("AAA", 8, 1),
        ("BBB", 8, 1),
        ("KXT", 2, 2),
    ]
    files_after = set(Path(site.datasets).rglob("*.parquet"))
    assert (
        len(files_after) == len(files_before) == 6
        and set(scratch_dir.iterdir()) == scratch_before
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(*map(str, files_after - files_before)), "station"
        )
        == [("KXT",)] * 2
    )


def test_late_matching_row_updates_joined_record(inbox, site):
    job = readings.build_joined_feeds_table(inbox.both, site.datasets)
    _append_to_inbox(inbox, weather=[reading("KXT", BEFORE_MONTH_END, 4, press=900.0)])
    _run_to_completion(job)
    assert collect_sorted_rows(job.read(), "glo_avg", "press") == [(None, 900.0)]
    _append_to_inbox(inbox, solar=[reading("KXT", BEFORE_MONTH_END, 9, glo_avg=3.0)])
    _crash_and_restart(job, "update")
    assert collect_sorted_rows(job.read(), "glo_avg", "press") == [(3.0, 900.0)]


def test_alert_clears_when_valid_rows_lower_the_invalid_ratio(inbox, site):
    job = readings.build_hourly_quality_table(
        inbox.solar, Limits({"glo_avg": (0.0, None)}), site.datasets
    )
    _append_to_inbox(inbox, solar=[reading("KXT", BEFORE_MONTH_END, 0, glo_avg=-1.0)])
    _run_to_completion(job)
    assert collect_sorted_rows(job.read(), "n_rows", "n_invalid", "alert") == [
        (1, 1, True)
    ]
    _append_to_inbox(
        inbox,
        solar=[
            reading("KXT", BEFORE_MONTH_END - i * MINUTE, i, glo_avg=0.0)
            for i in range(1, 10)
        ],
    )
    _crash_and_restart(job, "update")
    assert collect_sorted_rows(job.read(), "n_rows", "n_invalid", "alert") == [
        (10, 1, False)
    ]


def test_late_reading_merges_sessions_across_month_boundary(inbox, site):
    job = build_reporting_sessions_table(inbox.solar, site.datasets)
    _append_to_inbox(
        inbox,
        solar=[
            reading("KXT", BEFORE_MONTH_END + offset * MINUTE, offset)
            for offset in (0, 20, 31)
        ],
    )
    _run_to_completion(job)
    assert job.read().count() == 3
    _append_to_inbox(
        inbox,
        solar=[
            reading("KXT", BEFORE_MONTH_END + 10 * MINUTE, line_no)
            for line_no in (40, 41)
        ],
    )
    _crash_and_restart(job, "update")
    isolated_ts = BEFORE_MONTH_END + 31 * MINUTE
    assert collect_sorted_rows(job.read()) == [
        ("KXT", BEFORE_MONTH_END, BEFORE_MONTH_END + 20 * MINUTE, 4),
        ("KXT", isolated_ts, isolated_ts, 1),
    ]


def test_status_board_keeps_latest_reading_when_older_one_arrives_late(
    spark, inbox, site
):
    board = StatusBoard(inbox.both, site.datasets)
    _append_to_inbox(
        inbox,
        solar=[reading("KXT", BEFORE_MONTH_END, 5, glo_avg=5.0)],
        weather=[reading("KXT", BEFORE_MONTH_END, 1, tp_sfc=9.0)],
    )
    _run_to_completion(board)
    _append_to_inbox(
        inbox,
        solar=[
            reading(
                "KXT",
                BEFORE_MONTH_END - MINUTE,
                1,
                glo_avg=1.0,
                received_at=datetime(2021, 1, 1),
            )
        ],
    )
    _crash_and_restart(board, "write_changes")
    status_rows = collect_sorted_rows(
        board.read(), "feed", "n_rows", "n_late", "latest_reading"
    )
    assert status_rows == [("MD", 1, 0, 9.0), ("SD", 2, 1, 5.0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{site.datasets}/changes/batch_id=1"), "feed"
    ) == [("SD",)]


def test_each_feed_file_is_loaded_exactly_once_or_quarantined(spark, site):
    ingest = FeedIngest(spark, site.feeds, site.datasets)
    write_text(
        site.feeds,
        feed_path("KXT", 2020, 4, "MD"),
        [MD_HEADER, f"KXT,{BEFORE_MONTH_END},4"],
    )
    _run_to_completion(ingest)
    write_text(
        site.feeds,
        feed_path("KXT", 2020, 5, "MD"),
        [MD_HEADER, f"KXT,{BEFORE_MONTH_END},5"],
    )
    write_text(
        site.feeds,
        feed_path("KXT", 2020, 6, "MD"),
        [MD_HEADER, f"KXT,{BEFORE_MONTH_END},6", "KXT,noon,6"],
    )
    write_text(
        site.feeds,
        feed_path("KXT", 2020, 7, "WD"),
        [MD_HEADER, f"KXT,{BEFORE_MONTH_END},7"],
    )
    _crash_and_restart(ingest, "load")
    assert collect_sorted_rows(ingest.read(), "file_month", "tp_sfc") == [
        (4, 4.0),
        (5, 5.0),
    ]
    quarantined_df = spark.read.parquet(f"{site.datasets}/quarantine")
    assert collect_sorted_rows(quarantined_df, "file_month", "problem") == [
        (6, "bad_line")
    ]


def test_archive_refresh_rewrites_only_affected_months(spark, inbox, site):
    may_ts = BEFORE_MONTH_END + 5 * MINUTE
    requests_df = table(
        spark,
        "archive_requests",
        [request_row(1, "KXT", 2020, 4), request_row(2, "KXT", 2020, 5)],
    )
    templates_df = table(spark, "header_templates", [template_row("KXT")])
    job = ArchiveRefresh(inbox.both, requests_df, templates_df, site, site.datasets)
    solar_rows = [
        reading("KXT", BEFORE_MONTH_END, 1, glo_avg=1.0),
        reading("KXT", may_ts, 7, glo_avg=7.0),
    ]
    _append_to_inbox(
        inbox, solar_rows, weather=[reading("KXT", BEFORE_MONTH_END, 1) | {"ts": None}]
    )
    _run_to_completion(job)
    expected_april = {
        "kxt0420.dat": build_archive_bytes(2020, 4, {BEFORE_MONTH_END: {"glo_avg": 1}})
    }
    assert read_visible_files(site.archives) == expected_april
    april_mtime = Path(site.archives, "kxt0420.dat").stat().st_mtime_ns

    _append_to_inbox(
        inbox,
        [reading("KXT", may_ts, 3, glo_avg=3.0)],
        weather=[reading("KXT", may_ts, 1, press=900.0)],
    )
    _crash_and_restart(job, "refresh")
    expected_archives = expected_april | {
        "kxt0520.dat": build_archive_bytes(
            2020, 5, {may_ts: {"glo_avg": 3, "press": 900}}
        )
    }
    assert read_visible_files(site.archives) == expected_archives
    assert Path(site.archives, "kxt0420.dat").stat().st_mtime_ns == april_mtime


def _build_archive_refresh(inbox: Inbox, site, *months: int) -> ArchiveRefresh:
    requests_df = table(
        inbox.spark,
        "archive_requests",
        [request_row(month, "KXT", 2020, month) for month in months],
    )
    templates_df = table(inbox.spark, "header_templates", [template_row("KXT")])
    return ArchiveRefresh(inbox.both, requests_df, templates_df, site, site.datasets)


def _run_and_get_stage_metrics(spark, job) -> list:
    """Run the job to completion and return the metrics of its Spark stages."""
    query = job.start()
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    scala_context = spark.sparkContext._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    # In a long session, Spark evicts skipped stages from the status store first. They processed no rows.
    retained_stage_ids = filter(
        tracker.getStageInfo,
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
    )
    return [
        scala_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def _run_and_count_rows_read(spark, job) -> int:
    """Run the job to completion and return the number of rows read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stage_metrics(spark, job))


def _run_and_count_rows_shuffled_and_written(spark, job) -> tuple[int, int]:
    """Run the job to completion and return the number of rows shuffled and the number written to tables."""
    stages = _run_and_get_stage_metrics(spark, job)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def test_archive_refresh_shuffles_each_row_three_times_and_writes_it_twice(
    spark, inbox, site
):
    values_by_ts = {
        BEFORE_MONTH_END - i * MINUTE: {"glo_avg": i % 900} for i in range(2000)
    }
    solar_rows = [
        reading("KXT", ts, line_no, glo_avg=float(values_by_ts[ts]["glo_avg"]))
        for line_no, ts in enumerate(values_by_ts)
    ]
    _append_to_inbox(inbox, solar_rows, weather=[reading("KXT", BEFORE_MONTH_END, 1)])
    n_shuffled, n_written = _run_and_count_rows_shuffled_and_written(
        spark, _build_archive_refresh(inbox, site, 4)
    )
    assert (n_shuffled // len(solar_rows), n_written // len(solar_rows)) == (3, 2)
    assert read_visible_files(site.archives) == {
        "kxt0420.dat": build_archive_bytes(2020, 4, values_by_ts)
    }


def test_oversized_file_is_deduplicated_before_shuffle(spark, inbox, site):
    may_ts = BEFORE_MONTH_END + 5 * MINUTE
    n_copies = archive_refresh.OVERSIZED_FILE_ROWS + 1
    solar_rows = [
        reading("KXT", BEFORE_MONTH_END, line_no, glo_avg=float(line_no))
        for line_no in range(n_copies, 0, -1)
    ]
    solar_rows += [
        reading("KXT", may_ts, line_no, glo_avg=float(line_no)) for line_no in (8, 7, 9)
    ]
    _append_to_inbox(
        inbox,
        solar_rows,
        weather=[
            reading("KXT", ts, 1, press=900.0) for ts in (BEFORE_MONTH_END, may_ts)
        ],
    )
    n_shuffled, _ = _run_and_count_rows_shuffled_and_written(
        spark, _build_archive_refresh(inbox, site, 4, 5)
    )
    assert 0 < n_shuffled < 200
    assert read_visible_files(site.archives) == {
        "kxt0420.dat": build_archive_bytes(
            2020, 4, {BEFORE_MONTH_END: {"glo_avg": 1, "press": 900}}
        ),
        "kxt0520.dat": build_archive_bytes(
            2020, 5, {may_ts: {"glo_avg": 7, "press": 900}}
        ),
    }


def test_archive_refresh_reads_each_row_four_times(spark, inbox, site):
    solar_rows = [
        reading("KXT", BEFORE_MONTH_END - i * MINUTE, i, glo_avg=1.0)
        for i in range(2000)
    ]
    _append_to_inbox(inbox, solar_rows, weather=[reading("KXT", BEFORE_MONTH_END, 1)])
    # One scan each to count, merge, copy from the journal and render the archive.
    assert (
        _run_and_count_rows_read(spark, _build_archive_refresh(inbox, site, 4))
        // len(solar_rows)
        == 4
    )


def test_files_from_earlier_batches_count_for_month_completeness_and_name_collisions(
    spark, inbox, site, monkeypatch
):
    previous_century_ts = BEFORE_MONTH_END.replace(year=1920)
    requests_df = table(
        spark,
        "archive_requests",
        [request_row(1, "KXT", 1920, 4), *[request_row(2, "KXT", 2020, 4)] * 2],
    )
    job = ArchiveRefresh(
        inbox.both,
        requests_df,
        table(spark, "header_templates", [template_row("KXT")]),
        site,
        site.datasets,
    )
    _append_to_inbox(
        inbox,
        solar=[
            reading("KXT", BEFORE_MONTH_END, 1) | {key: None}
            for key in ("station", "file_year", "file_month")
        ],
    )
    _run_to_completion(job)
    _append_to_inbox(
        inbox, weather=[reading("KXT", BEFORE_MONTH_END, 1) | {"ts": None}]
    )
    _run_to_completion(job)
    assert read_visible_files(site.archives) == {}

    _append_to_inbox(
        inbox,
        solar=[reading("KXT", BEFORE_MONTH_END, 2, glo_avg=2.0)] * 2
        + [reading("KXT", BEFORE_MONTH_END, None, glo_avg=9.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(journal, "overwrite_partitions", None)
        _run_to_completion(job)
    _run_to_completion(job)
    _append_to_inbox(
        inbox,
        solar=[reading("KXT", previous_century_ts, 1, glo_avg=5.0)],
        weather=[reading("KXT", previous_century_ts, 1)],
    )
    _run_to_completion(job)
    assert read_visible_files(site.archives) == {
        "kxt0420.dat": build_archive_bytes(2020, 4, {BEFORE_MONTH_END: {"glo_avg": 2}})
    }


def test_large_partition_is_split_evenly_across_tasks(spark, inbox, site):
    n_minutes = 3 * journal.LEAST_TASK_ROWS
    _append_to_inbox(
        inbox,
        weather=[
            reading("KXT", BEFORE_MONTH_END - i * MINUTE, i) for i in range(n_minutes)
        ],
    )
    _run_to_completion(
        readings.build_deduplicated_weather_table(
            inbox.weather, site.datasets, readings.MONTH_PARTITION_EXPR
        )
    )
    rows_per_file_df = (
        spark.read.parquet(f"{site.datasets}/journal")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert [
        n_rows for (n_rows,) in collect_sorted_rows(rows_per_file_df, "count")
    ] == pytest.approx([n_minutes / 3] * 3, rel=0.05)


def test_joined_rows_are_read_only_for_merge_and_copy(spark, inbox, site):
    rows = [reading("KXT", BEFORE_MONTH_END - i * MINUTE, i) for i in range(2000)]
    _append_to_inbox(inbox, solar=rows, weather=rows)
    n_readings, n_minutes = 2 * len(rows), len(rows)
    assert (
        _run_and_count_rows_read(
            spark, readings.build_joined_feeds_table(inbox.both, site.datasets)
        )
        == n_readings + 2 * n_minutes
    )


@pytest.mark.parametrize("tracked_cells", [journal.TRACKED_CELLS, 1])
def test_joined_feeds_handle_empty_batches_duplicates_and_null_keys(
    inbox, site, monkeypatch, tracked_cells
):
    monkeypatch.setattr(journal, "TRACKED_CELLS", tracked_cells)
    job = readings.build_joined_feeds_table(inbox.both, site.datasets)
    may_ts = BEFORE_MONTH_END + 5 * MINUTE
    _append_to_inbox(
        inbox,
        solar=[
            reading("KXT", BEFORE_MONTH_END, 1) | {key: None}
            for key in ("ts", "file_year", "file_month")
        ],
    )
    _run_to_completion(job)
    assert job.read().isEmpty()

    _append_to_inbox(
        inbox,
        solar=[
            reading(None, BEFORE_MONTH_END, 5, glo_avg=5.0),
            reading("KXT", may_ts, 6, glo_avg=float("nan")),
        ]
        * 2,
    )
    _run_to_completion(job)
    _append_to_inbox(
        inbox,
        weather=[
            reading(None, BEFORE_MONTH_END, 7, press=7.0),
            reading("KXT", may_ts, None, press=8.0),
        ],
    )
    _run_to_completion(job)
    joined_df = (
        job.read()
        .orderBy("ts")
        .select("station", "ts", "solar_line_no", "glo_avg", "weather_line_no", "press")
    )
    assert joined_df.collect() == [
        (None, BEFORE_MONTH_END, 5, 5.0, 7, 7.0),
        ("KXT", may_ts, 6, None, None, None),
    ]
