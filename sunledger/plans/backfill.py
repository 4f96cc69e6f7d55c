"""Build archives from stored readings: resumable backfills and refreshes for late-arriving data.

``jobs`` come from :func:`sunledger.operators.jobs.jobs_from_stored_files` and ``readings`` from
:func:`sunledger.operators.readings.union_feeds`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.sql import exprs
from sunledger.layout import MONTH_KEY
from sunledger.operators.archive_text import ARCHIVE_LINES, write_archives
from sunledger.operators.jobs import join_rows_to_jobs
from sunledger.operators.readings import MINUTE_KEY, READINGS_PER_TASK, merge_feeds
from sunledger.plans.site import Site
from sunledger.sources.folders import Folder
from sunledger.sources.named_files import WriteLog, list_files
from sunledger.sources.text_files import read_texts
from sunledger.workspace import stage_table, task_count

_LEDGER_SCHEMA = "file_name string, n_bytes bigint, run_no int"
_IS_LATE = "received_at > last_requested_at"


def build_from_rows(
    jobs: DataFrame,
    readings: DataFrame,
    site: Site,
    write_log: WriteLog | None = None,
    has_repeats: bool = True,
) -> DataFrame:
    """Write the jobs' archives from all their stored readings and return (file_name, n_bytes) for each.

    Without duplicates, partial aggregation only increases the shuffle size. Set ``has_repeats`` to
    false to shuffle the rows unaggregated; the archives are the same either way.
    """
    job_readings = join_rows_to_jobs(readings, jobs)
    n_jobs = jobs.count()
    if not has_repeats:
        job_readings = job_readings.repartition(
            task_count(jobs.sparkSession, n_jobs * ARCHIVE_LINES / READINGS_PER_TASK),
            *MINUTE_KEY,
        )
    return write_archives(
        jobs,
        merge_feeds(job_readings),
        site.archives,
        receipts=write_log,
        n_jobs=n_jobs,
    )


def build_as_requested(jobs: DataFrame, readings: DataFrame, site: Site) -> DataFrame:
    """Write each archive from the readings received as of its last request."""
    on_time_readings = join_rows_to_jobs(readings, jobs, "last_requested_at").where(
        f"NOT {_IS_LATE}"
    )
    return write_archives(jobs, merge_feeds(on_time_readings), site.archives)


def refresh_late_months(jobs: DataFrame, readings: DataFrame, site: Site) -> DataFrame:
    """Rebuild only the archives with readings that arrived after their last request.

    Returns file_name and late_rows for the rebuilt archives.
    """
    late_readings = join_rows_to_jobs(
        readings, jobs, "file_name", "last_requested_at"
    ).where(_IS_LATE)
    late_counts = stage_table(
        late_readings.groupBy("file_name").agg(*exprs("count(*) AS late_rows"))
    ).rows
    build_from_rows(jobs.join(late_counts, "file_name", "semi"), readings, site)
    return late_counts


def _ledger_path(site: Site) -> str:
    return f"{site.datasets}/backfill_ledger"


def read_ledger(spark: SparkSession, site: Site) -> DataFrame:
    """Return file_name, n_bytes and the latest run_no of each archive that backfills have completed."""
    Folder(spark, _ledger_path(site)).create()
    entries = read_texts(spark, _ledger_path(site), [".json"])
    return stage_table(
        entries.selectExpr(f"inline(array(from_json(text, '{_LEDGER_SCHEMA}')))")
    ).rows


def _get_pending_jobs(jobs: DataFrame, ledger: DataFrame, site: Site) -> DataFrame:
    existing_files = list_files(jobs.sparkSession, site.archives)
    existing_files = existing_files.selectExpr(
        "location AS file_name", "stored_bytes AS n_bytes"
    )
    return stage_table(
        jobs.join(
            ledger.join(existing_files, ["file_name", "n_bytes"]), "file_name", "anti"
        )
    ).rows


def backfill_archives(
    jobs: DataFrame, readings: DataFrame, site: Site, stop_after: int | None = None
) -> int:
    """Write the pending archives and return how many were written.

    An archive is complete if it is in the ledger and its file exists with the recorded size. Each task
    records a published file in the ledger before starting the next, so a run can be interrupted at any
    point. ``stop_after`` limits the run to that many of the oldest archives, to fit a time window.
    """
    spark = jobs.sparkSession
    Folder(spark, site.archives).create()
    ledger = read_ledger(spark, site)
    last_run_no = ledger.selectExpr("coalesce(max(run_no), 0)").first()[0]
    pending = _get_pending_jobs(jobs, ledger, site) if last_run_no else jobs
    if stop_after is not None:
        oldest_first = pending.select(*MONTH_KEY).orderBy(
            "file_year", "file_month", "station"
        )
        pending = stage_table(
            pending.join(oldest_first.limit(stop_after), list(MONTH_KEY))
        ).rows
    return build_from_rows(
        pending,
        readings,
        site,
        WriteLog(_ledger_path(site), {"run_no": last_run_no + 1}),
    ).count()
