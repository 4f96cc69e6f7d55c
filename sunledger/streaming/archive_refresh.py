"""Incrementally refresh requested archives from a stream of readings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from sunledger.layout import MEASURES, MONTH_KEY
from sunledger.operators.feeds import FILE_KEY
from sunledger.operators.jobs import (
    jobs_from_stored_files,
    get_requested_jobs,
    join_rows_to_jobs,
)
from sunledger.operators.readings import (
    MINUTE_KEY,
    deduplicate_readings,
    nullify_off_grid_timestamps,
)
from sunledger.operators.skew import skew_aware_join
from sunledger.plans.backfill import build_from_rows
from sunledger.plans.site import Site
from sunledger.sources.datasets import STATION_BUCKET_EXPR
from sunledger.sources.folders import Folder
from sunledger.streaming.journal import (
    count_rows_by_partition,
    merge_batch,
    read_existing_rows,
)
from sunledger.streaming.runner import start_foreach_batch
from sunledger.workspace import StagedTable, stage_table

# Years a century apart map to the same archive name, so they share a table partition.
_ARCHIVE_MONTH_EXPR = "file_year % 100 * 100 + file_month"

# A file with more rows than this in one batch is mostly duplicates; a month has up to 44,640 minutes.
OVERSIZED_FILE_ROWS = 90_000


def _deduplicate_readings(rows: DataFrame, by: Sequence[str] = ("part",)) -> DataFrame:
    return deduplicate_readings(rows, MEASURES, (*by, *FILE_KEY, "ts")).drop("n_copies")


def _estimate_partition_sizes(file_row_counts: StagedTable) -> Counter[Row]:
    """Estimate the maximum number of rows to merge in each partition from the per-file row counts."""
    keyed_counts = file_row_counts.rows.selectExpr(
        f"{_ARCHIVE_MONTH_EXPR} AS part", STATION_BUCKET_EXPR, "count"
    )
    return count_rows_by_partition(keyed_counts, f"least(count, {OVERSIZED_FILE_ROWS})")


def _summarize_batch(readings: DataFrame, file_row_counts: StagedTable) -> DataFrame:
    """Project a micro-batch onto the state table's schema, deduplicating oversized files.

    The merge deduplicates normal-sized files anyway. Only oversized files, which could overload the
    task that merges their month, are deduplicated up front, keeping the first occurrence.
    """
    rows = readings.selectExpr(
        f"{_ARCHIVE_MONTH_EXPR} AS part", *FILE_KEY, "ts", "line_no", *MEASURES
    )
    oversized_files = file_row_counts.where(f"count > {OVERSIZED_FILE_ROWS}")
    if oversized_files.rows.isEmpty():
        return rows
    join_oversized_files = partial(
        skew_aware_join, rows, oversized_files, FILE_KEY, n_rows="count"
    )
    return join_oversized_files("anti").unionByName(
        _deduplicate_readings(join_oversized_files("semi"))
    )


@dataclass(frozen=True)
class ArchiveRefresh:
    """Rewrite the archives for the months affected by each micro-batch of a combined solar and weather stream.

    A state table stores the first occurrence of every requested minute. An archive is always rebuilt from all
    of its rows in that table, so it matches a batch build regardless of batch boundaries or duplicates.
    """

    stream: DataFrame
    requests: DataFrame
    templates: DataFrame
    site: Site
    folder: str

    def refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        requested_readings = nullify_off_grid_timestamps(
            join_rows_to_jobs(batch_df, get_requested_jobs(self.requests))
        )
        batch_counts = stage_table(requested_readings.groupBy(*FILE_KEY).count())
        new_rows = _summarize_batch(requested_readings, batch_counts).selectExpr(
            "*", STATION_BUCKET_EXPR
        )
        existing_rows = read_existing_rows(
            new_rows, _estimate_partition_sizes(batch_counts), batch_id, self.folder
        )
        # Per-file row counts are used both to size the merge and to find the months that have both feeds.
        file_row_counts = stage_table(
            existing_rows.groupBy(*FILE_KEY).count().unionByName(batch_counts.rows)
        )
        rows = existing_rows.unionByName(new_rows)
        merged_rows = merge_batch(
            rows,
            _estimate_partition_sizes(file_row_counts),
            batch_id,
            self.folder,
            _deduplicate_readings,
            MINUTE_KEY,
        )
        if merged_rows is not None:
            jobs = jobs_from_stored_files(
                self.requests, file_row_counts.rows, self.templates
            )
            affected_jobs = jobs.join(batch_counts.rows, list(MONTH_KEY), "semi")
            build_from_rows(
                stage_table(affected_jobs).rows,
                merged_rows,
                self.site,
                has_repeats=False,
            )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        Folder(self.stream.sparkSession, self.site.archives).create()
        return start_foreach_batch(
            self.stream, self.refresh, self.folder, trigger_interval
        )
