"""Incrementally sessionize the solar stream into periods of continuous reporting per station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunledger.functions.clock import IS_ON_MINUTE_GRID
from sunledger.operators.intervals import merge_across_months, merge_within_months
from sunledger.streaming.journal import IncrementalTable
from sunledger.streaming.readings import MONTH_PARTITION_EXPR

# Maximum gap between readings within a session, in minutes.
SESSION_GAP_MINUTES = 10


def build_reporting_sessions_table(
    solar_df: DataFrame, folder: str
) -> IncrementalTable:
    """Build a table of sessions with their first minute, last minute and n_rows.

    Arbitrarily late rows can extend or merge sessions. A session is stored as one segment per month,
    so a batch rewrites only the months it affects. Segments are merged on read.
    """

    def merge(intervals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return merge_within_months(
            intervals_df, [*group_cols, "station"], SESSION_GAP_MINUTES, ["n_rows"]
        )

    def summarise(batch_df: DataFrame) -> DataFrame:
        minute_counts_df = (
            batch_df.where(IS_ON_MINUTE_GRID).groupBy("station", "ts").count()
        )
        intervals_df = minute_counts_df.selectExpr(
            f"{MONTH_PARTITION_EXPR} AS part",
            "station",
            "ts AS first_minute",
            "ts AS last_minute",
            "count AS n_rows",
        )
        return merge(intervals_df, ["part"])

    def merge_segments(segments_df: DataFrame) -> DataFrame:
        return merge_across_months(
            segments_df, ["station"], SESSION_GAP_MINUTES, ["n_rows"]
        )

    return IncrementalTable(solar_df, folder, summarise, merge, merge_segments)
