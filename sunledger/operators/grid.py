"""Aligning the solar and weather feeds to a complete one-minute grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunledger.functions.clock import (
    MINUTE_OF_DAY,
    MONTH_MINUTES,
    MONTH_START,
    add_minutes,
)
from sunledger.layout import MEASURES, MONTH_KEY
from sunledger.operators.feeds import ParsedFeeds, has_all_columns_sql
from sunledger.operators.readings import MINUTE_KEY, merge_feeds
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import StagedTable, task_count


def build_minute_grid(months: DataFrame) -> DataFrame:
    """Return (station, ts) for every minute of each station-month: 1,440 rows per day in any time zone."""
    repartitioned = months.select(*MONTH_KEY).repartition(
        task_count(months.sparkSession), *MONTH_KEY
    )
    offsets = repartitioned.selectExpr(
        "station", f"{MONTH_START} AS start", f"{MONTH_MINUTES} AS length"
    )
    offsets = offsets.selectExpr(
        "station", "start", "explode(sequence(0, length - 1)) AS step"
    )
    return offsets.selectExpr("station", f"{add_minutes('start', 'step')} AS ts")


def on_grid(months: DataFrame, readings: DataFrame) -> DataFrame:
    """Left-join the minute grid of ``months`` to ``readings`` on station and exact timestamp."""
    return build_minute_grid(months).join(
        readings.drop("file_year", "file_month"), list(MINUTE_KEY), "left"
    )


def with_calendar_fields(minutes: DataFrame) -> DataFrame:
    """Add grid_year, day_of_year (1-based) and minute_of_day (0-based)."""
    return minutes.selectExpr(
        "*",
        "year(ts) AS grid_year",
        "dayofyear(ts) AS day_of_year",
        f"{MINUTE_OF_DAY} AS minute_of_day",
    )


def source_feed_sql(column: str) -> str:
    """Return SQL for a column's source feed: SD if it is in the solar header, even with no values, else MD."""
    return f"IF({has_all_columns_sql('sd_named', [column])}, 'SD', 'MD')"


def months_with_both_files(feeds: ParsedFeeds) -> DataFrame:
    """Return station-months with readable SD and MD files, with their header bitmasks as sd_named and md_named."""
    header_masks = (
        feeds.readable_files.groupBy(*MONTH_KEY)
        .pivot("feed", ["SD", "MD"])
        .max("named")
    )
    return header_masks.selectExpr(
        *MONTH_KEY, "SD AS sd_named", "MD AS md_named"
    ).dropna()


def merge_feed_files(
    jobs: DataFrame | StagedTable,
    rows: DataFrame,
    columns: Sequence[str] = MEASURES,
    solar_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge each job's two CSV files into one row per measured minute. ``jobs`` must include sd_named.

    ``solar_columns`` are columns of the solar file whose names conflict with grid columns. They get the
    suffix ``_sd`` and never come from the weather file.
    """
    renames = {column: f"{column}_sd" for column in solar_columns}
    source_conditions = {name: "feed = 'SD'" for name in renames.values()}
    source_conditions |= {
        column: f"feed = {source_feed_sql(column)}" for column in columns
    }
    job_rows = skew_aware_join(
        rows.where("feed IN ('SD', 'MD')"),
        jobs.select(*MONTH_KEY, "sd_named"),
        MONTH_KEY,
    )
    return merge_feeds(job_rows.withColumnsRenamed(renames), source_conditions)
