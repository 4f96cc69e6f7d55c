"""Merging a month's solar and weather files into one table that preserves arbitrary extra columns.

Schemas vary between files, so non-measure columns are stored as maps from name to raw text, and a single
query plan handles any number of different headers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import exprs, string_array
from sunledger.layout import MEASURES, MONTH_KEY
from sunledger.operators import grid
from sunledger.operators.feeds import (
    FILE_KEY,
    EXTRA_FIELDS_SQL,
    GRID_COLUMNS,
    STANDARD_DIALECT,
    Dialect,
    ParsedFeeds,
)
from sunledger.operators.readings import MINUTE_KEY, merge_feeds
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import StagedTable, stage_table

_FIELDS_COLUMN_BY_FEED = {"SD": "solar_fields", "MD": "weather_fields"}


@dataclass(frozen=True)
class MergedMonths:
    """The station-months whose solar and weather files are both readable.

    ``months`` lists the non-measure columns each file adds to the grid. ``solar_columns`` is in file order,
    with the suffix _sd on names that conflict with grid columns. ``weather_columns`` is sorted and
    excludes names that the grid or the solar file already provides.
    """

    months: StagedTable
    feeds: ParsedFeeds

    @classmethod
    def from_lines(
        cls, lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
    ) -> MergedMonths:
        """Build from CSV lines that are already joined to their header metadata."""
        feed_lines = lines.where("feed IN ('SD', 'MD')")
        feeds = ParsedFeeds.from_lines(
            feed_lines, MEASURES, dialect, further=EXTRA_FIELDS_SQL
        )
        solar_names, weather_names = (
            f"max(map_keys(further)) FILTER (WHERE feed = '{feed}')"
            for feed in _FIELDS_COLUMN_BY_FEED
        )
        weather_only = f"sort_array(array_except({weather_names}, {solar_names} || {string_array(GRID_COLUMNS)}))"
        extra_columns = feeds.headers.groupBy(*MONTH_KEY).agg(
            *exprs(
                f"{solar_names} AS solar_columns", f"{weather_only} AS weather_columns"
            )
        )
        return cls(
            stage_table(
                grid.months_with_both_files(feeds).join(extra_columns, list(MONTH_KEY))
            ),
            feeds,
        )

    def projected_rows(self) -> DataFrame:
        """Return both files' data rows, each with only the measures and extra fields (``further``) it supplies."""
        return skew_aware_join(self.feeds.rows, self.months, MONTH_KEY).selectExpr(
            *FILE_KEY,
            "line_no",
            "ts",
            "sd_named",
            *(
                f"IF(feed = {grid.source_feed_sql(name)}, {name}, NULL) AS {name}"
                for name in MEASURES
            ),
            "map_filter(further, (name, field) -> feed = 'SD' OR array_contains(weather_columns, name)) AS further",
        )

    def minutes(self) -> DataFrame:
        """Return one row per grid minute with its calendar fields, the measures, solar_fields and weather_fields."""
        rows = self.projected_rows().selectExpr(
            "*", *(f"further AS {name}" for name in _FIELDS_COLUMN_BY_FEED.values())
        )
        source_conditions = {
            measure: f"feed = {grid.source_feed_sql(measure)}" for measure in MEASURES
        }
        source_conditions |= {
            name: f"feed = '{feed}'" for feed, name in _FIELDS_COLUMN_BY_FEED.items()
        }
        return grid.with_calendar_fields(
            grid.on_grid(self.months.rows, merge_feeds(rows, source_conditions))
        )

    def cells(self) -> DataFrame:
        """Unpivot the extra fields to one row per minute and field, with column_name, feed and field_text."""
        stack_args = ", ".join(
            f"'{feed}', {name}" for feed, name in _FIELDS_COLUMN_BY_FEED.items()
        )
        stacked = self.minutes().selectExpr(
            *MINUTE_KEY, f"stack(2, {stack_args}) AS (feed, fields)"
        )
        exploded = stacked.selectExpr(
            "*", "explode(fields) AS (column_name, field_text)"
        )
        return exploded.select(*MINUTE_KEY, "column_name", "feed", "field_text")

    def wide_table(self, station: str, year: int, month: int) -> DataFrame | None:
        """Return one station-month with a column per field, or None if either file is missing or unreadable."""
        station_filter = F.col("station") == station
        month_row = (
            self.months.rows.where(station_filter)
            .where(f"file_year = {year:d} AND file_month = {month:d}")
            .first()
        )
        if month_row is None:
            return None
        grid_aliases = zip(
            ("ts", "station", "grid_year", "day_of_year", "minute_of_day"),
            ("timestamp", *GRID_COLUMNS),
        )
        return (
            self.minutes()
            .where(station_filter)
            .where(f"year(ts) = {year:d} AND month(ts) = {month:d}")
            .select(
                *(F.col(column).alias(name) for column, name in grid_aliases),
                *MEASURES,
                *(
                    F.col("solar_fields")[name].alias(name)
                    for name in month_row.solar_columns
                ),
                *(
                    F.col("weather_fields")[name].alias(name)
                    for name in month_row.weather_columns
                ),
            )
        )
