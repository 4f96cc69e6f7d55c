"""Deduplicate readings to one per minute, keeping the entire first row in file order.

Deduplication uses an aggregation rather than a window, so each task removes its own duplicates before
the shuffle. A station-month then has at most 44,640 rows, regardless of the size of its file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import IS_ON_MINUTE_GRID
from sunledger.functions.sql import exprs
from sunledger.layout import FEED_MEASURES, MONTH_KEY

MINUTE_KEY = ("station", "ts")

# Deduplicating this many readings takes about 200 MB per task, which avoids spilling.
READINGS_PER_TASK = 200_000

# Maps each measure to the predicate that selects its source rows in the two stored reading tables.
STORED_SOURCES = {
    measure: f"feed = '{feed}'"
    for feed, measures in FEED_MEASURES.items()
    for measure in measures
}

_MONTH_FROM_TS_EXPRS = ("year(ts) AS file_year", "month(ts) AS file_month")


def union_feeds(solar: DataFrame, weather: DataFrame) -> DataFrame:
    """Union both reading tables and add a ``feed`` column. The other feed's measures are null."""
    return solar.selectExpr("'SD' AS feed", "*").unionByName(
        weather.selectExpr("'MD' AS feed", "*"), allowMissingColumns=True
    )


def nullify_off_grid_timestamps(readings: DataFrame) -> DataFrame:
    """Set ts to null where it is off the minute grid. Unlike a filter, this keeps every file in the result."""
    return readings.withColumn("ts", F.expr(f"IF({IS_ON_MINUTE_GRID}, ts, NULL)"))


def deduplicate_readings(
    readings: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (*MONTH_KEY, "ts"),
) -> DataFrame:
    """Return the lowest line_no per key, that row's ``columns`` (even if missing) and n_copies."""
    # One min_by per column allows hash aggregation; a struct would force a sort-based aggregation.
    first_value_exprs = (f"min_by({column}, line_no) AS {column}" for column in columns)
    return readings.groupBy(*keys).agg(
        *exprs("min(line_no) AS line_no", *first_value_exprs, "count(*) AS n_copies")
    )


def get_archivable_rows(
    readings: DataFrame, columns: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows to archive: deduplicated readings on a whole minute within their file's month."""
    deduplicated = deduplicate_readings(
        readings.where(IS_ON_MINUTE_GRID), columns, (*by, *MINUTE_KEY)
    )
    return deduplicated.selectExpr("*", *_MONTH_FROM_TS_EXPRS)


def merge_feeds(
    readings: DataFrame, sources: Mapping[str, str] = STORED_SOURCES
) -> DataFrame:
    """Merge the feeds into one row per station and minute found in either, using a single shuffle.

    ``sources`` maps each output column to the predicate that selects its source feed. The value comes
    from that feed's first row for the minute, and is null if only the other feed has the minute.
    """
    first_value_exprs = (
        f"min_by({column}, IF({predicate}, line_no, NULL)) AS {column}"
        for column, predicate in sources.items()
    )
    merged = (
        readings.where(IS_ON_MINUTE_GRID)
        .groupBy(*MINUTE_KEY)
        .agg(*exprs(*first_value_exprs))
    )
    return merged.selectExpr("*", *_MONTH_FROM_TS_EXPRS)
