"""Incremental tables built from the solar and weather reading streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunledger.functions.clock import HOUR_START, IS_ON_MINUTE_GRID
from sunledger.functions.sql import any_of, exprs, nan_as_null
from sunledger.layout import SOLAR_MEASURES, SOLAR_MEANS, WEATHER_MEASURES
from sunledger.operators.readings import MINUTE_KEY, get_archivable_rows
from sunledger.operators.rules import Limits
from sunledger.streaming.journal import IncrementalTable

# Alert when more than 1 in this many rows in an hour fail validation.
ALERT_RATE_DENOMINATOR = 10

# Time partitioning, used in addition to station buckets. It cannot change once a table exists.
# Use daily partitions for frequent small batches from a large network, monthly for batches that span years.
DAY_PARTITION_EXPR = "year(ts) * 10000 + month(ts) * 100 + day(ts)"
MONTH_PARTITION_EXPR = "year(ts) * 100 + month(ts)"


def _first_row_aggregates(line_no_col: str, measures: tuple[str, ...]) -> list[str]:
    """Return aggregate expressions that select the lowest line number and that row's measures."""
    return [
        f"min({line_no_col}) AS {line_no_col}",
        *(f"min_by({name}, {line_no_col}) AS {name}" for name in measures),
    ]


def build_deduplicated_weather_table(
    weather_df: DataFrame, folder: str, partition_expr: str = DAY_PARTITION_EXPR
) -> IncrementalTable:
    """Deduplicate weather rows by station and minute, with the row count in n_copies.

    The row with the lowest line_no is kept, regardless of arrival order.
    """
    output_cols = (*MINUTE_KEY, "line_no", *WEATHER_MEASURES, "n_copies")

    def summarise(batch_df: DataFrame) -> DataFrame:
        return get_archivable_rows(batch_df, WEATHER_MEASURES).selectExpr(
            *output_cols, f"{partition_expr} AS part"
        )

    def merge(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols, *MINUTE_KEY).agg(
            *exprs(
                *_first_row_aggregates("line_no", WEATHER_MEASURES),
                "sum(n_copies) AS n_copies",
            )
        )

    return IncrementalTable(weather_df, folder, summarise, merge, split_by=MINUTE_KEY)


def build_joined_feeds_table(
    readings_df: DataFrame, folder: str, partition_expr: str = DAY_PARTITION_EXPR
) -> IncrementalTable:
    """Build a full outer join of the deduplicated solar means and weather values on station and minute."""

    def merge(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols, *MINUTE_KEY).agg(
            *exprs(
                *_first_row_aggregates("solar_line_no", SOLAR_MEANS),
                *_first_row_aggregates("weather_line_no", WEATHER_MEASURES),
            )
        )

    def summarise(batch_df: DataFrame) -> DataFrame:
        projected_df = batch_df.where(IS_ON_MINUTE_GRID).selectExpr(
            f"{partition_expr} AS part",
            *MINUTE_KEY,
            "IF(feed = 'SD', line_no, NULL) AS solar_line_no",
            "IF(feed = 'MD', line_no, NULL) AS weather_line_no",
            *(
                f"{nan_as_null(measure)} AS {measure}"
                for measure in SOLAR_MEANS + WEATHER_MEASURES
            ),
        )
        return merge(projected_df, ["part"])

    return IncrementalTable(readings_df, folder, summarise, merge, split_by=MINUTE_KEY)


def build_hourly_quality_table(
    solar_df: DataFrame,
    limits: Limits,
    folder: str,
    partition_expr: str = DAY_PARTITION_EXPR,
) -> IncrementalTable:
    """Count total, incomplete and invalid rows per station and hour, with an alert flag. Null timestamps are skipped."""
    is_incomplete = any_of(
        f"{measure} IS NULL OR isnan({measure})" for measure in SOLAR_MEASURES
    )

    def merge(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        totals_df = counts_df.groupBy(*group_cols, "station", "hour_start").agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("n_rows", "n_incomplete", "n_invalid")
                )
            )
        )
        return totals_df.selectExpr(
            "*", f"{ALERT_RATE_DENOMINATOR} * n_invalid > n_rows AS alert"
        )

    def summarise(batch_df: DataFrame) -> DataFrame:
        counts_df = batch_df.where("ts IS NOT NULL").selectExpr(
            f"{partition_expr} AS part",
            "station",
            f"{HOUR_START} AS hour_start",
            "1 AS n_rows",
            f"IF({is_incomplete}, 1, 0) AS n_incomplete",
            f"IF({any_of(map(limits.broken, SOLAR_MEASURES))}, 1, 0) AS n_invalid",
        )
        return merge(counts_df, ["part"])

    return IncrementalTable(solar_df, folder, summarise, merge)
