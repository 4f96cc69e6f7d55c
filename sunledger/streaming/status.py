"""Track each station's latest reading and last received time from a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import IS_ON_MINUTE_GRID
from sunledger.functions.sql import exprs, comma_join, nan_as_null
from sunledger.sources.datasets import read_dataset, replace_partitions
from sunledger.streaming.runner import one_state_store_per_core, start_foreach_batch

LATE_AFTER_HOURS = 24


def aggregate_station_status(readings_df: DataFrame) -> DataFrame:
    """Return the row count, late row count, last received time and latest reading per station and feed.

    Accepts a batch or streaming DataFrame. The latest reading only considers timestamps on the minute
    grid, with ties broken by the lowest line_no.
    """
    reading_expr = nan_as_null("IF(feed = 'SD', glo_avg, tp_sfc)")
    aggregated_df = readings_df.groupBy("station", "feed").agg(
        *exprs(
            "count(*) AS n_rows",
            f"count_if(received_at - ts > INTERVAL {LATE_AFTER_HOURS} HOURS) AS n_late",
            "max(received_at) AS last_received_at",
            f"max(IF({IS_ON_MINUTE_GRID}, struct(ts, -line_no AS precedence, {reading_expr} AS reading), NULL)) AS newest",
        )
    )
    return aggregated_df.selectExpr(
        "* EXCEPT (newest)",
        "newest.ts AS latest_ts",
        "newest.reading AS latest_reading",
    )


@dataclass(frozen=True)
class StatusBoard:
    """Run :func:`aggregate_station_status` on a stream of both feeds and write a changelog to ``folder``.

    There are only two keys per station, so the running aggregates can stay in Spark's state store indefinitely.
    """

    stream: DataFrame
    folder: str

    def write_changes(self, changes_df: DataFrame, batch_id: int) -> None:
        changelog_df = changes_df.selectExpr("*", f"{batch_id}L AS batch_id")
        replace_partitions(changelog_df, f"{self.folder}/changes", ["batch_id"])

    def start(self, every: str | None = None) -> StreamingQuery:
        with one_state_store_per_core(self.stream.sparkSession):
            return start_foreach_batch(
                aggregate_station_status(self.stream),
                self.write_changes,
                self.folder,
                every,
            )

    def read(self) -> DataFrame:
        """Return the latest changelog row for each station and feed."""
        status_df = aggregate_station_status(self.stream)
        schema = status_df.selectExpr("*", "0L AS batch_id").schema
        changelog_df = read_dataset(
            status_df.sparkSession, f"{self.folder}/changes", schema
        )
        latest_exprs = exprs(
            f"max_by(struct({comma_join(status_df.columns)}), batch_id) AS latest"
        )
        return (
            changelog_df.groupBy("station", "feed")
            .agg(*latest_exprs)
            .select("latest.*")
        )
