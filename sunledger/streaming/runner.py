"""Shared sources and query startup helpers for the streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sunledger.operators.readings import union_feeds
from sunledger.sources.folders import Folder
from sunledger.sources.tables import SCHEMAS
from sunledger.workspace import temporary_scratch

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Inbox:
    """Landing directory for Parquet files of new readings, with one subdirectory per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def _stream(self, table: str) -> DataFrame:
        Folder(self.spark, self.path(table)).create()
        return (
            create_stream_reader(self.spark)
            .schema(SCHEMAS[table])
            .parquet(self.path(table))
        )

    @property
    def solar(self) -> DataFrame:
        return self._stream("solar_readings")

    @property
    def weather(self) -> DataFrame:
        return self._stream("weather_readings")

    @property
    def both(self) -> DataFrame:
        """The union of the solar and weather streams, with a ``feed`` column identifying the source."""
        return union_feeds(self.solar, self.weather)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that does not skip files with an old modification time."""
    return spark.readStream.option("maxFileAge", "36500d")


@contextmanager
def one_state_store_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core, for starting a query with small state.

    Each batch commits one state store per shuffle partition, which is far too many on a session tuned
    for batch jobs. A query captures the setting at startup, so it can be restored immediately afterwards.
    """
    with _QUERY_START_LOCK:
        previous_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
            else:
                spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_value)


def start_foreach_batch(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``handle_batch`` on each micro-batch and checkpoints under ``folder``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running; otherwise it stops
    after processing all available data. An interrupted batch is retried with the same batch ID. Each
    batch's scratch space is cleaned up when the batch ends.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            handle_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        handle_with_cleanup
    )
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
