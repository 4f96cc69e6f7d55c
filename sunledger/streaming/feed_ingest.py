"""Incrementally ingest monthly CSV files from a directory tree into typed Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.names import feed_glob
from sunledger.layout import FEED_MEASURES, MEASURES
from sunledger.operators.feeds import STANDARD_DIALECT, Dialect, ParsedFeeds
from sunledger.sources.datasets import read_dataset
from sunledger.sources.folders import Folder
from sunledger.sources.tables import double_columns_ddl
from sunledger.sources.text_files import relative_path_expr
from sunledger.sources.trees import read_feed_tree
from sunledger.streaming.runner import start_foreach_batch, create_stream_reader

FILES_PER_BATCH = 50_000

_ROW_SCHEMA = (
    "feed string, station string, file_year int, file_month int, line_no bigint,"
    f" ts timestamp_ntz, {double_columns_ddl(MEASURES)}"
)


@dataclass(frozen=True)
class FeedIngest:
    """Watch ``feed_root`` for new SD or MD CSV files and load each one into ``folder`` exactly once.

    Files must be moved into place atomically. The stream is only used for file discovery; the contents
    are read by the batch reader, which assigns line numbers and can split a large file across tasks.
    """

    spark: SparkSession
    feed_root: str
    folder: str
    files_per_batch: int = FILES_PER_BATCH
    dialect: Dialect = STANDARD_DIALECT

    def load(self, new_files_df: DataFrame, batch_id: int) -> None:
        """Load a batch's readable files and quarantine the rest. A retry overwrites the batch's own output."""
        lines = read_feed_tree(
            self.spark, self.feed_root, tuple(FEED_MEASURES), new_files_df, self.dialect
        )
        feeds = ParsedFeeds.from_lines(lines, dialect=self.dialect)
        for name, df in (
            ("quarantine", feeds.rejected_files),
            ("rows", feeds.readable_rows()),
        ):
            df.write.mode("overwrite").parquet(
                f"{self.folder}/{name}/batch_id={batch_id}"
            )

    def start(self, every: str | None = None) -> StreamingQuery:
        Folder(self.spark, self.feed_root).create()
        reader = (
            create_stream_reader(self.spark)
            .format("binaryFile")
            .options(
                recursiveFileLookup=True,
                pathGlobFilter=feed_glob(*FEED_MEASURES),
                maxFilesPerTrigger=self.files_per_batch,
            )
        )
        reader = reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        path_expr = relative_path_expr(
            self.spark, self.feed_root, "_metadata.file_path"
        )
        paths_df = reader.load(self.feed_root).selectExpr(f"{path_expr} AS file_path")
        return start_foreach_batch(paths_df, self.load, self.folder, every)

    def read(self) -> DataFrame:
        """Return the data rows from all files ingested so far."""
        return read_dataset(self.spark, f"{self.folder}/rows", _ROW_SCHEMA).drop(
            "batch_id"
        )
