"""Incrementally maintain a result table from a stream with arbitrarily late data.

Spark's state store would have to retain every minute ever seen, so the result table itself serves as the
state. It is partitioned by time period and station bucket (the ``CELL`` columns), and each batch reads
and rewrites only the partitions it affects. Merged rows are first written to a write-ahead journal, which
is committed with the batch ID, and then copied into the table. This makes retries idempotent: after a
crash, a batch finds either the table unchanged or the journal complete, so nothing is double-counted.
The journal keeps one version of each partition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.sql import exprs, comma_join
from sunledger.operators.readings import READINGS_PER_TASK
from sunledger.sources.datasets import (
    STATION_BUCKET_EXPR,
    NUM_STATION_BUCKETS,
    overwrite_partitions,
    read_dataset,
    read_partitions,
    replace_partitions,
)
from sunledger.sources.folders import Folder
from sunledger.streaming.runner import start_foreach_batch
from sunledger.workspace import materialize, task_count

CELL = ("part", "bucket")
# Small batches use one task per this many rows, to avoid splitting partitions into tiny files.
LEAST_TASK_ROWS = 10_000
# Maximum number of items approx_top_k can track. Counts are exact up to this many distinct values.
TRACKED_CELLS = 1_000_000
_SEAL = "_batch_id"
_SPANS = "part int, bucket int, cell_start bigint, cell_size bigint"
_PartitionKey = Row(*CELL)

Transform = Callable[[DataFrame], DataFrame]
# Aggregates to one row per key, grouping by the given columns (including part) and its remaining key columns.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def count_rows_by_partition(rows: DataFrame, weight_expr: str = "1") -> Counter[Row]:
    """Return the row count of each table partition, weighting each input row by ``weight_expr``."""
    counts = rows.groupBy(*CELL).agg(F.expr(f"sum({weight_expr})")).collect()
    return Counter(
        {_PartitionKey(part, bucket): n_rows for part, bucket, n_rows in counts}
    )


def _save_with_partition_sizes(summary_df: DataFrame) -> tuple[DataFrame, Counter[Row]]:
    """Materialize a batch summary, observing its partition row counts during the write to avoid a second scan."""
    observation = Observation()
    counts_expr = f"approx_top_k(bigint(part) * {NUM_STATION_BUCKETS} + bucket, {TRACKED_CELLS}, {TRACKED_CELLS}) AS cells"
    saved_df = materialize(
        summary_df.observe(
            observation, *exprs(counts_expr, "size(collect_set(part)) AS n_parts")
        )
    )
    metrics = observation.get
    if metrics["n_parts"] * NUM_STATION_BUCKETS > TRACKED_CELLS:
        return saved_df, count_rows_by_partition(saved_df)
    return saved_df, Counter(
        {
            _PartitionKey(*divmod(encoded_key, NUM_STATION_BUCKETS)): n_rows
            for encoded_key, n_rows in metrics["cells"]
        }
    )


def _is_journal_committed(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return Folder(spark, f"{folder}/journal").read_note(_SEAL) == str(batch_id)


def read_existing_rows(
    summary_df: DataFrame, partitions: Iterable[Row], batch_id: int, folder: str
) -> DataFrame:
    """Read ``partitions`` with the schema of ``summary_df``, from the journal if the batch is already committed."""
    spark = summary_df.sparkSession
    source = "journal" if _is_journal_committed(spark, folder, batch_id) else "table"
    return read_partitions(
        spark, f"{folder}/{source}", summary_df.schema, list(partitions)
    )


def _merge_by_partition(
    rows: DataFrame,
    partition_sizes: Counter[Row],
    merge: MergeFunction,
    split_by: Sequence[str],
) -> DataFrame:
    """Merge rows and repartition them for writing in a single shuffle.

    Each table partition gets a contiguous range of offsets, and the full range is split evenly across tasks.
    A row's offset within its partition is a hash of ``split_by``. Range partitioning would need an extra
    scan just to estimate ``partition_sizes``.
    """
    spark = rows.sparkSession
    n_rows = partition_sizes.total()
    n_tasks = min(
        task_count(spark, n_rows / READINGS_PER_TASK),
        math.ceil(n_rows / LEAST_TASK_ROWS),
    )
    partitions = sorted(partition_sizes)
    start_offsets = accumulate((partition_sizes[key] for key in partitions), initial=0)
    ranges = [
        key.asDict() | {"cell_start": start, "cell_size": partition_sizes[key]}
        for key, start in zip(partitions, start_offsets)
    ]
    with_ranges_df = rows.join(
        F.broadcast(spark.createDataFrame(pa.Table.from_pylist(ranges), _SPANS)),
        list(CELL),
        "left",
    )
    offset_expr = f"cell_start + pmod(xxhash64({comma_join(split_by)}), cell_size)"
    with_task_df = with_ranges_df.selectExpr(
        *rows.columns, f"int(({offset_expr}) DIV {math.ceil(n_rows / n_tasks)}) AS task"
    )
    return merge(with_task_df.repartitionById(n_tasks, "task"), ("task", *CELL)).drop(
        "task"
    )


def merge_batch(
    rows: DataFrame,
    partition_sizes: Counter[Row],
    batch_id: int,
    folder: str,
    merge: MergeFunction,
    split_by: Sequence[str],
) -> DataFrame | None:
    """Merge a batch into the table under ``folder`` and return the rows of the affected partitions.

    ``rows`` is the union of the batch summary and the result of :func:`read_existing_rows`, and is scanned
    once. It must have the table's schema, including the integer columns ``part`` and ``bucket``.
    ``partition_sizes`` holds the approximate row count of each partition. ``split_by`` lists key columns;
    rows with the same values in them must fit in one task. ``part`` is a day or a month, so the list of
    partitions is short. Returns None for an empty batch.
    """
    if not partition_sizes:
        return None
    spark = rows.sparkSession
    journal_path = f"{folder}/journal"
    if not _is_journal_committed(spark, folder, batch_id):
        replace_partitions(
            _merge_by_partition(rows, partition_sizes, merge, split_by),
            journal_path,
            CELL,
            gather=False,
        )
        Folder(spark, journal_path).write_note(_SEAL, str(batch_id))
    merged_df = read_partitions(spark, journal_path, rows.schema, list(partition_sizes))
    overwrite_partitions(merged_df, f"{folder}/table", CELL)
    return merged_df


@dataclass(frozen=True)
class IncrementalTable:
    """A Parquet table under ``folder`` that is incrementally updated from ``stream``.

    ``summarise`` converts a micro-batch to table rows, ``merge`` combines rows with the same key, and
    ``present`` transforms the stored table on read. Large partitions are split across tasks by ``split_by``.
    """

    stream: DataFrame
    folder: str
    summarise: Transform
    merge: MergeFunction
    present: Transform = lambda rows: rows
    split_by: Sequence[str] = ("station",)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        summary_df, partition_sizes = _save_with_partition_sizes(
            self.summarise(batch_df).selectExpr("*", STATION_BUCKET_EXPR)
        )
        existing_df = read_existing_rows(
            summary_df, partition_sizes, batch_id, self.folder
        )
        partition_sizes += count_rows_by_partition(existing_df)
        merge_batch(
            existing_df.unionByName(summary_df),
            partition_sizes,
            batch_id,
            self.folder,
            self.merge,
            self.split_by,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(self.stream, self.update, self.folder, every)

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        schema = self.summarise(self.stream).selectExpr("*", STATION_BUCKET_EXPR).schema
        return self.present(
            read_dataset(self.stream.sparkSession, f"{self.folder}/table", schema).drop(
                *CELL
            )
        )
