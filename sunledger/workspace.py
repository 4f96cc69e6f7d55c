"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.sql import exprs
from sunledger.sources.folders import Folder

# Scratch folders created in the active temporary_scratch block, or None outside of one.
_TEMPORARY_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


class StagedTable(NamedTuple):
    """A table staged in scratch storage, with its uncompressed size in bytes."""

    rows: DataFrame
    n_bytes: int

    def where(self, condition: str) -> StagedTable:
        """Filter rows. ``n_bytes`` is unchanged and becomes an upper bound."""
        return self._replace(rows=self.rows.where(condition))

    def select(self, *columns: str) -> StagedTable:
        """Select columns. ``n_bytes`` is unchanged and becomes an upper bound."""
        return self._replace(rows=self.rows.select(*columns))


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sunledger-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    folder = f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    if (temp_folders := _TEMPORARY_FOLDERS.get()) is not None:
        temp_folders.append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    temp_folders: list[str] = []
    token = _TEMPORARY_FOLDERS.set(temp_folders)
    try:
        yield
    finally:
        _TEMPORARY_FOLDERS.reset(token)
        for folder in temp_folders:
            Folder(spark, folder).remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that several steps can reuse it without recomputation.

    Spark chooses its own checkpoint paths, so inside :func:`temporary_scratch` a scratch table is written instead.
    """
    if _TEMPORARY_FOLDERS.get() is not None:
        return materialize(df)
    spark = df.sparkSession
    root = get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list[int]]:
    """Return a :func:`checkpoint` of ``df`` and the integer aggregates ``metric_exprs`` computed over it."""
    metric_exprs = [f"bigint(zeroifnull({expr}))" for expr in metric_exprs]
    if _TEMPORARY_FOLDERS.get() is not None:
        checkpointed_df = materialize(df)
        return checkpointed_df, list(checkpointed_df.selectExpr(*metric_exprs).first())
    observed_df = df.observe("totals", *exprs(*metric_exprs))
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return checkpointed_df, [metrics.get(i) for i in range(len(metric_exprs))]


def stage_table(df: DataFrame) -> StagedTable:
    """Write ``df`` to a scratch table so that join planning uses its actual size.

    Compression and dictionary encoding are disabled so that the size on disk reflects the size in memory.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "table")
    write_options = {"compression": "none", "parquet.enable.dictionary": "false"}
    df.write.options(**write_options).parquet(path)
    return StagedTable(
        spark.read.schema(df.schema).parquet(path), Folder(spark, path).size()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a compressed scratch table and read it back, for large results reused by several steps."""
    spark = df.sparkSession
    path = new_scratch_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Return ``df`` with the same rows and partitioning but no size statistics.

    When tasks read data from a list of files, the optimiser assumes the output is as small as that list
    and would broadcast it. Without an estimate, it waits for runtime statistics.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def task_count(spark: SparkSession, min_tasks: float = 0) -> int:
    """Return the task count for a stage that is compute-heavy relative to its shuffle input.

    This is the largest of ``min_tasks`` (rounded up), the number of cores, and the number of shuffle
    partitions if explicitly configured.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(
        math.ceil(min_tasks), shuffle_partitions, spark.sparkContext.defaultParallelism
    )
