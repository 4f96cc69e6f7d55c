"""Read and write Parquet datasets and JSON reports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.sources.folders import Folder

# Stations are hashed into this many buckets per period, which bounds the partition count at any dataset size.
NUM_STATION_BUCKETS = 64
STATION_BUCKET_EXPR = f"int(pmod(xxhash64(station), {NUM_STATION_BUCKETS})) AS bucket"

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def new_run_folder(folder: str) -> str:
    """Return a unique subfolder path for a run. The names sort chronologically."""
    return f"{folder}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def read_dataset(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet dataset with an explicit schema, or return an empty DataFrame if the path does not exist."""
    paths = [path] if Folder(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_keys: Sequence[Row],
) -> DataFrame:
    """Read the partitions with the given integer keys, skipping missing ones. No other folder is listed."""
    root = Folder(spark, path)
    partition_dirs = (
        "/".join(f"{column}={value}" for column, value in key.asDict().items())
        for key in partition_keys
    )
    paths = [
        f"{path}/{partition_dir}"
        for partition_dir in partition_dirs
        if root.holds(partition_dir)
    ]
    reader = spark.read.schema(schema)
    return (
        reader.option("basePath", path).parquet(*paths) if paths else reader.parquet()
    )


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as JSON Lines and read it back with the same schema."""
    df.write.mode(mode).options(**_JSON_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).options(**_JSON_OPTIONS).json(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet dataset and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite partitions like :func:`replace_partitions`, for rows that are already co-located."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    split_by: str | None = None,
    gather: bool = True,
) -> None:
    """Overwrite the partitions present in ``df`` and leave all others unchanged.

    A small partition is compacted into one file. A large one is split across tasks by the ``split_by``
    expression or, if none is given, by its size in bytes. With ``gather=False`` the rows are not shuffled.
    """
    if not gather:
        output_df = df
    elif split_by:
        output_df = df.repartition(*partition_by, F.expr(split_by))
    else:
        output_df = df.hint("rebalance", *partition_by)
    overwrite_partitions(output_df, path, partition_by)
