"""SparkSession factory for running jobs from the command line or a script."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Parsing and formatting cost far more per byte than Spark's defaults assume, so use smaller partitions.
DEFAULT_TUNING_CONF = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.maxPartitionNum": "200000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it.

    ``DEFAULT_TUNING_CONF`` applies only to keys that are not already set. Results do not depend on
    these settings or on the session time zone, so the jobs also run in any other session.
    """
    builder = SparkSession.builder.appName("sunledger").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(extra_conf or {})).getOrCreate()
    for key, value in DEFAULT_TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
