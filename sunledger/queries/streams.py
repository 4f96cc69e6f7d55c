"""Queries that replay a warehouse's history through the streaming jobs until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.site import Site
from sunledger.sources.named_files import digest_files, list_files
from sunledger.sources.restore import restore_feed_tree, with_feed_line_numbers
from sunledger.sources.tables import Warehouse
from sunledger.streaming import readings
from sunledger.streaming.archive_refresh import ArchiveRefresh
from sunledger.streaming.feed_ingest import FILES_PER_BATCH, FeedIngest
from sunledger.streaming.replay import NUM_DELIVERIES, replay
from sunledger.streaming.runner import Inbox
from sunledger.streaming.sessions import build_reporting_sessions_table
from sunledger.streaming.status import StatusBoard
from sunledger.workspace import new_scratch_folder


def _prepare_stream_job(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Inbox, str]:
    """Return the warehouse, an empty inbox and a working directory for the job."""
    scratch_dir = new_scratch_folder(spark, "stream")
    return (
        Warehouse(spark, data_dir),
        Inbox(spark, f"{scratch_dir}/inbox"),
        f"{scratch_dir}/job",
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file in the CSV tree exactly once over several micro-batches and return the typed table."""
    lines = Warehouse(spark, data_dir).feed_lines
    site = Site.in_scratch(spark)
    n_files = restore_feed_tree(lines, site.feeds).count()
    files_per_batch = min(n_files // NUM_DELIVERIES + 1, FILES_PER_BATCH)
    ingest = FeedIngest(
        spark, site.feeds, f"{site.datasets}/ingested_feeds", files_per_batch
    )
    ingest.start().awaitTermination()
    return with_feed_line_numbers(ingest.read(), lines)


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather stream to one row per station-minute, handling late-arriving rows."""
    warehouse, inbox, job_dir = _prepare_stream_job(spark, data_dir)
    table = readings.build_deduplicated_weather_table(
        inbox.weather, job_dir, readings.MONTH_PARTITION_EXPR
    )
    replay(inbox, table.start, weather_readings=warehouse.weather)
    return table.read()


def stream_join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the solar and weather streams on station and minute, regardless of arrival order."""
    warehouse, inbox, job_dir = _prepare_stream_job(spark, data_dir)
    table = readings.build_joined_feeds_table(
        inbox.both, job_dir, readings.MONTH_PARTITION_EXPR
    )
    replay(
        inbox,
        table.start,
        solar_readings=warehouse.solar,
        weather_readings=warehouse.weather,
    )
    return table.read()


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate solar readings by station and hour, flagging hours with a high rate of rule violations."""
    warehouse, inbox, job_dir = _prepare_stream_job(spark, data_dir)
    table = readings.build_hourly_quality_table(
        inbox.solar, warehouse.limits, job_dir, readings.MONTH_PARTITION_EXPR
    )
    replay(inbox, table.start, solar_readings=warehouse.solar)
    return table.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings, merging sessions when late readings fill a gap."""
    warehouse, inbox, job_dir = _prepare_stream_job(spark, data_dir)
    table = build_reporting_sessions_table(inbox.solar, job_dir)
    replay(inbox, table.start, solar_readings=warehouse.solar)
    return table.read()


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and last received time for each station and feed."""
    warehouse, inbox, job_dir = _prepare_stream_job(spark, data_dir)
    status_board = StatusBoard(inbox.both, job_dir)
    replay(
        inbox,
        status_board.start,
        solar_readings=warehouse.solar,
        weather_readings=warehouse.weather,
    )
    return status_board.read()


def stream_archive_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the requested archives as both feeds stream in and return digests of the final files."""
    warehouse, inbox, job_dir = _prepare_stream_job(spark, data_dir)
    site = Site.in_scratch(spark)
    job = ArchiveRefresh(
        inbox.both, warehouse.requests, warehouse.templates, site, job_dir
    )
    replay(
        inbox,
        job.start,
        solar_readings=warehouse.solar,
        weather_readings=warehouse.weather,
    )
    output_files = list_files(spark, site.archives).selectExpr("location AS file_name")
    return digest_files(
        output_files.where("endswith(file_name, '.dat')"), site.archives
    ).drop("stored_bytes")
