"""Queries on the completeness, frequency and latency of a warehouse's stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.analysis import coverage, deliveries
from sunledger.sources.tables import Warehouse


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each archive would be measured data, per station-month and measure."""
    warehouse = Warehouse(spark, data_dir)
    return coverage.monthly_completeness(warehouse.readings, warehouse.limits)


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage of the solar and weather feeds, including days with no data."""
    return coverage.daily_availability(Warehouse(spark, data_dir).readings)


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every interval in which a station's archives would be missing global irradiance."""
    return coverage.outage_intervals(Warehouse(spark, data_dir).solar)


def reading_loss_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored file's archived readings and its dropped readings by reason."""
    return coverage.summarize_dropped_rows(Warehouse(spark, data_dir).readings)


def approx_minutes_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the network's distinct station-minutes by station, by year and overall."""
    return coverage.compute_minute_coverage(Warehouse(spark, data_dir).solar)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicate solar readings and flag where keeping the first row loses a value."""
    return deliveries.duplicate_conflicts(Warehouse(spark, data_dir).solar)


def misfiled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings stored in the wrong month's file and report whether they could fill a gap."""
    return deliveries.misfiled_readings(Warehouse(spark, data_dir).readings)


def feed_timing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored file's reporting interval and number of backward timestamp jumps."""
    return deliveries.profile_time_steps(Warehouse(spark, data_dir).readings)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival latency per stored file, to help decide when a month is safe to archive."""
    return deliveries.delivery_delays(Warehouse(spark, data_dir).readings)
