"""Queries that compute statistics, derived time series and models from stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.analysis import models, series, statistics
from sunledger.operators.rules import Limits
from sunledger.queries.quality import load_solar_quality_inputs
from sunledger.sources.tables import Warehouse


def _load_solar_and_limits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Limits]:
    tables = Warehouse(spark, data_dir)
    return tables.solar, tables.limits


def hourly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-minute means, standard deviations, minima and maxima into hourly statistics."""
    return statistics.hourly_statistics(*_load_solar_and_limits(spark, data_dir))


def daily_irradiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy totals, sunshine duration and data coverage per station."""
    return statistics.daily_irradiation(*_load_solar_and_limits(spark, data_dir))


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plain monthly means and means corrected for uneven coverage across hours of the day."""
    tables = Warehouse(spark, data_dir)
    return statistics.monthly_means(tables.readings, tables.limits)


def solar_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each solar reading to the latest weather reading within the previous ten minutes."""
    return series.with_latest_weather(Warehouse(spark, data_dir).readings)


def interpolate_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate radiation across gaps of up to five minutes. The estimates are never used in archives."""
    return series.interpolate_gaps(*_load_solar_and_limits(spark, data_dir))


def largest_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest one-minute changes in global irradiance per station."""
    return series.largest_ramps(*_load_solar_and_limits(spark, data_dir))


def approx_irradiance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate radiation percentiles per station, for setting station-specific limits."""
    return statistics.estimate_irradiance_quantiles(
        *_load_solar_and_limits(spark, data_dir)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequent values in each mean column to detect undocumented error codes."""
    return statistics.find_frequent_values(Warehouse(spark, data_dir).solar)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 minutes per station-month for manual review."""
    return statistics.review_sample(Warehouse(spark, data_dir).solar)


def diffuse_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict diffuse irradiance for minutes where the sensor failed and for the holdout set."""
    return models.estimate_diffuse(*load_solar_quality_inputs(spark, data_dir))


def longwave_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-station regression of long-wave radiation on air temperature and humidity."""
    tables = Warehouse(spark, data_dir)
    return models.longwave_regression(tables.readings, tables.limits)


def sky_condition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster daylight hours across all stations into four sky conditions, from clear to overcast."""
    return models.cluster_sky_conditions(*_load_solar_and_limits(spark, data_dir))
