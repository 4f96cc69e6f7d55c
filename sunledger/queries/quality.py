"""Quality control queries for stored readings: range, physical consistency, sensor and clock checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.analysis import calibration, clock_shifts, neighbours, physics, series
from sunledger.operators.feeds import FILE_KEY
from sunledger.operators.rules import Limits
from sunledger.operators.templates import extract_site_coordinates
from sunledger.plans import stores
from sunledger.plans.site import Site
from sunledger.queries.submissions import instrument_history
from sunledger.sources.tables import Warehouse
from sunledger.workspace import StagedTable


def load_solar_quality_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StagedTable, Limits]:
    """Load the solar readings, station coordinates and quality limits from the warehouse."""
    tables = Warehouse(spark, data_dir)
    return tables.solar, extract_site_coordinates(tables.templates), tables.limits


def prequalify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid readings, quarantine the rest and return the validation result of each written row."""
    tables = Warehouse(spark, data_dir)
    valid_df, invalid_df = stores.validate_and_quarantine_readings(
        tables.readings, tables.rules, Site.in_scratch(spark)
    )
    id_columns = (*FILE_KEY, "line_no", "ts")
    return valid_df.selectExpr(
        *id_columns, "'' AS broken_rules", "true AS is_valid"
    ).union(invalid_df.selectExpr(*id_columns, "broken_rules", "false AS is_valid"))


def sun_limit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag irradiance readings that are physically impossible for the solar elevation at the station."""
    tables = Warehouse(spark, data_dir)
    return physics.sun_limit_flags(
        tables.solar, extract_site_coordinates(tables.templates)
    )


def component_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per day, that global irradiance matches the sum of its direct and diffuse components."""
    return physics.component_closure(*load_solar_quality_inputs(spark, data_dir))


def night_offset_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each global irradiance sensor's monthly zero offset from night readings, excluding outliers."""
    return physics.estimate_night_offsets(*load_solar_quality_inputs(spark, data_dir))


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare global irradiance between nearby stations to detect sensor bias."""
    return neighbours.compare_neighbours(*load_solar_quality_inputs(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find radiation sensors that report the same value for a run of consecutive minutes."""
    return series.stuck_sensors(Warehouse(spark, data_dir).solar)


def weather_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated temperature, humidity and pressure spikes that pass the range checks."""
    tables = Warehouse(spark, data_dir)
    return series.weather_spikes(tables.weather, tables.limits)


def detect_clock_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each station's time series by clock state: in sync, drifting, on local time or offset."""
    return clock_shifts.segment_clock_periods(
        *load_solar_quality_inputs(spark, data_dir)
    )


def detect_calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's time series by sensitivity: stable, drifting or step change."""
    ratios = calibration.compute_daily_ratios(
        *load_solar_quality_inputs(spark, data_dir)
    )
    return calibration.segment_sensitivity_periods(
        ratios, instrument_history(spark, data_dir)
    )


def long_record_clock_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each station's clock shifts in the long-term record, which spans months of full days."""
    _, sites, limits = load_solar_quality_inputs(spark, data_dir)
    return clock_shifts.segment_clock_periods(
        Warehouse(spark, data_dir).long_record, sites, limits
    )


def long_record_calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's long-term record by sensitivity, so that slow drift is detectable."""
    _, sites, limits = load_solar_quality_inputs(spark, data_dir)
    ratios = calibration.compute_daily_ratios(
        Warehouse(spark, data_dir).long_record, sites, limits
    )
    return calibration.segment_sensitivity_periods(
        ratios, instrument_history(spark, data_dir)
    )
