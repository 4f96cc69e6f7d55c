"""Detect logger clocks that drifted or ran on local time, using the phase of the diurnal curve.

Two signals peak at solar noon regardless of cloud cover. In direct sun, the three sensors give the
sine of the solar elevation as (global - diffuse) / direct. On any day with good coverage, daylight
is centred on noon. Regressing either signal on the cosine and sine of the hour angle in logger time
gives the clock offset as a phase, for offsets of any size and without a search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.analysis.physics import COMPONENTS
from sunledger.functions import regression
from sunledger.functions.clock import (
    MINUTE_OF_DAY,
    MINUTES_PER_DAY,
    IS_ON_MINUTE_GRID,
    add_minutes,
)
from sunledger.functions.sql import exprs, over
from sunledger.functions.sun import COS_ZENITH_AMPLITUDE, HOUR_ANGLE
from sunledger.operators.columns import with_columns_no_pushdown
from sunledger.operators.rules import Limits, good_minutes
from sunledger.operators.skew import skew_aware_join
from sunledger.operators.templates import join_site_coordinates
from sunledger.workspace import StagedTable, checkpoint

# Irradiance thresholds (W/m2) for a usable direct beam and for separating day from night.
BEAM, TWILIGHT = 200, 10
# Minimum minutes a day's samples must cover for each signal, and the minimum samples for a fit.
MIN_BEAM_MINUTES = 30
MIN_COVERED_MINUTES = 1080
MIN_SAMPLES = 10
# Baseline error (minutes) of each signal's estimate on an ideal day, and the maximum
# error at which an estimate is still accepted.
BEAM_ERROR, DAYLIGHT_ERROR, MAX_ERROR = 1, 4, 40
# A clock is out of sync when its shift exceeds both this many minutes and this multiple of the error.
TOLERANCE, SIGNIFICANCE = 5, 3
# Errors are autocorrelated, so only one sample per this many minutes counts as independent.
_AUTOCORRELATION_MINUTES = 30
# How far each missing minute can shift the midpoint of daylight.
_ERROR_PER_GAP_MINUTE = 0.1
_TIME_ZONE_STEP_MINUTES = 30
# The sampling interval is inferred from the samples per slot of this length; a day's slots fit in a 64-bit mask.
_SLOT_MINUTES = 30
_LOCAL_TIME = add_minutes("ts", "int(4 * IF(abs(longitude) <= 360, longitude, 0))")
_LOCAL_DAY = (
    f"least(greatest(date({_LOCAL_TIME}), DATE'0001-01-01'), DATE'9999-12-31') AS day"
)


def estimate_daily_shifts(
    solar_df: DataFrame, sites: StagedTable, limits: Limits
) -> DataFrame:
    """Estimate the minutes each station's clock was ahead (``shift``), and the ``error``, per local day."""
    minutes_df = join_site_coordinates(
        good_minutes(solar_df, limits, COMPONENTS), sites
    )
    minutes_df = with_columns_no_pushdown(
        minutes_df.where("abs(longitude) <= 360"),
        angle=f"radians({HOUR_ANGLE})",
        swing=COS_ZENITH_AMPLITUDE,
    )
    sin_elevation = "try_divide(glo_avg - dif_avg, dir_avg)"
    signals_df = minutes_df.selectExpr(
        "station",
        _LOCAL_DAY,
        "angle",
        "swing",
        f"shiftleft(1L, int({MINUTE_OF_DAY} DIV {_SLOT_MINUTES})) AS slot",
        f"""stack(2, 'beam', IF(dir_avg > {BEAM} AND {sin_elevation} BETWEEN 0 AND 1.2D, {sin_elevation}, NULL),
                     'daylight', double(glo_avg > {TWILIGHT})) AS (signal, level)""",
    )
    moments_df = (
        signals_df.where("level IS NOT NULL")
        .groupBy("station", "day", "signal")
        .agg(
            *exprs(
                "avg(swing) AS swing",
                f"rint({_SLOT_MINUTES} * bit_count(bit_or(slot)) / count(*)) AS spacing",
                *regression.regression_moments("level", "cos(angle)", "sin(angle)"),
            )
        )
    )
    moments_df = (
        moments_df.where(f"n_samples >= {MIN_SAMPLES}")
        .selectExpr("*", f"min(spacing) {over(['station', 'day'])} AS step")
        .selectExpr("*", f"least(n_samples * step, {MINUTES_PER_DAY}) AS n_minutes")
    )
    fits_df = with_columns_no_pushdown(
        moments_df, c=regression.U_COEF, s=regression.V_COEF, rmse=regression.RMSE
    )
    phase_error = f"""4 * degrees(try_divide(rmse, c * c + s * s) * sqrt({_AUTOCORRELATION_MINUTES} / n_minutes
                      * try_divide(s * s * vv + 2 * s * c * uv + c * c * uu, uu * vv - uv * uv)))"""
    gap_error = (
        f"{_ERROR_PER_GAP_MINUTE}D * ({MINUTES_PER_DAY} - n_minutes) + (step - 1) / 2"
    )
    estimates_df = fits_df.selectExpr(
        "station",
        "day",
        "4 * degrees(atan2(s, c)) AS shift",
        f"""CASE WHEN signal = 'beam' AND n_minutes >= {MIN_BEAM_MINUTES}
                      AND hypot(c, s) BETWEEN 0.8D * swing AND 1.25D * swing
                 THEN {BEAM_ERROR} + {phase_error}
                 WHEN signal = 'daylight' AND n_minutes >= {MIN_COVERED_MINUTES}
                      AND mean_y BETWEEN 0.2D AND 0.8D AND rmse < 0.3D
                 THEN {DAYLIGHT_ERROR} + {gap_error} END AS error""",
    )
    return (
        estimates_df.where(f"error <= {MAX_ERROR}")
        .groupBy("station", "day")
        .agg(*exprs("min_by(shift, error) AS shift", "min(error) AS error"))
    )


def _find_unassessed_periods(
    solar_df: DataFrame, sites: StagedTable, shifts_df: DataFrame
) -> DataFrame:
    """Find runs of consecutive days with readings but no estimate. Stations without coordinates use UTC days."""
    times_df = solar_df.where(IS_ON_MINUTE_GRID).select("station", "ts", "line_no")
    coordinates_df = join_site_coordinates(
        times_df.groupBy("station").agg(*exprs("min(ts) AS ts")), sites
    )
    joined_df = skew_aware_join(
        times_df, coordinates_df.select("station", "longitude"), ["station"], "left"
    )
    unassessed_df = (
        joined_df.selectExpr("station", _LOCAL_DAY)
        .distinct()
        .join(shifts_df, ["station", "day"], "anti")
    )
    runs_df = unassessed_df.selectExpr(
        "*", f"unix_date(day) - row_number() {over(['station'], 'day')} AS run"
    )
    periods_df = runs_df.groupBy("station", "run").agg(
        *exprs("min(day) AS first_day", "max(day) AS last_day", "count(*) AS n_days")
    )
    return periods_df.selectExpr("* EXCEPT (run)", "'not_assessed' AS clock_state")


def segment_clock_periods(
    solar_df: DataFrame, sites: StagedTable, limits: Limits
) -> DataFrame:
    """Segment each station's time series into periods by clock state.

    ``clock_state`` is in_sync, drifting, local_time (a constant multiple of half an hour) or offset.
    ``shift_minutes`` is the amount to subtract from the logger's timestamps. A period ends when the
    shift crosses the tolerance in either direction, or jumps. Window partitions hold one row per day,
    not per minute. Days with too few readings and stations without coordinates are not_assessed.
    """
    station_window = over(["station"], "day")
    shifts_df = checkpoint(estimate_daily_shifts(solar_df, sites, limits))
    flagged_df = shifts_df.selectExpr(
        "*", f"abs(shift) > greatest({TOLERANCE}, {SIGNIFICANCE} * error) AS is_off"
    )
    is_jump = f"""abs(shift - lag(shift) {station_window})
               > {TOLERANCE} + {SIGNIFICANCE} * hypot(error, lag(error) {station_window})"""
    numbered_df = flagged_df.selectExpr(
        "*",
        f"is_off != lag(is_off) {station_window} OR (is_off AND {is_jump}) AS opens",
    ).selectExpr(
        "*",
        f"count_if(opens) {station_window} AS period_no",
        "power(error, -2) AS weight",
    )
    periods_df = numbered_df.groupBy("station", "period_no", "is_off").agg(
        *exprs(
            "min(day) AS first_day",
            "max(day) AS last_day",
            "count(*) AS n_days",
            "sum(shift * weight) / sum(weight) AS shift_minutes",
            "power(avg(weight), -0.5D) AS error_minutes",
            "regr_slope(shift, unix_date(day)) AS drift_per_day",
        )
    )
    margin = f"greatest({TOLERANCE}, {SIGNIFICANCE} * error_minutes)"
    tz_offset = (
        f"{_TIME_ZONE_STEP_MINUTES} * rint(shift_minutes / {_TIME_ZONE_STEP_MINUTES})"
    )
    assessed_df = periods_df.selectExpr(
        "* EXCEPT (period_no, is_off)",
        f"""CASE WHEN NOT is_off THEN 'in_sync'
                 WHEN abs(drift_per_day) * datediff(last_day, first_day) > {margin} THEN 'drifting'
                 WHEN {tz_offset} != 0 AND abs(shift_minutes - {tz_offset}) <= {margin} THEN 'local_time'
                 ELSE 'offset' END AS clock_state""",
    )
    return assessed_df.unionByName(
        _find_unassessed_periods(solar_df, sites, shifts_df), allowMissingColumns=True
    )
