"""Validate solar readings against the sun's position at each station.

``sites`` comes from :func:`sunledger.operators.templates.extract_site_coordinates`. Stations missing
from it are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.analysis import clipping
from sunledger.functions.clock import MINUTE_OF_DAY, MINUTES_PER_DAY, OBS_DATE
from sunledger.functions.sql import exprs, is_finite
from sunledger.functions.sun import SOLAR_CONSTANT, COS_ZENITH
from sunledger.layout import MONTH_KEY
from sunledger.operators.columns import with_columns_no_pushdown, unpivot_measures
from sunledger.operators.readings import MINUTE_KEY, get_archivable_rows
from sunledger.operators.rules import Limits, good_minutes
from sunledger.operators.templates import join_site_coordinates
from sunledger.workspace import StagedTable

COMPONENTS = ("glo_avg", "dir_avg", "dif_avg")

# Physically possible irradiance limits in W/m2, where mu is the cosine of the solar zenith angle.
PHYSICAL_MIN = -4
PHYSICAL_MAX = {
    "glo_avg": "2041.5D * power(mu, 1.2D) + 100",
    "dir_avg": f"{SOLAR_CONSTANT}D",
    "dif_avg": "1292.95D * power(mu, 1.2D) + 50",
}

# Irradiance (W/m2) above which ratios between sensors are meaningful, and the accepted ratio range.
DAYLIGHT_THRESHOLD = 50
CLOSURE_RANGE = (0.92, 1.08)

# Start and end of night in local mean time, as minutes of the day.
NIGHT_START, NIGHT_END = 1200, 240


def with_cos_zenith(minutes: DataFrame, sites: StagedTable) -> DataFrame:
    """Add latitude, longitude and ``mu``, the cosine of the zenith angle."""
    return with_columns_no_pushdown(
        join_site_coordinates(minutes, sites), mu=COS_ZENITH
    )


def sun_limit_flags(solar: DataFrame, sites: StagedTable) -> DataFrame:
    """Flag archivable values outside the physically possible limits for the solar elevation."""
    minutes = with_cos_zenith(get_archivable_rows(solar, COMPONENTS), sites)
    values = unpivot_measures(
        minutes,
        MINUTE_KEY,
        COMPONENTS,
        reading=lambda m: m,
        upper_limit=PHYSICAL_MAX.get,
    )
    out_of_range = values.where(
        f"{is_finite('reading')} AND reading NOT BETWEEN {PHYSICAL_MIN} AND upper_limit"
    )
    return out_of_range.selectExpr(
        "*", "IF(reading > upper_limit, 'high', 'low') AS flag"
    )


def component_closure(
    solar: DataFrame, sites: StagedTable, limits: Limits
) -> DataFrame:
    """Compare global irradiance with diffuse plus projected direct, per station and day."""
    minutes = with_cos_zenith(good_minutes(solar, limits, COMPONENTS), sites)
    component_sum = "(dif_avg + dir_avg * mu)"
    ratios = minutes.where(
        f"glo_avg IS NOT NULL AND {component_sum} > {DAYLIGHT_THRESHOLD}"
    ).selectExpr(
        "station", f"{OBS_DATE} AS obs_date", f"glo_avg / {component_sum} AS ratio"
    )
    min_ratio, max_ratio = CLOSURE_RANGE
    return ratios.groupBy("station", "obs_date").agg(
        *exprs(
            "count(*) AS n_tested",
            f"count_if(ratio NOT BETWEEN {min_ratio}D AND {max_ratio}D) AS n_failed",
            "avg(ratio) AS mean_ratio",
        )
    )


def estimate_night_offsets(
    solar: DataFrame, sites: StagedTable, limits: Limits
) -> DataFrame:
    """Estimate the global sensor's zero offset per station-month as its sigma-clipped night mean.

    A month has at most 14,880 night minutes, so each group is iterated to convergence within one task
    and the readings are shuffled only once, regardless of the number of iterations.
    """
    local_minute = f"pmod({MINUTE_OF_DAY} + 4 * longitude, {MINUTES_PER_DAY})"
    minutes = join_site_coordinates(good_minutes(solar, limits, ["glo_avg"]), sites)
    night_minutes = minutes.where(
        f"glo_avg IS NOT NULL AND ({local_minute} >= {NIGHT_START} OR {local_minute} < {NIGHT_END})"
    )
    return (
        night_minutes.selectExpr(*MONTH_KEY, "glo_avg AS value")
        .groupBy(*MONTH_KEY)
        .applyInArrow(
            clipping.sigma_clip_group,
            f"station string, file_year int, file_month int, {clipping.SUMMARY_SCHEMA}",
        )
    )
