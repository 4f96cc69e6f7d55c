"""Detect gradual drift and step changes in sensor sensitivity.

Each sensor gets a daily ratio of measured to expected values against two references (the
``yardstick`` column): the station's other two components, and the same sensor at nearby stations.
Each ratio series is segmented at its change points, and a trend is fitted to every segment. One
faulty sensor skews all three component ratios, so identifying it requires both references to agree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sunledger.analysis.neighbours import find_nearby_pairs, join_pair_minutes
from sunledger.analysis.physics import COMPONENTS, DAYLIGHT_THRESHOLD, with_cos_zenith
from sunledger.functions.clock import OBS_DATE, add_minutes
from sunledger.functions.sql import exprs, comma_join, string_literal, over
from sunledger.layout import MONTH_KEY, SOLAR_MEANS
from sunledger.operators.rules import Limits, good_minutes
from sunledger.workspace import StagedTable, checkpoint

# Length of the averaging spans that ratios are computed from, and the minimum spans per day.
SPAN_MINUTES, MIN_SPANS = 10, 3
# Days compared on each side of a step, and the minimum days needed to detect a step or a trend.
STEP_DAYS, MIN_STEP_DAYS, MIN_TREND_DAYS = 7, 3, 5
# Minimum size of a reported change, as a fraction of the reading and in standard errors.
MIN_CHANGE, SIGNIFICANCE = 0.02, 4

# Maps header quantity codes to measures, covering both numbering schemes the network has used.
MEASURE_BY_QUANTITY_CODE = {
    2: "glo_avg",
    3: "dir_avg",
    4: "dif_avg",
    5: "lw_calc_avg",
    11: "glo_avg",
    12: "dir_avg",
    13: "dif_avg",
    14: "lw_calc_avg",
}

_SERIES_KEY = ("station", "measure", "yardstick")

# Per component: its expected value given the other two, and the condition under which that is reliable.
_EXPECTED_VALUE_EXPRS = {
    "glo_avg": ("dif_avg + dir_avg * mu", "true"),
    "dir_avg": (
        "try_divide(glo_avg - dif_avg, mu)",
        "dir_avg * mu > greatest(dif_avg, 0)",
    ),
    "dif_avg": ("glo_avg - dir_avg * mu", "dir_avg * mu < dif_avg / 4"),
}

# Neighbours are only comparable under the same sky condition: both in unobstructed sun, or both overcast.
_SKY_CONDITION = "CASE WHEN min(dir_avg) > 600 THEN 'sunny' WHEN coalesce(max(dir_avg), 0) < 10 THEN 'overcast' END"


def _median_log_ratio(measured: str, expected: str, condition: str) -> str:
    """Build the SQL aggregate for a day's median log ratio, which is robust to spikes and passing shadows."""
    is_valid = f"{condition} AND {measured} > {DAYLIGHT_THRESHOLD} AND {expected} > {DAYLIGHT_THRESHOLD}"
    log_ratio = f"IF({is_valid}, ln({measured} / ({expected})), NULL)"
    return f"IF(count({log_ratio}) >= {MIN_SPANS}, median({log_ratio}), NULL)"


def _downsample_minutes(minutes_df: DataFrame) -> DataFrame:
    """Average each measure per span if at least 90% of the span's rows have it, at any reporting interval.

    This makes the join between neighbours up to ten times smaller.
    """
    span_start = add_minutes("ts", f"-(minute(ts) % {SPAN_MINUTES})")
    mean_exprs = (
        f"IF(count({m}) >= 0.9 * count(*), avg({m}), NULL) AS {m}" for m in SOLAR_MEANS
    )
    return minutes_df.groupBy(*MONTH_KEY, *exprs(f"{span_start} AS ts")).agg(
        *exprs(*mean_exprs, "avg(mu) AS mu", f"{_SKY_CONDITION} AS sky")
    )


def compute_daily_ratios(
    solar_df: DataFrame, sites: StagedTable, limits: Limits
) -> DataFrame:
    """Return rows of (station, measure, yardstick, day, level), where ``level`` is the log ratio."""
    spans_df = checkpoint(
        _downsample_minutes(
            with_cos_zenith(good_minutes(solar_df, limits, SOLAR_MEANS), sites)
        )
    )
    day_cols = exprs(f"{OBS_DATE} AS day")
    station_ratios_df = spans_df.groupBy("station", *day_cols).agg(
        *exprs(
            *(
                f"{_median_log_ratio(m, *_EXPECTED_VALUE_EXPRS[m])} AS {m}"
                for m in COMPONENTS
            )
        )
    )
    component_ratios_df = station_ratios_df.unpivot(
        ["station", "day"], list(COMPONENTS), "measure", "level"
    )

    paired_spans_df = join_pair_minutes(
        spans_df, find_nearby_pairs(spans_df, sites), (*SOLAR_MEANS, "sky")
    )
    pair_ratios_df = paired_spans_df.groupBy("station_a", "station_b", *day_cols).agg(
        *exprs(
            *(
                f"{_median_log_ratio(f'{m}_a', f'{m}_b', 'sky_a = sky_b')} AS {m}"
                for m in SOLAR_MEANS
            )
        )
    )
    symmetric_df = pair_ratios_df.unpivot(
        ["station_a", "station_b", "day"], list(SOLAR_MEANS), "measure", "a_to_b"
    )
    symmetric_df = symmetric_df.selectExpr(
        "day",
        "measure",
        "stack(2, station_a, a_to_b, station_b, -a_to_b) AS (station, level)",
    )
    neighbour_ratios_df = symmetric_df.groupBy("station", "day", "measure").agg(
        *exprs("median(level) AS level")
    )
    return (
        component_ratios_df.selectExpr("*", "'components' AS yardstick")
        .unionByName(neighbour_ratios_df.selectExpr("*", "'neighbours' AS yardstick"))
        .where("level IS NOT NULL")
    )


def _with_change_points(ratios_df: DataFrame) -> DataFrame:
    """Add ``step``, set on days whose level change is significant and scores highest within a week either side."""
    before_window = over(
        _SERIES_KEY, "day", f"ROWS BETWEEN {STEP_DAYS} PRECEDING AND 1 PRECEDING"
    )
    after_window = over(
        _SERIES_KEY, "day", f"ROWS BETWEEN CURRENT ROW AND {STEP_DAYS - 1} FOLLOWING"
    )
    centred_window = over(
        _SERIES_KEY,
        "day",
        f"ROWS BETWEEN {STEP_DAYS} PRECEDING AND {STEP_DAYS} FOLLOWING",
    )
    window_stats_df = ratios_df.selectExpr(
        "*",
        f"avg(level) {after_window} - avg(level) {before_window} AS change",
        f"sqrt((var_samp(level) {before_window} + var_samp(level) {after_window}) / 2) AS scatter",
        f"least(count(*) {before_window}, count(*) {after_window}) AS support",
    )
    # Divide by the pooled standard deviation, not the standard error, so a steady slope is not flagged as a step.
    scored_df = window_stats_df.selectExpr(
        "*",
        f"IF(support >= {MIN_STEP_DAYS}, abs(change) / (scatter + 1e-4), NULL) AS score",
    )
    is_step = f"abs(change) >= {MIN_CHANGE} AND score >= {SIGNIFICANCE} AND score = max(score) {centred_window}"
    return scored_df.selectExpr(
        *ratios_df.columns, f"IF({is_step}, change, NULL) AS step"
    )


def _find_instrument_changes(
    history_df: DataFrame, measures: Mapping[int, str]
) -> DataFrame:
    """Return the months in which an instrument or its calibration may have changed, according to the headers."""
    map_entries = comma_join(
        f"{code:d}, {string_literal(measure)}" for code, measure in measures.items()
    )
    periods_df = history_df.selectExpr(
        "station",
        f"map({map_entries})[quantity] AS measure",
        f"lag(last_month) {over(['station', 'quantity'], 'period_no')} AS earliest",
        "first_month",
    )
    months_expr = "explode(sequence(earliest, first_month, INTERVAL 1 MONTH)) AS month"
    return periods_df.selectExpr(
        "station", "measure", months_expr, "true AS exchanged"
    ).distinct()


def segment_sensitivity_periods(
    ratios_df: DataFrame,
    history_df: DataFrame,
    measures: Mapping[int, str] = MEASURE_BY_QUANTITY_CODE,
) -> DataFrame:
    """Split each series from :func:`compute_daily_ratios` at its change points and summarize every segment.

    ``finding`` is stable, drift, step, step_and_drift or too_short. ``step_percent`` is the change
    at the start of the segment and ``drift_percent`` the change across it. ``instrument_changed``
    indicates whether the instrument history in ``history_df`` explains the step, and ``confirmed``
    whether the other reference shows a change in the same direction at the same time. ``measures``
    maps the history's quantity codes to measures and applies to all stations.
    """
    segments_df = _with_change_points(ratios_df).selectExpr(
        "*", f"count(step) {over(_SERIES_KEY, 'day')} AS piece_no"
    )
    fitted_df = segments_df.groupBy(*_SERIES_KEY, "piece_no").agg(
        *exprs(
            "min(day) AS first_day",
            "max(day) AS last_day",
            "count(*) AS n_days",
            "exp(avg(level)) AS mean_ratio",
            "max(step) AS step",
            "regr_slope(level, unix_date(day)) * datediff(max(day), min(day)) AS trend",
            "regr_r2(level, unix_date(day)) AS r2",
        )
    )
    has_drift = f"""n_days >= {MIN_TREND_DAYS} AND abs(trend) >= {MIN_CHANGE}
                 AND r2 * (n_days - 2) >= {SIGNIFICANCE**2} * (1 - r2)"""
    assessed_df = fitted_df.selectExpr(
        "*", f"IF({has_drift}, trend, NULL) AS drift", "trunc(first_day, 'MM') AS month"
    )

    # A sensor has at most one segment per week and reference, so the collected list stays small.
    sensor_segments = f"collect_list(struct(yardstick, first_day, last_day, step, drift)) {over(_SERIES_KEY[:2])}"
    is_confirmed = f"""other.yardstick != yardstick AND coalesce(
        other.step * step > 0 AND abs(datediff(other.first_day, first_day)) <= {STEP_DAYS}
        OR other.drift * drift > 0 AND other.first_day <= last_day AND other.last_day >= first_day,
        false)"""
    enriched_df = assessed_df.selectExpr("*", f"{sensor_segments} AS siblings").join(
        _find_instrument_changes(history_df, measures),
        ["station", "measure", "month"],
        "left",
    )
    return enriched_df.selectExpr(
        *_SERIES_KEY,
        "first_day",
        "last_day",
        "n_days",
        "mean_ratio",
        "100 * expm1(step) AS step_percent",
        "100 * expm1(drift) AS drift_percent",
        f"""CASE WHEN step IS NOT NULL THEN IF(drift IS NULL, 'step', 'step_and_drift')
                 WHEN drift IS NOT NULL THEN 'drift'
                 WHEN n_days < {MIN_TREND_DAYS} THEN 'too_short' ELSE 'stable' END AS finding""",
        "step IS NOT NULL AND exchanged IS NOT NULL AS instrument_changed",
        f"exists(siblings, other -> {is_confirmed}) AS confirmed",
    )
