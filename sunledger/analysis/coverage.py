"""Completeness, availability and gap reports for the readings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from sunledger.functions import clock
from sunledger.functions.sql import any_of, exprs, is_finite, comma_join, over
from sunledger.layout import MEASURES, MONTH_KEY
from sunledger.operators.columns import unpivot_measures
from sunledger.operators.feeds import FILE_KEY
from sunledger.operators.intervals import merge_across_months
from sunledger.operators.readings import (
    deduplicate_readings,
    nullify_off_grid_timestamps,
)
from sunledger.operators.rules import Limits


def _to_bitmask(conditions: Iterable[str]) -> str:
    return " + ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )


def monthly_completeness(readings_df: DataFrame, limits: Limits) -> DataFrame:
    """Count the expected, present and valid minutes per station-month and measure.

    ``readings_df`` holds both feeds. Each row is reduced to two bitmasks before deduplication.
    """
    present_mask = _to_bitmask(map(is_finite, MEASURES))
    invalid_mask = _to_bitmask(map(limits.broken, MEASURES))
    flags_df = nullify_off_grid_timestamps(readings_df).selectExpr(
        *FILE_KEY,
        "line_no",
        "ts",
        f"IF(ts IS NULL, 0, {present_mask}) AS present",
        f"{invalid_mask} AS broken",
    )
    deduped_df = deduplicate_readings(
        flags_df, ["present", "broken"], (*FILE_KEY, "ts")
    )
    masks_df = deduped_df.groupBy(*MONTH_KEY, "present", "broken").agg(
        *exprs("count(*) AS n")
    )
    unpivoted_df = unpivot_measures(
        masks_df, masks_df.columns, MEASURES, bit=lambda m: str(MEASURES.index(m))
    )
    counts_df = unpivoted_df.groupBy(*MONTH_KEY, "measure").agg(
        *exprs(
            f"{clock.MONTH_MINUTES} AS expected_minutes",
            "sum(n * getbit(present, bit)) AS present_minutes",
            "sum(n * getbit(present & ~broken, bit)) AS good_minutes",
        )
    )
    return counts_df.selectExpr("*", "good_minutes / expected_minutes AS good_share")


def daily_availability(readings_df: DataFrame) -> DataFrame:
    """For every day of every stored month, count the minutes covered by both feeds, only one, or neither."""
    has_value_expr = f"coalesce({any_of(map(is_finite, MEASURES))}, false) AS covers"
    minutes_df = (
        nullify_off_grid_timestamps(readings_df)
        .selectExpr("*", has_value_expr)
        .groupBy(*MONTH_KEY, "ts")
        .agg(
            *exprs(
                "coalesce(min_by(covers, IF(feed = 'SD', line_no, NULL)), false) AS solar",
                "coalesce(min_by(covers, IF(feed = 'MD', line_no, NULL)), false) AS weather",
            )
        )
    )
    categories = {
        "both_minutes": "solar AND weather",
        "solar_only": "solar AND NOT weather",
        "weather_only": "weather AND NOT solar",
    }
    count_exprs = comma_join(
        f"count_if({condition}) AS {name}" for name, condition in categories.items()
    )
    daily_df = minutes_df.groupBy(
        *MONTH_KEY, *exprs("coalesce(day(ts), 0) AS day")
    ).agg(*exprs(f"struct({count_exprs}) AS counts"))
    monthly_df = daily_df.groupBy(*MONTH_KEY).agg(
        *exprs("map_from_entries(collect_list(struct(day, counts))) AS by_day")
    )
    date_spine_expr = (
        f"explode(sequence({clock.FIRST_DAY}, last_day({clock.FIRST_DAY}))) AS obs_date"
    )
    filled_df = monthly_df.selectExpr("station", "by_day", date_spine_expr).selectExpr(
        "station",
        "obs_date",
        *(
            f"coalesce(by_day[day(obs_date)].{name}, 0) AS {name}"
            for name in categories
        ),
    )
    return filled_df.selectExpr(
        "*", f"{clock.MINUTES_PER_DAY} - ({' + '.join(categories)}) AS neither"
    )


def outage_intervals(solar_df: DataFrame) -> DataFrame:
    """Find maximal runs of minutes without global irradiance, within the months a station has files for.

    Outages are the gaps between consecutive minutes that have a value, so no minute grid is built.
    ``n_blank`` counts the minutes of a run that have a row but no value.
    """
    # Add a null-timestamp sentinel row per file. It acts as a minute with a value just before the month starts.
    ts_expr = f"explode(array(IF({clock.IS_ON_MINUTE_GRID}, ts, NULL), NULL)) AS ts"
    deduped_df = deduplicate_readings(
        solar_df.selectExpr(*MONTH_KEY, "line_no", "glo_avg", ts_expr), ["glo_avg"]
    )
    month_window = over(MONTH_KEY, "slot")
    windowed_df = deduped_df.selectExpr(
        *MONTH_KEY,
        f"coalesce({clock.MINUTE_OF_MONTH}, -1) AS slot",
        f"ts IS NULL OR {is_finite('glo_avg')} AS lit",
    ).selectExpr(
        "*",
        f"count_if(lit) {month_window} AS lit_so_far",
        f"coalesce(lead(slot) {month_window}, {clock.MONTH_MINUTES}) AS next_slot",
    )
    gaps_df = windowed_df.groupBy(*MONTH_KEY, "lit_so_far").agg(
        *exprs(
            f"{clock.add_minutes(clock.MONTH_START, 'min(slot) + 1')} AS first_minute",
            f"{clock.add_minutes(clock.MONTH_START, 'max(next_slot) - 1')} AS last_minute",
            "count(*) - 1 AS n_blank",
        )
    )
    outages_df = merge_across_months(
        gaps_df.where("first_minute <= last_minute"), ["station"], 1, ["n_blank"]
    )
    duration_expr = (
        f"{clock.minutes_between('first_minute', 'last_minute')} + 1 AS n_minutes"
    )
    return outages_df.selectExpr(
        "station", "first_minute", "last_minute", duration_expr, "n_blank"
    )


def summarize_dropped_rows(readings_df: DataFrame) -> DataFrame:
    """Count the archived rows, and the dropped rows by reason, for each stored file of either feed."""
    drop_reasons = {
        "no_time": "ts IS NULL",
        "other_month": f"NOT {clock.IN_FILE_MONTH}",
        "off_minute": f"{clock.IN_FILE_MONTH} AND NOT {clock.IS_WHOLE_MINUTE}",
    }
    bitmaps_df = readings_df.groupBy(
        *FILE_KEY, *exprs(f"{clock.MINUTE_BITMAP_INDEX} AS word")
    ).agg(
        *exprs(
            "count(*) AS n_rows",
            f"bit_or(IF({clock.IS_ON_MINUTE_GRID}, {clock.MINUTE_BIT_MASK}, 0)) AS minutes",
        ),
        *exprs(
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in drop_reasons.items()
            )
        ),
    )
    file_counts_df = bitmaps_df.groupBy(*FILE_KEY).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in ("n_rows", *drop_reasons))),
        *exprs("sum(bit_count(minutes)) AS kept"),
    )
    duplicate_count_expr = f"n_rows - kept - ({' + '.join(drop_reasons)}) AS repeated"
    return file_counts_df.selectExpr(
        *FILE_KEY, "n_rows", *drop_reasons, duplicate_count_expr, "kept"
    )


def compute_minute_coverage(solar_df: DataFrame) -> DataFrame:
    """Count rows and distinct station-minutes per station-year, per station, per year and overall.

    A month has few enough minutes for bitmaps to be as compact as a sketch, so the distinct count is
    exact. Each station-minute belongs to exactly one station-year, so the subtotals are additive.
    """
    bitmaps_df = (
        solar_df.where(clock.IS_ON_MINUTE_GRID)
        .groupBy(*MONTH_KEY, *exprs(f"{clock.MINUTE_BITMAP_INDEX} AS word"))
        .agg(
            *exprs(
                "count(*) AS n",
                f"bit_count(bit_or({clock.MINUTE_BIT_MASK})) AS minutes",
            )
        )
    )
    totals_df = bitmaps_df.cube("station", "file_year").agg(
        *exprs(
            "int(grouping_id()) AS level",
            "sum(n) AS n_rows",
            "sum(minutes) AS approx_minutes",
        )
    )
    return totals_df.selectExpr(
        "array('station_year', 'station', 'year', 'all')[level] AS grouping_level",
        "coalesce(station, '*') AS station",
        "coalesce(file_year, 0) AS file_year",
        "n_rows",
        "approx_minutes",
    )
