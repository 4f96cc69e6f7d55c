"""Time-series analyses that compare each minute with nearby minutes, including across month boundaries.

Each needs only a few minutes of lookback or lookahead, so they run on overlapping weekly buckets per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions.clock import minutes_between, add_minutes
from sunledger.functions.sql import (
    PRECEDING_ROWS_FRAME,
    any_of,
    finite_or_null,
    comma_join,
    nan_as_null,
    over,
)
from sunledger.layout import SOLAR_MEANS, WEATHER_MEASURES
from sunledger.operators.columns import unpivot_measures
from sunledger.operators.intervals import merge_across_months, merge_within_months
from sunledger.operators.ordering import TIME_BUCKET_KEY, split_into_time_buckets
from sunledger.operators.readings import MINUTE_KEY, get_archivable_rows
from sunledger.operators.rules import Limits, good_minutes

_TIME_ORDERED_WINDOW = over(TIME_BUCKET_KEY, "ts")
_MINUTES_SINCE_PREVIOUS = minutes_between(f"lag(ts) {_TIME_ORDERED_WINDOW}", "ts")


def with_latest_weather(readings: DataFrame, max_age: int = 10) -> DataFrame:
    """As-of join each archivable solar minute to the latest weather row at most ``max_age`` minutes old.

    Both feeds are sorted together and the weather is forward-filled, which avoids a range join.
    """
    minutes = split_into_time_buckets(
        get_archivable_rows(readings, ["glo_avg", *WEATHER_MEASURES], by=["feed"]),
        look_back=max_age,
    )
    weather_first_window = over(
        TIME_BUCKET_KEY, "ts, feed = 'SD'", "ROWS UNBOUNDED PRECEDING"
    )
    latest_weather = f"last(IF(feed = 'MD', struct(ts, {comma_join(WEATHER_MEASURES)}), NULL), true) {weather_first_window}"
    recent_weather = (
        f"IF({minutes_between('latest.ts', 'ts')} <= {max_age}, latest, NULL)"
    )
    return (
        minutes.selectExpr("*", f"{latest_weather} AS latest")
        .where("own AND feed = 'SD'")
        .selectExpr(
            *MINUTE_KEY,
            f"{nan_as_null('glo_avg')} AS glo_avg",
            f"{recent_weather}.ts AS weather_ts",
            *(
                f"{nan_as_null(f'{recent_weather}.{measure}')} AS {measure}"
                for measure in WEATHER_MEASURES
            ),
        )
    )


def interpolate_gaps(solar: DataFrame, limits: Limits, max_gap: int = 5) -> DataFrame:
    """Linearly interpolate each minute in gaps of up to ``max_gap`` minutes between valid values."""
    minutes = split_into_time_buckets(
        good_minutes(solar, limits, SOLAR_MEANS), look_back=max_gap + 1
    )
    preceding_window = over(TIME_BUCKET_KEY, "ts", PRECEDING_ROWS_FRAME)
    with_last_valid = minutes.selectExpr(
        "*",
        *(f"last({m}, true) {preceding_window} AS {m}_before" for m in SOLAR_MEANS),
        *(
            f"last(IF({m} IS NULL, NULL, ts), true) {preceding_window} AS {m}_since"
            for m in SOLAR_MEANS
        ),
    )
    intervals = unpivot_measures(
        with_last_valid.where("own"),
        ["station"],
        SOLAR_MEANS,
        since=lambda measure: f"{measure}_since",
        gap=lambda measure: f"int({minutes_between(f'{measure}_since', 'ts')}) - 1",
        before=lambda measure: f"{measure}_before",
        after=lambda measure: measure,
    )
    gaps = intervals.where(f"after IS NOT NULL AND gap BETWEEN 1 AND {max_gap}")
    return gaps.selectExpr("*", "explode(sequence(1, gap)) AS step").selectExpr(
        "station",
        "measure",
        f"{add_minutes('since', 'step')} AS ts",
        "gap AS gap_minutes",
        "before + (after - before) * step / (gap + 1) AS estimate",
    )


def largest_ramps(solar: DataFrame, limits: Limits, top_n: int = 10) -> DataFrame:
    """Return each station's ``top_n`` largest one-minute changes in global irradiance.

    Spark applies the rank limit in each task before the shuffle, so few rows reach a station's window.
    """
    valid_minutes = good_minutes(solar, limits, ["glo_avg"]).where(
        "glo_avg IS NOT NULL"
    )
    ramps = split_into_time_buckets(valid_minutes, look_back=1).selectExpr(
        "*",
        f"IF({_MINUTES_SINCE_PREVIOUS} = 1, glo_avg - lag(glo_avg) {_TIME_ORDERED_WINDOW}, NULL) AS ramp",
    )
    rank = f"row_number() {over(['station'], 'abs(ramp) DESC, ts')} AS ramp_rank"
    ranked = ramps.where("own AND ramp IS NOT NULL").selectExpr(
        "station", rank, "ts", "ramp"
    )
    return ranked.where(f"ramp_rank <= {top_n}")


def stuck_sensors(solar: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find runs of at least ``min_minutes`` (two or more) in which a sensor repeats the same finite value."""
    minutes = split_into_time_buckets(
        get_archivable_rows(solar, SOLAR_MEANS), look_back=1
    ).selectExpr(
        *MINUTE_KEY,
        f"own AND {_MINUTES_SINCE_PREVIOUS} = 1 AS follows",
        *(
            f"IF({m} = lag({m}) {_TIME_ORDERED_WINDOW}, {finite_or_null(m)}, NULL) AS {m}"
            for m in SOLAR_MEANS
        ),
    )
    repeated_minutes = minutes.where(
        f"follows AND {any_of(f'{m} IS NOT NULL' for m in SOLAR_MEANS)}"
    )
    repeated_values = repeated_minutes.unpivot(
        list(MINUTE_KEY), list(SOLAR_MEANS), "measure", "reading"
    )
    keys = ["station", "measure", "reading"]
    intervals = repeated_values.where("reading IS NOT NULL").selectExpr(
        *keys, "ts AS first_minute", "ts AS last_minute"
    )
    runs = merge_across_months(merge_within_months(intervals, keys, 1), keys, 1)
    # A run starts one minute before its first repeated value.
    return runs.selectExpr(
        "station",
        "measure",
        f"{add_minutes('first_minute', -1)} AS first_minute",
        "last_minute",
        f"{minutes_between('first_minute', 'last_minute')} + 2 AS n_minutes",
        "reading",
    ).where(f"n_minutes >= {min_minutes}")


def weather_spikes(
    weather: DataFrame, limits: Limits, threshold: float = 5, window_minutes: int = 10
) -> DataFrame:
    """Find valid values more than ``threshold`` above or below both neighbours within ``window_minutes``."""
    minutes = split_into_time_buckets(
        good_minutes(weather, limits, WEATHER_MEASURES), window_minutes, window_minutes
    )
    # Repartition before the unpivot so each minute is shuffled once rather than once per measure.
    values = minutes.repartition(*TIME_BUCKET_KEY)
    values = unpivot_measures(
        values, [*TIME_BUCKET_KEY, "own", "ts"], WEATHER_MEASURES, reading=lambda m: m
    )
    measure_window = over([*TIME_BUCKET_KEY, "measure"], "ts")
    with_neighbours = values.where("reading IS NOT NULL").selectExpr(
        "*",
        f"lag(reading) {measure_window} AS previous_reading",
        f"lead(reading) {measure_window} AS next_reading",
        f"greatest(ts - lag(ts) {measure_window}, lead(ts) {measure_window} - ts) AS farther",
    )
    prev_diff = "reading - previous_reading"
    next_diff = "reading - next_reading"
    return with_neighbours.where(
        f"""own AND farther <= INTERVAL {window_minutes} MINUTES
            AND ({prev_diff} > {threshold} AND {next_diff} > {threshold} OR {prev_diff} < -{threshold} AND {next_diff} < -{threshold})"""
    ).select("station", "measure", "ts", "reading", "previous_reading", "next_reading")
