"""Hourly, daily, monthly and all-time statistics of the archivable readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions.clock import HOUR_START, OBS_DATE
from sunledger.functions.sql import exprs, is_finite, comma_join, over
from sunledger.layout import (
    MONTH_KEY,
    QUANTITIES,
    SOLAR_MEASURES,
    SOLAR_MEANS,
    STATISTICS,
    WEATHER_MEASURES,
)
from sunledger.operators.readings import (
    STORED_SOURCES,
    get_archivable_rows,
    merge_feeds,
)
from sunledger.operators.rules import Limits, good_minutes

# Minimum direct irradiance (W/m2) for a minute to count as sunshine.
SUNSHINE_THRESHOLD = 120
# Readings (W/m2) up to this magnitude are treated as night-time noise.
NIGHT_NOISE = 5

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

SAMPLE_SEED = 20_240_229


def hourly_statistics(solar: DataFrame, limits: Limits) -> DataFrame:
    """Compute the mean, pooled standard deviation, min and max of valid minutes per station, hour and quantity.

    The standard deviation combines the within-minute variance with the variance of the minute means.
    """

    def build_summary_expr(quantity: str) -> str:
        is_complete = " AND ".join(
            f"{quantity}_{name} IS NOT NULL" for name in STATISTICS
        )
        avg, std, minimum, maximum = (
            f"IF({is_complete}, {quantity}_{name}, NULL)" for name in STATISTICS
        )
        return f"""struct(count({avg}) AS n_minutes, avg({avg}) AS hour_avg,
                          sqrt(avg({std} * {std}) + var_pop({avg})) AS hour_std,
                          min({minimum}) AS hour_min, max({maximum}) AS hour_max) AS {quantity}"""

    minutes = good_minutes(solar, limits, SOLAR_MEASURES)
    hourly = minutes.groupBy("station", *exprs(f"{HOUR_START} AS hour_start")).agg(
        *exprs(*map(build_summary_expr, QUANTITIES))
    )
    unpivoted = hourly.unpivot(
        ["station", "hour_start"], list(QUANTITIES), "quantity", "summary"
    )
    return unpivoted.select("station", "hour_start", "quantity", "summary.*").where(
        "n_minutes > 0"
    )


def daily_irradiation(solar: DataFrame, limits: Limits) -> DataFrame:
    """Compute energy in Wh/m2, valid minute counts and sunshine minutes per station and UTC day."""
    components = ("glo", "dir", "dif")
    minutes = good_minutes(
        solar, limits, [f"{component}_avg" for component in components]
    )
    return minutes.groupBy("station", *exprs(f"{OBS_DATE} AS obs_date")).agg(
        *exprs(
            *(
                f"count({component}_avg) AS {component}_minutes"
                for component in components
            )
        ),
        *exprs(
            *(
                f"sum(IF({component}_avg < 0, 0, {component}_avg)) / 60 AS {component}_wh"
                for component in components
            )
        ),
        *exprs(f"count_if(dir_avg >= {SUNSHINE_THRESHOLD}) AS sunshine_minutes"),
    )


def monthly_means(readings: DataFrame, limits: Limits) -> DataFrame:
    """Compute monthly means for both feeds, unweighted and with each hour of the day weighted equally.

    The latter is not biased by uneven coverage, such as a logger that is down mostly at night.
    """
    measures = SOLAR_MEANS + WEATHER_MEASURES
    sources = {measure: STORED_SOURCES[measure] for measure in measures}
    minutes = merge_feeds(limits.keep_good(readings, measures), sources)
    hourly = minutes.groupBy(*MONTH_KEY, *exprs("hour(ts) AS hour")).agg(
        *exprs(
            *(f"struct(count({m}) AS n, sum({m}) AS total) AS {m}" for m in measures)
        )
    )
    unpivoted = hourly.unpivot(
        list(MONTH_KEY), list(measures), "measure", "part"
    ).where("part.n > 0")
    return unpivoted.groupBy(*MONTH_KEY, "measure").agg(
        *exprs(
            "sum(part.n) AS n_minutes",
            "int(count(*)) AS n_hours",
            "sum(part.total) / sum(part.n) AS plain_mean",
            "avg(part.total / part.n) AS cycle_mean",
        )
    )


def estimate_irradiance_quantiles(solar: DataFrame, limits: Limits) -> DataFrame:
    """Compute approximate percentiles of each station's valid values using mergeable sketches."""
    probabilities = (
        f"array({comma_join(f'{probability}D' for probability in QUANTILES.values())})"
    )
    sketches = (
        f"struct(count({m}) AS n, percentile_approx({m}, {probabilities}, {QUANTILE_ACCURACY}) AS at) AS {m}"
        for m in SOLAR_MEANS
    )
    station_stats = (
        good_minutes(solar, limits, SOLAR_MEANS)
        .groupBy("station")
        .agg(*exprs(*sketches))
    )
    unpivoted = station_stats.unpivot(
        "station", list(SOLAR_MEANS), "measure", "sketch"
    ).where("sketch.n > 0")
    estimates = (
        f"sketch.at[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return unpivoted.selectExpr(
        "station", "measure", "sketch.n AS n_values", *estimates
    )


def find_frequent_values(solar: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent values of each solar mean, which can reveal undeclared error codes.

    Loggers write few decimals, so partial aggregation leaves few rows to shuffle and the counts
    can be exact. Only each task's ``top_n`` values reach the final ranking.
    """
    values = solar.unpivot([], list(SOLAR_MEANS), "measure", "reading")
    values = values.where(f"{is_finite('reading')} AND abs(reading) > {NIGHT_NOISE}")
    counts = values.groupBy("measure", "reading").agg(
        *exprs("count(*) AS approx_count")
    )
    rank = (
        f"row_number() {over(['measure'], 'approx_count DESC, reading')} AS value_rank"
    )
    top_values = counts.selectExpr("measure", rank, "reading", "approx_count").where(
        f"value_rank <= {top_n}"
    )
    return top_values.join(
        counts.groupBy("measure").agg(*exprs("sum(approx_count) AS n_values")),
        "measure",
    )


def review_sample(
    solar: DataFrame, size: int = 20, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``size`` archivable rows per file, selected by a hash of the minute key for reproducibility."""
    hash_window = over(MONTH_KEY, f"xxhash64({seed}L, station, ts), ts")
    ranked = get_archivable_rows(solar, ["glo_avg"]).selectExpr(
        "*",
        f"row_number() {hash_window} AS ticket",
        f"count(*) {over(MONTH_KEY)} AS n_kept",
    )
    sample_index = f"row_number() {over(MONTH_KEY, 'ts')} AS draw_no"
    return ranked.where(f"ticket <= {size}").selectExpr(
        *MONTH_KEY, sample_index, "ts", "line_no", "glo_avg", "n_kept"
    )
