"""Compare readings from stations that are close enough to have the same weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunledger.analysis.physics import DAYLIGHT_THRESHOLD
from sunledger.functions.sql import exprs
from sunledger.layout import MONTH_KEY
from sunledger.operators.rules import Limits, good_minutes
from sunledger.operators.skew import skew_aware_join
from sunledger.operators.templates import join_site_coordinates
from sunledger.workspace import StagedTable

EARTH_RADIUS_KM = 6371
MAX_NEIGHBOUR_KM = 50

_CARTESIAN_COORDS = {
    "x": "cos(radians(latitude)) * cos(radians(longitude))",
    "y": "cos(radians(latitude)) * sin(radians(longitude))",
    "z": "sin(radians(latitude))",
}


def find_nearby_pairs(
    solar: DataFrame, sites: StagedTable, max_km: float = MAX_NEIGHBOUR_KM
) -> DataFrame:
    """Return, per month, the pairs of stations that both have data and are at most ``max_km`` apart.

    Stations are bucketed into a 3D grid with cell size ``max_km`` and joined only within the
    surrounding 27 cells, which needs no special handling at the poles or the date line.
    """
    station_months = join_site_coordinates(
        solar.select(*MONTH_KEY).distinct(), sites, salt_by="file_year"
    )
    coordinates = station_months.selectExpr(
        *MONTH_KEY,
        *(
            f"{EARTH_RADIUS_KM} * {component} AS {axis}"
            for axis, component in _CARTESIAN_COORDS.items()
        ),
    )

    def build_join_side(suffix: str, cell_template: str) -> DataFrame:
        cells = coordinates
        for axis in _CARTESIAN_COORDS:
            cells = cells.selectExpr(
                "*",
                f"{cell_template.format(f'floor({axis} / {max_km})')} AS cube_{axis}",
            )
        return cells.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("station", *_CARTESIAN_COORDS)}
        )

    candidates = build_join_side("a", "explode(sequence({0} - 1, {0} + 1))").join(
        build_join_side("b", "{0}").hint("merge"),
        ["file_year", "file_month", *(f"cube_{axis}" for axis in _CARTESIAN_COORDS)],
    )
    chord_length = f"sqrt({' + '.join(f'power({axis}_a - {axis}_b, 2)' for axis in _CARTESIAN_COORDS)})"
    great_circle_distance = f"{2 * EARTH_RADIUS_KM} * asin({chord_length} / {2 * EARTH_RADIUS_KM}) AS distance_km"
    pairs = candidates.selectExpr(
        "station_a", "station_b", "file_year", "file_month", great_circle_distance
    )
    return pairs.where(f"station_a < station_b AND distance_km <= {max_km}")


def join_pair_minutes(
    minutes: DataFrame, pairs: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one row per station pair and shared minute, with each measure suffixed ``_a`` and ``_b``."""

    def build_join_side(suffix: str, *extra_columns: str) -> DataFrame:
        return minutes.selectExpr(
            "ts",
            *extra_columns,
            *(f"{name} AS {name}_{suffix}" for name in ("station", *measures)),
        )

    month_columns = ["file_year", "file_month"]
    with_neighbours = skew_aware_join(
        build_join_side("a", *month_columns),
        pairs,
        ["station_a", *month_columns],
        salt_by=["ts"],
    )
    return with_neighbours.join(build_join_side("b"), ["station_b", "ts"])


def compare_neighbours(
    solar: DataFrame, sites: StagedTable, limits: Limits
) -> DataFrame:
    """Compute the bias and RMS difference of daylight global irradiance for each pair of nearby stations."""
    daylight = good_minutes(solar, limits, ["glo_avg"]).where(
        f"glo_avg > {DAYLIGHT_THRESHOLD}"
    )
    paired_minutes = join_pair_minutes(
        daylight, find_nearby_pairs(solar, sites), ["glo_avg"]
    )
    return paired_minutes.groupBy("station_a", "station_b").agg(
        *exprs(
            "min(distance_km) AS distance_km",
            "count(*) AS n_minutes",
            "sum(glo_avg_a) / sum(glo_avg_b) AS sum_ratio",
            "sqrt(avg(power(glo_avg_a - glo_avg_b, 2))) AS rms_difference",
        )
    )
