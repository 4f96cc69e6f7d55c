"""Tests for approximate and model-based queries, using brute-force references, error bounds or held-out accuracy."""

from __future__ import annotations

import statistics as exact
from datetime import datetime
from fractions import Fraction

import numpy as np
import pyarrow.compute as pc
import pytest

from sunledger.analysis import file_types, models, physics
from sunledger.analysis.statistics import QUANTILES, review_sample
from sunledger.layout import MONTH_KEY
from sunledger.operators.catalog import catalog
from sunledger.operators.readings import union_feeds
from sunledger.operators.rules import Limits
from sunledger.operators.templates import extract_site_coordinates
from sunledger.queries import loggers, quality, quality_sql, statistics, statistics_sql
from sunledger.sources.tables import Warehouse
from tests.sql_support import assert_same_rows, run_sql
from tests.support import MINUTE, reading, collect_sorted_rows, table, template_row

MIDNIGHT = datetime(2020, 4, 1)
NO_LIMITS = Limits({})


@pytest.fixture(params=["odd", "medium"])
def data_dir(request, warehouses) -> str:
    return warehouses[request.param]


@pytest.fixture(scope="module")
def sites(spark):
    templates = [
        template_row(station, position=(0, 0)) for station in ("AAA", "BBB", "CCC")
    ]
    return extract_site_coordinates(table(spark, "header_templates", templates))


def _reference_sigma_clip(values: list[float]) -> tuple:
    remaining, n_rounds = [Fraction(value) for value in values], -1
    inliers = remaining
    while n_rounds < 0 or len(inliers) < len(remaining):
        remaining, n_rounds = inliers, n_rounds + 1
        mean, variance = exact.mean(remaining), exact.pvariance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
    return len(values), len(remaining), n_rounds, float(mean), float(variance) ** 0.5


def test_night_offsets_match_exact_sigma_clipping(spark, data_dir):
    actual = {
        row[:3]: row[3:]
        for row in quality.night_offset_clipping(spark, data_dir).collect()
    }
    night_groups = run_sql(quality_sql.NIGHT_VALUES, data_dir).to_pylist()
    assert len(actual) == len(night_groups) > 0
    for group in night_groups:
        month_key = tuple(group[name] for name in MONTH_KEY)
        assert actual[month_key] == pytest.approx(
            _reference_sigma_clip(group["readings"]), abs=1e-9
        )


def test_sigma_clipping_keeps_constant_and_boundary_values_and_has_no_iteration_limit(
    spark, sites
):
    exponential_outliers = [10.0**power for power in range(2, 60)]
    night_values = {
        "AAA": [0.1] * 30,
        "BBB": [0.1] * 9 + [0.7],
        "CCC": [0.0, 1.0] * 20 + exponential_outliers,
    }
    rows = [
        reading(station, MIDNIGHT + i * MINUTE, i, glo_avg=value)
        for station, values in night_values.items()
        for i, value in enumerate(values)
    ]
    offsets_df = physics.estimate_night_offsets(
        table(spark, "solar_readings", rows), sites, NO_LIMITS
    )
    expected = [("AAA", 30, 0), ("BBB", 10, 0), ("CCC", 40, 58)]
    assert collect_sorted_rows(offsets_df, "station", "n_left", "n_rounds") == expected


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    actual = {
        row[:2]: row
        for row in statistics.approx_irradiance_quantiles(spark, data_dir).collect()
    }
    groups = run_sql(statistics_sql.SORTED_GOOD_VALUES, data_dir).to_pylist()
    assert len(actual) == len(groups)
    for group in groups:
        row, values = actual[group["station"], group["measure"]], group["readings"]
        assert row.n_values == len(values)
        for name, probability in QUANTILES.items():
            ranks = (
                int((probability + tolerance) * len(values))
                for tolerance in (-0.005, 0.005)
            )
            low, high = (min(rank, len(values) - 1) for rank in ranks)
            assert values[low] <= row[name] <= values[high]


def test_review_sample_is_uniform_and_deterministic_over_deduplicated_rows(
    spark, data_dir
):
    sample = statistics.review_sample(spark, data_dir).toArrow()
    assert_same_rows(
        review_sample(Warehouse(spark, data_dir).solar.repartition(5)).toArrow(), sample
    )

    population_pdf = run_sql(statistics_sql.RANKED_KEPT_ROWS, data_dir).to_pandas()
    sample_pdf = sample.to_pandas().merge(population_pdf).sort_values("ts")
    assert (
        len(sample_pdf)
        == sample.num_rows
        == population_pdf.groupby(list(MONTH_KEY)).size().clip(upper=20).sum()
    )
    assert (
        sample_pdf.draw_no == sample_pdf.groupby(list(MONTH_KEY)).cumcount() + 1
    ).all()
    assert 0.45 < ((sample_pdf["rank"] - 0.5) / sample_pdf.n_kept).mean() < 0.55


def test_longwave_regression_matches_numpy_least_squares(spark, data_dir):
    actual = {
        row.station: row[1:]
        for row in statistics.longwave_regression(spark, data_dir).collect()
    }
    stations = run_sql(statistics_sql.LONGWAVE_SAMPLES, data_dir).to_pylist()
    assert len(actual) == len(stations) > 0
    for station in stations:
        samples = np.array(station["samples"])
        target, features = samples[:, 0], samples[:, 1:]
        coefficients, _, rank, _ = np.linalg.lstsq(features, target)
        rmse = np.sqrt(np.mean((features @ coefficients - target) ** 2))
        n_samples, *fit = actual[station["station"]]
        assert n_samples == len(target)
        assert fit == (
            pytest.approx([*coefficients, rmse], rel=1e-6, abs=1e-6)
            if rank == 3
            else [None] * 4
        )


def test_longwave_regression_is_null_when_rank_deficient(spark):
    weather_fns = {
        "FLT": lambda i: (i / 7, 55.1),
        "TWO": lambda i: (10.1 + i % 2, 50.3 + 3 * (i % 2)),
    }
    keys = [
        (station, MIDNIGHT + i * MINUTE, i)
        for station in weather_fns
        for i in range(30)
    ]
    readings_df = union_feeds(
        table(
            spark,
            "solar_readings",
            [reading(*key, lw_calc_avg=300.0 + key[2]) for key in keys],
        ),
        table(
            spark,
            "weather_readings",
            [
                reading(
                    station,
                    ts,
                    i,
                    **dict(zip(("tp_sfc", "humid_sfc"), weather_fns[station](i))),
                )
                for station, ts, i in keys
            ],
        ),
    )
    assert collect_sorted_rows(models.longwave_regression(readings_df, NO_LIMITS)) == [
        (s, 30, *[None] * 4) for s in weather_fns
    ]


def test_diffuse_model_predicts_non_training_rows_and_beats_mean_baseline(
    spark, warehouses, data_dir
):
    predictions = statistics.diffuse_gap_model(spark, data_dir).toArrow()
    samples = run_sql(statistics_sql.DIFFUSE_SAMPLES, data_dir)
    assert_same_rows(
        predictions.drop_columns("predicted"),
        samples.filter(pc.field("role") != "train"),
    )
    assert np.all(
        np.isfinite(predictions["predicted"].to_numpy())
        & (predictions["predicted"].to_numpy() >= 0)
    )

    if data_dir == warehouses["medium"]:
        held_out = predictions.to_pandas().query("role == 'test'")
        training_mean = samples.to_pandas().query("role == 'train'").actual.mean()
        mae = (held_out.predicted - held_out.actual).abs().mean()
        assert mae < 0.4 * (training_mean - held_out.actual).abs().mean()


@pytest.mark.parametrize(
    ("hours", "predicted"), [((12,), None), ((12, 13), pytest.approx(80.0))]
)
def test_diffuse_model_handles_zero_or_one_training_row(spark, sites, hours, predicted):
    values = {"glo_avg": 500.0, "dir_avg": 450.0, "dif_avg": 80.0}
    rows = [
        reading("AAA", MIDNIGHT.replace(hour=hour), hour, **values) for hour in hours
    ]
    predictions_df = models.estimate_diffuse(
        table(spark, "solar_readings", rows), sites, NO_LIMITS
    )
    assert collect_sorted_rows(predictions_df, "role", "predicted") == [
        ("test", predicted)
    ]


def _within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == k] - points[labels == k].mean(0)) ** 2).sum()
        for k in set(labels)
    )


def _min_within_cluster_sse(points: np.ndarray) -> float:
    rng, best_sse = np.random.default_rng(0), np.inf
    for _ in range(200):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array([points[labels == k].mean(0) for k in set(labels)])
        best_sse = min(best_sse, _within_cluster_sse(points, labels))
    return best_sse


def test_sky_condition_clusters_have_near_optimal_sse(spark, data_dir):
    clusters = statistics.sky_condition_clusters(spark, data_dir).toArrow()
    assert_same_rows(
        clusters.drop_columns("cluster"), run_sql(statistics_sql.SKY_FEATURES, data_dir)
    )
    hourly_pdf = clusters.to_pandas()
    assert hourly_pdf.groupby(
        "cluster"
    ).diffuse_share.mean().sort_values().index.tolist() == [0, 1, 2, 3]
    points = hourly_pdf[["diffuse_share", "variability"]].to_numpy()
    assert _within_cluster_sse(
        points, hourly_pdf.cluster.to_numpy()
    ) <= 1.2 * _min_within_cluster_sse(points)


@pytest.mark.parametrize("rare", [[], [40.0], [40.0, 40.001, 90.0]])
def test_sky_clustering_separates_all_points_when_at_most_k_are_distinct(spark, rare):
    diffuse_values = [10.0] * 50 + rare
    rows = [
        reading(
            "AAA",
            MIDNIGHT + minute * MINUTE,
            minute,
            glo_avg=100.0,
            glo_std=1.0,
            dif_avg=value,
        )
        for hour, value in enumerate(diffuse_values)
        for minute in range(60 * hour, 60 * hour + 10)
    ]
    clusters_df = models.cluster_sky_conditions(
        table(spark, "solar_readings", rows), NO_LIMITS
    )
    assert [
        row[1] for row in collect_sorted_rows(clusters_df, "hour_start", "cluster")
    ] == [0] * 50 + [1, 2, 3][: len(rare)]


def test_file_classifier_meets_held_out_accuracy_threshold(spark, warehouses):
    predictions_pdf = loggers.classify_untyped_files(
        spark, warehouses["medium"]
    ).toPandas()
    held_out = predictions_pdf.query("role == 'test'")
    assert set(predictions_pdf.predicted_feed) == {"SD", "MD"}
    assert len(held_out) >= 10 and (held_out.file_id % 5 == 0).all()
    assert (held_out.predicted_feed == held_out.feed).mean() >= 0.9


@pytest.mark.parametrize(("typed_id", "predicted"), [(5, None), (6, "MD")])
def test_file_classifier_handles_zero_or_one_training_file(spark, typed_id, predicted):
    files_df = table(
        spark, "logger_files", [(typed_id, "/a_AMB.dat"), (1, "/b.dat"), (2, "/c.dat")]
    )
    lines = [
        (typed_id, 1, f"{MIDNIGHT},20"),
        (1, 1, f'"{MIDNIGHT}"'),
        (2, 1, "no time"),
    ]
    predictions_df = file_types.classify_files(
        catalog(files_df), table(spark, "logger_lines", lines)
    )
    assert collect_sorted_rows(predictions_df, "file_id", "predicted_feed") == [
        (1, predicted),
        (typed_id, predicted),
    ]
