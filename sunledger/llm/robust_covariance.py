"""Minimum-covariance-determinant (MCD) estimates for any number of groups of any size.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the vectors
closest to the current estimate, then refit on that subset. Each step is one pass over all vectors.
Tasks pre-aggregate the vectors' moments into narrow distance bins (shells), and only these partial
sums are shuffled, so no group is ever collected or sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import double, exprs, comma_join
from sunledger.llm.distributions import chi_squared_isf, chi_squared_sf
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import materialize, stage_table

BLOCK_VECTORS = 4096
BINS_PER_FLOOR = 4
# Shells are 4% wide in squared distance; out-of-range distances are clipped to the first or last shell.
SHELLS_PER_OCTAVE = 16
_SQUARED_DISTANCE_RANGE = (2.0**-10, 2.0**14)
# Convergence threshold: stop when no log determinant decreases by more than this.
TOLERANCE = 0.01
# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349

_ESTIMATE_SCHEMA = "group string, start long, centre array<double>, scatter array<double>, log_det double, gain double"


def _compute_shell_sums(
    batches: Iterable[pa.RecordBatch], n_dims: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sums of 1, x and xx' per distance shell for each (vector block, estimate) pair."""
    row_idx, col_idx = np.triu_indices(n_dims + 1)
    for batch in batches:
        for block, estimate in zip(
            batch["block"], batch.drop_columns("block").to_pylist()
        ):
            vectors = block.values.to_numpy().reshape(-1, n_dims)
            centred = vectors - estimate["centre"]
            precision = np.linalg.inv(np.reshape(estimate["scatter"], (n_dims, n_dims)))
            sq_distances = np.clip(
                (centred @ precision * centred).sum(axis=1), *_SQUARED_DISTANCE_RANGE
            )
            shells, shell_idx = np.unique(
                np.floor(SHELLS_PER_OCTAVE * np.log2(sq_distances)), return_inverse=True
            )
            terms = np.vstack([np.ones(len(vectors)), vectors.T])
            columns = {
                name: [estimate[name]] * len(shells)
                for name in ("group", "start", "log_det")
            }
            columns["shell"] = shells
            columns |= {
                f"m{i}_{j}": np.bincount(shell_idx, terms[i] * terms[j])
                for i, j in zip(row_idx, col_idx)
            }
            yield pa.RecordBatch.from_pydict(columns)


def _concentration_step(
    shells: pa.Table, min_stddevs: np.ndarray, support_fraction: float
) -> pa.Table:
    """Refit the mean and scatter on the closest ``support_fraction`` of a group, prorating the boundary shell."""
    n_dims = len(min_stddevs)
    row_idx, col_idx = np.triu_indices(n_dims + 1)
    shells = shells.sort_by("shell")
    sums = np.column_stack(
        [shells[f"m{i}_{j}"].to_numpy() for i, j in zip(row_idx, col_idx)]
    )
    counts = sums[:, 0]
    weights = np.clip(
        (np.ceil(support_fraction * counts.sum()) - np.cumsum(counts) + counts)
        / counts,
        0,
        1,
    )
    moments = np.empty((n_dims + 1, n_dims + 1))
    moments[row_idx, col_idx] = moments[col_idx, row_idx] = (
        weights @ sums / (weights @ counts)
    )
    centre = moments[0, 1:]
    # Consistency correction: trimming shrinks the scatter of normal data by a known factor.
    correction = support_fraction / (
        1 - chi_squared_sf(chi_squared_isf(1 - support_fraction, n_dims), n_dims + 2)
    )
    scatter = correction * (moments[1:, 1:] - np.outer(centre, centre)) + np.diag(
        min_stddevs**2
    )
    log_det = np.linalg.slogdet(scatter).logabsdet
    previous = shells.select(["group", "start", "log_det"]).slice(0, 1).to_pylist()[0]
    updated = {"centre": centre, "scatter": scatter.ravel(), "log_det": log_det}
    return pa.Table.from_pylist(
        [previous | updated | {"gain": previous["log_det"] - log_det}]
    )


def _initial_estimates(
    vectors_df: DataFrame, min_stddevs: Sequence[float], min_vectors: int
) -> DataFrame:
    """Return two initial estimates per group: one from median and IQR, one from mean and variance.

    Both are computed from per-dimension histograms whose bin widths are a fraction of ``min_stddevs``.
    """
    dims = range(len(min_stddevs))
    bin_width = f"array({comma_join(double(stddev / BINS_PER_FLOOR) for stddev in min_stddevs)})[dim]"
    values_df = vectors_df.selectExpr("group", "posexplode(vector) AS (dim, value)")
    bins_df = values_df.groupBy(
        "group", "dim", F.expr(f"{bin_width} * rint(value / {bin_width}) AS value")
    ).count()
    dim_stats_df = bins_df.groupBy("group", "dim").agg(
        *exprs(
            "sum(count) AS n_vectors",
            "percentile(value, array(0.25, 0.5, 0.75), count) AS quartiles",
            "sum(count * value) / sum(count) AS mean",
            "sum(count * value * value) / sum(count) AS square",
        )
    )
    variances_sql = f"pow((quartiles[2] - quartiles[0]) / {_NORMAL_IQR}, 2) AS inner, square - mean * mean AS variance"
    stats_sql = f"sort_array(collect_list(struct(dim, quartiles[1] AS median, mean, {variances_sql}))) AS own"
    stats_df = (
        dim_stats_df.where(f"n_vectors >= {min_vectors}")
        .groupBy("group", "n_vectors")
        .agg(F.expr(stats_sql))
    )

    def estimate_sql(start_id: int, centre_field: str, variance_field: str) -> str:
        diagonal = [
            f"own[{i}].{variance_field} + {double(min_stddevs[i] ** 2)}" for i in dims
        ]
        scatter = comma_join(
            diagonal[i] if i == j else "0d" for i in dims for j in dims
        )
        return f"struct({start_id}L AS start, own.{centre_field} AS centre, array({scatter}) AS scatter)"

    estimates_sql = f"inline(array({estimate_sql(0, 'median', 'inner')}, {estimate_sql(1, 'mean', 'variance')}))"
    return stats_df.selectExpr(
        "group", "n_vectors", estimates_sql, "double('inf') AS log_det"
    )


def fit_mcd(
    df: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
    min_vectors: int,
    max_steps: int = 30,
) -> DataFrame:
    """Fit (group, vector) rows and return (group, centre, precision), with the matrix in row-major order.

    Each estimate uses the ``support_fraction`` of its group with the smallest covariance determinant.
    ``min_stddevs`` holds one positive standard deviation per dimension. Their squares are added to the
    scatter's diagonal to keep it invertible even when most vectors are identical. Groups with fewer
    than ``min_vectors`` vectors are omitted.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    n_dims = len(min_stddevs)
    df = materialize(df)
    estimates = stage_table(_initial_estimates(df, min_stddevs, min_vectors))
    sized_df = skew_aware_join(
        df,
        estimates.where("start = 0"),
        ["group"],
        salt_by=["vector"],
        n_rows="n_vectors",
    )
    bucket = F.expr(
        f"pmod(xxhash64(vector), ceil(n_vectors / {BLOCK_VECTORS})) AS lane"
    )
    blocks_df = materialize(
        sized_df.groupBy("group", bucket).agg(
            F.flatten(F.collect_list("vector")).alias("block")
        )
    )

    moment_cols = [f"m{i}_{j}" for i, j in zip(*np.triu_indices(n_dims + 1))]
    schema = "group string, start long, " + comma_join(
        f"{name} double" for name in ["log_det", "shell", *moment_cols]
    )

    def run_c_step(shells: pa.Table) -> pa.Table:
        return _concentration_step(shells, np.array(min_stddevs), support_fraction)

    for _ in range(max_steps):
        joined_df = skew_aware_join(blocks_df, estimates, ["group"], salt_by=["lane"])
        partial_sums_df = joined_df.mapInArrow(
            partial(_compute_shell_sums, n_dims=n_dims), schema
        )
        shells_df = partial_sums_df.groupBy("group", "start", "log_det", "shell").agg(
            *(F.sum(name).alias(name) for name in moment_cols)
        )
        estimates = stage_table(
            shells_df.groupBy("group", "start").applyInArrow(
                run_c_step, _ESTIMATE_SCHEMA
            )
        )
        if estimates.rows.where(f"gain > {TOLERANCE}").isEmpty():
            break

    @F.arrow_udf("array<double>")
    def invert_matrices(matrices: pa.Array) -> pa.Array:
        inverses = np.linalg.inv(
            matrices.flatten().to_numpy().reshape(-1, n_dims, n_dims)
        )
        return pa.array(list(inverses.reshape(-1, n_dims**2)), pa.list_(pa.float64()))

    best_df = estimates.rows.groupBy("group").agg(
        F.expr("min(struct(log_det, centre, scatter)) AS best")
    )
    return best_df.select(
        "group", "best.centre", invert_matrices("best.scatter").alias("precision")
    )


def squared_mahalanobis_sql(
    vector_col: str, centre_col: str, precision_col: str, n_dims: int
) -> str:
    """Build a SQL expression for the squared Mahalanobis distance from three array columns."""
    diffs = [f"({vector_col}[{i}] - {centre_col}[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 if i == j else 2} * {precision_col}[{i * n_dims + j}] * {diffs[i]} * {diffs[j]}"
        for i, j in zip(*np.triu_indices(n_dims))
    )
    return f"({' + '.join(terms)})"
