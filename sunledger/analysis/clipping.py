"""Iterative three-sigma clipping of a bounded-size group of values, run inside Spark tasks.

This module is pickled by value for the executors, so it must not import from the package.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIP_SIGMAS = 3
SUMMARY_SCHEMA = (
    "n_start bigint, n_left bigint, n_rounds int, zero_offset double, spread double"
)


def _compute_outlier_mask(values: np.ndarray) -> np.ndarray:
    shifted = values - values[0]
    deviations = np.abs(shifted - shifted.mean())
    threshold = CLIP_SIGMAS * shifted.std()
    if threshold == 0 or not np.isclose(deviations, threshold, rtol=1e-9, atol=0).any():
        return deviations > threshold
    # One value that differs from nine equal ones lies exactly on the threshold; use exact arithmetic to avoid rounding.
    exact_values = [Fraction(value) for value in values]
    mean = sum(exact_values) / len(exact_values)
    squared_deviations = [(value - mean) ** 2 for value in exact_values]
    squared_threshold = CLIP_SIGMAS**2 * sum(squared_deviations) / len(exact_values)
    return np.array(
        [
            squared_deviation > squared_threshold
            for squared_deviation in squared_deviations
        ]
    )


def sigma_clip_group(group: pa.Table) -> pa.Table:
    """Clip outliers from ``value`` until none remain, then summarize it. The other columns are the group key."""
    values = np.sort(group["value"].to_numpy())
    n_rounds = 0
    while (outlier_mask := _compute_outlier_mask(values)).any():
        values = values[~outlier_mask]
        n_rounds = n_rounds + 1
    group_key = group.drop_columns("value").slice(0, 1)
    return pa.table(
        {
            **dict(zip(group_key.column_names, group_key.columns)),
            "n_start": [group.num_rows],
            "n_left": [len(values)],
            "n_rounds": pa.array([n_rounds], pa.int32()),
            "zero_offset": [values.mean()],
            "spread": [values.std()],
        }
    )
