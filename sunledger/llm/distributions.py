"""Normal and chi-squared survival functions. The latter use the Wilson-Hilferty (1931) approximation."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache
from statistics import NormalDist

import numpy as np
from numpy.typing import ArrayLike

SurvivalFunction = Callable[[ArrayLike], np.ndarray]

# Lookup table resolution (steps per unit of z) and maximum |z|, where the tail probability is below 1e-299.
_STEPS, _REACH = 512, 37


def normal_sf(z: ArrayLike) -> np.ndarray:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return np.vectorize(math.erfc, otypes=[float])(np.asarray(z) / math.sqrt(2)) / 2


@cache
def _log_sf_table() -> np.ndarray:
    return np.log(normal_sf(np.arange(-_REACH * _STEPS, _REACH * _STEPS + 2) / _STEPS))


def approx_normal_sf(z: ArrayLike) -> np.ndarray:
    """Approximate :func:`normal_sf` to six digits with a lookup table, avoiding a Python call per value.

    The log survival function has curvature below 1, so its interpolation error is below 1 / (8 * _STEPS ** 2).
    """
    log_sf = _log_sf_table()
    positions = (np.clip(z, -_REACH, _REACH) + _REACH) * _STEPS
    lower_idx = positions.astype(np.int64)
    lower = log_sf.take(lower_idx)
    upper = log_sf.take(lower_idx + 1)
    return np.exp(lower + (upper - lower) * (positions - lower_idx))


def chi_squared_sf(
    value: ArrayLike, dof: ArrayLike, norm_sf: SurvivalFunction = normal_sf
) -> np.ndarray:
    """Approximate the probability that a chi-squared variable exceeds ``value``, using ``norm_sf`` for the normal tail."""
    variance = 2 / (9 * np.asarray(dof))
    return norm_sf((np.cbrt(np.divide(value, dof)) - 1 + variance) / np.sqrt(variance))


def chi_squared_isf(tail_prob: float, dof: int) -> float:
    """Approximate the value that a chi-squared variable exceeds with probability ``tail_prob``."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance - NormalDist().inv_cdf(tail_prob) * math.sqrt(variance)) ** 3
    )
