"""Least-squares regression with two predictors, using moments partially aggregated before the shuffle."""

from __future__ import annotations

# Predictors this close to perfect correlation are treated as collinear and have no unique fit.
_COLLINEARITY_TOLERANCE = 1e-12


def regression_moments(y: str, u: str, v: str) -> list[str]:
    """Return aggregates for fitting ``y = intercept + u_coef * u + v_coef * v``. Inputs must be non-null."""
    return [
        "count(*) AS n_samples",
        f"avg({y}) AS mean_y",
        f"avg({u}) AS mean_u",
        f"avg({v}) AS mean_v",
        f"var_pop({y}) AS yy",
        f"var_pop({u}) AS uu",
        f"var_pop({v}) AS vv",
        f"covar_pop({u}, {v}) AS uv",
        f"covar_pop({u}, {y}) AS uy",
        f"covar_pop({v}, {y}) AS vy",
        f"min({u}) < max({u}) AND min({v}) < max({v}) AS varies",
    ]


_DETERMINANT = f"IF(varies AND uu * vv - uv * uv > {_COLLINEARITY_TOLERANCE} * uu * vv, uu * vv - uv * uv, NULL)"

# Coefficients and RMSE, computed from the regression_moments columns. All are null if the fit is not unique.
U_COEF = f"((uy * vv - vy * uv) / {_DETERMINANT})"
V_COEF = f"((vy * uu - uy * uv) / {_DETERMINANT})"
INTERCEPT = f"(mean_y - {U_COEF} * mean_u - {V_COEF} * mean_v)"
RMSE = f"sqrt(abs(yy - {U_COEF} * uy - {V_COEF} * vy))"
