"""Entropy balancing (Hainmueller, 2012): find the most uniform sampling rates that meet token targets.

The rates minimise the size-weighted relative entropy to the corpus, subject to one constraint per source
and one per covariate. The solution is an exponential tilt,

    rate = min(max_rate, exp(level[source] + tilt . (covariates - their corpus means))),

whose multipliers minimise a convex dual, solved by Newton's method. The Hessian's source block is
diagonal, so the sources are eliminated in Spark and the driver only solves a system in the covariates.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sunledger.functions.sql import double, exprs, comma_join
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import StagedTable, stage_table

# Convergence tolerance for the gradient, relative to its target.
TOLERANCE = 1e-7
# L2 penalty on the tilt. Relaxes the covariate mean constraints when they conflict with the targets.
RIDGE = 0.01
MAX_PASSES = 100

_log = logging.getLogger(__name__)


class Solution(NamedTuple):
    """The ``sources`` with their fitted ``level``, and the SQL expression for the rate of a row joined to them."""

    sources: StagedTable
    rate: str


class _DualEvaluation(NamedTuple):
    """The dual evaluated at given multipliers: per-source sums, objective value, and Newton step for the tilt."""

    sources: StagedTable
    tilt: np.ndarray
    value: float
    residual: float
    tilt_step: np.ndarray


class _DualProblem:
    """The dual problem over cells, which are rows aggregated by source and covariates."""

    def __init__(self, cells: DataFrame, n_covariates: int, max_rate: float) -> None:
        self._cells = cells
        self._max_rate = max_rate
        self._dims = range(n_covariates)
        mean_exprs = comma_join(
            f"coalesce(try_divide(sum(size * covariates[{j}]), sum(size)), 0)"
            for j in self._dims
        )
        means = cells.selectExpr(f"array({mean_exprs})").first()[0]
        self._offsets = [
            f"(covariates[{j}] - {double(mean)})" for j, mean in enumerate(means)
        ]
        self._pinned = f"(target <= 0 OR target >= {double(max_rate)} * source_size)"

    def _slope(self, tilt: np.ndarray) -> str:
        return " + ".join(
            [
                "0d",
                *(f"{double(t)} * {offset}" for t, offset in zip(tilt, self._offsets)),
            ]
        )

    def rate(self, tilt: np.ndarray) -> str:
        """Build the SQL for the sampling rate. It is fixed for sources whose target is zero or at capacity."""
        max_rate_sql = double(self._max_rate)
        tilted_rate = f"least({max_rate_sql}, exp(level + {self._slope(tilt)}))"
        return f"CASE WHEN target <= 0 THEN 0d WHEN {self._pinned} THEN {max_rate_sql} ELSE {tilted_rate} END"

    def _source_sums(self, sources: StagedTable, tilt: np.ndarray) -> StagedTable:
        slope = self._slope(tilt)
        log_cap = double(math.log(self._max_rate))
        centred = self._offsets
        cell_rates = skew_aware_join(
            self._cells, sources, ["source"], salt_by=["covariates"]
        ).selectExpr("*", f"{self.rate(tilt)} AS rate", f"{self._pinned} AS pinned")
        terms = cell_rates.selectExpr(
            "*",
            "size * rate AS taken",
            f"IF(pinned OR rate >= {double(self._max_rate)}, 0, size * rate) AS curved",
            f"size * rate * IF(pinned, {slope}, 1 + greatest(level + {slope} - {log_cap}, 0)) AS cost",
        )
        second_moments = comma_join(
            f"sum(curved * {a} * {b})" for a in centred for b in centred
        )
        sums = terms.groupBy(*sources.rows.columns, "pinned").agg(
            *exprs(
                "sum(cost) - IF(pinned, 0, level * target) AS value",
                "IF(pinned, 0, sum(taken) - target) AS gradient",
                # Adding the gradient magnitude damps steps far from the optimum; the term vanishes near it.
                "greatest(sum(curved) + abs(sum(taken) - target), 1e-12) AS curvature",
                f"CAST(array({comma_join(f'sum(taken * {a})' for a in centred)}) AS array<double>) AS imbalance",
                f"CAST(array({comma_join(f'sum(curved * {a})' for a in centred)}) AS array<double>) AS coupling",
                f"CAST(array({second_moments}) AS array<double>) AS spread",
            )
        )
        return stage_table(sums)

    def at(self, sources: StagedTable, tilt: np.ndarray) -> _DualEvaluation:
        """Evaluate the dual in one pass over the cells and solve for the tilt step via the Schur complement."""
        sums = self._source_sums(sources, tilt)
        dims = self._dims
        n = len(tilt)
        schur_exprs = (
            f"sum(spread[{j * n + k}] - coupling[{j}] * coupling[{k}] / curvature)"
            for j in dims
            for k in dims
        )
        totals = sums.rows.selectExpr(
            "sum(target) AS target",
            "sum(value) AS value",
            "max(IF(pinned, 0, abs(gradient) / target)) AS residual",
            f"array({comma_join(f'sum(imbalance[{j}])' for j in dims)}) AS imbalance",
            f"array({comma_join(f'sum(coupling[{j}] * gradient / curvature)' for j in dims)}) AS carried",
            f"array({comma_join(schur_exprs)}) AS hessian",
        ).first()
        if not totals.target:
            return _DualEvaluation(sums, tilt, 0.0, 0.0, np.zeros(n))
        ridge = RIDGE * totals.target
        gradient = np.array(totals.imbalance) + ridge * tilt
        gradient_norm = float(np.linalg.norm(gradient))
        hessian = np.reshape(totals.hessian, (n, n)) + (ridge + gradient_norm) * np.eye(
            n
        )
        step = np.linalg.solve(hessian, np.array(totals.carried) - gradient)
        value = totals.value + ridge * float(tilt @ tilt) / 2
        return _DualEvaluation(
            sums, tilt, value, max(totals.residual, gradient_norm / totals.target), step
        )


def solve_rates(
    cells: DataFrame, targets: DataFrame, n_covariates: int, max_rate: float
) -> Solution:
    """Fit sampling rates for cells (source, size, covariates) given targets (source, source_size, target, ...).

    For each source, the sum of size * rate meets its target. The size-weighted mean of each covariate
    matches the corpus mean as closely as ``RIDGE`` allows. Sources must not be null. The cells are
    scanned once per iteration.
    """
    dual = _DualProblem(cells, n_covariates, max_rate)
    initial_sources = targets.selectExpr(
        "*", "coalesce(ln(try_divide(target, source_size)), 0) AS level"
    )
    current, step_size = (
        dual.at(stage_table(initial_sources), np.zeros(n_covariates)),
        1.0,
    )

    def with_level(level_expr: str) -> StagedTable:
        return current.sources._replace(
            rows=current.sources.rows.selectExpr(
                *targets.columns, f"{level_expr} AS level"
            )
        )

    for _ in range(MAX_PASSES):
        if current.residual <= TOLERANCE:
            break
        adjusted_gradient = " + ".join(
            [
                "gradient",
                *(
                    f"coupling[{j}] * {double(t)}"
                    for j, t in enumerate(current.tilt_step)
                ),
            ]
        )
        sources = with_level(
            f"level - {double(step_size)} * ({adjusted_gradient}) / curvature"
        )
        trial = dual.at(sources, current.tilt + step_size * current.tilt_step)
        improved = (
            trial.value <= current.value or trial.residual <= current.residual / 2
        )
        current, step_size = (trial, 1.0) if improved else (current, step_size / 2)
    else:
        _log.warning(
            "Entropy balancing stopped with a constraint off by %.2g of its target",
            current.residual,
        )
    return Solution(with_level("level"), dual.rate(current.tilt))
