"""Data quality rules: lower and upper limits on each measure's values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import (
    any_of,
    double,
    exprs,
    is_finite,
    comma_join,
    string_literal,
    nan_as_null,
)
from sunledger.layout import MEASURES
from sunledger.operators.readings import get_archivable_rows
from sunledger.operators.skew import skew_aware_join


def _nullify_unbounded_limits(rules: DataFrame) -> DataFrame:
    """Return the rules with unbounded (NaN) limits set to null."""
    return rules.selectExpr(
        "rule_name",
        "measure",
        f"{nan_as_null('lower_limit')} AS lower_limit",
        f"{nan_as_null('upper_limit')} AS upper_limit",
    )


@dataclass(frozen=True)
class Limits:
    """The strictest (lower, upper) limits of each measure that has rules. None means unbounded.

    This holds at most 19 pairs of numbers, regardless of the number of rules. They are inlined in the
    query plan as literals, so validating a value needs no join.
    """

    bounds: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def from_rules(cls, rules: DataFrame) -> Limits:
        applicable_rules = _nullify_unbounded_limits(rules).where(
            f"measure IN ({comma_join(map(string_literal, MEASURES))})"
        )
        strictest_limits = applicable_rules.groupBy("measure").agg(
            *exprs("max(lower_limit)", "min(upper_limit)")
        )
        return cls(
            {
                measure: (lower, upper)
                for measure, lower, upper in strictest_limits.collect()
            }
        )

    def broken(self, measure: str) -> str:
        """Return a SQL predicate for whether the value violates a rule. Never null; false for missing values."""
        comparisons = zip("<>", self.bounds.get(measure, ()))
        out_of_range = any_of(
            f"{measure} {op} {double(bound)}"
            for op, bound in comparisons
            if bound is not None
        )
        return f"coalesce({out_of_range} AND NOT isnan({measure}), false)"

    def good(self, measure: str) -> str:
        """Return SQL for the measure's value if it is finite and violates no rule, otherwise null."""
        return (
            f"IF({is_finite(measure)} AND NOT {self.broken(measure)}, {measure}, NULL)"
        )

    def keep_good(self, df: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Replace invalid values in ``measures`` with null, keeping all rows."""
        return df.withColumns(
            {measure: F.expr(self.good(measure)) for measure in measures}
        )


def good_minutes(
    readings: DataFrame, limits: Limits, measures: Sequence[str]
) -> DataFrame:
    """Return the archivable rows with invalid values set to null. A later duplicate never replaces them."""
    return get_archivable_rows(limits.keep_good(readings, measures), measures)


def with_broken_rules(
    df: DataFrame, rules: DataFrame, limits: Limits, keys: Sequence[str]
) -> DataFrame:
    """Add ``broken_rules``, the sorted, comma-separated names of the rules that each row violates.

    This joins and then groups by ``keys``, which must uniquely identify a row. Call it on rows already
    flagged by ``limits``, not on a whole table.
    """
    violation_exprs = comma_join(
        f"IF({limits.broken(measure)}, struct('{measure}' AS measure, {measure} AS value), NULL)"
        for measure in MEASURES
        if measure in df.columns
    )
    violations = df.selectExpr(
        *keys,
        "struct(*) AS row",
        f"inline_outer(array_compact(array({violation_exprs})))",
    )
    with_rule_names = (
        skew_aware_join(
            violations,
            _nullify_unbounded_limits(rules),
            ["measure"],
            "left",
            salt_by=keys,
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                "any_value(row) AS row",
                "collect_list(rule_name) FILTER (WHERE value < lower_limit OR value > upper_limit) AS names",
            )
        )
    )
    return with_rule_names.selectExpr(
        "row.*", "array_join(sort_array(names), ',') AS broken_rules"
    )
