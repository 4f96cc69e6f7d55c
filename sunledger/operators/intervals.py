"""Merging periods into maximal runs (gaps and islands), and finding overlapping periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunledger.functions.clock import to_epoch_minutes, add_minutes
from sunledger.functions.sql import PRECEDING_ROWS_FRAME, exprs, comma_join, over
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import stage_table, task_count

_MONTH = "trunc(CAST(first_minute AS DATE), 'MM')"

# Each cell is a time bin of 16^level minutes; a top-level bin is wider than the full calendar range.
_CELL_LEVELS = 9
LANE_STARTS = 128


def _merge_periods(
    periods: DataFrame,
    keys: Sequence[str],
    scope: str,
    max_gap: int,
    counts: Sequence[str],
) -> DataFrame:
    partition_keys = [*keys, "scope"]
    order_by = "first_minute, last_minute"
    max_previous_end = (
        f"max(last_minute) {over(partition_keys, order_by, PRECEDING_ROWS_FRAME)}"
    )
    runs = (
        periods.selectExpr("*", f"{scope} AS scope")
        .selectExpr(
            "*", f"first_minute > {add_minutes(max_previous_end, max_gap)} AS breaks"
        )
        .selectExpr("*", f"count_if(breaks) {over(partition_keys, order_by)} AS run_no")
    )
    merged = runs.groupBy(*partition_keys, "run_no").agg(
        *exprs("min(first_minute) AS first_minute", "max(last_minute) AS last_minute"),
        *exprs(*(f"sum({name}) AS {name}" for name in counts)),
    )
    return merged.drop("scope", "run_no")


def merge_within_months(
    periods: DataFrame, keys: Sequence[str], max_gap: int, counts: Sequence[str] = ()
) -> DataFrame:
    """Merge periods with the same key and month that overlap or are at most ``max_gap`` minutes apart.

    A period runs from first_minute to last_minute within one month. The ``counts`` columns are summed.
    """
    return _merge_periods(periods, keys, _MONTH, max_gap, counts)


def merge_across_months(
    runs: DataFrame, keys: Sequence[str], max_gap: int, counts: Sequence[str] = ()
) -> DataFrame:
    """Merge runs across month boundaries. The runs must already be merged within each month.

    Only a month's first and last runs can cross a boundary, so only those share one window partition per key.
    """
    padded_start = add_minutes("first_minute", -max_gap)
    padded_end = add_minutes("last_minute", max_gap)
    is_within_month = f"month({padded_start}) = month({padded_end})"
    return _merge_periods(
        runs, keys, f"IF({is_within_month}, {_MONTH}, NULL)", max_gap, counts
    )


def find_overlapping_pairs(
    periods: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return pairs of overlapping periods with the same key, as the keys plus the structs early and late.

    A period runs from first_time to last_time, inclusive. Two overlap when the later start falls inside the
    other period. This is a binned range join: each period covers a few bins (``cell``) of about its own length
    and joins only to the starts in those bins, so cost scales with the number of actual pairs, even for
    multi-year periods. Skewed bins are salted (``lane``) into enough buckets to keep each one small.
    """
    bin_key = [*keys, "level", "cell"]
    period_struct = (
        f"struct({comma_join(name for name in periods.columns if name not in keys)})"
    )
    start = to_epoch_minutes("first_time")
    end = to_epoch_minutes("last_time")
    binned_periods = periods.selectExpr(
        "*", f"int(log2({end} - {start} + 1) / 4) AS level"
    ).selectExpr(
        *keys,
        "level",
        f"explode(sequence({start} >> 4 * level, {end} >> 4 * level)) AS cell",
        f"{period_struct} AS early",
    )
    binned_starts = periods.selectExpr(
        "*", f"explode(sequence(0, {_CELL_LEVELS - 1})) AS level"
    ).selectExpr(
        *keys, "level", f"{start} >> 4 * level AS cell", f"{period_struct} AS late"
    )
    salt_counts = binned_starts.groupBy(*bin_key).agg(
        *exprs(f"ceil(count(*) / {LANE_STARTS}) AS lanes")
    )
    skewed_bins = stage_table(salt_counts.where("lanes > 1"))

    def with_salt(df: DataFrame, period_column: str, salt_sql: str) -> DataFrame:
        salted = skew_aware_join(
            df, skewed_bins, bin_key, "left", salt_by=[period_column]
        ).fillna(1, "lanes")
        salted = salted.selectExpr(*bin_key, period_column, f"{salt_sql} AS lane")
        return salted.repartition(task_count(df.sparkSession), *bin_key, "lane").hint(
            "merge"
        )

    candidates = with_salt(
        binned_periods, "early", "explode(sequence(0, lanes - 1))"
    ).join(
        with_salt(binned_starts, "late", f"pmod(xxhash64(late.{id_column}), lanes)"),
        [*bin_key, "lane"],
    )
    return candidates.select(*keys, "early", "late").where(
        f"""late.first_time BETWEEN early.first_time AND early.last_time
            AND (late.first_time > early.first_time OR late.{id_column} > early.{id_column})"""
    )
