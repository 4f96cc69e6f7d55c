"""Join a large table to a smaller one, even when the join keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import comma_join, string_literal
from sunledger.workspace import StagedTable, stage_table, task_count

BROADCAST_BYTES = 32 << 20
# Optimizer estimates use compressed file sizes, so allow for this expansion factor in memory.
EXPANSION = 32
# Salts are hash-partitioned across tasks, so each task needs several to balance the load.
SALTS_PER_TASK = 16
ROWS_PER_SALT = 64
HOT_KEYS = 4096
SPLITS_PER_CORE = 4


def _estimate_size_bytes(table: DataFrame) -> int:
    return EXPANSION * int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame | StagedTable,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = ("line_no",),
    n_rows: str | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to a ``table`` with few rows per key.

    A table with a small estimated size is broadcast directly, so ``rows`` is not shuffled. Any other is
    materialized and measured, and is joined with :func:`salted_join` if it is too large to broadcast.
    ``n_rows`` names a column of the table with precomputed row counts per key. ``how`` is inner, left,
    semi or anti.
    """
    if isinstance(table, DataFrame):
        estimated_bytes = _estimate_size_bytes(table)
        table = (
            StagedTable(table, estimated_bytes)
            if estimated_bytes <= BROADCAST_BYTES
            else stage_table(table)
        )
    if table.n_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table.rows), list(keys), how)
    counts = table.rows.selectExpr(*keys, f"{n_rows} AS n_rows") if n_rows else None
    return salted_join(rows, table.rows, keys, how, salt_by, counts)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
    counts: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Run a shuffle join that distributes each hot key across tasks, salted by a hash of ``salt_by``.

    ``counts`` has the ``keys`` and their ``n_rows``. Pass it if an earlier aggregation has the counts;
    otherwise they are computed from ``rows``. Only the table rows of hot keys are replicated, and a
    key outside the ``HOT_KEYS`` most frequent holds less than ``1 / HOT_KEYS`` of all rows.
    With ``hashed``, a shuffled hash join is used instead of a sort-merge join.
    """
    keys = list(keys)
    if counts is None:
        counts = rows.groupBy(keys).agg(F.count("*").alias("n_rows"))
    max_salts = SALTS_PER_TASK * task_count(rows.sparkSession)
    hot_keys = (
        counts.where(f"n_rows > {ROWS_PER_SALT}")
        .orderBy(F.desc("n_rows"), *keys)
        .limit(HOT_KEYS)
    )
    salt_counts = hot_keys.selectExpr(
        *keys, f"least(ceil(n_rows / {ROWS_PER_SALT}), {max_salts}) AS n_salts"
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(F.broadcast(salt_counts), keys, "left")
            .withColumn("salt", F.expr(salt_expr))
            .drop("n_salts")
        )

    salted_rows = add_salt(
        rows, f"pmod(xxhash64({comma_join(salt_by)}), coalesce(n_salts, 1))"
    )
    replicated_table = add_salt(table, "explode(sequence(0, coalesce(n_salts, 1) - 1))")
    return salted_rows.join(
        replicated_table.hint("shuffle_hash") if hashed else replicated_table,
        [*keys, "salt"],
        how,
    ).drop("salt")


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows that cannot match ``table``, using predicates that are pushed down to the scan of ``rows``.

    A join alone would do a full scan. Each of ``keys`` must have low cardinality (such as three-letter
    codes, years or months), because its distinct values are inlined in the query plan.
    """
    distinct_values = table.selectExpr(*(f"collect_set({key})" for key in keys)).first()
    for key, values in zip(keys, distinct_values):
        literals = (
            string_literal(value) if isinstance(value, str) else str(value)
            for value in sorted(values)
        )
        rows = rows.where(f"{key} IN ({comma_join(literals) or 'NULL'})")
    return rows


def rebalance_lines(lines: DataFrame) -> DataFrame:
    """Repartition a freshly read line table evenly before parsing, unless it already has many splits.

    Splits are sized by compressed bytes, so a split of repetitive text holds far more lines than the
    others. With several splits per core the load evens out, and the shuffle is skipped.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= SPLITS_PER_CORE * cores:
        return lines
    return lines.repartition(cores, *(name for name in lines.columns if name != "line"))
