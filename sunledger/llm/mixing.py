"""Mix sources to target weights by computing token targets, balanced sampling rates and integer copy counts.

Per-source data stays in DataFrames throughout, so both high source cardinality and heavy skew are supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import double, exprs, comma_join, over
from sunledger.llm.entropy_balancing import solve_rates
from sunledger.llm.rows import numbered, unwrap_columns, wrap_columns
from sunledger.llm.words import word_count
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import materialize

LENGTH_CLASS = "floor(log2(size + 1))"
# Approximate size, in tokens plus documents, of the hash buckets (lanes) a source is split into for rounding.
LANE_SIZE = 250_000

COLUMNS = ("source_size", "target", "rate", "copies")

Weights = DataFrame | Sequence[float]


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        grouped = weights.groupBy(F.expr("struct(string(source) AS name) AS source"))
        source_weights = grouped.agg(
            F.expr("greatest(sum(nanvl(double(weight), 0)), 0) AS weight")
        )
        return sources.join(source_weights, "source", "left").fillna(0.0, ["weight"])
    partitioned = sources.repartitionByRange(F.col("source.name").asc_nulls_last())
    partitioned = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS range", "0 AS corpus")
    )
    ranked = numbered(
        partitioned, ["corpus"], "range", "source.name NULLS LAST", "rank"
    )
    weight_expr = f"array({comma_join(map(double, weights))})[int(rank % {len(weights)})] AS weight"
    return ranked.selectExpr(*sources.columns, weight_expr)


def _allocate_token_targets(
    sources: DataFrame, scale: float, max_rate: float
) -> DataFrame:
    """Allocate ``scale`` times the total tokens by weight, iteratively redistributing the excess of capped sources."""
    token_cap = f"{double(max_rate)} * source_size"
    tokens_per_weight = 0.0
    while True:
        is_capped = (
            f"weight > 0 AND weight * {double(tokens_per_weight)} >= {token_cap}"
        )
        remaining_tokens = (
            f"sum({double(scale)} * source_size - IF({is_capped}, {token_cap}, 0))"
        )
        next_tokens_per_weight = sources.selectExpr(
            f"try_divide({remaining_tokens}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight * (1 + 1e-12)
        ):
            target_expr = (
                f"least({token_cap}, weight * {double(tokens_per_weight)}) AS target"
            )
            return sources.selectExpr("source", "source_size", "n_rows", target_expr)
        tokens_per_weight = next_tokens_per_weight


def _round_rates_by_lane(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stochastically round the sampling rates in each lane, longest document first.

    A document gets an extra copy with probability roughly equal to the fractional part of its rate, scaled
    by the ratio of the remaining token budget to the tokens still expected. If one choice would make the
    lane's total unreachable, the other is taken. The short documents at the end therefore correct the
    rounding error left by the long ones.
    """
    budget = expected = capacity = 0.0
    for batch in batches:
        extra_copies = []
        input_columns = ("size", "fraction", "draw", "lane_owed", "lane_room")
        for size, fraction, draw, lane_budget, lane_capacity in zip(
            *(batch[name].to_pylist() for name in input_columns)
        ):
            if lane_budget is not None:
                budget = lane_budget
                expected = lane_budget
                capacity = lane_capacity
            round_up = draw < fraction
            if size and fraction:
                capacity -= size
                excess = max(size - budget, 0)
                shortfall = max(budget - capacity, 0)
                round_up = (
                    draw * expected < fraction * budget
                    if excess == shortfall
                    else excess < shortfall
                )
                budget = budget - round_up * size
                expected = expected - fraction * size
            extra_copies.append(int(round_up))
        yield batch.append_column("extra", pa.array(extra_copies, pa.int64()))


def _with_copies(docs_with_rates: DataFrame, seed: int) -> DataFrame:
    bucketed = docs_with_rates.selectExpr(
        *("row", "source", "size", "source_size", "target", "rate"),
        "rate % 1 AS fraction",
        f"shiftrightunsigned(xxhash64({seed}, row.doc_id), 11) / {double(2**53)} AS draw",
        f"pmod(xxhash64(row.doc_id), ceil((source_size + n_rows) / {LANE_SIZE})) AS lane",
    )
    partition_keys = ["source", "lane"]
    order_by = "size DESC, draw, rate"
    is_first_row = f"row_number() {over(partition_keys, order_by)} = 1"
    lane_window = over(
        partition_keys,
        order_by,
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    budgeted = bucketed.selectExpr(
        "*",
        f"IF({is_first_row}, sum(size * fraction) {lane_window}, NULL) AS lane_owed",
        f"IF({is_first_row}, sum(IF(fraction > 0, size, 0)) {lane_window}, NULL) AS lane_room",
    ).sortWithinPartitions(*partition_keys, F.desc("size"), "draw", "rate")
    rounded = budgeted.mapInArrow(
        _round_rates_by_lane, budgeted.selectExpr("*", "bigint(NULL) AS extra").schema
    )
    return rounded.withColumn("copies", F.expr("floor(rate) + extra"))


def with_copies(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_rate: int = 4,
    balance: Sequence[str] = (LENGTH_CLASS,),
    seed: int = 0,
) -> DataFrame:
    """Add ``COLUMNS`` to ``docs`` (doc_id, source, size). The input is scanned twice.

    A budget of ``scale`` times the total tokens is allocated to sources by weight. Each source is capped at
    ``max_rate`` times its own size, and the excess is redistributed. ``weights`` is either a DataFrame
    (source, weight), where missing sources have zero weight, or a list cycled over the sources in code point
    order, nulls last. Entropy balancing converts the targets to sampling rates that preserve the corpus's
    token-weighted mean of each SQL expression in ``balance`` (document length by default). ``copies`` is
    the rate rounded up or down so that each source ends up close to its target. The result is deterministic
    for a given input and ``seed``.

    A null source is treated as its own source. Null sizes and covariates count as 0, and a source with no
    tokens gets no copies. Ties in size are broken by a hash of the document id. Duplicate rows are rounded
    individually, empty input gives empty output, and existing columns with the added names are replaced.
    """
    covariates = comma_join(
        f"coalesce(nanvl(double({expr}), 0), 0)" for expr in balance
    )
    wrapped = wrap_columns(
        docs,
        source="struct(string(source) AS name)",
        size="greatest(bigint(size), 0)",
        covariates=f"CAST(array({covariates}) AS array<double>)",
    )
    strata = materialize(
        wrapped.groupBy("source", "covariates").agg(
            *exprs("sum(size) AS size", "count(*) AS n_rows")
        )
    )
    sources = strata.groupBy("source").agg(
        *exprs("sum(size) AS source_size", "sum(n_rows) AS n_rows")
    )
    targets = _allocate_token_targets(
        materialize(_with_source_weights(sources, weights)), scale, max_rate
    )
    solution = solve_rates(strata.drop("n_rows"), targets, len(balance), max_rate)
    # Round off floating-point noise, which depends on the order in which task results were summed.
    rate = F.expr(f"round({solution.rate}, 8)")
    joined = skew_aware_join(
        wrapped, solution.sources, ["source"], salt_by=["row.doc_id"], n_rows="n_rows"
    )
    return unwrap_columns(_with_copies(joined.withColumn("rate", rate), seed), *COLUMNS)


def mix_sources(docs: DataFrame, weights: Weights, **options: object) -> DataFrame:
    """Repeat each row by its copy count from :func:`with_copies`, using the word count of ``text`` as its size."""
    docs_with_size = wrap_columns(
        docs,
        doc_id="doc_id",
        source="source",
        size=word_count(F.col("text").cast("string")),
    )
    docs_with_copies = with_copies(docs_with_size, weights, **options)
    return unwrap_columns(
        docs_with_copies.selectExpr("row", "explode(array_repeat(0, int(copies)))")
    )
