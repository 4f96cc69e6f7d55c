"""Test source mixing: per-source targets, the constraints and form of balanced sampling rates, and rounding."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from sunledger.llm import mixing
from sunledger.llm.mixing import mix_sources, with_copies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    sizes = {"B": 100, "a": 300, "b": 1000, "é": 0, None: 1000}
    docs_df = make_df(
        spark, SIZED_DOCS_SCHEMA, [(i, *item) for i, item in enumerate(sizes.items())]
    )
    # Of the 3600-word budget, B, é and then a are capped at twice their size; b and null split the rest 1:2.
    targets = dict(
        collect_sorted_rows(
            with_copies(docs_df, (5, 2, 1), scale=1.5, max_rate=2), "source", "target"
        )
    )
    assert targets == pytest.approx(
        {"B": 200, "a": 600, "b": 2800 / 3, "é": 0, None: 5600 / 3}
    )


def test_rates_follow_exponential_tilt_and_satisfy_constraints(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LANE_SIZE", 50_000)
    rng = random.Random(12)
    log_means = {"long": 6.0, "middle": 5.0, "short": 4.0}
    rows = [
        (i, source, int(rng.lognormvariate(log_means[source], 1)))
        for i, source in enumerate([*log_means] * 500)
    ]
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("long", 4.0), ("middle", 4.0), ("short", 2.0)],
    )
    plan_pdf = (
        with_copies(make_df(spark, SIZED_DOCS_SCHEMA, rows), weights_df, max_rate=3)
        .orderBy("doc_id")
        .toPandas()
    )

    plan_pdf["length"] = np.floor(np.log2(plan_pdf["size"] + 1))
    tilted_tokens = plan_pdf["size"] * plan_pdf.rate
    for _, source_pdf in plan_pdf.groupby("source"):
        assert (source_pdf["size"] * source_pdf.rate).sum() == pytest.approx(
            source_pdf.target.iloc[0], rel=1e-6
        )
        assert (source_pdf["size"] * source_pdf.copies).sum() == pytest.approx(
            source_pdf.target.iloc[0], rel=2e-3
        )
    untilted_tokens = plan_pdf["size"] * plan_pdf.target / plan_pdf.source_size
    input_mean, untilted_mean, tilted_mean = (
        np.average(plan_pdf.length, weights=w)
        for w in (plan_pdf["size"], untilted_tokens, tilted_tokens)
    )
    assert (
        abs(untilted_mean - input_mean) > 0.3 and abs(tilted_mean - input_mean) < 0.01
    )

    uncapped_pdf = plan_pdf[plan_pdf.rate < 3]
    design_matrix = np.column_stack(
        [*(uncapped_pdf.source == source for source in log_means), uncapped_pdf.length]
    )
    assert (
        len(uncapped_pdf) < len(plan_pdf)
        and np.linalg.lstsq(design_matrix, np.log(uncapped_pdf.rate))[1][0] < 1e-8
    )
    assert all(
        copies in (math.floor(rate), math.ceil(rate))
        for rate, copies in zip(plan_pdf.rate, plan_pdf.copies)
    )

    repartitioned_df = with_copies(
        make_df(spark, SIZED_DOCS_SCHEMA, rows[::-1]).repartition(3),
        weights_df,
        max_rate=3,
    )
    assert [
        copies
        for _, copies in collect_sorted_rows(repartitioned_df, "doc_id", "copies")
    ] == plan_pdf.copies.tolist()


def test_excludes_unlisted_sources_and_caps_at_max_rate(spark):
    docs_df = make_df(
        spark,
        SIZED_DOCS_SCHEMA,
        [(1, "a", 10), (2, "a", None), (3, "b", 500), (4, None, 10)],
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("a", 1.0), (None, 1.0), ("absent", 9.0)],
    )
    assert collect_sorted_rows(
        with_copies(docs_df, weights_df, balance=()), "doc_id", "target", "copies"
    ) == [
        (1, 40, 4),
        (2, 40, 4),
        (3, 0, 0),
        (4, 40, 4),
    ]


def test_mix_sources_replicates_whole_rows(spark):
    rows = [(i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "w " * 10, None)
    ] * 100
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows),
        "size",
        "copies",
        "rate",
    )
    row_counts = Counter(
        row[:3]
        for row in assert_conflicting_columns_preserved(
            mix_sources(docs_df, (9, 1), scale=1.5, max_rate=2), docs_df
        )
    )
    n_words = sum(len(split_words(text)) for text in EDGE_CASE_TEXTS)
    assert row_counts.pop(rows[-1]) == round(
        (1.5 * (n_words + 1000) - 2 * n_words) / 10
    )
    assert row_counts == dict.fromkeys(rows[: len(EDGE_CASE_TEXTS)], 2)
