"""Test text statistics against a reference implementation, and robust estimates against injected outliers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sunledger.llm.quality import drop_outliers, with_statistics, with_quality_verdict
from sunledger.llm.robust_covariance import fit_mcd
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_df,
    random_text,
    random_words,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(5)
    numbers = [str(number) for number in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na\r\n a\nA\n\n",
        "x " * 8,
        "x " * 9,
        "x " * 7,
        random_text(rng, 300_000),
    ]
    texts += [
        " ".join(words)
        for words in (numbers[:19], numbers[:20], numbers[:85] + numbers[:15])
    ]
    texts += [" ".join(numbers[:84] + numbers[:15])]
    texts += [
        "".join(rng.choices(["a ", "é ", "<b>\n", "\n"], [9, 2, 1, 1], k=60))
        for _ in range(50)
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    stats_df = with_statistics(
        with_conflicting_columns(make_documents_df(spark, texts), "N_WORDS", "counts")
    )
    assert collect_sorted_rows(stats_df, "doc_id", *columns) == [
        (i, *reference_statistics(text)) for i, text in enumerate(texts)
    ]


def test_mcd_is_robust_to_one_third_outliers_per_group(spark):
    rng = np.random.default_rng(6)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    groups = {
        "large": (9000, np.array([5.0, -5.0])),
        "small": (1500, np.array([0.0, 0.0])),
        "tiny": (9, [0, 0]),
    }
    rows = []
    for group, (n, centre) in groups.items():
        # These are multivariate outliers: each coordinate looks normal on its own.
        outliers = rng.normal(np.add(centre, [1.8, -1.8]), 0.6, (n // 2, 2))
        rows += [
            (group, vector)
            for vector in [*rng.multivariate_normal(centre, covariance, n), *outliers]
        ]
    estimates = fit_mcd(
        make_df(spark, "group string, vector array<double>", rows),
        [0.01, 0.01],
        0.55,
        50,
    ).collect()
    assert sorted(row.group for row in estimates) == ["large", "small"]
    for group, centre, precision in estimates:
        fitted_cov = np.linalg.inv(np.reshape(precision, (2, 2)))
        assert centre == pytest.approx(groups[group][1], abs=0.2)
        assert fitted_cov[0, 1] / np.sqrt(
            fitted_cov[0, 0] * fitted_cov[1, 1]
        ) == pytest.approx(0.9, abs=0.03)


def test_detects_outliers_per_source(spark):
    rng = random.Random(7)

    def make_table_text() -> str:
        return " | ".join(random_words(rng, 150))

    clean = [
        (random_text(rng, rng.randrange(20, 500)), "en", source)
        for source in ("news", None)
        for _ in range(90)
    ]
    clean += [(make_table_text(), "en", "tables") for _ in range(60)] + [
        (random_text(rng, 80), None, "rare")
    ] * 2
    clean += [(random_text(rng, 200), "en", "news")] * 300
    outliers = [
        (make_table_text(), "en", "news"),
        (make_table_text(), None, "rare"),
        (random_text(rng, 200).upper(), "en", None),
    ]
    outliers += [
        (random_text(rng, 200), "en", "tables"),
        *((text, "en", "news") for text in EDGE_CASE_TEXTS),
    ]
    rows = [(i % 400 or None, *row) for i, row in enumerate(clean + outliers)]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows),
        "kept",
        "n_words",
        "vector",
        "group",
        "distance",
    )
    retained_rows = assert_conflicting_columns_preserved(
        drop_outliers(docs_df), docs_df
    )
    assert Counter(row[:4] for row in retained_rows) == Counter(rows[: len(clean)])


def test_repetition_filter_depends_on_source_and_amount_of_repetition(spark):
    rng = random.Random(9)

    def make_page(n_paragraphs: int, n_repeats: int = 0, n_words: int = 50) -> str:
        paragraphs = [
            [random_text(rng, n_words).replace("\n", " ")] for _ in range(n_paragraphs)
        ]
        for i in range(n_repeats):
            paragraphs[i % n_paragraphs].append("gohe")
        return "\n".join(line for paragraph in paragraphs for line in paragraph)

    def make_text_with_repeated_prefix(n_words: int, n_repeated: int) -> str:
        text = make_page(1, n_words=n_words)
        return " ".join([text, *split_words(text)[:n_repeated]])

    clean = [(make_page(rng.randrange(3, 12)), "news") for _ in range(90)]
    clean += [
        (make_page(3, 2), "news"),
        (make_page(60, 4), "news"),
        (make_text_with_repeated_prefix(70, 9), "news"),
    ]
    clean += [(make_page(n, 2 * n), "songs") for n in rng.choices(range(4, 12), k=60)]
    outliers = [
        make_page(8, 10),
        make_page(8, 16),
        make_page(8, 40),
        make_page(4, 10, n_words=20),
        make_text_with_repeated_prefix(1000, 160),
    ]
    rows = [
        (i, text, "en", source)
        for i, (text, source) in enumerate(
            clean + [(text, "news") for text in outliers]
        )
    ]
    result_df = with_quality_verdict(with_statistics(make_df(spark, DOCS_SCHEMA, rows)))
    assert collect_sorted_rows(result_df, "doc_id", "base_failed", "kept") == [
        (i, False, i < len(clean)) for i, *_ in rows
    ]


def test_falls_back_to_fixed_rules_with_too_few_documents(spark):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (1, random_text(random.Random(8), 50), "en", "a"),
            (2, "too short", "en", "a"),
        ],
    )
    result_df = with_quality_verdict(with_statistics(docs_df))
    assert collect_sorted_rows(result_df, "doc_id", "distance", "kept") == [
        (1, None, True),
        (2, None, False),
    ]
