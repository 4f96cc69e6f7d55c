"""Quality filtering: detect documents whose statistics are outliers for their language and source.

Two fixed rules reject very short and very repetitive texts. Every other document gets a feature vector of
transformed ratios and is scored by its Mahalanobis distance from a robust estimate for its group.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import double, comma_join
from sunledger.llm.distributions import chi_squared_isf
from sunledger.llm.robust_covariance import fit_mcd, squared_mahalanobis_sql
from sunledger.llm.rows import unwrap_columns, wrap_columns
from sunledger.llm.words import (
    CASE_SENSITIVE,
    TokenizedTexts,
    mix64,
    make_text_udf,
    span_hashes,
    window_hashes,
)
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import materialize, stage_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
# Word count at which a text's ratios have twice the variance of those of a very long text.
NOISE_REFERENCE_WORDS = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_punctuation",
)

# Maps each feature expression to its noise floor, the deviation below which differences are insignificant.
# The arcsine square root transform stabilizes the variance of a proportion: over n units, its standard
# deviation is 1 / (2 sqrt(n)). A text has few lines or window pairs, so repetition only counts beyond two
# standard deviations: one duplicate line in three is not significant, but ten in thirty are.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "ln(n_distinct_words) / ln(n_words)": 0.02,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_punctuation / word_chars))": 0.04,
    "greatest(asin(sqrt(n_dup_lines / n_lines)) - sqrt(1 / n_lines), 0)": 0.04,
    f"greatest(asin(sqrt(n_repeat_words / n_words)) - sqrt({2 * REPEAT_WINDOW} / n_words), 0)": 0.04,
}

_GROUP_LEVELS = ("source_group", "language_group", "corpus_group")


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    def count_per_document(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))

    def count_characters(characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        return count_per_document(
            np.frombuffer(words.raw.translate(lookup_table), bool)
        )

    is_continuation_byte = (np.frombuffer(words.raw, np.uint8) & 0xC0) == 0x80
    return {
        "word_chars": np.diff(words.bounds)
        - count_per_document(is_continuation_byte | ~words.in_word),
        "n_symbols": count_characters(SYMBOLS),
        "n_capitals": count_characters(string.ascii_uppercase),
        "n_punctuation": count_characters(string.punctuation),
    }


def _repetition_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    def count_per_document(doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, minlength=len(words.counts))

    def is_duplicate(
        hashes: np.ndarray, doc_indices: np.ndarray, keep: str | bool
    ) -> np.ndarray:
        return (
            pd.Series(hashes + mix64(doc_indices.astype(np.uint64)))
            .duplicated(keep)
            .to_numpy()
        )

    line_ends = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n"))
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, line_ends), prepend=0) > 0
    line_doc_indices = (
        np.searchsorted(words.bounds, line_starts[has_word], side="right") - 1
    )
    line_hashes = span_hashes(words.raw, line_starts[has_word], line_ends[has_word])

    hashes = words.hashes()
    doc_indices = words.owners()
    window_starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    window_starts = window_starts[
        is_duplicate(
            window_hashes(hashes, REPEAT_WINDOW)[window_starts],
            doc_indices[window_starts],
            keep=False,
        )
    ]
    in_repeat = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[window_starts + offset] = True
    return {
        "n_lines": count_per_document(line_doc_indices),
        "n_dup_lines": count_per_document(
            line_doc_indices[is_duplicate(line_hashes, line_doc_indices, keep="first")]
        ),
        "n_repeat_words": count_per_document(doc_indices[in_repeat]),
        "n_distinct_words": count_per_document(
            doc_indices[~is_duplicate(hashes, doc_indices, keep="first")]
        ),
    }


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, CASE_SENSITIVE)
    counts = (
        {"n_words": words.counts} | _character_counts(words) | _repetition_counts(words)
    )
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full ``text``, and ``base_failed``. Requires no shuffle.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words inside any eight-word window that occurs more than once.
    Null or empty text gets zero counts and fails. Existing columns with these names are replaced.
    """
    stats_udf = make_text_udf(
        _compute_text_statistics, pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64()))
    )
    stats = wrap_columns(docs, counts=stats_udf(F.col("text").cast("string"))).select(
        "row", "counts.*"
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return unwrap_columns(
        stats.withColumn("base_failed", base_failed), *COUNT_COLUMNS, "base_failed"
    )


def _fit_group_profiles(
    features: DataFrame, support: float, min_group: int
) -> DataFrame:
    """Fit an MCD estimate per (language, source), falling back to the language and then the corpus estimate."""
    vectors = materialize(
        features.where("vector IS NOT NULL").select(*_GROUP_LEVELS, "vector")
    )
    group_vectors = vectors.selectExpr(
        f"explode(array({comma_join(_GROUP_LEVELS)})) AS group", "vector"
    ).distinct()
    fitted = stage_table(
        fit_mcd(group_vectors, list(FEATURES.values()), support, min_group)
    )
    groups = vectors.select(*_GROUP_LEVELS).distinct()
    for level in _GROUP_LEVELS:
        estimates = fitted.rows.selectExpr(
            f"group AS {level}", f"struct(centre, precision) AS of_{level}"
        )
        groups = skew_aware_join(
            groups, fitted._replace(rows=estimates), [level], "left", ["source_group"]
        )
    profile_expr = (
        f"coalesce({comma_join(f'of_{level}' for level in _GROUP_LEVELS)}) AS profile"
    )
    return groups.selectExpr("source_group", profile_expr).select(
        "source_group", "profile.*"
    )


def with_quality_verdict(
    stats: DataFrame, support: float = 0.6, tail: float = 1e-6, min_group: int = 50
) -> DataFrame:
    """Add ``distance`` and ``kept`` to the output of :func:`with_statistics`. The input is scanned twice.

    For each (``lang``, ``source``) group, a minimum covariance determinant (MCD) estimate with support fraction
    ``support`` is fitted on all documents that pass the fixed rules. Feature vectors are deduplicated first, so
    duplicates cannot dominate the fit. A document is rejected if the tail probability of its distance is below
    ``tail``. Distances of short texts are scaled down to account for their higher variance.

    A null language or source forms its own group. A group with fewer than ``min_group`` vectors falls back to
    the language estimate, then the corpus estimate. If neither exists, the distance is null and only the fixed
    rules apply. It is also null for documents that fail those rules. Identical rows get identical verdicts,
    a distance exactly at the threshold is kept, and empty input gives empty output.
    """
    features = wrap_columns(
        stats,
        source_group="to_json(array(string(lang), string(source)))",
        language_group="to_json(array(string(lang)))",
        corpus_group="'[]'",
        vector=f"IF(base_failed, NULL, array({comma_join(FEATURES)}))",
        steadiness=f"n_words / (n_words + {NOISE_REFERENCE_WORDS})",
    )
    joined = skew_aware_join(
        features,
        _fit_group_profiles(features, support, min_group),
        ["source_group"],
        "left",
        ["steadiness"],
    )
    squared_distance = squared_mahalanobis_sql(
        "vector", "centre", "precision", len(FEATURES)
    )
    max_distance = double(chi_squared_isf(tail, len(FEATURES)) ** 0.5)
    scored = joined.withColumn(
        "distance", F.expr(f"sqrt(abs(steadiness * {squared_distance}))")
    )
    is_kept = F.expr(
        f"vector IS NOT NULL AND coalesce(distance <= {max_distance}, true)"
    )
    return unwrap_columns(scored.withColumn("kept", is_kept), "distance", "kept")


def drop_outliers(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`with_quality_verdict`, with all columns unchanged."""
    stats = with_statistics(
        wrap_columns(docs, text="text", lang="lang", source="source")
    )
    return unwrap_columns(with_quality_verdict(stats, **options).where("kept"))
