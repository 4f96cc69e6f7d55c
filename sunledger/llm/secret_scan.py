"""Secret detection using known credential patterns and statistical randomness tests.

Every long token goes through a suite of randomness tests. Short words pass by chance far more often
than long ones, so each stratum (encoding and length class) gets its own threshold. Thresholds are
calibrated on decoys: samples of the same document's ordinary words, with the token's length, that go
through the same tests. The fraction of decoys that look at least as random is the token's p-value under
the null hypothesis of ordinary text. The Benjamini-Hochberg procedure, applied over all tokens in the
corpus, controls the false discovery rate (FDR).
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import (
    nested_literal,
    double,
    exprs,
    string_literal,
    over,
    string_array,
)
from sunledger.llm import packets
from sunledger.llm.distributions import approx_normal_sf
from sunledger.llm.randomness import ENCODINGS, TokenBatch, run_randomness_tests
from sunledger.llm.rows import unwrap_columns, wrap_columns
from sunledger.llm.words import TokenizedTexts, make_text_udf, ragged

# Secret kind -> (regex whose last capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "random")

# Below this length, so many decoys pass the randomness tests that real keys are indistinguishable.
MIN_TOKEN = 10
# Tokens shorter than this may be ordinary words, so they are also used to build decoys for other tokens.
LONG_TOKEN = 20
DECOYS = 20
# Tokens with a p-value below this are treated as non-random, regardless of the decoys.
MIN_P_VALUE = 0.001
# Log-scale binning: p-value bins (grades) per factor of ten, and length classes per factor of two.
GRADES_PER_DECADE = 20
CLASSES_PER_OCTAVE = 3
SHORT_CLASSES = math.ceil(CLASSES_PER_OCTAVE * math.log2(LONG_TOKEN / MIN_TOKEN))
LENGTH_CLASSES = SHORT_CLASSES + 12

_TOKEN = f"[A-Za-z0-9+/_-]{{{MIN_TOKEN},}}"
# Approximate tail probabilities shift a grade by less than a third of this margin.
_GRADE_MARGIN = 1e-4
# Maximum number of trailing "=" padding characters included in a token's span.
_MAX_PADDING = 2
# Byte translation table that maps every non-token character to a space, the word separator.
_IN_TOKENS = bytes(
    code if chr(code) in ENCODINGS["mixed"] else ord(" ") for code in range(256)
)
_GRADED = {"stratum": pa.int32(), "grade": pa.int32()}
_RANGE = {"start": pa.int64(), "end": pa.int64()}
_EVIDENCE = pa.struct(
    {
        "matches": pa.list_(
            pa.struct({"kind": pa.string(), "match_start": pa.int64()} | _RANGE)
        ),
        "tokens": pa.list_(pa.struct(_GRADED | _RANGE)),
        "decoys": pa.list_(pa.struct(_GRADED | {"n_decoys": pa.int64()})),
    }
)


def _find_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (index, text) for each text containing ``pattern``, using Arrow's linear-time regex engine."""
    for idx in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield idx, texts[idx].as_buffer().to_pybytes().decode(errors="replace")


def _p_values_to_grades(p_values: np.ndarray) -> np.ndarray:
    return GRADES_PER_DECADE * np.log10(p_values / MIN_P_VALUE)


def _grade_tokens(tokens: TokenBatch) -> np.ndarray:
    """Return three rows for the tokens that pass the tests: index, stratum (encoding and length) and grade.

    Grades are truncated to integers, so exact tail probabilities are only needed near a grade boundary.
    """
    encodings, p_values = run_randomness_tests(tokens, approx_normal_sf)
    approx_grades = _p_values_to_grades(p_values)
    if (
        near_boundary := abs(approx_grades - approx_grades.round()) < _GRADE_MARGIN
    ).any():
        _, p_values[near_boundary] = run_randomness_tests(tokens.where(near_boundary))
    idx = np.flatnonzero(p_values >= MIN_P_VALUE)
    class_offsets = np.floor(
        CLASSES_PER_OCTAVE * np.log2(tokens.lengths[idx] / LONG_TOKEN)
    )
    length_classes = np.minimum(SHORT_CLASSES + class_offsets, LENGTH_CLASSES - 1)
    return np.vstack(
        [
            idx,
            encodings[idx] * LENGTH_CLASSES + length_classes,
            _p_values_to_grades(p_values[idx]),
        ]
    ).astype(np.int64)


def _extract_words(texts: pa.Array) -> TokenizedTexts:
    """Split the texts that contain a token into runs of token characters, with offsets in code points."""
    ascii_texts = [b""] * len(texts)
    for idx, text in _find_matching_texts(texts, _TOKEN):
        ascii_texts[idx] = text.encode("ascii", "replace")
    return TokenizedTexts(pa.array(ascii_texts, pa.binary()), _IN_TOKENS)


def _select_tokens(words: TokenizedTexts, indices: np.ndarray) -> TokenBatch:
    """Return the words at ``indices`` as a token batch."""
    lengths = words.ends[indices] - words.starts[indices]
    token_idx, char_offsets = ragged(lengths)
    return TokenBatch(
        np.frombuffer(words.data, np.uint8)[
            words.starts[indices][token_idx] + char_offsets
        ],
        lengths,
    )


def _is_short_without_char_class(
    tokens: TokenBatch, char_predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a mask of the short tokens in which no character satisfies ``char_predicate``."""
    characters, lengths = tokens
    has_match = np.logical_or.reduceat(
        char_predicate(characters.view("S1")), np.cumsum(lengths) - lengths
    )
    return (lengths < LONG_TOKEN) & ~has_match


def _concat_non_token_words(words: TokenizedTexts) -> tuple[bytes, np.ndarray]:
    """Concatenate all words except long tokens. Word i spans ``bounds[i]:bounds[i + 1]`` in the result."""
    lengths = words.ends - words.starts
    is_long = lengths >= LONG_TOKEN
    gaps = map(
        slice,
        [0, *words.ends[is_long].tolist()],
        [*words.starts[is_long].tolist(), None],
    )
    bounds = np.cumsum(np.append(0, np.where(is_long, 0, lengths)), dtype=np.int32)
    return b"".join(words.data[gap] for gap in gaps).translate(None, b" "), bounds


def _sample_decoys(
    words: TokenizedTexts, found: np.ndarray, texts: np.ndarray
) -> Iterator[tuple[np.ndarray, TokenBatch]]:
    """Yield (text indices, decoys) per draw, for the word indices ``found`` and their text indices ``texts``.

    A decoy is a substring of its text's ordinary words that has the token's length and skips the token itself.
    Decoys for short words or identifiers copy their case and separators, so both fall in the same stratum.
    """
    background, bounds = _concat_non_token_words(words)
    text_bounds = bounds[words.first]
    skip_lengths = bounds[found + 1] - bounds[found]
    n_starts = (
        np.diff(text_bounds)[texts]
        - skip_lengths
        - (words.ends[found] - words.starts[found])
        + 1
    )
    found, texts, skip_lengths, n_starts = np.vstack(
        [found, texts, skip_lengths, n_starts]
    )[:, n_starts > 0]
    chars, lengths = _select_tokens(words, found)
    token_idx, char_offsets = ragged(lengths)
    in_identifier = _is_short_without_char_class(
        TokenBatch(chars, lengths), np.strings.isdigit
    )[token_idx]
    case_codes = in_identifier * (
        np.strings.islower(chars.view("S1")) + 2 * np.strings.isupper(chars.view("S1"))
    )
    case_variants = np.frombuffer(
        background + background.lower() + background.upper(), np.uint8
    )
    is_separator = in_identifier & (case_codes == 0)
    offsets = words.starts[found] - words.bounds[texts]
    token_starts = bounds[found][token_idx]
    char_skips = skip_lengths.astype(np.int8)[token_idx]
    for draw in range(DECOYS):
        idx = (
            text_bounds[texts] + (offsets + draw * n_starts // DECOYS) % n_starts
        ).take(token_idx) + char_offsets
        idx += (idx >= token_starts) * char_skips + case_codes * len(background)
        yield texts, TokenBatch(
            np.where(is_separator, chars, case_variants.take(idx)), lengths
        )


def _group_evidence_by_text(
    field: str, n_texts: int, texts: np.ndarray, *columns: np.ndarray
) -> pa.Array:
    """Build one evidence list per text from ``columns``, which must be sorted by the text indices ``texts``."""
    entry_type = _EVIDENCE[field].type.value_type
    entries = pa.StructArray.from_arrays(
        columns, [column.name for column in entry_type]
    ).cast(entry_type)
    return pa.ListArray.from_arrays(
        np.searchsorted(texts, np.arange(n_texts + 1)), entries
    )


def _collect_evidence(texts: pa.Array) -> pa.Array:
    matches = [[] for _ in range(len(texts))]
    for kind, (pattern, min_len) in PATTERNS.items():
        for idx, text in _find_matching_texts(texts, pattern):
            spans = (
                (match.start(), *match.span(match.re.groups))
                for match in re.finditer(pattern, text, re.ASCII)
            )
            matches[idx] += [
                (kind, match_start, start, end)
                for match_start, start, end in spans
                if end - start >= min_len
            ]

    words = _extract_words(texts)
    candidates = np.flatnonzero(words.ends - words.starts >= MIN_TOKEN)
    # Drop short dates and numbers: they look like hex keys, and word-based decoys cannot account for that.
    candidates = candidates[
        ~_is_short_without_char_class(
            _select_tokens(words, candidates), np.strings.isalpha
        )
    ]
    text_idx = np.searchsorted(words.first, candidates, "right") - 1

    passed, *grade_cols = _grade_tokens(_select_tokens(words, candidates))
    starts = words.starts[candidates[passed]]
    ends = words.ends[candidates[passed]]
    text_starts = words.bounds[text_idx[passed]]
    for _ in range(_MAX_PADDING):
        ends += np.frombuffer(words.raw, np.uint8)[ends] == ord("=")
    token_lists = _group_evidence_by_text(
        "tokens",
        len(texts),
        text_idx[passed],
        *grade_cols,
        starts - text_starts,
        ends - text_starts,
    )

    draws = []
    for decoy_text_idx, decoys in _sample_decoys(words, candidates, text_idx):
        passed, *grade_cols = _grade_tokens(decoys)
        draws.append(
            np.vstack(
                [decoy_text_idx[passed], *grade_cols, np.ones_like(passed)],
                dtype=np.int32,
            )
        )
    decoy_lists = _group_evidence_by_text(
        "decoys", len(texts), *packets.sum_by_key(np.hstack(draws), 3)
    )
    match_lists = pa.array(matches, _EVIDENCE["matches"].type)
    return pa.StructArray.from_arrays(
        [match_lists, token_lists, decoy_lists], fields=list(_EVIDENCE)
    )


def with_evidence(docs_df: DataFrame) -> DataFrame:
    """Add ``evidence``: the pattern matches and random-looking tokens and decoys of each full ``text``."""
    evidence = make_text_udf(_collect_evidence, _EVIDENCE)(F.col("text").cast("string"))
    return unwrap_columns(wrap_columns(docs_df, evidence=evidence), "evidence")


def _compute_fdr_thresholds(evidence_df: DataFrame, max_fdr: float) -> list[int | None]:
    """Return, per stratum, the lowest grade threshold whose estimated FDR is at most ``max_fdr``."""
    tokens_sql = "transform(evidence.tokens, t -> struct(t.stratum, t.grade, 1L AS n_tokens, 0L AS n_decoys))"
    decoys_sql = "transform(evidence.decoys, d -> struct(d.stratum, d.grade, 0L AS n_tokens, d.n_decoys))"
    graded_df = evidence_df.selectExpr(
        f"inline({tokens_sql} || {decoys_sql}) AS (stratum, grade, n_tokens, n_decoys)"
    )
    sums = exprs("sum(n_tokens) AS n_tokens", "sum(n_decoys) AS n_decoys")
    window = over(["stratum"], "grade DESC")
    # Add one to the decoy count to keep the estimate conservative.
    false_positives = f"(sum(n_decoys) {window} + 1) / {DECOYS}"
    within_fdr = (
        f"{false_positives} <= {double(max_fdr)} * sum(n_tokens) {window} AS holds"
    )
    grades_df = (
        graded_df.groupBy("stratum", "grade")
        .agg(*sums)
        .selectExpr("stratum", "grade", within_fdr)
    )
    min_grades = dict(
        grades_df.where("holds").groupBy("stratum").min("grade").collect()
    )
    return [
        min_grades.get(stratum) for stratum in range(len(ENCODINGS) * LENGTH_CLASSES)
    ]


def with_secrets(
    evidence_df: DataFrame, max_fdr: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column to the output of :func:`with_evidence`, which is read twice.

    Secrets are (kind, start, end) spans in code points, end exclusive, sorted by start and then in
    ``KINDS`` order. All leftmost, non-overlapping matches of each of the ``PATTERNS`` are reported. An
    assignment's span covers its value or, with ``whole_matches``, runs from the keyword to the value's end.
    A token that reaches its stratum's threshold is reported as ``random`` unless a match covers it.
    At most about ``max_fdr`` of those tokens are false positives.
    Tokens have at least ``MIN_TOKEN`` characters, and must contain a letter if shorter than ``LONG_TOKEN``.

    Null and empty texts have no secrets, and long texts are scanned in full. Duplicate rows get the same
    spans and each counts towards the thresholds. Empty input gives empty output, and an existing
    ``secrets`` column is replaced.
    """
    thresholds = nested_literal(
        _compute_fdr_thresholds(evidence_df, max_fdr), "array<int>"
    )
    is_covered = "exists(evidence.matches, m -> m.start <= t.start AND t.end <= m.end)"
    random_tokens = f"filter(evidence.tokens, t -> t.grade >= {thresholds}[t.stratum] AND NOT {is_covered})"
    start = "m.match_start" if whole_matches else "m.start"
    matches = f"transform(evidence.matches, m -> struct(m.kind AS kind, {start} AS start, m.end AS end))"
    spans = f"{matches} || transform({random_tokens}, t -> struct('random' AS kind, t.start AS start, t.end AS end))"
    keyed_spans = f"transform({spans}, s -> struct(s.start, array_position({string_array(KINDS)}, s.kind), s AS span))"
    return unwrap_columns(
        wrap_columns(evidence_df, secrets=f"sort_array({keyed_spans}).span"), "secrets"
    )


def redact_secrets(
    docs_df: DataFrame, mask: str = "[SECRET]", **options: float
) -> DataFrame:
    """Return all rows with the secrets in ``text`` replaced by ``mask``, merging overlapping spans."""
    scanned_df = with_secrets(
        with_evidence(wrap_columns(docs_df, text="text")), **options
    )
    prefix_and_mask = f"substr(text, state.done + 1, span.start - state.done) || {string_literal(mask)}"
    redacted_sql = f"""aggregate(
        secrets,
        struct('' AS kept, 0L AS done),
        (state, span) -> struct(
            state.kept || IF(span.start < state.done, '', {prefix_and_mask}) AS kept,
            greatest(state.done, span.end) AS done),
        state -> state.kept || substr(text, state.done + 1))"""
    return unwrap_columns(
        scanned_df.withColumn(
            "row", F.col("row").withField("text", F.expr(redacted_sql))
        )
    )
