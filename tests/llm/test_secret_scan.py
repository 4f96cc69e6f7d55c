"""Test secret patterns on hand-written cases, and randomness checks on keys and words. All credentials are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import secret_scan
from sunledger.llm.distributions import normal_sf, approx_normal_sf
from sunledger.llm.randomness import ENCODINGS, TokenBatch, run_randomness_tests
from sunledger.llm.secret_scan import redact_secrets, with_evidence, with_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_df,
    random_text,
    random_words,
    make_documents_df,
    with_conflicting_columns,
)


def scan_texts(spark, texts: list[str | None]) -> list[list[tuple]]:
    scanned_df = with_secrets(with_evidence(make_documents_df(spark, texts))).orderBy(
        "doc_id"
    )
    return [list(map(tuple, row.secrets)) for row in scanned_df.collect()]


def test_patterns_match_leftmost_with_code_point_offsets(spark):
    expected = {
        '\U0001f600 API_Key\' :  "abc.ef"': [("assign", 15, 21)],
        "passwd=12345 apikey=123456": [("assign", 20, 26)],
        "secret=token=abcdefgh": [("assign", 7, 21)],
        "secret:token :abcdefgh": [],
        "token\t=abcdefgh to\u212aen=abcdefgh \u017fecret=abcdefgh": [],
        "AKIA" + "A" * 15 + " xAKIA" + "7" * 16: [("access", 21, 41)],
        "a" * 23 + " x" + "0" * 24 + "F": [("hex", 25, 49)],
        "token="
        + "f" * 24
        + " token=AKIA"
        + "B"
        * 16: [
            ("assign", 6, 30),
            ("hex", 6, 30),
            ("assign", 37, 57),
            ("access", 37, 57),
        ],
        "w " * 1_000_000 + "password=hunter22": [("assign", 2_000_009, 2_000_017)],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    assert scan_texts(spark, list(expected)) == list(expected.values())


@pytest.mark.parametrize("encoding", ["hex", "upper_hex", "base32", "base36", "base62"])
@pytest.mark.parametrize("length", [24, 200])
def test_random_tokens_have_correct_encoding_and_uniform_p_values(encoding, length):
    rng = random.Random(14)
    detected_encodings, p_values = run_randomness_tests(
        ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(2000)]
    )
    assert np.mean(detected_encodings == list(ENCODINGS).index(encoding)) > 0.99
    assert np.mean(p_values < 0.001) < 0.01 and 0.4 < np.mean(p_values < 0.5) < 0.6


def test_structured_tokens_fail_randomness_tests():
    rng = random.Random(15)
    alternating_token = "".join(
        rng.choice("01234567") + rng.choice("89abcdef") for _ in range(30)
    )
    tokens = [
        "0" * 32,
        "deadbeef" * 4,
        "0123456789abcdef" * 3,
        ENCODINGS["base62"],
        alternating_token,
        "internationalisation",
    ]
    assert run_randomness_tests(tokens)[1].max() < 0.001


def test_detects_keys_among_long_words_with_few_false_positives(spark):
    rng, texts, key_spans = random.Random(16), [], {}
    for i in range(600):
        text = f"{random_text(rng, 60)} {''.join(random_words(rng, 12))[: rng.randrange(20, 30)]} "
        if i % 6 == 0:
            alphabet = ENCODINGS[
                rng.choice(["upper_hex", "base32", "base36", "base62", "base64"])
            ]
            key = "".join(rng.choices(alphabet, k=rng.randrange(24, 64))) + "=" * (
                i % 4
            )
            key_spans[i] = [("random", len(text), len(text) + len(key))]
            text += key
        texts.append(text)
    detections = scan_texts(spark, texts)
    n_true_positives = sum(detections[i] == spans for i, spans in key_spans.items())
    assert n_true_positives >= 0.95 * len(key_spans) and n_true_positives >= 0.95 * sum(
        map(len, detections)
    )


def test_detects_short_keys_but_not_words_or_numbers_of_similar_length(spark):
    # The keys and card-like numbers are fake test data.
    rng, texts, key_spans = random.Random(19), [], []
    for i in range(420):
        length = 13 + i % 7
        alphabet = ENCODINGS[rng.choice(["hex", "base32", "base62"])]
        text = f"{random_text(rng, 30)} {''.join(random_words(rng, 12))[:length]} {rng.randrange(10**15, 10**16)} "
        key_spans.append(("random", len(text), len(text) + length))
        texts.append(
            f"{text}{''.join(rng.choices(alphabet, k=length))} {random_text(rng, 30)}"
        )
    detections = scan_texts(spark, texts)
    n_true_positives = sum(
        key_span in spans for key_span, spans in zip(key_spans, detections)
    )
    assert n_true_positives >= 0.9 * len(key_spans) and n_true_positives >= 0.95 * sum(
        map(len, detections)
    )


def test_ignores_short_capitalized_or_delimited_identifiers(spark):
    rng, texts = random.Random(20), []
    for i in range(300):
        words = random_words(rng, 12)
        identifiers = (
            "".join(words).upper(),
            "".join(map(str.title, words)),
            "-".join(words),
            "_".join(words).upper(),
        )
        texts.append(
            " ".join(
                [
                    random_text(rng, 200),
                    *(identifier[: 13 + i % 7] for identifier in identifiers),
                ]
            )
        )
    assert not any(scan_texts(spark, texts))


def test_overlapping_secrets_are_redacted_once(spark):
    rows = [
        (1, "é token=x" + "a" * 30 + "; secret: hunter22!"),
        (None, None),
        (2, "plain"),
        (2, "plain"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "secrets", "evidence"
    )
    redacted_rows = assert_conflicting_columns_preserved(
        redact_secrets(docs_df), docs_df
    )
    assert [row.text for row in redacted_rows] == [
        "é token=[SECRET]; secret: [SECRET]!",
        None,
        "plain",
        "plain",
    ]


def random_tokens(rng: random.Random, n_tokens: int, min_length: int) -> list[str]:
    alphabets = [
        *ENCODINGS.values(),
        "0123456789-",
        "abcdefghij_",
        "ABCdefgh-",
        "aeioutnsr",
        "a",
    ]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(min_length, 30)))
        for _ in range(n_tokens)
    ]


def reference_token_grades(tokens: list[str]) -> dict[int, tuple[int, int]]:
    """Return (stratum, grade) for each token that passes the randomness tests, keyed by token index."""
    grades = {}
    for i, (token, encoding, p_value) in enumerate(
        zip(tokens, *run_randomness_tests(tokens))
    ):
        if p_value >= 0.001:
            length_bucket = min(3 + math.floor(3 * math.log2(len(token) / 20)), 14)
            grades[i] = (
                15 * encoding + length_bucket,
                int(20 * math.log10(p_value / 0.001)),
            )
    return grades


def reference_evidence(text: str) -> tuple[list[tuple], list[tuple]]:
    """Compute a text's graded tokens and decoy counts using plain string operations."""
    decoy_pool, tokens, decoys = "", [], []
    for match in re.finditer("([A-Za-z0-9+/_-]+)={0,2}", text):
        short_word = match[1] if len(match[1]) < 20 else ""
        if not short_word or (
            len(short_word) >= 10 and re.search("[A-Za-z]", short_word)
        ):
            tokens.append((match, len(decoy_pool), short_word))
        decoy_pool += short_word
    for match, offset, short_word in tokens:
        other_words = decoy_pool[:offset] + decoy_pool[offset + len(short_word) :]
        n_starts = len(other_words) - len(match[1]) + 1
        for draw in range(20 if n_starts > 0 else 0):
            decoy = other_words[(match.start() + draw * n_starts // 20) % n_starts :][
                : len(match[1])
            ]
            if short_word and not re.search("[0-9]", short_word):
                char_pairs = zip(short_word, decoy)
                decoy = "".join(
                    b.lower() if a.islower() else b.upper() if a.isupper() else a
                    for a, b in char_pairs
                )
            decoys.append(decoy)
    token_grades = reference_token_grades([match[1] for match, _, _ in tokens])
    decoy_counts = sorted(
        (*stratum_grade, n)
        for stratum_grade, n in Counter(reference_token_grades(decoys).values()).items()
    )
    return [
        (*stratum_grade, *tokens[i][0].span())
        for i, stratum_grade in token_grades.items()
    ], decoy_counts


@pytest.mark.parametrize("n_texts", [0, 200])
def test_evidence_matches_reference(n_texts):
    # The keys and invalid UTF-8 sequences are synthetic test data.
    rng = random.Random(21)
    separators = [
        b"",
        b" ",
        b"=",
        b"===",
        b"\n",
        b"\x00",
        "é\U0001f600".encode(),
        b"\xff",
        b"\xe2\x82",
    ]
    texts = [
        b"".join(
            token.encode() + rng.choice(separators)
            for token in random_tokens(rng, rng.choice([1, 2, 3, 20]), 1)
        )
        for _ in range(n_texts)
    ]
    texts = [None, b"", *texts, None, b"2020-04-30 1234567890123456", *texts[:5]]
    evidence = secret_scan._collect_evidence(
        pa.array(texts, pa.binary()).view(pa.string())
    ).to_pylist()
    actual = [
        tuple(
            [tuple(entry.values()) for entry in row[name]]
            for name in ("tokens", "decoys")
        )
        for row in evidence
    ]
    assert actual == [
        reference_evidence((text or b"").decode(errors="replace")) for text in texts
    ]


def test_approx_normal_sf_is_accurate_to_six_digits():
    z = np.linspace(-40, 37, 100_001)
    assert abs(approx_normal_sf(z) / normal_sf(z) - 1).max() < 5e-7


def test_grades_match_reference_with_few_exact_tail_evaluations(monkeypatch):
    tokens = random_tokens(random.Random(22), 20_000, 10)
    expected = [
        [i, *stratum_grade]
        for i, stratum_grade in reference_token_grades(tokens).items()
    ]
    approx_normal_sf(0.0)
    monkeypatch.setattr(math, "erfc", erfc_spy := Mock(wraps=math.erfc))
    assert secret_scan._grade_tokens(TokenBatch.of(tokens)).T.tolist() == expected
    assert erfc_spy.call_count < len(tokens) / 100


def test_token_at_threshold_uses_exact_p_value(monkeypatch):
    # The key is fake test data.
    batch = TokenBatch.of(["q7Zx2LmP9vRt4KbW8nYc3HdJ"])
    (p_value,) = run_randomness_tests(batch)[1]
    for threshold, n_passed in ((p_value, 1), (np.nextafter(p_value, 1), 0)):
        monkeypatch.setattr(secret_scan, "MIN_P_VALUE", threshold)
        assert secret_scan._grade_tokens(batch).shape[1] == n_passed
