"""Statistical randomness tests for short tokens, each evaluated against its detected encoding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

from sunledger.llm.distributions import SurvivalFunction, chi_squared_sf, normal_sf

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Order matters: a token's encoding is the first alphabet that contains all of its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
    "mixed": _BASE62 + "+/-_",
}

# Lookup tables by ASCII code: a character's index in each alphabet, and a bitmask of the alphabets containing it.
_SYMBOL_INDEXES = {
    alphabet: np.array([alphabet.find(chr(code)) for code in range(128)])
    for alphabet in ENCODINGS.values()
}
_ENCODING_BITMASKS = sum(
    (symbols >= 0) << bit for bit, symbols in enumerate(_SYMBOL_INDEXES.values())
).astype(np.int16)


class TokenBatch(NamedTuple):
    """A batch of tokens, stored as their concatenated ASCII codes and the length of each token."""

    characters: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: Sequence[str]) -> TokenBatch:
        return cls(
            np.frombuffer("".join(tokens).encode(), np.uint8),
            np.fromiter(map(len, tokens), np.int64),
        )

    def where(self, mask: np.ndarray) -> TokenBatch:
        return TokenBatch(
            self.characters[np.repeat(mask, self.lengths)], self.lengths[mask]
        )


def _character_class(character: str) -> int:
    return (
        0
        if not character.isalpha()
        else 1 + character.isupper() + 2 * (character.lower() in "aeiou")
    )


@cache
def _class_membership_matrix(alphabet: str) -> np.ndarray:
    """Return an indicator matrix with one row per character class and one column per symbol."""
    classes = [_character_class(character) for character in alphabet]
    return np.equal.outer(np.unique(classes), classes).astype(float)


def _symbol_uniformity_test(
    counts: np.ndarray, n: np.ndarray, survival_fn: SurvivalFunction
) -> np.ndarray:
    """Run Pearson's chi-squared test on symbol frequencies over the whole alphabet.

    Tokens are too short for the usual asymptotic distribution, so the statistic is compared with a chi-squared
    distribution shifted and scaled to match its exact first three moments at that token length.
    """
    k = counts.shape[1]
    statistic = k / n * np.vecdot(counts, counts) - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / n**2
    scale = third_moment / (4 * variance)
    dof = 8 * variance**3 / third_moment**2
    return chi_squared_sf((statistic - (k - 1)) / scale + dof, dof, survival_fn)


def _class_uniformity_test(
    counts: np.ndarray, n: np.ndarray, alphabet: str, survival_fn: SurvivalFunction
) -> np.ndarray:
    """Run Pearson's test on digits, vowels and consonants by case, which separates words from keys at shorter lengths."""
    membership = _class_membership_matrix(alphabet)
    expected = np.outer(membership.mean(axis=1), n)
    return chi_squared_sf(
        ((membership @ counts.T - expected) ** 2 / expected).sum(axis=0),
        len(membership) - 1,
        survival_fn,
    )


def _runs_test(
    is_high: np.ndarray,
    starts: np.ndarray,
    n: np.ndarray,
    survival_fn: SurvivalFunction,
) -> np.ndarray:
    """Run the Wald-Wolfowitz test on runs of symbols from the lower and upper halves of the alphabet."""
    is_run_start = np.append(True, is_high[1:] != is_high[:-1])
    is_run_start[starts] = True
    n_high = np.add.reduceat(is_high, starts)
    mean = 1 + 2 * n_high * (n - n_high) / n
    stddev = np.sqrt(np.maximum((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    return 2 * survival_fn(
        np.maximum(abs(np.add.reduceat(is_run_start, starts) - mean) - 0.5, 0) / stddev
    )


def _serial_correlation_test(
    symbols: np.ndarray,
    token_indices: np.ndarray,
    starts: np.ndarray,
    n: np.ndarray,
    survival_fn: SurvivalFunction,
) -> np.ndarray:
    """Test the lag-1 autocorrelation of symbols, which for random tokens is near -1/n with variance 1/n."""
    deviations = symbols - (np.add.reduceat(symbols, starts) / n).take(token_indices)
    products = np.append(0, deviations[1:] * deviations[:-1])
    products[starts] = 0
    correlation = np.bincount(token_indices, products) / np.maximum(
        np.bincount(token_indices, deviations**2), 1e-9
    )
    return 2 * survival_fn(abs(correlation + 1 / n) * np.sqrt(n))


def _combined_p_values(
    tokens: TokenBatch, alphabet: str, survival_fn: SurvivalFunction
) -> np.ndarray:
    characters, lengths = tokens
    k = len(alphabet)
    token_indices = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    symbols = _SYMBOL_INDEXES[alphabet].take(characters)
    counts = np.bincount(
        token_indices * k + symbols, np.ones(len(symbols)), len(lengths) * k
    ).reshape(-1, k)
    n = lengths.astype(float)
    p_values = [
        _symbol_uniformity_test(counts, n, survival_fn),
        _class_uniformity_test(counts, n, alphabet, survival_fn),
        _runs_test(symbols >= k / 2, starts, n, survival_fn),
        _serial_correlation_test(symbols, token_indices, starts, n, survival_fn),
    ]
    return chi_squared_sf(
        -2 * np.log(np.maximum(p_values, 1e-300)).sum(axis=0),
        2 * len(p_values),
        survival_fn,
    )


def run_randomness_tests(
    tokens: TokenBatch | Sequence[str], survival_fn: SurvivalFunction = normal_sf
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index in ``ENCODINGS`` and the p-value for uniform randomness in that encoding.

    The tests are combined with Fisher's method. Random tokens get p-values spread between 0 and 1, while words,
    counters and repeated patterns get very small ones. Tokens must have at least two characters, all from
    the ``mixed`` alphabet.
    """
    tokens = tokens if isinstance(tokens, TokenBatch) else TokenBatch.of(tokens)
    characters, lengths = tokens
    candidate_bits = np.bitwise_and.reduceat(
        _ENCODING_BITMASKS.take(characters), np.cumsum(lengths) - lengths
    ).astype(np.int64)
    encodings = np.log2(candidate_bits & -candidate_bits).astype(np.int64)
    p_values = np.zeros(len(lengths))
    for encoding, alphabet in enumerate(ENCODINGS.values()):
        if (mask := encodings == encoding).any():
            p_values[mask] = _combined_p_values(
                tokens.where(mask), alphabet, survival_fn
            )
    return encodings, p_values
