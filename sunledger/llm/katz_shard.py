"""Katz backoff (Katz, 1987) computations within a single model shard.

N-grams are stored as arrays with one row per position: first the *pivot* (the last word of the history),
then the predicted word, then the remaining history, most recent first. Backing off drops the last row and
never changes the pivot, so the shard that holds a pivot can evaluate the whole recursion locally.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from sunledger.llm.words import mix64

log = logging.getLogger(__name__)

PIVOT, WORD, OLDER = 0, 1, 2


def _fit_power_law_slope(frequencies: Mapping[int, int]) -> float:
    """Fit the Simple Good-Turing (Gale and Sampson, 1995) power-law exponent. Requires at least two counts.

    Each frequency is first averaged over the gap between its neighbours, since high counts are sparse.
    """
    counts, n = np.array(sorted(frequencies.items()), float).T
    padded_counts = np.concatenate([[0], counts, [2 * counts[-1] - counts[-2]]])
    return np.polyfit(
        np.log(counts), np.log(2 * n / (padded_counts[2:] - padded_counts[:-2])), 1
    )[0]


def _compute_katz_discounts(n: np.ndarray, ratios: np.ndarray) -> list[float] | None:
    """Rescale the Good-Turing ``ratios`` r*/r to reserve the singleton mass. Return None if the result is invalid."""
    reserved_mass = (np.arange(1, len(n) + 1) * n) @ (1 - ratios)
    if not n[0] or reserved_mass <= 0:
        return None
    discounts = 1 - n[0] * (1 - ratios) / reserved_mass
    return (
        [1.0, *discounts.tolist(), 1.0]
        if all(0 < discount <= 1 for discount in discounts)
        else None
    )


def good_turing_discounts(
    frequencies: Mapping[int, int], max_count: int
) -> list[float]:
    """Compute discount factors from a histogram of n-gram counts. Index r is the fraction of count r retained.

    The last factor is 1 and applies to all higher counts, including the highest observed. Frequencies too
    irregular to give factors between 0 and 1 are smoothed. If that also fails, fewer counts are
    discounted or, as a last resort, singleton counts are halved. Both fallbacks log a warning.
    """
    observed = {count: n for count, n in frequencies.items() if n}
    max_cutoff = min(max_count, max(observed, default=0) - 1)
    for k in range(max_cutoff, 1, -1):
        r, n = np.arange(1, k + 1), np.array(
            [observed.get(count, 0) for count in range(1, k + 2)], float
        )
        discounts = (
            _compute_katz_discounts(n[:-1], (r + 1) * n[1:] / (r * n[:-1]))
            if n.all()
            else None
        )
        if discounts := discounts or _compute_katz_discounts(
            n[:-1], (1 + 1 / r) ** (_fit_power_law_slope(observed) + 1)
        ):
            if k < max_cutoff:
                log.warning(
                    "Good-Turing holds only for counts up to %d, not %d, even when smoothed",
                    k,
                    max_cutoff,
                )
            return discounts
    log.warning(
        "Good-Turing does not hold for these counts, even when smoothed; a count of 1 is halved instead"
    )
    return [1.0, 0.5, 1.0]


def apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    return counts * np.take(discounts, counts, mode="clip")


def _hash_keys(rows: Sequence[np.ndarray]) -> np.ndarray:
    keys = rows[0].astype(np.uint64)
    for row in rows[1:]:
        keys = mix64(keys + np.uint64(1)) + row.astype(np.uint64)
    return keys


def _hash_history_keys(ngrams: np.ndarray) -> np.ndarray:
    return _hash_keys([ngrams[PIVOT], *ngrams[OLDER:]])


class NgramTable:
    """Lookup table for a shard's n-grams of one length and their discounted probabilities."""

    def __init__(self, entries: np.ndarray, discounts: Sequence[float]) -> None:
        ngrams, counts = entries[:-1], entries[-1]
        self.history_of, histories = pd.factorize(_hash_history_keys(ngrams))
        self._grams = pd.Index(_hash_keys(ngrams))
        self._histories = pd.Index(histories)
        discounted_counts = apply_discounts(counts, discounts)
        self.totals, reserved_mass = self.per_history(counts), self.per_history(
            counts - discounted_counts
        )
        # A history with only large counts reserves no mass, so add a pseudocount of 1 for unseen successors.
        pseudocount = reserved_mass <= 0
        self.probabilities = (
            discounted_counts / (self.totals + pseudocount)[self.history_of]
        )
        self.leftovers = (reserved_mass + pseudocount) / (self.totals + pseudocount)

    def per_history(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.history_of, values).astype(float)

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram, or -1 if not found."""
        return self._grams.get_indexer(_hash_keys(ngrams))

    def find_history(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram's history, or -1 if not found."""
        return self._histories.get_indexer(_hash_history_keys(ngrams))

    def backoff_weights(self, seen_mass: np.ndarray) -> np.ndarray:
        """Compute the backoff weights that make each history's probabilities sum to one.

        ``seen_mass`` is the total probability that the lower-order model assigns to each history's observed successors.
        """
        return self.leftovers / (1 - seen_mass)


def log_probabilities(
    ngrams: np.ndarray,
    tables: Mapping[int, NgramTable],
    weights: Mapping[int, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Score each n-gram: its discounted probability if seen, else backoff weight times lower-order probability.

    Returns log10 scores and a mask of the n-grams that backed off to the unigram, whose log probability the caller adds.
    """
    length = len(ngrams)
    if length == 1:
        return np.zeros(ngrams.shape[1]), np.ones(ngrams.shape[1], bool)
    table = tables[length]
    indices = table.find(ngrams)
    is_unseen = indices < 0
    scores = np.empty(len(indices))
    needs_unigram = np.zeros(len(indices), bool)
    scores[~is_unseen] = np.log10(table.probabilities[indices[~is_unseen]])
    unseen_ngrams = ngrams[:, is_unseen]
    lower_order_scores, needs_unigram[is_unseen] = log_probabilities(
        unseen_ngrams[:-1], tables, weights
    )
    # An unseen history has index -1, which selects the appended weight of 1.
    scores[is_unseen] = (
        np.log10(np.append(weights[length], 1)[table.find_history(unseen_ngrams)])
        + lower_order_scores
    )
    return scores, needs_unigram
