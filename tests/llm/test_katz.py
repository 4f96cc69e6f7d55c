"""Test the sharded Katz backoff model against an in-memory reference implementation."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from sunledger.llm import exchange, katz_scoring
from sunledger.llm.katz import load_model, train_katz
from sunledger.llm.katz_scoring import score_texts
from sunledger.llm.katz_shard import good_turing_discounts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    lower,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)

BEGIN, END, UNKNOWN = " begin", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.successors = defaultdict(Counter)
        for history, word in itertools.chain.from_iterable(map(self.events, texts)):
            for start in range(order):
                self.successors[history[start:]][word] += 1
        self.shares = {}
        for length in range(order):
            counts = (
                c
                for history, word_counts in self.successors.items()
                if len(history) == length
                for c in word_counts.values()
            )
            self.shares[length] = good_turing_discounts(Counter(counts), 5)
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [BEGIN] * (self.order - 1) + split_words(lower(text)) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def seen(self, history: tuple) -> dict[str, float]:
        counts = self.successors.get(history, Counter())
        discounts = self.shares[len(history)]
        discounted = {
            word: count * discounts[min(count, len(discounts) - 1)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def weight(self, history: tuple) -> float:
        seen_probs = self.seen(history)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(self.probability(history[1:], word) for word in seen_probs)
        )

    def probability(self, history: tuple, word: str) -> float:
        if word in self.seen(history):
            return self.seen(history)[word]
        if not history:
            return 1 - sum(self.seen(()).values())
        return self.weight(history) * self.probability(history[1:], word)

    def row(self, text: str | None) -> tuple:
        unigrams = self.successors[()]
        ngrams = self.events(text)
        counts = [unigrams[word] for _, word in ngrams]
        total = unigrams.total() + 0.1 * (len(unigrams) + 1)
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.1) / total) for count in counts),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def generate_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate text with heavily skewed word frequencies, where each word has one likely successor."""
    words = [0]
    for _ in range(n_words):
        words.append(
            words[-1] * 7 % 50 + 1
            if rng.random() < 0.5
            else int(rng.paretovariate(0.4))
        )
    return " ".join(f"{rng.choice('wW')}{word}" for word in words[1:])


RNG = random.Random(1)
TRAINING_TEXTS = [generate_markov_text(RNG, RNG.randrange(120)) for _ in range(150)] + [
    *EDGE_CASE_TEXTS,
    "of the " * 3000,
] * 2
HELD_OUT_TEXTS = [generate_markov_text(RNG, 80) for _ in range(20)]


@pytest.mark.parametrize(
    ("order", "options"),
    [
        (3, {}),
        (3, {"max_frequent": 12, "shard_tokens": 900}),
        (2, {"max_frequent": 0}),
        (4, {"max_frequent": 40}),
    ],
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, tmp_path, monkeypatch, order, options
):
    if "shard_tokens" in options:
        monkeypatch.setattr(exchange, "FAN_OUT", 4)
        monkeypatch.setattr(katz_scoring, "SERVED_BYTES", 3000)
    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    for history in random.Random(2).sample(sorted(reference.successors), 30) + [
        ("of", "the")[: order - 1]
    ]:
        vocabulary = [*reference.successors[()], UNKNOWN]
        assert sum(
            reference.probability(history, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-9)

    path = str(tmp_path / "model")
    train_katz(
        with_conflicting_columns(
            make_documents_df(spark, TRAINING_TEXTS), "word", "count"
        ),
        path,
        order,
        **options,
    )
    model = load_model(spark, path)
    assert model.settings.lanes, "the frequent pair should be served by several tasks"

    texts = [
        *HELD_OUT_TEXTS,
        *TRAINING_TEXTS[-25:],
        "never seen before",
        "the of w1 of",
    ]
    scored = (
        score_texts(
            with_conflicting_columns(make_documents_df(spark, texts), "score"), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in scored] == list(range(len(texts)))
    for row, text in zip(scored, texts):
        assert tuple(row)[1:5] == pytest.approx(reference.row(text), abs=1e-5)
    assert all(row.score > row.base_score for row in scored[: len(HELD_OUT_TEXTS)])


@pytest.mark.parametrize("options", [{}, {"max_frequent": 0}])
def test_backoff_weights_above_one_apply_to_rare_and_unknown_words(spark, options):
    # The dominant word "hot" follows "odd" only once, so other words get more probability mass
    # after "odd" than they do under the unigram model.
    training_texts = [*TRAINING_TEXTS[:150], "hot " * 40_000, "odd hot once"]
    reference = ReferenceKatzModel(training_texts, 3)
    assert reference.weight((BEGIN, "odd")) * reference.weight(("odd",)) > 2

    texts = ["odd unheard", "odd once", "odd w1", "hot odd unheard odd w2 odd"]
    model = train_katz(make_documents_df(spark, training_texts), **options)
    scored = (
        score_texts(make_documents_df(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [reference.row(text)[3] for text in texts], abs=1e-6
    )


def test_good_turing_discounted_mass_equals_singleton_count():
    frequencies = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_discounts(frequencies, 5)
    assert discounts[1] == pytest.approx((0.6 - 0.216) / (1 - 0.216)) and discounts[
        6:
    ] == [1.0]
    assert sum(
        count * n * (1 - discounts[count]) for count, n in frequencies.items()
    ) == pytest.approx(1000)


def test_irregular_frequencies_lower_the_discount_cutoff():
    assert len(good_turing_discounts({1: 1000, 2: 300, 3: 140, 4: 80}, 5)) == 5
    assert good_turing_discounts({2: 500}, 5) == [1.0, 0.5, 1.0]


def test_smooths_frequencies_skewed_by_duplicates_and_preserves_discounted_mass():
    frequencies = {count: round(10_000 / count**2.5) for count in range(1, 30)} | {
        2: 6000
    }
    discounts = good_turing_discounts(frequencies, 5)
    assert (
        len(discounts) == 7
        and 0
        < discounts[1]
        < discounts[2]
        < discounts[3]
        < discounts[4]
        < discounts[5]
        < 1
    )
    assert sum(
        count * frequencies[count] * (1 - discounts[count]) for count in range(1, 6)
    ) == pytest.approx(10_000)


def test_corpus_with_duplicates_is_smoothed_over_all_counts(spark):
    training_texts = TRAINING_TEXTS[:150] + TRAINING_TEXTS[:90]
    discounts = train_katz(make_documents_df(spark, training_texts)).settings.discounts
    assert list(map(len, discounts)) == [7, 7, 7]
    assert discounts == list(
        map(pytest.approx, ReferenceKatzModel(training_texts, 3).shares.values())
    )


@pytest.mark.parametrize(
    "frequencies", [{}, {1: 9}, {2: 500, 4: 60, 6: 9}, {1: 900, 7: 1}]
)
def test_logs_fallback_discount_when_smoothing_fails(caplog, frequencies):
    assert good_turing_discounts(frequencies, 5) == [1.0, 0.5, 1.0]
    assert "halved" in caplog.text


def test_scores_each_row_with_null_duplicate_and_extreme_ids(spark):
    rows = [
        (None, "a b"),
        (None, None),
        (7, "a b"),
        (7, "a b"),
        (-(2**63), "b"),
        (2**63 - 1, "a b c"),
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    scored = (
        score_texts(docs_df, train_katz(docs_df)).select("doc_id", "n_tokens").collect()
    )
    assert Counter(map(tuple, scored)) == Counter(
        (doc_id, len(split_words(text)) + 1) for doc_id, text in rows
    )


def test_model_trained_on_empty_corpus_treats_all_words_as_unknown(spark):
    model = train_katz(make_documents_df(spark, []))
    assert score_texts(make_documents_df(spark, []), model).count() == 0
    assert tuple(score_texts(make_documents_df(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0,
        0,
        1,
    )
