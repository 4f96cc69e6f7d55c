"""Test benchmark overlap detection against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from sunledger.llm import decontamination
from sunledger.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    remove_passages,
    with_overlap,
)
from sunledger.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_df,
    lower,
    get_executed_plan,
    random_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"
LONG_ITEM_WORDS = [f"q{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (9, " ".join(LONG_ITEM_WORDS)),
    (10, ", ".join(LONG_ITEM_WORDS[10:25]).upper()),
    (2, "Où est-il?"),
    (2, "Où est-il?"),
    (2, "second text"),
    (None, "no id"),
    (4, None),
    (5, " ... "),
]


def reference_overlap(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, lower(text))
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = re.findall(WORD_PATTERN, lower(item_text))
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 1500])
def test_overlap_matches_brute_force_with_one_or_many_partitions(spark, part_bytes):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "OÙ EST IL",
        "où\nEST  il!",
        "no ID; second_text",
        "second",
        "text",
    ]
    for n_before, excerpt, n_after in [
        (0, LONG_ITEM_WORDS, 0),
        (5, LONG_ITEM_WORDS[:12], 5),
        (247, LONG_ITEM_WORDS[:13], 0),
        (0, LONG_ITEM_WORDS[17:], 248),
    ]:
        texts += [
            " ".join(random_words(rng, n_before) + excerpt + random_words(rng, n_after))
        ] * 2
    texts += [
        " ".join(
            random_words(rng, 200_000)
            + LONG_ITEM_WORDS[9:24]
            + ["gap"]
            + LONG_ITEM_WORDS[:14]
        )
    ]
    result_df = with_overlap(
        make_documents_df(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        part_bytes=part_bytes,
    )
    assert ("Exchange" in get_executed_plan(result_df)) == (part_bytes == 1500)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(doc_id, *reference_overlap(text)) for doc_id, text in enumerate(texts)]


def test_hash_collision_is_not_a_match(spark):
    ngrams_df = decontamination.extract_benchmark_ngrams(
        make_df(spark, BENCHMARK_SCHEMA, [(1, "red fox")]), 13
    )
    hashes, first_indices, ngram_table, ngram_sizes = (
        decontamination._broadcast_hash_set(ngrams_df).value
    )
    tokens = TokenizedTexts(pa.array(["a red fox"]), ALPHANUMERIC)
    assert list(
        decontamination._iter_verified_hits(
            tokens, (hashes, first_indices, ngram_table, ngram_sizes)
        )
    ) == [(0, 1, 3, ["1"])]
    colliding_table = ngram_table.set_column(0, "window", pa.array(["red hen"]))
    assert not list(
        decontamination._iter_verified_hits(
            tokens, (hashes, first_indices, colliding_table, ngram_sizes)
        )
    )


def test_removes_contaminated_documents_or_passages(spark):
    low_overlap_text = "w " * 50 + "second text"
    rows = [
        (1, "\U0001f600 où est-il? Là: no id"),
        (None, low_overlap_text),
        (3, None),
        (3, None),
        (4, "clean"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "contaminated",
        "spans",
        "overlap",
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    assert [
        row[:2]
        for row in assert_conflicting_columns_preserved(
            drop_contaminated(docs_df, benchmark_df), docs_df
        )
    ] == rows[1:]
    cleaned_rows = assert_conflicting_columns_preserved(
        remove_passages(docs_df, benchmark_df), docs_df
    )
    assert [row.text for row in cleaned_rows] == [
        "\U0001f600 ? Là: ",
        "w " * 50,
        None,
        None,
        "clean",
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
