"""Test the LSH forest join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from sunledger.llm import jaccard_join as module
from sunledger.llm.jaccard_join import drop_near_duplicates, jaccard_join
from sunledger.llm.lsh_forest import LSHForest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_df,
    lower,
    random_words,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def get_shingles(text: str | None) -> frozenset:
    words = split_words(lower(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_jaccard_join(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(get_shingles, texts))
    class_ids, n_links = list(range(len(texts))), Counter()
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        n_common = len(left & right)
        if n_common and 5 * n_common >= 4 * (len(left) + len(right) - n_common):
            n_links.update((left_id, right_id))
            min_id, max_id = sorted((class_ids[left_id], class_ids[right_id]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return [
        (i, class_ids[i], n_links[i], shingle_sets.index(shingles) if shingles else i)
        for i, shingles in enumerate(shingle_sets)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def corpus() -> list[str | None]:
    rng = random.Random(3)
    cluster_base, shared_prefix, chain_words, long_doc = (
        random_words(rng, n) for n in (150, 60, 400, 30_000)
    )
    texts = [
        replace_random_words(rng, cluster_base, rng.randrange(4)) for _ in range(70)
    ]
    texts += [
        shared_prefix + random_words(rng, rng.randrange(3, 60)) for _ in range(30)
    ]
    texts += [chain_words[start : start + 104] for start in range(0, 200, 10)]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 300),
        *(random_words(rng, 50) for _ in range(30)),
    ]
    for n_shared in (79, 80):
        words = random_words(rng, 104)
        texts += [words, words[: n_shared + 4]]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "words two",
    ]
    rng.shuffle(texts)
    return texts


TEXTS = corpus()


@pytest.mark.parametrize("block_nodes", [module.BLOCK_NODES, 5])
def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(module, "BLOCK_NODES", block_nodes)
    assert collect_sorted_rows(
        jaccard_join(make_documents_df(spark, TEXTS))
    ) == brute_force_jaccard_join(TEXTS)


@pytest.mark.parametrize("block_nodes", [module.BLOCK_NODES, 5])
def test_deduplication_keeps_lowest_id_per_cluster(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(module, "BLOCK_NODES", block_nodes)
    monkeypatch.setattr(module, "CROWD_BLOCKS", 1)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "doc", "node", "copy", "head"
    )
    deduplicated_rows = assert_conflicting_columns_preserved(
        drop_near_duplicates(docs_df), docs_df
    )
    assert sorted((row.doc_id, row.text) for row in deduplicated_rows) == [
        (doc_id, TEXTS[doc_id])
        for doc_id, class_id, *_ in brute_force_jaccard_join(TEXTS)
        if doc_id == class_id
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (5, "c d"),
        (None, "e"),
        (None, "f"),
        (6, None),
        (6, None),
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    assert collect_sorted_rows(
        jaccard_join(docs_df), "doc_id", "class_id", "n_links"
    ) == [
        *[(None, None, 0)] * 2,
        (None, 5, 2),
        (5, 5, 0),
        *[(5, 5, 2)] * 2,
        *[(6, 6, 0)] * 2,
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (None, "e"),
        (None, "f"),
        (5, "a b"),
        (5, "c d"),
        (6, None),
    ]


def test_search_depth_decreases_until_theoretical_and_probe_recall_meet_target():
    assert LSHForest(recall=0.99).search_depth({7: 1000}) == 7
    assert LSHForest(recall=0.99).search_depth({7: 900, 6: 50, 4: 45, 2: 5}) == 4
    assert LSHForest().search_depth({}) == 5
    assert LSHForest(threshold=0.5, recall=0.98).search_depth({}) == 3
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(n_trees=2).search_depth({})


def test_probe_depths_match_theoretical_collision_probability(spark):
    rng = random.Random(4)
    forest = LSHForest(n_trees=2)
    docs_df = make_documents_df(
        spark, (" ".join(random_words(rng, 54)) for _ in range(3000))
    )
    probe_depths = [
        row.own.probe_depth
        for row in docs_df.select(forest.signature(docs_df.text).alias("own")).collect()
    ]
    for depth in range(1, 8):
        match_rate = sum(probe_depth >= depth for probe_depth in probe_depths) / len(
            probe_depths
        )
        assert match_rate == pytest.approx(1 - (1 - 0.8**depth) ** 2, abs=0.03)
