"""Tests for tokenization, word hashing and packet serialisation against plain-Python reference implementations."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm import packets
from sunledger.llm.decontamination import WORD_PATTERN as ALPHANUMERIC_WORD
from sunledger.llm.words import (
    ALPHANUMERIC,
    LOWER_CASE,
    TokenizedTexts,
    split_text_blocks,
)
from tests.llm.support import EDGE_CASE_TEXTS, WORD, lower

TEXTS = st.lists(
    st.none() | st.text("aAbé \t\n\x0b\x1c.-0\U0001f600", max_size=40),
    min_size=1,
    max_size=8,
)
VALUES = st.integers(0, 4) | st.integers(-(2**63), 2**62)
ENTRIES = st.lists(
    st.tuples(VALUES, VALUES, VALUES, st.integers(0, 2**40)), max_size=40
)


def _to_column_arrays(entries: list[tuple]) -> np.ndarray:
    return np.array(entries, np.int64).reshape(-1, 4).T.copy()


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_regex_and_hash_consistently_without_collisions(texts):
    texts = [*texts, *EDGE_CASE_TEXTS[:-1]]
    for normalization, pattern in (
        (LOWER_CASE, WORD),
        (ALPHANUMERIC, ALPHANUMERIC_WORD),
    ):
        tokens = TokenizedTexts(
            pa.array(["skipped", *texts], pa.string())[1:], normalization
        )
        expected = [re.findall(pattern, lower(text)) for text in texts]
        actual = [
            tokens.data[start:end].decode()
            for start, end in zip(tokens.starts, tokens.ends)
        ]
        assert tokens.counts.tolist() == list(map(len, expected)) and actual == sum(
            expected, []
        )
        hashes = tokens.hashes().tolist()
        assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_blocks_cover_every_text_once():
    texts = pa.array(["ab", None, "x" * 50, "", "cde", "f"])
    assert [texts[block].to_pylist() for block in split_text_blocks(texts, 10)] == [
        ["ab", None],
        ["x" * 50, ""],
        ["cde", "f"],
    ]
    assert not list(split_text_blocks(texts[:0]))


@settings(deadline=None)
@given(ENTRIES)
def test_pack_and_scatter_round_trip(entries):
    columns = _to_column_arrays(entries)
    assert np.array_equal(packets.unpack_columns(packets.pack(columns)), columns)
    partitions = {
        partition_id: packets.unpack_columns(packet)
        for partition_id, packet in packets.scatter(columns, columns[3] % 3)
    }
    assert sum(partition.shape[1] for partition in partitions.values()) == len(entries)
    assert all(
        np.array_equal(partition, columns[:, columns[3] % 3 == partition_id])
        for partition_id, partition in partitions.items()
    )


@settings(deadline=None)
@given(ENTRIES, ENTRIES)
def test_merge_partial_sums_aggregates_by_key(first, second):
    expected = Counter()
    for *key, value in first + second + first:
        expected[tuple(key)] += value
    merged = packets.merge_partial_sums(
        map(_to_column_arrays, (first, second, first)), 3, 4
    )
    assert sorted(map(tuple, merged.T.tolist())) == sorted(
        (*key, value) for key, value in expected.items()
    )
