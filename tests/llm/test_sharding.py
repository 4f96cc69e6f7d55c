"""Test histogram-based bin packing against a reference implementation that packs one group at a time."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm.sharding import (
    best_fit_decreasing,
    pack_evenly,
    with_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    with_conflicting_columns,
)

SIZES = st.lists(st.integers(1, 60), max_size=120)


def reference_packing(sizes: list[int], capacity: int) -> list[list[int]]:
    shards: list[list[int]] = []
    for size in sorted(sizes, reverse=True):
        if candidates := [shard for shard in shards if sum(shard) + size <= capacity]:
            max(candidates, key=sum).append(size)
        else:
            shards.append([size])
    return shards


def expand_shard_runs(runs: list) -> list[list[int]]:
    shards = defaultdict(list)
    for size, first, last, shard in runs:
        shards[shard] += [size] * (last - first + 1)
    return [shards[shard] for shard in range(len(shards))]


@settings(deadline=None)
@given(SIZES, st.integers(1, 150))
def test_best_fit_decreasing_matches_reference(sizes, capacity):
    assert expand_shard_runs(
        best_fit_decreasing(list(Counter(sizes).items()), capacity)
    ) == reference_packing(sizes, capacity)


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), max_size=120), st.integers(1, 16))
def test_pack_evenly_never_exceeds_shard_count(sizes, n_shards):
    shards = expand_shard_runs(pack_evenly(list(Counter(sizes).items()), n_shards))
    assert len(shards) <= n_shards and sorted(sum(shards, [])) == sorted(sizes)


def test_with_shards_matches_reference_packing(spark):
    rng = random.Random(10)
    rows = [
        (i, i // 2 if i < 400 else i, rng.randrange(1, 900) if i < 500 else 7)
        for i in range(1500)
    ]
    docs_df = make_df(spark, "doc_id long, site long, n_bytes long", rows)
    shards = defaultdict(Counter)
    for row in with_shards(
        docs_df, capacity=5000, group="site", size="n_bytes"
    ).collect():
        shards[row.shard][row.site] += row.size
    group_sizes = sum(shards.values(), Counter())
    actual = [
        sorted(shards[shard].values(), reverse=True) for shard in range(len(shards))
    ]
    assert group_sizes.total() == sum(
        size for *_, size in rows
    ) and actual == reference_packing(list(group_sizes.values()), 5000)


def test_shards_are_balanced_except_oversized_groups_and_slots_are_contiguous(
    spark, tmp_path
):
    rng = random.Random(11)
    texts = (
        [f"{i}é" * rng.randrange(1, 60) for i in range(900)]
        + [*EDGE_CASE_TEXTS]
        + ["hot " * 20] * 450
    )
    rows = [(i or None, text) for i, text in enumerate(texts)] + [(5, texts[5])] * 3
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "Shard",
        "group",
        "lane",
        "order",
    )
    sharded_df = with_shards(docs_df, n_shards=16)
    assert sharded_df.columns == [
        *(name for name in docs_df.columns if name != "Shard"),
        "size",
        "shard",
        "slot",
    ]
    sharded_rows = sharded_df.collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded_rows)
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(set(texts))
    shard_sizes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(16)
    ]
    assert shard_sizes[:2] == [70_002, 81 * 450] and max(shard_sizes[2:]) < 1.02 * min(
        shard_sizes[2:]
    )

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "out"))
    for shard, n_rows in Counter(row.shard for row in sharded_rows).items():
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))


@pytest.mark.parametrize(
    "options", [{}, {"capacity": 0}, {"n_shards": -1}, {"capacity": 5, "n_shards": 5}]
)
def test_requires_exactly_one_positive_capacity_or_shard_count(spark, options):
    with pytest.raises(ValueError, match="either"):
        with_shards(make_documents_df(spark, ["a"]), **options)
