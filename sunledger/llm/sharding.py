"""Sharding by best-fit-decreasing bin packing, without splitting groups of rows.

Groups are assigned, largest first, to the shard with the least free space that still fits them. The
algorithm is sequential, but equal-sized groups are interchangeable, so it runs on the size histogram.
There are fewer than sqrt(2 * total size) distinct sizes, regardless of the number of groups. Spark then
ranks the groups of each size and joins them to their shard assignments. The result is identical to
packing one group at a time. As usual with best-fit decreasing, the first shards hold the largest groups
and the last shards the smallest.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import exprs
from sunledger.llm.rows import numbered, unwrap_columns, wrap_columns
from sunledger.operators.skew import salted_join
from sunledger.workspace import materialize, task_count

TEXT_SIZE = "bigint(coalesce(octet_length(text), 0)) + 1"
# Ranks are binned into blocks of this size so the range join to assignments can run as an equi-join.
RANK_BLOCK = 256
# The bucket counts are fixed so that slots do not depend on the cluster configuration.
SLOT_LANES = 1024
SIZE_LANES = 1024

Histogram = Sequence[tuple[int, int]]


class ShardAssignment(NamedTuple):
    """Assigns the groups of size ``group_size`` ranked ``first`` to ``last`` (inclusive) to ``shard``."""

    group_size: int
    first: int
    last: int
    shard: int


class _TreapNode:
    def __init__(self, key: tuple[int, int], priority: float) -> None:
        self.key, self.priority = key, priority
        self.left: _TreapNode | None = None
        self.right: _TreapNode | None = None


class _OpenShards:
    """Shards ordered by (free space, shard ID) in a treap, a search tree balanced by random priorities."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None
        self._priorities = random.Random(0)

    def _split(
        self, node: _TreapNode | None, key: tuple[int, int]
    ) -> tuple[_TreapNode | None, _TreapNode | None]:
        if node is None:
            return None, None
        if node.key < key:
            node.right, right = self._split(node.right, key)
            return node, right
        left, node.left = self._split(node.left, key)
        return left, node

    def _join(
        self, left: _TreapNode | None, right: _TreapNode | None
    ) -> _TreapNode | None:
        if left is None or right is None:
            return left or right
        if left.priority > right.priority:
            left.right = self._join(left.right, right)
            return left
        right.left = self._join(left, right.left)
        return right

    def add(self, free_space: int, shard: int) -> None:
        left, right = self._split(self._root, (free_space, shard))
        self._root = self._join(
            self._join(
                left, _TreapNode((free_space, shard), self._priorities.random())
            ),
            right,
        )

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the best-fit (free space, shard) for ``size``, or None if no shard fits."""
        left, right = self._split(self._root, (size, -1))
        best_fit = right
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            free_space, shard = best_fit.key
            _, right = self._split(right, (free_space, shard + 1))
        self._root = self._join(left, right)
        return best_fit.key if best_fit else None


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[ShardAssignment]:
    """Pack (size, group count) pairs into shards. A group larger than ``capacity`` gets its own shard."""
    open_shards = _OpenShards()
    n_shards = 0
    assignments = []
    for size, n_groups in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_assigned < n_groups:
            free_space, shard = open_shards.pop_tightest(size) or (capacity, n_shards)
            n_shards = max(n_shards, shard + 1)
            # This shard remains the best fit for as long as groups of this size fit in it.
            batch_size = min(
                n_groups - n_assigned, max(free_space // size, 1) if size else n_groups
            )
            assignments.append(
                ShardAssignment(size, n_assigned, n_assigned + batch_size - 1, shard)
            )
            open_shards.add(max(free_space - batch_size * size, 0), shard)
            n_assigned += batch_size
    return assignments


def pack_evenly(histogram: Histogram, n_shards: int) -> list[ShardAssignment]:
    """Pack into at most ``n_shards``, increasing the capacity from an even split until all groups fit."""
    remaining_size = sum(size * n_groups for size, n_groups in histogram)
    remaining_shards = n_shards
    for size, n_groups in sorted(histogram, reverse=True):
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * n_groups
        remaining_shards = remaining_shards - n_groups
    target_size = -(-remaining_size // remaining_shards)
    slack = 0
    while True:
        assignments = best_fit_decreasing(histogram, target_size + slack)
        if all(assignment.shard < n_shards for assignment in assignments):
            return assignments
        slack += max(slack // 2, target_size >> 16, 1)


def _assign_groups_to_shards(
    groups_df: DataFrame, assignments: list[ShardAssignment]
) -> DataFrame:
    """Return a (group, shard) row for each group."""
    schema = pa.schema(dict.fromkeys(ShardAssignment._fields, pa.int64()))
    assignments_df = groups_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([a._asdict() for a in assignments], schema)
    )
    blocks = F.expr(f"explode(sequence(first DIV {RANK_BLOCK}, last DIV {RANK_BLOCK}))")
    ranked_df = numbered(
        groups_df, ["group_size"], f"pmod(group, {SIZE_LANES})", "group", "rank"
    )
    ranked_df = ranked_df.withColumn("block", F.expr(f"rank DIV {RANK_BLOCK}"))
    joined_df = ranked_df.join(
        assignments_df.withColumn("block", blocks), ["group_size", "block"]
    )
    return joined_df.where("rank BETWEEN first AND last").selectExpr(
        "group", "int(shard) AS shard"
    )


def with_shards(
    docs_df: DataFrame,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: Column | str = "coalesce(text, '')",
    size: Column | str = TEXT_SIZE,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, keeping rows with the same ``group`` in one shard.

    With ``capacity``, each shard holds at most that size and best fit determines the shard count. With
    ``n_shards``, there are at most that many shards, of roughly equal size. In both modes an oversized
    group gets its own shard. ``slot`` is the zero-based position in the shard, in a deterministic
    pseudo-random order of ``doc_id``. By default rows are grouped by identical text, and a row's size is
    the text's UTF-8 byte length plus one.

    Null and empty texts form one group. Null or negative sizes count as 0. Equal-sized groups are
    assigned in hash order. Duplicate rows each get a slot, empty input gives no shards, and existing
    columns with the output names are replaced. ``docs_df`` is read three times.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    df = wrap_columns(docs_df, group=group, size=size, order="xxhash64(doc_id)")
    df = df.withColumns(
        {"group": F.xxhash64("group"), "size": F.expr("greatest(bigint(size), 0)")}
    )
    groups_df = materialize(
        df.groupBy("group").agg(*exprs("sum(size) AS group_size", "count(*) AS n_rows"))
    )
    histogram = list(
        zip(*groups_df.groupBy("group_size").count().toArrow().to_pydict().values())
    )
    assignments = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_evenly(histogram, n_shards)
    )
    sharded_df = salted_join(
        df,
        materialize(_assign_groups_to_shards(groups_df, assignments)),
        ["group"],
        "inner",
        ["order"],
        counts=groups_df,
    )
    numbered_df = numbered(
        sharded_df, ["shard"], f"pmod(order, {SLOT_LANES})", "order, group", "slot"
    )
    return unwrap_columns(numbered_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    n_partitions = task_count(sharded_df.sparkSession)
    sorted_df = sharded_df.repartitionByRange(
        n_partitions, "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)
