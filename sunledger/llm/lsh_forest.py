"""LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures of word shingles.

Each tree encodes a shingle set as a path of one-byte MinHash digits, packed into one integer and prefixed
with the tree index. Sorting the paths flattens all prefix tries, so the leaves under any node are contiguous.
Two sets share a prefix of d digits in a given tree with probability at least similarity ** d.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    mix64,
    make_text_udf,
    window_hashes,
)

MAX_DEPTH = 7
_SHINGLE_BATCH_SIZE = 1024

_SIGNATURE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "checksum": pa.int64(),
        "n_shingles": pa.int64(),
        "probe_depth": pa.int64(),
        "paths": pa.list_(pa.int64()),
    }
)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A text shorter than ``width`` words is one shingle."""
    words = TokenizedTexts(texts, LOWER_CASE)
    word_hashes = words.hashes()
    shingle_hashes = mix64(window_hashes(word_hashes, width))
    for start, n_words in zip(words.first.tolist(), words.counts.tolist()):
        if n_words >= width:
            sorted_hashes = np.sort(shingle_hashes[start : start + n_words - width + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            yield mix64(
                window_hashes(word_hashes[start : start + n_words], max(n_words, 1))
            )


def get_path_prefixes(paths: np.ndarray, depth: int) -> np.ndarray:
    """Return the prefix of each path, which identifies its trie node at ``depth``."""
    return paths >> 8 * (MAX_DEPTH - depth)


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        values = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
        np.minimum(
            minhashes, (values[:, None] * multipliers).min(axis=0), out=minhashes
        )
    return minhashes


class LSHForest(NamedTuple):
    """LSH forest parameters: similarity threshold, shingle width, target recall and number of trees."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    n_trees: int = 32

    def _sign(self, texts: pa.Array) -> pa.Array:
        multipliers = (
            mix64(np.arange(1, self.n_trees * MAX_DEPTH + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        shingle_sets = list(iter_shingle_sets(texts, self.shingle_words))
        probe_sizes = [
            math.ceil(self.threshold * len(shingles) - 1e-9)
            for shingles in shingle_sets
        ]
        probe_minhashes = np.array(
            [
                _compute_minhashes(shingles[:size], multipliers)
                for shingles, size in zip(shingle_sets, probe_sizes)
            ]
        )
        minhashes = np.minimum(
            probe_minhashes,
            [
                _compute_minhashes(shingles[size:], multipliers)
                for shingles, size in zip(shingle_sets, probe_sizes)
            ],
        )
        digits, probe_digits = (
            (m >> 1 & 0xFF).reshape(-1, self.n_trees, MAX_DEPTH)
            for m in (minhashes, probe_minhashes)
        )
        place_values = 256 ** np.arange(MAX_DEPTH - 1, -1, -1)
        columns = [
            np.array([shingles.sum() for shingles in shingle_sets], np.uint64).view(
                np.int64
            ),
            np.array(
                [np.bitwise_xor.reduce(shingles) for shingles in shingle_sets],
                np.uint64,
            ).view(np.int64),
            [len(shingles) for shingles in shingle_sets],
            np.cumprod(digits == probe_digits, axis=2).sum(axis=2).max(axis=1),
            list(digits @ place_values + (np.arange(self.n_trees) << 8 * MAX_DEPTH)),
        ]
        return pa.StructArray.from_arrays(columns, _SIGNATURE_TYPE.names)

    def signature(self, text: Column) -> Column:
        """Return a struct column with the signature of the text's shingle set.

        ``node`` and ``checksum`` form a 128-bit fingerprint of the set, and ``paths`` holds its path in each tree.
        The probe is a random subset whose similarity to the set just meets the threshold, i.e. the hardest match
        that must still be found. ``probe_depth`` is the length of their longest common prefix in any tree.
        """
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and 0 < self.n_trees <= 128
        ):
            raise ValueError(
                "A forest needs a threshold and a recall between 0 and 1, and 1 to 128 trees"
            )
        return make_text_udf(self._sign, _SIGNATURE_TYPE)(text)

    def search_depth(self, probe_counts: Mapping[int, int]) -> int:
        """Return the longest prefix length that meets the target recall.

        The theoretical recall must meet the target, and the recall observed in ``probe_counts`` (the number
        of corpus probes per probe depth) must not fall short of it by more than sampling error.
        """
        allowed_misses = (1 - self.recall) * sum(probe_counts.values())
        for depth in range(MAX_DEPTH, 0, -1):
            expected_recall = 1 - (1 - self.threshold**depth) ** self.n_trees
            n_missed = sum(
                count
                for probe_depth, count in probe_counts.items()
                if probe_depth < depth
            )
            if (
                expected_recall >= self.recall
                and n_missed <= allowed_misses + 3 * math.sqrt(allowed_misses)
            ):
                return depth
        raise ValueError(f"{self.n_trees} trees cannot reach a recall of {self.recall}")


def find_bucket_collisions(signatures: DataFrame, depth: int) -> DataFrame:
    """Return (bucket, node) rows for leaves that share their prefix at ``depth`` with another leaf.

    Leaves are range-partitioned and sorted, then compared with their two neighbours. A large bucket may
    span partitions, so the first and last row of each batch are always kept, even without a collision.
    """

    def filter_collisions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets = get_path_prefixes(batch["path"].to_numpy(), depth)
            same_bucket = np.concatenate([[True], buckets[1:] == buckets[:-1], [True]])
            yield pa.record_batch([buckets, batch["node"]], ["bucket", "node"]).filter(
                same_bucket[1:] | same_bucket[:-1]
            )

    leaves = signatures.where("n_shingles > 0").select(
        F.explode("paths").alias("path"), "node"
    )
    sorted_leaves = leaves.repartitionByRange("path", "node").sortWithinPartitions(
        "path"
    )
    return sorted_leaves.mapInArrow(filter_collisions, "bucket long, node long")
