"""Language model vocabulary: token counts, token IDs and n-gram shard assignment.

The full vocabulary is stored in a table. A bounded number of the most frequent words are also broadcast
and given small IDs, which compress well. All other words are identified by a negative hash, and their
counts are joined in where needed. Results do not depend on which words are treated as frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.katz_shard import OLDER, PIVOT
from sunledger.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    mix64,
    ragged,
    split_text_blocks,
)

# The ID of the start-of-text padding token, and the hash of the end-of-text token.
BEGIN, END = 0, -1
BLOCK_BYTES = 6 << 20
# A task flushes its buffered word counts once it holds this many entries.
_MAX_BUFFERED_COUNTS = 1 << 21


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes, with ``END`` appended to each text, and the token count per text."""
    words = TokenizedTexts(texts, LOWER_CASE)
    hashes = (words.hashes() | np.uint64(1 << 63)).view(np.int64)
    return np.insert(hashes, words.first[1:], END), words.counts + 1


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pd.Series]) -> pa.RecordBatch:
        counts = pd.concat(partial_counts).groupby(level=0, sort=False).sum()
        return pa.record_batch(
            [counts.index.to_numpy(), counts.to_numpy()], ["word", "count"]
        )

    buffer: list[pd.Series] = []
    for texts in (batch["text"] for batch in batches):
        for block in split_text_blocks(texts):
            buffer.append(
                pd.Series(_hash_tokens(texts[block])[0]).value_counts(sort=False)
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield merge_counts(buffer)
                buffer = []
    if buffer:
        yield merge_counts(buffer)


def word_counts(texts_df: DataFrame) -> DataFrame:
    """Count the tokens in the ``text`` column, returning (word, count) rows."""
    partial_counts_df = texts_df.mapInArrow(_count_words, "word long, count long")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Task-local lookup table of frequent words. The word with ID i is ``frequent_words[i - 1]``.

    N-grams are sharded by their pivot word. A pivot too frequent for one shard is salted by the preceding
    word across ``split_counts[id]`` adjacent shards, which keeps all successors of a history co-located.
    """

    def __init__(
        self,
        frequent_words: pd.Index,
        counts: np.ndarray,
        split_counts: np.ndarray,
        n_shards: int,
    ) -> None:
        self._frequent = frequent_words
        self._counts = counts
        self._parts = split_counts
        self.n_shards = n_shards

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram that predicts each token, and the index of its source text."""
        blocks = [_hash_tokens(texts[block]) for block in split_text_blocks(texts)]
        hashes, lengths = (np.concatenate(column) for column in zip(*blocks))
        ranks = self._frequent.get_indexer(hashes)
        ids = np.where(ranks < 0, hashes, ranks + 1)
        text_idx, positions = ragged(lengths)
        history = [
            np.where(positions >= lag, np.roll(ids, lag), BEGIN)
            for lag in range(1, order)
        ]
        return np.vstack([history[0], ids, *history[1:]]), text_idx

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each frequent word, and 0 for all other words."""
        return np.where(ids < 0, 0, self._counts[np.maximum(ids, 0)])

    def parts(self, pivots: np.ndarray) -> np.ndarray:
        return np.where(pivots < 0, 1, self._parts[np.maximum(pivots, 0)])

    def shards(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram. Bigrams map to the first of their pivot's shards."""

        def hash_ids(ids: np.ndarray) -> np.ndarray:
            return (mix64(ids.astype(np.uint64)) >> 2).view(np.int64)

        shards = hash_ids(ngrams[PIVOT])
        if len(ngrams) > OLDER:
            split_counts = self.parts(ngrams[PIVOT])
            salted_idx = np.flatnonzero(split_counts > 1)
            shards[salted_idx] += (
                hash_ids(ngrams[OLDER][salted_idx]) % split_counts[salted_idx]
            )
        return shards % self.n_shards
