"""Benchmark decontamination: detect and remove test set passages in training documents.

The benchmark's normalised word n-grams are broadcast as a hash set. Each task hashes the n-grams of its
documents, looks them up, and verifies matches against the actual words. The corpus is not shuffled.
A benchmark too large for one broadcast is split into partitions, each requiring one scan of the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sunledger.functions.sql import exprs, string_literal
from sunledger.llm.rows import unwrap_columns, wrap_columns
from sunledger.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    make_text_udf,
    split_text_blocks,
    window_hashes,
)
from sunledger.operators.skew import salted_join
from sunledger.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PART_BYTES = 128 << 20

OUTPUT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")

_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ITEM_IDS_TYPE = pa.list_(pa.string())
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": _ITEM_IDS_TYPE,
        "hit_words": _RANGES_TYPE,
        "spans": _RANGES_TYPE,
    }
)


def extract_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct n-gram as a space-joined string, with the ids of the items that contain it."""
    lowercase_expr = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    items = benchmark.selectExpr(
        "string(item_id) AS item_id",
        f"regexp_extract_all({lowercase_expr}, {string_literal(WORD_PATTERN)}, 0) AS words",
    )
    start_expr = (
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start"
    )
    exploded = items.where("size(words) > 0").selectExpr("*", start_expr)
    ngrams = exploded.selectExpr(
        "item_id", f"concat_ws(' ', slice(words, start, {window_words})) AS window"
    )
    return ngrams.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _parts(ngrams: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the n-grams so that each partition fits in ``part_bytes`` or holds a single n-gram."""
    row_bytes_expr = "48 + octet_length(window) + 4 * size(item_ids) + octet_length(concat_ws('', item_ids))"
    n_partitions = 1
    while True:
        partition_id = F.pmod(F.xxhash64("window"), n_partitions)
        sizes = ngrams.groupBy(partition_id).agg(
            F.expr(f"IF(count(*) > 1, sum({row_bytes_expr}), 0) AS n_bytes")
        )
        max_bytes = sizes.agg(F.max("n_bytes")).first()[0] or 0
        if max_bytes <= part_bytes:
            return [ngrams.where(partition_id == i) for i in range(n_partitions)]
        n_partitions = n_partitions * max_bytes // part_bytes + 1


def _broadcast_hash_set(partition: DataFrame) -> Broadcast:
    """Broadcast a partition's n-grams, indexed by hash. The i-th hash maps to rows ``offsets[i]:offsets[i + 1]``."""
    ngrams = partition.toArrow()
    texts = ngrams["window"].combine_chunks()
    hashes = np.empty(len(texts), np.uint64)
    ngram_sizes = set()
    for block in split_text_blocks(texts):
        words = TokenizedTexts(texts[block], ALPHANUMERIC)
        word_hashes = words.hashes()
        for ngram_size in set(words.counts.tolist()):
            indices = np.flatnonzero(words.counts == ngram_size)
            hashes[block.start + indices] = window_hashes(word_hashes, ngram_size)[
                words.first[indices]
            ]
            ngram_sizes.add(ngram_size)
    order = np.argsort(hashes)
    unique_hashes, offsets = np.unique(hashes[order], return_index=True)
    hash_set = (
        pd.Index(unique_hashes),
        np.append(offsets, len(order)),
        ngrams.take(order),
        sorted(ngram_sizes),
    )
    return partition.sparkSession.sparkContext.broadcast(hash_set)


def _iter_verified_hits(
    words: TokenizedTexts, hash_set: tuple
) -> Iterator[tuple[int, int, int, list[str]]]:
    """Yield (text index, start word, end word, item ids) for each exact match of a benchmark n-gram."""
    hash_index, offsets, ngrams, ngram_sizes = hash_set
    hashes = words.hashes()
    text_indices = words.owners()
    remaining = words.remaining()
    ngram_texts = ngrams["window"]
    item_ids = ngrams["item_ids"]
    for ngram_size in ngram_sizes:
        matches = hash_index.get_indexer(window_hashes(hashes, ngram_size))
        for pos in np.flatnonzero(
            (matches >= 0) & (remaining[: len(matches)] >= ngram_size)
        ).tolist():
            passage = b" ".join(
                words.data[words.starts[pos] : words.ends[pos + ngram_size - 1]].split()
            )
            for row in range(offsets[matches[pos]], offsets[matches[pos] + 1]):
                if ngram_texts[row].as_buffer() == passage:
                    start = pos - int(words.first[text_indices[pos]])
                    yield text_indices[pos], start, start + ngram_size, item_ids[
                        row
                    ].as_py()


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _to_character_spans(
    words: TokenizedTexts, text_idx: int, hit_words: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    if not hit_words:
        return []
    byte_start, byte_end = words.bounds[text_idx : text_idx + 2]
    char_offsets = (
        np.flatnonzero(
            (np.frombuffer(words.raw, np.uint8)[byte_start:byte_end] & 0xC0) != 0x80
        )
        + byte_start
    )
    start_words, end_words = (np.array(hit_words) + words.first[text_idx]).T
    return list(
        zip(
            *np.searchsorted(
                char_offsets, [words.starts[start_words], words.ends[end_words - 1]]
            ).tolist()
        )
    )


def _compute_overlap(
    hash_set: Broadcast, hit_words: Column, item_ids: Column
) -> Column:
    """Match the ``text`` column against one benchmark partition and merge in the hits from the others."""

    def match_batch(
        texts: pa.Array, prev_hit_words: pa.Array, prev_item_ids: pa.Array
    ) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        ranges = [
            [(hit["start"], hit["end"]) for hit in hits or ()]
            for hits in prev_hit_words.to_pylist()
        ]
        matched_items = [set(ids or ()) for ids in prev_item_ids.to_pylist()]
        for text_idx, start, end, ids in _iter_verified_hits(words, hash_set.value):
            ranges[text_idx].append((start, end))
            matched_items[text_idx].update(ids)
        rows = []
        for text_idx, hits in enumerate(map(_merge_ranges, ranges)):
            n_hit = sum(end - start for start, end in hits)
            spans = _to_character_spans(words, text_idx, hits)
            rows.append(
                (
                    words.counts[text_idx],
                    n_hit,
                    sorted(matched_items[text_idx]),
                    hits,
                    spans,
                )
            )
        return pa.array(rows, _OVERLAP_TYPE)

    prev_hit_cols = hit_words.cast(from_arrow_type(_RANGES_TYPE)), item_ids.cast(
        from_arrow_type(_ITEM_IDS_TYPE)
    )
    return make_text_udf(match_batch, _OVERLAP_TYPE)("text", *prev_hit_cols).alias(
        "overlap"
    )


def _with_ngram_hits(df: DataFrame, partitions: list[DataFrame]) -> DataFrame:
    """Add ``hit_words`` and ``item_ids`` for the given partitions, holding only one in memory at a time."""
    if not partitions:
        return df.withColumns({"hit_words": F.lit(None), "item_ids": F.lit(None)})
    df = df.withColumn("digest", F.expr("sha2(coalesce(text, ''), 256)"))
    partition_hits = []
    for partition in partitions:
        hash_set = _broadcast_hash_set(partition)
        overlap_df = df.select(
            "digest", _compute_overlap(hash_set, F.lit(None), F.lit(None))
        )
        hits = overlap_df.where("overlap.n_hit > 0").select(
            "digest", "overlap.hit_words", "overlap.item_ids"
        )
        partition_hits.append(materialize(hits.distinct()))
        hash_set.destroy()
    agg_exprs = exprs(
        *(
            f"flatten(collect_list({name})) AS {name}"
            for name in ("hit_words", "item_ids")
        )
    )
    hits_by_digest = (
        reduce(DataFrame.union, partition_hits).groupBy("digest").agg(*agg_exprs)
    )
    return salted_join(df, hits_by_digest, ["digest"], "left", ["row.doc_id"])


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``OUTPUT_COLUMNS`` to documents (doc_id, text) by matching them against benchmark items (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. An n-gram is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``n_hit`` counts the
    document's words covered by a matching n-gram, ``spans`` gives the matched ranges in code points
    (zero-based, end exclusive), and ``item_ids`` lists the matched items as sorted strings. A document is
    ``contaminated`` if it has a match and at least ``min_hit_percent`` percent of its words are covered.

    Null and empty texts have no words, in either input. Benchmark rows that share an id count as one
    item; an item with a null id still matches but is not listed. Every document row is scanned in full and
    gets its own result. Empty input returns no rows, an empty benchmark produces no hits, and existing
    columns with the output names are overwritten. Each broadcast holds at most ``part_bytes`` of n-grams.
    """
    *other_partitions, last_partition = _parts(
        materialize(extract_benchmark_ngrams(benchmark, window_words)), part_bytes
    )
    hits_df = _with_ngram_hits(
        wrap_columns(docs, text="string(text)"), other_partitions
    )
    overlap = _compute_overlap(
        _broadcast_hash_set(last_partition), F.col("hit_words"), F.col("item_ids")
    )
    overlap_df = hits_df.select("row", overlap).select("row", "overlap.*")
    is_contaminated = F.expr(
        f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"
    )
    return unwrap_columns(
        overlap_df.withColumn("contaminated", is_contaminated), *OUTPUT_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that :func:`with_overlap` flags as contaminated and return the rest unchanged."""
    overlap_df = with_overlap(
        wrap_columns(docs, doc_id="doc_id", text="text"), benchmark, **options
    )
    return unwrap_columns(overlap_df.where("NOT contaminated"))


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return all rows of ``docs`` with the matched spans removed from ``text``. Null text stays null."""
    overlap_df = with_overlap(
        wrap_columns(docs, doc_id="doc_id", text="text"), benchmark, **options
    )
    unmatched_segments = (
        "zip_with(array(0L) || spans.end, spans.start || array(bigint(length(text))),"
        " (start, end) -> substr(text, start + 1, end - start))"
    )
    cleaned_text = F.expr(f"IF(n_hit = 0, text, array_join({unmatched_segments}, ''))")
    return unwrap_columns(
        overlap_df.withColumn("row", F.col("row").withField("text", cleaned_text))
    )
