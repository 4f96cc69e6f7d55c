"""Train a Katz backoff language model on all n-grams of a corpus, without pruning.

A model is a directory of Parquet tables:

- ``words``: the count of every token.
- ``ngrams``: the counts of all higher-order n-grams, serialized as packets and partitioned by shard.
- ``weights``: the backoff weight of every history, in n-gram order, also partitioned by shard.
- ``settings``: the Good-Turing discounts for each n-gram length, and the model's size statistics.

Tasks pre-aggregate n-gram counts before the shuffle. Each shard covers about ``shard_tokens`` tokens of
the corpus, plus the distinct successors of any frequent words that it shares with other shards.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.functions.sql import exprs
from sunledger.llm import packets
from sunledger.llm.exchange import MESSAGES, Exchange, route_messages
from sunledger.llm.katz_shard import (
    PIVOT,
    WORD,
    NgramTable,
    apply_discounts,
    good_turing_discounts,
)
from sunledger.llm.vocabulary import BLOCK_BYTES, END, Vocabulary, word_counts
from sunledger.llm.words import split_text_blocks
from sunledger.sources.file_tasks import resolve_file_system
from sunledger.sources.folders import Folder
from sunledger.workspace import new_scratch_folder, task_count

# Maximum number of skewed shards whose scoring is split across multiple tasks, largest first.
CROWDED_SHARDS = 4096

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKET_SCHEMA = pa.schema(
    {"shard": pa.int64(), "length": pa.int64(), "packet": pa.binary()}
)
_NGRAM_SCHEMA = pa.schema(
    [
        *_PACKET_SCHEMA,
        ("n_tokens", pa.int64()),
        ("frequencies", pa.map_(pa.int64(), pa.int64())),
    ]
)


class KatzSettings(NamedTuple):
    """Model metadata. ``discounts[n - 1]`` applies to length n; ``unigram_total`` and ``unseen_mass`` are counts."""

    order: int
    n_shards: int
    n_texts: int
    n_tokens: int
    n_words: int
    frequent_from: int
    unigram_total: float
    unseen_mass: float
    discounts: list[list[float]]
    lanes: list[tuple[int, int]]


class KatzModel(NamedTuple):
    """Handle to a saved model. It is small enough to ship to tasks, which load only the shards they need."""

    path: str
    uri: str
    settings: KatzSettings
    frequent_words: Broadcast

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(*self.frequent_words.value, self.settings.n_shards)

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of in-vocabulary words with the given counts."""
        return (
            apply_discounts(counts, self.settings.discounts[0])
            / self.settings.unigram_total
        )

    def stored(self, table: str, shard: int) -> dict[int, list[bytes]]:
        """Read the packets in one shard partition of a table, grouped by n-gram length."""
        file_system, root = resolve_file_system(self.uri)
        packets_by_length = {length: [] for length in range(2, self.settings.order + 1)}
        selector = fs.FileSelector(
            f"{root}/{table}/shard={shard}", allow_not_found=True
        )
        for info in file_system.get_file_info(selector):
            if info.extension == "parquet":
                with pq.ParquetFile(info.path, filesystem=file_system) as file:
                    for row in file.read(
                        ["length", "packet"], use_threads=False
                    ).to_pylist():
                        packets_by_length[row["length"]].append(row["packet"])
        return {
            length: sorted(payloads) for length, payloads in packets_by_length.items()
        }

    def levels(self, shard: int) -> Iterator[tuple[np.ndarray, NgramTable]]:
        """Yield a shard's n-grams and their probability table for each length, starting with bigrams."""
        for length, payloads in self.stored("ngrams", shard).items():
            entries = np.hstack(
                [
                    np.empty((length + 1, 0), np.int64),
                    *map(packets.unpack_columns, payloads),
                ]
            )
            yield entries[:-1], NgramTable(entries, self.settings.discounts[length - 1])

    def weights(self, shard: int) -> dict[int, np.ndarray]:
        """Read the backoff weights of a shard's histories, keyed by n-gram length (history length + 1)."""
        packets_by_length = self.stored("weights", shard)
        return {
            length: np.frombuffer(b"".join(map(zstandard.decompress, payloads)))
            for length, payloads in packets_by_length.items()
        }


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word long, count long").parquet(f"{path}/words")


def _init_model(spark: SparkSession, path: str, settings: KatzSettings) -> KatzModel:
    """Build the model and broadcast its frequent words. If unset, size Arrow batches to fit one text block."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BLOCK_BYTES * 9 // 10)
    frequent_words = (
        read_vocabulary(spark, path)
        .where(f"count >= {settings.frequent_from}")
        .toArrow()
    )
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = np.append(settings.n_texts, frequent_words["count"].to_numpy())
    tokens_per_split = max(settings.n_tokens / settings.n_shards / 2, 1)
    n_splits = np.clip(
        np.ceil(counts / tokens_per_split),
        1,
        settings.n_shards if settings.order > 2 else 1,
    )
    broadcast_value = (
        pd.Index(frequent_words["word"].to_numpy()),
        counts,
        n_splits.astype(np.int32),
    )
    return KatzModel(
        path,
        Folder(spark, path).uri,
        settings,
        spark.sparkContext.broadcast(broadcast_value),
    )


def load_model(spark: SparkSession, path: str) -> KatzModel:
    """Load a model saved by :func:`train_katz`."""
    return _init_model(
        spark,
        path,
        KatzSettings(**json.loads(spark.read.parquet(f"{path}/settings").first().json)),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _compute_unigram_settings(
    words_df: DataFrame,
    order: int,
    max_discounted: int,
    shard_tokens: int,
    max_frequent: int,
) -> KatzSettings:
    """Compute model sizes and unigram discounts from a count histogram of fewer than sqrt(2 * tokens) rows."""
    histogram = words_df.groupBy("count").agg(
        *exprs("count(*) AS n_words", f"bool_or(word = {END}) AS of_end")
    )
    histogram = histogram.toArrow().sort_by([("count", "descending")])
    counts, n_words, has_end_token = (column.to_numpy() for column in histogram.columns)
    n_tokens = int(counts @ n_words)
    discounts = good_turing_discounts(
        dict(zip(counts.tolist(), n_words.tolist())), max_discounted
    )
    reserved_mass = float((counts - apply_discounts(counts, discounts)) @ n_words)
    return KatzSettings(
        order=order,
        n_shards=max(-(-n_tokens // shard_tokens), task_count(words_df.sparkSession)),
        n_texts=int(counts[has_end_token].sum()),
        n_tokens=n_tokens,
        n_words=int(n_words.sum()),
        frequent_from=int(counts[np.cumsum(n_words) > max_frequent].max(initial=1)) + 1,
        unigram_total=n_tokens + (0.0 if reserved_mass else 1.0),
        unseen_mass=reserved_mass or 1.0,
        discounts=[discounts],
        lanes=[],
    )


def _count_ngrams(texts_df: DataFrame, model: KatzModel) -> DataFrame:
    """Build the ``ngrams`` table, including a histogram of the n-gram counts in each packet."""
    order = model.settings.order
    exchange = Exchange.among(model.settings.n_shards)

    def count_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit highest-order counts, plus bigram counts for pivots split across shards. Shards derive the rest."""
        vocabulary = model.vocabulary()
        partition_id = TaskContext.get().partitionId()
        for column in (batch["text"] for batch in batches):
            for block in split_text_blocks(column, BLOCK_BYTES):
                ngrams, text_indices = vocabulary.ngrams(column[block], order)
                ngram_counts = packets.sum_by_key(
                    np.vstack([ngrams, np.ones_like(text_indices)]), order
                )
                split_counts = ngram_counts[
                    :, vocabulary.parts(ngram_counts[PIVOT]) > 1
                ]
                for kind, entries in (
                    ("longest", ngram_counts),
                    ("bigrams", packets.sum_by_key(split_counts[[PIVOT, WORD, -1]], 2)),
                ):
                    yield exchange.send(
                        kind, entries, vocabulary.shards(entries[:-1]), partition_id
                    )

    def serialize_entries(
        entries: np.ndarray, shard: int, n_replicas: int = 1
    ) -> Iterator[pa.RecordBatch]:
        row = {
            "shard": shard,
            "length": len(entries) - 1,
            "packet": packets.pack(entries),
        }
        frequencies = list(pd.Series(entries[-1]).value_counts().items())
        yield pa.RecordBatch.from_pylist(
            [row | {"n_tokens": entries[-1].sum(), "frequencies": frequencies}],
            _NGRAM_SCHEMA,
        )
        for offset in range(1, n_replicas):
            yield pa.RecordBatch.from_pylist(
                [row | {"shard": (shard + offset) % model.settings.n_shards}],
                _NGRAM_SCHEMA,
            )

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        vocabulary = model.vocabulary()
        accumulators = {
            "longest": packets.SumAccumulator(order, order + 1),
            "bigrams": packets.SumAccumulator(2, 3),
        }
        for row in (row for batch in batches for row in batch.to_pylist()):
            accumulators[row["kind"]].add(packets.unpack_columns(row["packet"]))
        entries = accumulators.pop("longest").total()
        for length in range(order - 1, 1, -1):
            yield from serialize_entries(entries, shard)
            entries = packets.sum_by_key(np.delete(entries, length, axis=0), length)
        yield from serialize_entries(
            entries[:, vocabulary.parts(entries[PIVOT]) == 1], shard
        )
        shared_bigrams = accumulators["bigrams"].total()
        pivots = np.unique(shared_bigrams[PIVOT])
        for pivot, n_splits in zip(pivots, vocabulary.parts(pivots)):
            yield from serialize_entries(
                shared_bigrams[:, shared_bigrams[PIVOT] == pivot], shard, n_splits
            )

    grouped_messages = route_messages(
        exchange, texts_df.mapInArrow(count_blocks, MESSAGES), "address"
    )
    return grouped_messages.applyInArrow(merge_shard, from_arrow_schema(_NGRAM_SCHEMA))


def _with_ngram_settings(
    settings: KatzSettings, ngrams_df: DataFrame, max_discounted: int
) -> KatzSettings:
    frequencies_df = ngrams_df.selectExpr(
        "length", "explode(frequencies) AS (count, n_grams)"
    )
    totals = frequencies_df.groupBy("length", "count").sum("n_grams").collect()
    discounts = [
        good_turing_discounts(
            {count: n for ngram_length, count, n in totals if ngram_length == length},
            max_discounted,
        )
        for length in range(2, settings.order + 1)
    ]
    skew_threshold = max(2 * settings.n_tokens // settings.n_shards, 1)
    skewed_df = ngrams_df.where(
        f"length = {settings.order} AND n_tokens > {skew_threshold}"
    )
    lanes_df = skewed_df.selectExpr(
        "shard", f"ceil(n_tokens / {skew_threshold}) AS n_lanes"
    )
    skewed_shards = lanes_df.orderBy(F.desc("n_lanes"), "shard").take(CROWDED_SHARDS)
    return settings._replace(
        discounts=settings.discounts + discounts, lanes=list(map(tuple, skewed_shards))
    )


def unigram_probability(settings: KatzSettings) -> str:
    """Return SQL for a word's probability given its ``count``. A null count gives the unknown-word probability."""
    discounts = settings.discounts[0]
    discounted_count = f"count * array({', '.join(f'{discount!r}d' for discount in discounts)})[int(least(count, {len(discounts) - 1}))]"
    return f"coalesce({discounted_count}, {settings.unseen_mass!r}d) / {settings.unigram_total!r}d"


def _compute_backoff_weights(ngrams_df: DataFrame, model: KatzModel) -> DataFrame:
    """Build the ``weights`` table. Unigram probabilities of rare successors come from a vocabulary join."""

    def extract_rare_successors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            bigrams = packets.unpack_columns(row["packet"])
            pivots, words, _ = bigrams[:, bigrams[WORD] < 0]
            yield pa.record_batch(
                [np.full(len(words), row["shard"]), pivots, words],
                ["shard", "pivot", "word"],
            )

    def compute_shard_weights(
        key: tuple[pa.Scalar, ...], rare_mass: pa.Table
    ) -> pa.Table:
        shard = key[0].as_py()
        rare_mass = rare_mass.drop_null()
        rows = []
        lower_order_table = None
        for ngrams, table in model.levels(shard):
            if lower_order_table is None:
                seen_mass = table.per_history(
                    model.unigram(model.vocabulary().counts(ngrams[WORD]))
                )
                seen_mass[
                    table.find_history(rare_mass["pivot"].to_numpy()[None])
                ] += rare_mass["mass"].to_numpy()
            else:
                seen_mass = table.per_history(
                    lower_order_table.probabilities[lower_order_table.find(ngrams[:-1])]
                )
            packet = zstandard.compress(table.backoff_weights(seen_mass).tobytes())
            rows.append({"shard": shard, "length": len(ngrams), "packet": packet})
            lower_order_table = table
        return pa.Table.from_pylist(rows, _PACKET_SCHEMA)

    spark = ngrams_df.sparkSession
    bigrams_df = ngrams_df.where("length = 2").select("shard", "packet")
    rare_successors_df = bigrams_df.mapInArrow(
        extract_rare_successors, "shard long, pivot long, word long"
    )
    grouped_by_pivot = rare_successors_df.join(
        read_vocabulary(spark, model.path), "word"
    ).groupBy("shard", "pivot")
    rare_mass_df = grouped_by_pivot.agg(
        F.expr(f"sum({unigram_probability(model.settings)}) AS mass")
    )
    all_shards_df = rare_mass_df.unionByName(
        spark.range(model.settings.n_shards).toDF("shard"), True
    )
    return all_shards_df.groupBy("shard").applyInArrow(
        compute_shard_weights, from_arrow_schema(_PACKET_SCHEMA)
    )


def _write_shards(df: DataFrame, path: str) -> None:
    write_options = {"compression": "none", "parquet.enable.dictionary": "false"}
    df.write.options(**write_options).partitionBy("shard").parquet(path)


def train_katz(
    docs_df: DataFrame,
    path: str | None = None,
    order: int = 3,
    max_discounted: int = 5,
    shard_tokens: int = 1_000_000,
    max_frequent: int = 1 << 20,
) -> KatzModel:
    """Train a model of ``order`` 2 or higher on the ``text`` column and save it to a new ``path`` or scratch space.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Counts up to
    ``max_discounted`` get Good-Turing discounting. The reserved mass goes to each history's unseen
    successors, so its probabilities sum to exactly one; for unigrams it goes to a single unknown word.
    At most ``max_frequent`` words are broadcast. Neither ``max_frequent`` nor ``shard_tokens`` affects scores.

    A null text is treated as empty and yields one end token. Duplicate rows are all counted, and other
    columns are ignored. With empty input, every token maps to the unknown word and has probability one.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2")
    spark = docs_df.sparkSession
    path = path or new_scratch_folder(spark, "katz")
    texts_df = docs_df.selectExpr("string(text) AS text")
    with _eager_shuffle_cleanup(spark):
        word_counts(texts_df).write.parquet(f"{path}/words")
        words_df = read_vocabulary(spark, path)
        model = _init_model(
            spark,
            path,
            _compute_unigram_settings(
                words_df, order, max_discounted, shard_tokens, max_frequent
            ),
        )
        _write_shards(_count_ngrams(texts_df, model), f"{path}/ngrams")
        ngrams_df = spark.read.schema(from_arrow_schema(_NGRAM_SCHEMA)).parquet(
            f"{path}/ngrams"
        )
        model = model._replace(
            settings=_with_ngram_settings(model.settings, ngrams_df, max_discounted)
        )
        _write_shards(_compute_backoff_weights(ngrams_df, model), f"{path}/weights")
    settings_col = F.lit(json.dumps(model.settings._asdict())).alias("json")
    spark.range(1, numPartitions=1).select(settings_col).write.parquet(
        f"{path}/settings"
    )
    return model
