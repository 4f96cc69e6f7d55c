"""Score whole texts with a saved Katz model.

Each token's n-gram is routed to the shard that holds its history. A task loads that one model partition,
evaluates the backoff recursion per token, and returns a partial sum per text. The model is never shuffled.
A shard is served by multiple tasks if it receives a large share of the tokens or if the input is large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.functions.sql import double, exprs
from sunledger.llm import packets
from sunledger.llm.exchange import MESSAGES, Exchange, route_messages, decode_messages
from sunledger.llm.katz import KatzModel, read_vocabulary, unigram_probability
from sunledger.llm.katz_shard import WORD, log_probabilities
from sunledger.llm.vocabulary import BLOCK_BYTES
from sunledger.llm.words import mix64, split_text_blocks

# Scores are shuffled as fixed-point multiples of this unit, so sums do not depend on the order of addition.
UNIT = -(2.0**-32)
# Approximate upper bound on the bytes of text scored by each task that serves a shard.
SERVED_BYTES = 16 << 20
# Target number of partial sums per aggregation task, and the number of consecutive rows routed together.
GATHERED_SUMS, _NEIGHBOURS = 1 << 19, 64

_SUMS = ("n_tokens", "n_unknown", "base_units", "units")
_PARTS = pa.schema(
    dict.fromkeys(("row", "doc_id", *_SUMS, "word", "n_uses"), pa.int64())
)


class _ScoringJob(NamedTuple):
    """A scoring job. Each of its ``copies`` replicas has one server per shard, then extra ones for skewed shards."""

    model: KatzModel
    smoothing: float
    copies: int
    to_servers: Exchange
    to_rows: Exchange

    def _served(self) -> np.ndarray:
        """Return the shard assigned to each server within one replica."""
        skewed_shards, n_lanes = (
            np.array(self.model.settings.lanes, np.int64).reshape(-1, 2).T
        )
        return np.append(
            np.arange(self.model.settings.n_shards),
            np.repeat(skewed_shards, n_lanes - 1),
        )

    def _servers(self, partition_id: int) -> np.ndarray:
        """Return the server that an input partition uses for each shard, assigned round-robin."""
        server_shards = self._served()
        servers = np.arange(self.model.settings.n_shards)
        extra_offset = self.model.settings.n_shards
        salt, replica = divmod(partition_id, self.copies)
        for shard, n_lanes in self.model.settings.lanes:
            if lane := salt % n_lanes:
                servers[shard] = extra_offset + lane - 1
            extra_offset += n_lanes - 1
        return servers + replica * len(server_shards)

    def _by_row(self, kind: str, entries: np.ndarray, sender: int) -> pa.RecordBatch:
        addresses = (
            mix64((entries[0] // _NEIGHBOURS).astype(np.uint64))
            % self.to_rows.n_addresses
        )
        return self.to_rows.send(kind, entries, addresses.astype(np.int64), sender)

    def ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit (n-gram, row) requests to the servers, plus each row's document ID for them to forward."""
        vocabulary = self.model.vocabulary()
        order = self.model.settings.order
        partition_id = TaskContext.get().partitionId()
        servers = self._servers(partition_id)
        for chunk in (
            batch[block]
            for batch in batches
            for block in split_text_blocks(batch["text"], BLOCK_BYTES)
        ):
            ngrams, text_indices = vocabulary.ngrams(chunk["text"], order)
            requests = packets.sort_by_key(
                np.vstack([ngrams, chunk["row"].to_numpy()[text_indices]]), order
            )
            yield self.to_servers.send(
                "ngrams",
                requests,
                servers[vocabulary.shards(requests[:-1])],
                partition_id,
            )
            row_ids, doc_ids = (
                column.to_numpy()
                for column in chunk.select(["row", "doc_id"]).drop_null().columns
            )
            relay_servers = np.full(
                len(row_ids), partition_id % self.to_servers.n_addresses
            )
            yield self.to_servers.send(
                "ids",
                np.vstack([row_ids, doc_ids & 0xFFFFFFFF, doc_ids >> 32]),
                relay_servers,
                partition_id,
            )

    def answer(
        self, kind: str, server: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit partial sums per row, plus the rare words whose unigram probability still has to be looked up."""
        if kind == "ids":
            yield from (
                self._by_row(kind, entries, server)
                for entries in decode_messages(batches)
            )
            return
        model = self.model
        settings = self.model.settings
        vocabulary = self.model.vocabulary()
        shard = self._served().take(server, mode="wrap")
        tables = {len(ngrams): table for ngrams, table in model.levels(shard)}
        weights = model.weights(shard)
        pivot_counts = np.append(tables[2].totals, 0)
        smoothed_total = settings.n_tokens + self.smoothing * (settings.n_words + 1)
        row_sums = packets.SumAccumulator(1, 5)
        rare_word_counts = packets.SumAccumulator(2, 3)
        for requests in decode_messages(batches):
            ngrams, row_ids = requests[:-1], requests[-1]
            scores, needs_unigram = log_probabilities(ngrams, tables, weights)
            is_rare = needs_unigram & (ngrams[WORD] < 0)
            is_frequent = needs_unigram & (ngrams[WORD] >= 0)
            scores[is_frequent] += np.log10(
                model.unigram(vocabulary.counts(ngrams[WORD][is_frequent]))
            )
            # Every word is the pivot of the next token, and text starts and ends are equally frequent.
            # A text's pivots therefore have the same counts as its tokens, and pivot counts are shard-local.
            counts = pivot_counts[tables[2].find_history(ngrams[:2])]
            base_scores = np.log10((counts + self.smoothing) / smoothed_total)
            # Units are signed: until its unigram is added, a rare word has only backoff weights, which can exceed 1.
            units = np.rint(np.vstack([base_scores, scores]) / UNIT).astype(np.int64)
            ones = np.ones_like(row_ids)
            row_sums.add(
                packets.sum_by_key(np.vstack([row_ids, ones, counts == 0, units]), 1)
            )
            rare_word_counts.add(
                np.vstack([row_ids[is_rare], ngrams[WORD][is_rare], ones[is_rare]])
            )
        yield self._by_row("sums", row_sums.total(), server)
        yield self._by_row("rare", rare_word_counts.total(), server)


def _aggregate_entries(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode and aggregate one group of messages of the same kind into rows with the ``_PARTS`` schema."""
    kind = key[0].as_py()
    if kind == "sums":
        columns = dict(
            zip(
                ("row", *_SUMS),
                packets.merge_partial_sums(decode_messages(batches), 1, 5),
            )
        )
    elif kind == "rare":
        columns = dict(
            zip(
                ("row", "word", "n_uses"),
                packets.merge_partial_sums(decode_messages(batches), 2, 3),
            )
        )
    else:
        row_ids, low_bits, high_bits = np.hstack(list(decode_messages(batches)))
        columns = {"row": row_ids, "doc_id": high_bits << 32 | low_bits}
    # Use the row ID as a placeholder join key: it matches nothing in the vocabulary and avoids skew.
    columns.setdefault("word", columns["row"])
    null_column = pa.nulls(len(columns["row"]), pa.int64())
    yield pa.record_batch(
        [columns.get(name, null_column) for name in _PARTS.names], schema=_PARTS
    )


def _parts(texts: DataFrame, model: KatzModel, smoothing: float) -> DataFrame:
    n_servers = model.settings.n_shards + sum(
        n_lanes - 1 for _, n_lanes in model.settings.lanes
    )
    n_rows, n_bytes = texts.selectExpr(
        "count(*)", "count(*) + zeroifnull(sum(octet_length(text)))"
    ).first()
    n_replicas = n_bytes // (n_servers * SERVED_BYTES) + 1
    # A text produces at most one partial sum per shard and per token, and a token takes at least two bytes.
    max_partial_sums = min(n_rows * model.settings.n_shards, n_bytes // 2)
    job = _ScoringJob(
        model,
        smoothing,
        n_replicas,
        Exchange.among(n_replicas * n_servers),
        Exchange.among(max_partial_sums // GATHERED_SUMS + 1),
    )

    def handle_requests(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from job.answer(key[0].as_py(), key[1].as_py(), batches)

    # Sort first so that row IDs are deterministic across task retries.
    indexed_df = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    requests = route_messages(
        job.to_servers, indexed_df.mapInArrow(job.ask, MESSAGES), "kind", "address"
    )
    responses = route_messages(
        job.to_rows, requests.applyInArrow(handle_requests, MESSAGES), "kind", "address"
    )
    return responses.applyInArrow(_aggregate_entries, from_arrow_schema(_PARTS))


def score_texts(
    docs_df: DataFrame, model: KatzModel, smoothing: float = 0.1
) -> DataFrame:
    """Score each (doc_id, text) row, returning doc_id, n_tokens, n_known, base_score, score and perplexity.

    ``score`` is the log10 probability of the whole text, including the end token. ``base_score`` is the same
    under a unigram model with additive ``smoothing`` and a single unknown word. ``n_known`` is the number of
    tokens that occur in the training corpus.

    A null text is treated as empty and yields one end token. IDs are integers; rows with a null or duplicate
    ID are scored independently. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    partial_scores_df = _parts(
        docs_df.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text"),
        model,
        smoothing,
    )
    unit = double(UNIT)
    rare_units = (
        f"n_uses * bigint(rint(log10({unigram_probability(model.settings)}) / {unit}))"
    )
    joined_df = partial_scores_df.join(
        read_vocabulary(docs_df.sparkSession, model.path), "word", "left"
    )
    scores_df = joined_df.groupBy("row").agg(
        *exprs(
            "max(doc_id) AS doc_id",
            "sum(n_tokens) AS n_tokens",
            "sum(n_tokens - n_unknown) AS n_known",
            f"sum(base_units) * {unit} AS base_score",
            f"sum(coalesce(units, {rare_units})) * {unit} AS score",
        )
    )
    return scores_df.drop("row").withColumn(
        "perplexity", F.expr("pow(10, -score / n_tokens)")
    )
