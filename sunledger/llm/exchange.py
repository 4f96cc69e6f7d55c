"""Route packed entries from every task to any number of addresses using Spark shuffles.

Packing is only efficient for large packets, so a task writes to at most ``FAN_OUT`` destinations.
With more addresses, entries are first routed to an address range, which each further shuffle narrows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.llm import packets
from sunledger.workspace import task_count

FAN_OUT = 512
# Entries per processing batch, and the maximum number of addresses that one task handles sequentially.
BULK_ENTRIES, TASK_ADDRESSES = 1 << 18, 32

_MESSAGES = pa.schema(
    {
        "kind": pa.string(),
        "address": pa.int64(),
        "salt": pa.int64(),
        "packet": pa.binary(),
    }
)
MESSAGES = from_arrow_schema(_MESSAGES)


def decode_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Unpack messages of a single kind and yield their entries in arrays of bounded size."""
    buffer, n_entries = [], 0
    for packet in (packet for batch in batches for packet in batch["packet"]):
        buffer.append(packets.unpack_columns(packet.as_py()))
        n_entries += buffer[-1].shape[1]
        if n_entries >= BULK_ENTRIES:
            yield np.hstack(buffer)
            buffer, n_entries = [], 0
    if buffer:
        yield np.hstack(buffer)


class Exchange(NamedTuple):
    """A multi-hop routing plan. ``spans`` holds the address range size at each intermediate hop."""

    n_addresses: int
    spans: tuple[int, ...]

    @classmethod
    def among(cls, n_addresses: int) -> Exchange:
        spans, span = (), 1
        while span * FAN_OUT < n_addresses:
            span *= FAN_OUT
            spans = (span, *spans)
        return cls(n_addresses, spans)

    def send(
        self, kind: str, entries: np.ndarray, addresses: np.ndarray, sender_id: int
    ) -> pa.RecordBatch:
        """Build the messages for the first hop. ``sender_id`` salts them and must be stable across task retries."""
        span = self.spans[0] if self.spans else 1
        if span > 1:
            entries = np.vstack([entries, addresses % span])
        rows = [
            {
                "kind": kind,
                "address": range_idx * span,
                "salt": sender_id % span,
                "packet": packet,
            }
            for range_idx, packet in packets.scatter(entries, addresses // span)
        ]
        return pa.RecordBatch.from_pylist(rows, _MESSAGES)


def _group_round_robin(
    exchange: Exchange, messages: DataFrame, *keys: str
) -> GroupedData:
    """Assign groups to tasks round-robin. Hash partitioning a few large groups would cause skew."""
    n_tasks = min(
        task_count(messages.sparkSession, exchange.n_addresses / TASK_ADDRESSES),
        exchange.n_addresses,
    )
    assigned = messages.selectExpr("*", f"int((address + salt) % {n_tasks}) AS task")
    return assigned.repartitionById(n_tasks, "task").groupBy(*keys, "task")


def route_messages(exchange: Exchange, messages: DataFrame, *keys: str) -> GroupedData:
    """Route messages through the remaining hops to their final addresses, then group them by ``keys``."""
    if not exchange.spans:
        return _group_round_robin(exchange, messages, *keys)
    next_hop = exchange._replace(spans=exchange.spans[1:])

    def forward_messages(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        kind, base_address, salt, _ = (field.as_py() for field in key)
        for entries in decode_messages(batches):
            yield next_hop.send(kind, entries[:-1], base_address + entries[-1], salt)

    forwarded = _group_round_robin(
        exchange, messages, "kind", "address", "salt"
    ).applyInArrow(forward_messages, MESSAGES)
    return route_messages(next_hop, forwarded, *keys)
