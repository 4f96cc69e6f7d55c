"""Compressed packets of integer columns, for shuffling and storing billions of tiny rows.

An n-gram takes about 30 bytes as a Spark shuffle row, but about 5 when sorted and packed with the task's
other entries for the same destination. Spark still handles partitioning and shuffling the packets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

# Minimum number of entries to buffer before merging them into the running sums.
MERGE_ENTRIES = 1 << 21


def _sort_keys(columns: np.ndarray) -> np.ndarray:
    """Encode each entry as a collision-free integer sort key. Small values get small keys."""
    keys = np.zeros(columns.shape[1], np.int64)
    key_range = 1
    for column in columns:
        codes = column.copy()
        negative_indices = np.flatnonzero(column < 0)
        distinct, codes[negative_indices] = np.unique(
            column[negative_indices], return_inverse=True
        )
        codes[negative_indices] += column.max(initial=0) + 1
        radix = int(column.max(initial=0)) + 1 + len(distinct)
        if key_range * radix >= 2**63:
            distinct, keys = np.unique(keys, return_inverse=True)
            key_range = len(distinct)
        keys = keys * radix + codes
        key_range = key_range * radix
    return keys


def sort_by_key(columns: np.ndarray, n_keys: int) -> np.ndarray:
    """Sort entries by the first ``n_keys`` columns. ``columns`` has shape (n_columns, n_entries)."""
    return columns.take(np.argsort(_sort_keys(columns[:n_keys])), axis=1)


def sum_by_key(columns: np.ndarray, n_keys: int) -> np.ndarray:
    """Group by the first ``n_keys`` columns and sum the rest. The result is sorted by key."""
    keys = _sort_keys(columns[:n_keys])
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    result = columns.take(order[group_starts], axis=1)
    for col_idx in range(n_keys, len(columns) if len(order) else 0):
        result[col_idx] = np.add.reduceat(columns[col_idx][order], group_starts)
    return result


class SumAccumulator:
    """Streaming sum by key. Memory use scales with the number of distinct keys rather than the input size."""

    def __init__(self, n_keys: int, n_columns: int) -> None:
        self._n_keys = n_keys
        self._held = [np.empty((n_columns, 0), np.int64)]
        self._n_new = 0

    def add(self, batch: np.ndarray) -> None:
        self._held.append(batch)
        self._n_new += batch.shape[1]
        if self._n_new >= max(MERGE_ENTRIES, self._held[0].shape[1]):
            self.total()

    def total(self) -> np.ndarray:
        self._held = [np.hstack(self._held)]
        self._held, self._n_new = [sum_by_key(self._held[0], self._n_keys)], 0
        return self._held[0]


def merge_partial_sums(
    partial_sums: Iterable[np.ndarray], n_keys: int, n_columns: int
) -> np.ndarray:
    """Merge a stream of partial sums into one total per key."""
    accumulator = SumAccumulator(n_keys, n_columns)
    for batch in partial_sums:
        accumulator.add(batch)
    return accumulator.total()


def _split_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split values into byte planes, least significant first, which compress better separately."""
    n_bytes = (int(values.max(initial=0)).bit_length() + 7) // 8
    return [
        (values >> 8 * plane).astype(np.uint8).tobytes() for plane in range(n_bytes)
    ]


def pack(columns: np.ndarray) -> bytes:
    """Compress sorted entries into a packet. Negative values, mostly hashes, go unencoded into a separate stream.

    The first two columns are mostly increasing, so they are delta-encoded. Wherever a value decreases,
    the encoding restarts and the value itself is stored.
    """
    streams = []
    header = [len(columns), columns.shape[1]]
    for col_idx, column in enumerate(columns):
        values = np.maximum(column + 1, 0)
        is_restart = np.zeros(0, bool)
        if col_idx < 2:
            deltas = np.diff(values, prepend=0)
            is_restart = deltas < 0
            values = np.where(is_restart, values, deltas)
        column_streams = [
            column[column < 0].tobytes(),
            np.packbits(is_restart).tobytes(),
            *_split_byte_planes(values),
        ]
        header += [len(column_streams[0]) // 8, len(column_streams) - 2]
        streams += column_streams
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    frame = [compressor.compress(np.array(header, np.int64).tobytes())]
    for stream in filter(None, streams):
        frame += [
            compressor.compress(stream),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*frame, compressor.flush()])


def unpack_columns(packet: bytes) -> np.ndarray:
    data, offset = zstandard.ZstdDecompressor().decompressobj().decompress(packet), 0

    def read(dtype: type, count: int) -> np.ndarray:
        nonlocal offset
        values = np.frombuffer(data, dtype, count, offset)
        offset += values.nbytes
        return values

    n_columns, n_entries = read(np.int64, 2).tolist()
    columns = np.zeros((n_columns, n_entries), np.int64)
    for col_idx, (n_hashes, n_planes) in enumerate(
        read(np.int64, 2 * n_columns).reshape(-1, 2).tolist()
    ):
        values, hashes = columns[col_idx], read(np.int64, n_hashes)
        restart_bitmap = read(np.uint8, (n_entries + 7) // 8 if col_idx < 2 else 0)
        for plane in range(n_planes):
            values.view(np.uint8)[plane::8] = read(np.uint8, n_entries)
        if col_idx < 2 and n_entries:
            restarts = np.flatnonzero(np.unpackbits(restart_bitmap))
            values[restarts] -= np.add.reduceat(values, np.append(0, restarts))[:-1]
            np.cumsum(values, out=values)
        values -= 1
        if n_hashes:
            values[values < 0] = hashes
    return columns


def scatter(
    columns: np.ndarray, destinations: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield one (destination, packet) pair per destination, preserving the order of its entries."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    group_starts = np.flatnonzero(np.diff(destinations[order], prepend=-1))
    for indices in np.split(order, group_starts)[1:]:
        yield int(destinations[indices[0]]), pack(columns.take(indices, axis=1))
