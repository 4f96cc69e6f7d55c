"""Tokenize Arrow batches of text into words, and hash words and word n-grams.

Texts are processed as UTF-8 bytes. Only ASCII characters act as separators or are case-folded, so
multi-byte characters are never split. Hashes are 64-bit and deterministic across machines.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 1 << 20

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps every separator to a space."""
    table = bytes(range(256)).lower() if fold_case else bytes(range(256))
    return bytes(_SPACE if chr(byte) in separators else byte for byte in table)


CASE_SENSITIVE = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(c) for c in range(128) if not chr(c).isalnum()), fold_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position in that list, for flattened lists of the given lengths."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - (np.cumsum(lengths) - lengths)[list_indices],
    )


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        span_indices, chunk_indices = ragged((lengths[long_spans] - 1) // 8)
        offsets = starts[long_spans][span_indices] + 8 * (chunk_indices + 1)
        remaining = ends[long_spans][span_indices] - offsets
        chunk_hashes = mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _HASH_MULTIPLIER
        )
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_indices == 0))
        )
    return hashes


class TokenizedTexts:
    """Ordered word tokens for an array of texts. A null text has no words.

    ``raw`` holds the newline-terminated texts, and ``data`` the same bytes after applying
    ``translation_table``. Text i spans bytes ``bounds[i]:bounds[i + 1]`` and words ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.bounds = np.concatenate(
            [[0], np.cumsum(pc.binary_length(terminated).to_numpy(), dtype=np.int64)]
        )
        self.raw = terminated.buffers()[2][: self.bounds[-1]].to_pybytes()
        self.data = self.raw.translate(translation_table)
        self.in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.in_word, prepend=False)).reshape(-1, 2).T
        )
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, indexed by the window's first word."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    windows = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= _HASH_MULTIPLIER
        windows += word_hashes[offset : offset + n_windows]
    return windows


def split_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``block_bytes`` to bound memory usage."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    block_starts = np.flatnonzero(
        np.diff(end_offsets // block_bytes, prepend=-1)
    ).tolist()
    return map(slice, block_starts, [*block_starts[1:], len(texts)])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` block by block to a text column and any extra columns.

    The UDF is marked non-deterministic so that the optimizer never evaluates it twice for the same row.
    """

    def apply(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[block] for column in (texts, *extra_columns)))
            for block in split_text_blocks(texts)
        ]
        return pa.concat_arrays(
            [
                pa.array([], return_type),
                *(result.cast(return_type) for result in results),
            ]
        )

    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(TokenizedTexts(texts, CASE_SENSITIVE).counts), pa.int64()
    )(text)
