"""NumPy helpers for processing Arrow batches on executors.

A *ragged* array is a flat array of values with ``offsets``: item ``i`` is the slice from
``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already configures a limit.

    Batches of full documents otherwise reach 64 MB, and each task holds several copies in memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the ragged array item that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_ragged_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding the last item, is at most ``limit``."""
    if not len(sizes):
        return []
    boundaries = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def estimate_row_sizes(values: pa.Array) -> np.ndarray:
    """Estimate each row's size as its list length or byte length, plus one for row overhead."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy() + 1


def rebatch_by_size(
    batches: Batches, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, preserving order, so the size of ``column`` per batch is about ``limit``.

    Spark sizes batches by row count, which bounds neither memory usage for long texts nor
    per-batch overhead for short ones.
    """
    pending, pending_size = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(estimate_row_sizes(batch[column]))
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + limit - pending_size)),
                batch.num_rows,
            )
            pending.append(batch[start:end])
            pending_size += offsets[end] - offsets[start]
            start = end
            if pending_size >= limit:
                yield pa.concat_batches(pending)
                pending, pending_size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function that decorrelates inputs."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIER_2
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty slice of ``data``, eight bytes at a time."""
    if not len(starts):
        return np.empty(0, np.uint64)
    n_words = (lengths + 7) // 8
    word_indices = concat_ranges(0, n_words)
    words = sliding_uint64_view(data)[np.repeat(starts, n_words) + 8 * word_indices]
    offsets = lengths_to_offsets(n_words)
    words[offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths - 8 * (n_words - 1)]
    sums = np.add.reduceat(
        mix64(words + (word_indices + 1).astype(np.uint64) * _SPLITMIX_GAMMA),
        offsets[:-1],
    )
    return mix64(sums + lengths.astype(np.uint64))


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, LF, vertical tab, form feed and CR."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in each text, split on ASCII whitespace."""
    in_word = np.concatenate([[False], ~is_ascii_space(data), [False]])
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )
