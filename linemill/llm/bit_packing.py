"""The token shard file format: token IDs bit-packed at the minimum width for the vocabulary.

A shard is little-endian throughout and has the following layout:

1. One block per document. Token ``i`` of a block starts at bit ``i * width``, counted from the
   least significant bit of the block's first byte. Blocks are zero-padded to a byte boundary.
2. The index: each block's ``doc_id``, file offset and token count, as int64.
3. The footer: the block count (int64), the bit width (int32) and the magic bytes ``LMT1``.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from linemill.llm.arrays import (
    find_item_indices,
    lengths_to_offsets,
    concat_ranges,
    sliding_uint64_view,
)

_MAGIC = b"LMT1"
_FOOTER_FORMAT = "<qi4s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every token ID in the vocabulary."""
    if not 1 <= vocabulary_size <= 1 << 31:
        raise ValueError("A vocabulary must have between 1 and 2**31 ids.")
    return max((vocabulary_size - 1).bit_length(), 1)


def packed_block_bytes(n_tokens: np.ndarray, width: int) -> np.ndarray:
    """Return the packed size of each block in bytes, given its token count."""
    return (n_tokens * width + 7) // 8


def pack_ids(ids: np.ndarray, n_tokens: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack token IDs into consecutive blocks, with ``n_tokens[i]`` IDs in block ``i``."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> width):
        raise ValueError(f"An id does not fit into {width} bits.")
    if width in (8, 16):
        return ids.astype(f"<u{width // 8}").view(np.uint8)
    bit_offsets = _bit_offsets(n_tokens, width)
    n_bytes = int(packed_block_bytes(n_tokens, width).sum())
    words = np.zeros(n_bytes // 4 + 2, np.int64)
    np.add.at(words, bit_offsets >> 5, ids.astype(np.int64) << (bit_offsets & 31))
    words[1:] |= words[:-1] >> 32
    return words.astype("<u4").view(np.uint8)[:n_bytes]


def unpack_ids(data: np.ndarray, n_tokens: np.ndarray, width: int) -> np.ndarray:
    """Unpack token IDs from consecutive blocks."""
    if width in (8, 16):
        return data.view(f"<u{width // 8}").astype(np.int32)
    return _read_ids_at(data, _bit_offsets(n_tokens, width), width)


def _bit_offsets(n_tokens: np.ndarray, width: int) -> np.ndarray:
    block_starts = 8 * lengths_to_offsets(packed_block_bytes(n_tokens, width))[:-1]
    return np.repeat(block_starts, n_tokens) + width * concat_ranges(0, n_tokens)


def _read_ids_at(data: np.ndarray, bit_offsets: np.ndarray, width: int) -> np.ndarray:
    words = sliding_uint64_view(data)[bit_offsets >> 3].view(np.int64)
    return ((words >> (bit_offsets & 7)) & ((1 << width) - 1)).astype(np.int32)


class ShardWriter:
    """Streaming shard writer. Only the index is buffered in memory until :meth:`finish`."""

    def __init__(self, file: pa.NativeFile, width: int) -> None:
        self._file = file
        self._width = width
        self._entries: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, n_tokens: np.ndarray) -> None:
        """Append a block for each document."""
        offsets = (
            self._file.tell()
            + lengths_to_offsets(packed_block_bytes(n_tokens, self._width))[:-1]
        )
        self._entries.append(
            np.rec.fromarrays([doc_ids, offsets, n_tokens], dtype=_INDEX_DTYPE)
        )
        self._file.write(pack_ids(ids, n_tokens, self._width))

    def finish(self) -> np.ndarray:
        """Write the index and the footer, and return the index."""
        index = np.concatenate([np.empty(0, _INDEX_DTYPE), *self._entries])
        self._file.write(
            index.tobytes()
            + struct.pack(_FOOTER_FORMAT, len(index), self._width, _MAGIC)
        )
        return index


class ShardReader:
    """Random-access shard reader. Each call reads only the byte range it needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(index_end, 0))
        if index_end < 0 or not footer.endswith(_MAGIC):
            raise ValueError("The file is not a complete token shard.")
        n_blocks, self.width, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_size = n_blocks * _INDEX_DTYPE.itemsize
        self.index = np.frombuffer(
            file.read_at(index_size, index_end - index_size), _INDEX_DTYPE
        )
        self.token_offsets = lengths_to_offsets(self.index["n_tokens"])
        self._byte_offsets = np.append(self.index["offset"], index_end - index_size)
        self._file = file

    def blocks(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs of the blocks in ``[start, end)``."""
        data = self._bytes(self._byte_offsets[start], self._byte_offsets[end])
        return unpack_ids(data, self.index["n_tokens"][start:end], self.width)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read token IDs at positions ``[start, end)`` across blocks, clamped to shard bounds."""
        positions = np.arange(max(start, 0), min(end, self.token_offsets[-1]))
        if not len(positions):
            return np.empty(0, np.int32)
        block_indices = find_item_indices(self.token_offsets, positions)
        bit_offsets = 8 * self._byte_offsets[block_indices] + self.width * (
            positions - self.token_offsets[block_indices]
        )
        data = self._bytes(bit_offsets[0] // 8, (bit_offsets[-1] + self.width + 7) // 8)
        return _read_ids_at(data, bit_offsets - bit_offsets[0] // 8 * 8, self.width)

    def _bytes(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(int(end - start), int(start)), np.uint8)
