"""Word shingle sets represented as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemill.llm.arrays import (
    hash_slices,
    lengths_to_offsets,
    to_ragged_bytes,
    to_ragged_values,
    concat_ranges,
    mix64,
    find_word_bounds,
)

_COLUMNS_PER_PRODUCT = 2048


def build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words``
    words produces a single shingle containing all of them, and a text with no words produces none.
    """
    data, text_offsets = to_ragged_bytes(pc.ascii_lower(texts))
    starts, ends = find_word_bounds(data, text_offsets)
    words_per_text = np.diff(np.searchsorted(starts, text_offsets))

    # Zero-pad short texts to the length of one full shingle.
    padded_lengths = np.where(
        words_per_text > 0, np.maximum(words_per_text, n_words), 0
    )
    padded_offsets = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], words_per_text)] = hash_slices(
        data, starts, ends - starts
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(n_words):
        window_hashes = mix64(window_hashes + word_hashes[i : i + len(window_hashes)])

    shingle_counts = np.maximum(padded_lengths - n_words + 1, 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)].view(
        np.int64
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` sets.

    Multiplies two incidence matrices over the values common to both sides, processing a bounded
    number of columns at a time.
    """
    sides = [to_ragged_values(sets) for sets in (left, right)]
    encoded = pa.array(
        np.concatenate([values for values, _ in sides])
    ).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(sides[0][0])])
    in_left, in_right = (
        np.bincount(side, minlength=len(encoded.dictionary)) > 0 for side in codes
    )
    is_common = in_left & in_right
    code_to_column = np.where(is_common, np.cumsum(is_common) - 1, -1)
    col_indices = [code_to_column[side] for side in codes]
    row_indices = [
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) for _, offsets in sides
    ]

    counts = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_common.sum())
    for chunk_start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        chunk_width = min(_COLUMNS_PER_PRODUCT, n_columns - chunk_start)
        matrices = [
            np.zeros((n_rows, chunk_width), np.float32) for n_rows in counts.shape
        ]
        for matrix, rows, cols in zip(matrices, row_indices, col_indices):
            in_chunk = (cols >= chunk_start) & (cols < chunk_start + chunk_width)
            matrix[rows[in_chunk], cols[in_chunk] - chunk_start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts
