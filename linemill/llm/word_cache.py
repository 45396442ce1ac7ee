"""Word-level tokenisation cache that encodes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from linemill.llm.arrays import (
    to_binary_array,
    slice_by_size,
    is_ascii_space,
    to_list_array,
    to_ragged_bytes,
    to_ragged_values,
    estimate_row_sizes,
)

CACHE_BYTES = 48 << 20

EncodeFn = Callable[[pa.Array], pa.Array]
"""A function that maps an array of texts to an array of token ID lists."""

Source = TypeVar("Source")

_BYTES_PER_BATCH = 4 << 20
_BYTE_VALUES = np.arange(256)
_IS_ASCII_LETTER = ((_BYTE_VALUES | 0x20) >= ord("a")) & (
    (_BYTE_VALUES | 0x20) <= ord("z")
)
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_IS_WHITESPACE_LEAD_BYTE = (_BYTE_VALUES <= 0x20) | np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


def make_worker_cached_encoder(
    spark: SparkSession, build: Callable[[Source], EncodeFn], source: Source
) -> EncodeFn:
    """Return an encoder for use in tasks that is lazily built once per Python worker.

    Workers reuse their copy of a broadcast variable across tasks. The encoder is stored next to
    ``source`` in that copy, so its internal cache stays warm until the job finishes.
    """
    worker_state = spark.sparkContext.broadcast({"source": source})

    def encode(texts: pa.Array) -> pa.Array:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = build(worker_state.value["source"])
        return worker_state.value["encoder"](texts)

    return encode


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    Text is split before the last whitespace character preceding a word, and between a letter and a
    period or comma. Tokenizers that pre-tokenise into letters, digits and other characters split
    there too, so for them the concatenated token IDs of the words equal those of the whole text.
    The cache is cleared whenever it exceeds ``CACHE_BYTES``.
    """

    def __init__(self, encode_words: EncodeFn) -> None:
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text. A null text yields an empty list."""
        batch_slices = slice_by_size(estimate_row_sizes(texts), _BYTES_PER_BATCH)
        return pa.concat_arrays(
            [self._ids[:0], *(self._encode(texts[batch]) for batch in batch_slices)]
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_ragged_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        ids, id_offsets = to_ragged_values(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # The cache is the larger side, so build the hash table on the words and probe with the cache.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        is_new = cache_indices < 0
        if is_new.any():
            new_words = words.filter(is_new)
            cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(is_ascii_space(data[:-1]))
    # Don't split a whitespace run that precedes a special token such as <|endoftext|>.
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]] & (
        data[spaces + 1] != ord("<")
    )
    # Don't split before the last byte of a text: any word after it belongs to the next text.
    is_boundary[offsets[offsets > 0] - 1] = False
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
