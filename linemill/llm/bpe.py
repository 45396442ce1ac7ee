"""Column functions for byte-level BPE encoding and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linemill.llm.arrays import (
    limit_arrow_batch_size,
    slice_by_size,
    estimate_row_sizes,
)
from linemill.llm.byte_pairs import BytePairEncoder, decode, parse_vocabulary
from linemill.llm.word_cache import WordCache

_IDS_PER_BATCH = 1 << 20


class BytePairCodec:
    """BPE codec that broadcasts its vocabulary once. Output matches the ``tokenizers`` library.

    Encoding and decoding process each row independently, including duplicates, with no shuffle.
    Texts are always encoded in full: the tokenizer's truncation and padding settings are ignored.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        limit_arrow_batch_size(spark)
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._vocabulary = spark.sparkContext.broadcast(
            parse_vocabulary(tokenizer_json)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs by forced-boundary splitting. Null or empty text yields no IDs.

        No special tokens are added, but any that appear in the text are mapped to their IDs.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_cache = WordCache(BytePairEncoder(**vocabulary.value).encode)
            yield from map(word_cache.encode, batches)

        return encode_texts(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, including special tokens. A null array yields an empty string.

        Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            chunks = slice_by_size(estimate_row_sizes(id_lists), _IDS_PER_BATCH)
            tokens = vocabulary.value["tokens"]
            return pa.concat_arrays(
                [decode(tokens, id_lists[chunk]) for chunk in chunks]
            )

        return decode_ids(ids)
