"""Read and write a tokenised corpus as bit-packed files that a trainer can load without Spark.

The output directory contains ``shards``, in the :mod:`linemill.llm.bit_packing` format, and
``manifest``, a Parquet table that lists them in order. Retries are safe: each task attempt writes
shards under unique names, and Spark commits only the manifest rows of the successful attempt.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linemill.llm.arrays import (
    Batches,
    to_binary_array,
    limit_arrow_batch_size,
    slice_by_size,
    to_list_array,
    to_ragged_values,
    rebatch_by_size,
)
from linemill.llm.bit_packing import ShardReader, ShardWriter, required_bit_width
from linemill.llm.scratch import ScratchDirectory, store_at
from linemill.llm.word_cache import EncodeFn, WordCache, make_worker_cached_encoder
from linemill.operators.ordering import with_running_totals
from linemill.storage import absolute_path, glob

_MANIFEST_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_TEXT_BYTES_PER_BATCH = 4 << 20
_IDS_PER_BATCH = 1 << 20
_TEXTS_PER_CALL = 4096


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_text_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id`` and write the ids in ``doc_id`` order.

    ``tokenizer_file`` is the path to a ``tokenizers`` JSON file. ``by_word`` is several times
    faster, but only valid for the tokenizers described in
    :class:`~linemill.llm.word_cache.WordCache`. Each shard holds the tokens for at most about
    ``shard_text_bytes`` of text. Returns the manifest, where ``start`` is the total token count of
    all preceding shards. Raises ``FileExistsError`` if ``folder`` already contains a manifest.

    Null or empty text produces only ``end_id``. Rows with the same ``doc_id`` are all written,
    ordered by a hash of their text. Rows with a null ``doc_id`` cannot be ordered and are dropped.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    if glob(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    write_fn = partial(
        _write_shards,
        folder=absolute_path(spark, folder),
        encode=make_worker_cached_encoder(
            spark, partial(_build_encoder, by_word=by_word), definition
        ),
        end_id=end_id,
        width=required_bit_width(max_token_id + 1),
        shard_text_bytes=shard_text_bytes,
    )
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    with ScratchDirectory(spark, "token-files") as scratch:
        entries_df = sorted_df.mapInArrow(write_fn, _MANIFEST_SCHEMA)
        shards_df = scratch.store(
            entries_df.withColumn("place", F.monotonically_increasing_id())
        )
        offsets_df = with_running_totals(
            shards_df, [], ["place"], {"ids": F.col("n_tokens")}
        )
        manifest_df = offsets_df.select(
            *entries_df.columns, F.col("ids_before").alias("start")
        )
        return store_at(manifest_df, f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    where: Column | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return ``(doc_id, start, ids)`` per document, where ``start`` is its global token offset.

    ``where`` is a predicate on the manifest that selects which shards to read. ``ids`` is an array
    or, if ``as_bytes`` is set, a single binary value of little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    shards_df = manifest_df if where is None else manifest_df.filter(where)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = shards_df.select("shard", "start").repartitionByRange(
        n_partitions, "start"
    )
    read_fn = partial(
        _read_shards, folder=absolute_path(spark, folder), as_bytes=as_bytes
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return partitioned_df.mapInArrow(
        read_fn, f"doc_id long, start long, ids {ids_type}"
    )


def _resolve_shard_dir(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and shard directory path for a Hadoop-style folder URI."""
    uri = quote(f"{folder}/shards", safe=":/@").replace("s3a://", "s3://")
    return FileSystem.from_uri(uri)


def _build_encoder(definition: str, by_word: bool) -> EncodeFn:
    # Each task has one core, so extra threads would only add per-thread caches.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encodings = chain.from_iterable(
            tokenizer.encode_batch_fast(
                chunk.fill_null("").to_pylist(), add_special_tokens=False
            )
            for chunk in chunks
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    return WordCache(encode).encode if by_word else encode


def _write_shards(
    batches: Batches,
    folder: str,
    encode: EncodeFn,
    end_id: int,
    width: int,
    shard_text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    chunk_bytes = min(shard_text_bytes, _TEXT_BYTES_PER_BATCH)
    chunks = rebatch_by_size(batches, "text", chunk_bytes)
    fs, shard_dir = _resolve_shard_dir(folder)
    for first_chunk in chunks:
        shard_name = f"{uuid4().hex}.tokens"
        fs.create_dir(shard_dir)
        with fs.open_output_stream(f"{shard_dir}/{shard_name}") as file:
            writer = ShardWriter(file, width)
            for chunk in chain(
                [first_chunk], islice(chunks, shard_text_bytes // chunk_bytes - 1)
            ):
                ids, offsets = to_ragged_values(encode(chunk["text"]))
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                writer.add(
                    chunk["doc_id"].to_numpy(), terminated_ids, np.diff(offsets) + 1
                )
            index = writer.finish()
        yield pa.record_batch(
            {
                "shard": [shard_name],
                "first_doc_id": [index["doc_id"][0]],
                "last_doc_id": [index["doc_id"][-1]],
                "n_docs": [len(index)],
                "n_tokens": [index["n_tokens"].sum()],
            }
        )


def _read_shards(
    manifest: Batches, folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, shard_dir = _resolve_shard_dir(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with fs.open_input_file(f"{shard_dir}/{entry['shard']}") as file:
            reader = ShardReader(file)
            for chunk in slice_by_size(reader.index["n_tokens"], _IDS_PER_BATCH):
                offsets = reader.token_offsets[chunk.start : chunk.stop + 1]
                values = reader.blocks(chunk.start, chunk.stop)
                if as_bytes:
                    ids = to_binary_array(
                        values.astype("<u4"), 4 * (offsets - offsets[0])
                    )
                else:
                    ids = to_list_array(values, offsets - offsets[0])
                doc_ids, starts = (
                    reader.index["doc_id"][chunk],
                    entry["start"] + offsets[:-1],
                )
                yield pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": ids})
